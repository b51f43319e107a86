"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession

# Parquet writer options. Parquet has page checksums, so local .crc sidecar files are unnecessary.
PARQUET_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
    # Every open file allocates a page buffer, and a load opens thousands of files.
    "parquet.page.size": 128 * 1024,
}


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's config."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or ``None`` for a path on HDFS or an object store."""
    file_system, jvm_path = hadoop_path(spark, path)
    uri = file_system.makeQualified(jvm_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, folder)
    if not file_system.isDirectory(jvm_path):
        return []
    # Fetch the listing as one string, because every JVM call costs a Py4J round trip.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(jvm_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in listing.split("\0") if path]


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def count_glob_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths in a directory that match a glob pattern."""
    file_system, jvm_path = hadoop_path(spark, f"{literal_pattern(folder)}/{pattern}")
    return len(file_system.globStatus(jvm_path) or ())


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.getContentSummary(jvm_path).getLength()


def require_safe_to_overwrite(spark: SparkSession, path: str, extension: str) -> None:
    """Raise if the path contains anything other than Spark table output in the given format.

    Spark's overwrite mode empties the target directory, even one passed by mistake.
    """
    file_system, jvm_path = hadoop_path(spark, path)
    table_entry_count = count_glob_matches(
        spark, path, f"{{part-*.{extension},*=*,_*,.*}}"
    )
    if (
        file_system.isFile(jvm_path)
        or count_glob_matches(spark, path, "*") > table_entry_count
    ):
        raise FileExistsError(
            f"{path} holds something other than a table and is not replaced."
        )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, failing if the target already exists."""
    file_system, jvm_path = hadoop_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        jvm_path, hadoop_path(spark, target)[1]
    ):
        raise OSError(f"Could not move {source} to {target}.")


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document as a single file at ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    content = json.dumps(document, indent=2, ensure_ascii=False).encode()
    stream = file_system.create(jvm_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON document."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.open(jvm_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
