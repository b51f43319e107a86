"""Entry points that run each job and report against an archive directory.

Each query takes ``(spark, sf_dir)``, where ``sf_dir`` is the archive path. Any output is written
to a new directory under ``spark.checkpoint.dir``. Queries with an exact expected result have a
``NAME_SQL`` constant containing the equivalent DuckDB SQL, and the tests compare the two.
"""
