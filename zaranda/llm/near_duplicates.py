"""Group near-duplicate documents using MinHash LSH banding and connected components.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Each member of an LSH bucket is compared with the bucket's leader (its smallest id). This is
   linear in the bucket size and resolves a group of near-identical documents of any size.
3. If a bucket still spans several components, members outside the largest are compared with all
   others, in tiles. Buckets are therefore never capped or exploded into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from zaranda.llm.batches import split_batch
from zaranda.llm.components import connected_components
from zaranda.llm.minhash import MinHash
from zaranda.llm.text import null_to_empty
from zaranda.llm.tiles import split_into_tiles, map_tiles
from zaranda.operators.skew import aggregate_for_skew_join
from zaranda.sources.workspace import materialize, scratch_tables

_TEXT_BYTES_PER_BATCH = 4 << 20


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash | None = None, chunk_bytes: int = 1 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    The component id is the smallest id reachable through verified matches, and that document is
    kept. Rows with no words (null or empty text) or no id never match and are always kept. Rows
    that share an id count as one document, but each gets an output row. A task compares two chunks
    of about ``chunk_bytes`` at a time.
    """
    minhash = minhash or MinHash()
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    is_eligible = (F.col("n_shingles") > 0) & F.col("node").isNotNull()
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(_compute_sketches(texts, minhash, with_sets=False))
        exact_groups = sketches.filter(is_eligible).groupBy(
            "digest", "n_shingles", "signature"
        )
        representatives = store(exact_groups.agg(F.min("node").alias("node")))
        members = store(_find_candidate_buckets(representatives, minhash))
        candidate_texts = texts.join(
            members.select("node").hint("shuffle_hash"), "node", "semi"
        )
        shingle_sets = store(
            _compute_sketches(candidate_texts.distinct(), minhash, with_sets=True)
        )

        def verify_candidates(tiles: DataFrame) -> DataFrame:
            tile_rows = tiles.select(
                "tile", "band", "node", "component", "is_probe", "is_target"
            )
            enriched = tile_rows.join(
                shingle_sets.select("node", "signature", "shingles"), "node"
            )
            return map_tiles(enriched, minhash.spanning_links, "node", "component")

        components = connected_components(
            verify_candidates(_build_leader_tiles(members)), store
        )
        new_edges = store(
            verify_candidates(_build_remaining_tiles(members, components, chunk_bytes))
        )
        if not new_edges.isEmpty():
            components = connected_components(components.union(new_edges), store)

        doc_id = F.col("doc_id")
        component_id = F.when(
            doc_id.isNotNull(), F.coalesce("component", "node", doc_id)
        )
        return materialize(
            sketches.withColumnRenamed("node", "doc_id")
            .join(representatives.select("digest", "node"), "digest", "left")
            .join(components, "node", "left")
            .select("doc_id", "n_shingles", component_id.alias("component_id"))
            .withColumn("kept", doc_id.eqNullSafe(F.col("component_id")))
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Return the full rows kept by :func:`near_duplicate_groups`, deduplicated by non-null id."""
    duplicate_ids = (
        near_duplicate_groups(docs, minhash).filter(~F.col("kept")).select("doc_id")
    )
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy("document.text"))
    docs_with_id = docs.select("doc_id", F.struct("*").alias("document")).dropna(
        subset="doc_id"
    )
    unique_docs = docs_with_id.withColumn("place", row_num).filter(F.col("place") == 1)
    deduplicated = unique_docs.join(duplicate_ids, "doc_id", "anti").select(
        "document.*"
    )
    return deduplicated.union(docs.filter(F.isnull("doc_id")))


def _compute_sketches(texts: DataFrame, minhash: MinHash, with_sets: bool) -> DataFrame:
    """Compute each text's shingle count, set digest and signature, and optionally the set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for chunk in split_batch(batch, sizes, _TEXT_BYTES_PER_BATCH):
                sets = [minhash.shingles(text) for text in chunk["text"].to_pylist()]
                columns = {
                    "node": chunk["node"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [xxh3_128_digest(shingles) for shingles in sets],
                    "signature": [minhash.signature(shingles) for shingles in sets],
                    "shingles": [
                        shingles.tobytes() if with_sets else b"" for shingles in sets
                    ],
                }
                yield pa.record_batch(columns)

    schema = (
        "node long, n_shingles long, digest binary, signature binary, shingles binary"
    )
    return texts.withColumn("text", null_to_empty("text").cast("binary")).mapInArrow(
        sketch_batches, schema
    )


def _find_candidate_buckets(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return members of non-singleton LSH buckets, with the bucket's smallest id as ``leader``."""
    band, width = F.col("band"), 4 * minhash.rows
    banded = sketches.withColumn(
        "band", F.explode(F.lit(list(range(minhash.bands))))
    ).select(
        F.xxhash64(band, F.substring("signature", band * width + 1, width)).alias(
            "group"
        ),
        "band",
        "node",
        (8 * F.col("n_shingles") + width * minhash.bands).alias("bytes"),
    )
    min_node = F.min("node").alias("leader")
    max_node = F.max("node").alias("last")
    bounds = aggregate_for_skew_join(banded, "group", min_node, max_node)
    return banded.join(
        bounds.filter(F.col("leader") < F.col("last")).drop("last"), "group"
    )


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build a two-row tile for each distinct pair of a document and one of its bucket leaders."""
    pairs = (
        members.filter(F.col("node") != F.col("leader"))
        .select("leader", "node")
        .distinct()
    )
    tile_id = F.concat_ws(":", "leader", "node").alias("tile")
    tile_rows = pairs.select(
        tile_id, F.explode(F.array("leader", "node")).alias("node")
    )
    role_flags = dict.fromkeys(["is_probe", "is_target"], F.lit(True))
    return tile_rows.withColumns(
        {"band": F.lit(0), "component": F.col("node"), **role_flags}
    )


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Build tiles covering the pairs in each bucket that are not yet connected or compared."""
    non_leaders = members.filter(F.col("node") != F.col("leader")).join(
        components, "node", "left"
    )
    non_leaders = non_leaders.withColumn("component", F.coalesce("component", "node"))
    component_sizes = non_leaders.groupBy("group", "component").count()
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    unresolved_buckets = aggregate_for_skew_join(
        component_sizes, "group", largest, F.count("*").alias("n")
    ).filter(F.col("n") > 1)
    candidates = non_leaders.join(unresolved_buckets.drop("n"), "group")
    candidates = candidates.withColumn("active", F.col("component") != F.col("largest"))
    return split_into_tiles(candidates, F.col("bytes"), chunk_bytes)
