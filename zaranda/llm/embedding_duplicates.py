"""Group near-duplicate embeddings by the exact similarity join in :mod:`zaranda.llm.pigeonhole`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaranda.llm.components import connected_components
from zaranda.llm.pigeonhole import PigeonholeSearch
from zaranda.llm.tiles import split_into_tiles, map_tiles
from zaranda.sources.workspace import materialize, scratch_tables

_CHUNKS_PER_LABEL = 6
_COMPONENTS_PER_CHUNK = 1 << 22


def embedding_groups(
    embeddings_df: DataFrame,
    search: PigeonholeSearch = PigeonholeSearch(),
    chunk_rows: int = 4096,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row.

    Rows are linked if they share a ``label`` and the double-precision cosine similarity of their
    ``embedding`` meets the threshold; no such pair is missed. Each connected component is
    identified by its smallest id, and that row is marked as kept. Rows with a null id, label or
    vector are not linked, nor are vectors that are empty, all zero, of different lengths or contain
    a null or non-finite value. Duplicate rows are linked to each other like any identical vectors.

    Vectors are deduplicated before the search. Labels with more than ``chunk_rows`` vectors are
    compared in tiles of two chunks, which return counts and a spanning forest instead of pairs.
    """
    vector = F.col("embedding").alias("vector")
    vectors_df = embeddings_df.select(F.col("vec_id").cast("long"), "label", vector)
    all_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_df = vectors_df.dropna().filter(
        all_finite & F.exists("vector", lambda value: value != 0)
    )
    with scratch_tables(embeddings_df.sparkSession) as checkpoint:
        grouped = valid_df.groupBy("label", "vector")
        nodes_df = checkpoint(
            grouped.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        links_df = checkpoint(
            map_tiles(
                _assign_tiles(nodes_df, chunk_rows),
                search.links,
                "node",
                "root",
                "linked",
            )
        )
        degrees_df = links_df.groupBy("node").agg(F.sum("linked").alias("linked"))
        groups_df = nodes_df.join(degrees_df, "node", "left").join(
            connected_components(links_df.select("node", "root"), checkpoint),
            "node",
            "left",
        )

        vec_id = F.col("vec_id")
        n_links = F.coalesce(F.col("copies") - 1 + F.zeroifnull("linked"), F.lit(0))
        component_id = F.coalesce("component", "node", vec_id)
        return materialize(
            vectors_df.withColumn("label", F.when(vec_id.isNotNull(), F.col("label")))
            .join(groups_df, ["label", "vector"], "left")
            .select(
                "vec_id", n_links.alias("n_links"), component_id.alias("component_id")
            )
            .withColumn("kept", vec_id.eqNullSafe(F.col("component_id")))
        )


def _assign_tiles(nodes_df: DataFrame, chunk_rows: int) -> DataFrame:
    """Assign vectors to tiles by label and dimension, replicating each once per chunk of its label.

    Chunk size grows with the label's row count to limit replication. A label gets more chunks only
    once they reach the maximum size a task can hold. Chunk size does not affect the result.
    """
    dims = F.size("vector")
    group_key = F.concat_ws("/", dims, F.col("label").cast("string")).alias("group")
    members_df = nodes_df.select(
        group_key, "node", "copies", "vector", F.lit(True).alias("active")
    )
    scaled_chunk_rows = F.least(
        F.ceil(F.count("*") / _CHUNKS_PER_LABEL), _COMPONENTS_PER_CHUNK / F.max(dims)
    )
    tiles_df = split_into_tiles(
        members_df, F.lit(1), F.greatest(scaled_chunk_rows, F.lit(chunk_rows))
    )
    return tiles_df.drop("group", "active")
