"""Mix sources to target weights, solving each source's token budget as a subset-sum problem.

Each source first contributes as many full epochs as fit its target. For the remainder, documents
are counted by exact length, a knapsack solver picks how many of each length to sample, and a seeded
order picks which. Only this histogram is gathered in a single task, and it stays small: n tokens
yield at most sqrt(2n) distinct lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zaranda.llm.knapsack import fit_budget
from zaranda.llm.text import extract_words
from zaranda.sources.workspace import materialize, scratch_tables

# Documents with the same source and length are ranked in this many separate hash buckets.
_NUM_BUCKETS = 1024
_STRATUM_COLUMNS = ["source_key", "size"]


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sorted_sources = (
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    sources = materialize(sorted_sources.withColumn("part", F.spark_partition_id()))
    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    partition_offsets = (
        sources.groupBy("part").count().select("part", offset.alias("start"))
    )
    row_num = F.row_number().over(
        Window.partitionBy("part").orderBy(F.asc_nulls_last("source"))
    )
    cycle_index = ((F.col("start") + row_num - 1) % len(cycle)).cast("int")
    weight = F.lit([float(value) for value in cycle])[cycle_index]
    return sources.join(partition_offsets, "part").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size_ratio: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` to include in the mix.

    The total budget is ``size_ratio`` times the corpus word count, allocated by the ``weight`` of
    each ``source`` in ``weights``. Targets are capped at ``max_epochs`` times the source size; the
    excess is redistributed by weight, or dropped if every source is capped.

    Returns ``document`` (the full input row), ``size``, ``source_size``, ``target`` and
    ``copies``. Null is treated as a regular source, and a source without a positive weight has
    target 0. Null and empty texts have size 0 and are never sampled. Duplicate rows are counted
    separately. Sampling depends only on the seed, ids and texts, not on partitioning.
    """
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    bucketed_docs = docs.select(
        F.struct("*").alias("document"),
        _source_key().alias("source_key"),
        F.size(extract_words("text")).cast("long").alias("size"),
        sample_hash.alias("luck"),
        F.pmod(sample_hash, F.lit(_NUM_BUCKETS)).alias("lot"),
    )
    with scratch_tables(docs.sparkSession) as store:
        buckets = store(bucketed_docs.groupBy(*_STRATUM_COLUMNS, "lot").count())
        targets = _compute_source_targets(
            store(_summarise_sources(buckets, weights)), size_ratio, max_epochs
        )
        quotas = materialize(_compute_bucket_quotas(buckets, targets, seed))

    row_num = F.row_number().over(
        Window.partitionBy(*_STRATUM_COLUMNS, "lot").orderBy("luck")
    )
    copies = F.col("epochs") + (row_num <= F.col("quota")).cast("long")
    return bucketed_docs.join(quotas, [*_STRATUM_COLUMNS, "lot"]).select(
        "document", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Repeat each input row of a plan ``copies`` times, preserving all its columns."""
    repetitions = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return plan.select("document", repetitions).select("document.*")


def _source_key() -> Column:
    """Build a non-null join key from ``source``."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _summarise_sources(buckets: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the ``source_size`` and ``weight``, if any, of each source that has documents."""
    source_size = F.sum(buckets["size"] * buckets["count"]).alias("source_size")
    source_weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.sum("weight").alias("weight")
    )
    return (
        buckets.groupBy("source_key")
        .agg(source_size)
        .join(source_weights, "source_key", "left")
    )


def _compute_source_targets(
    sources: DataFrame, size_ratio: float, max_epochs: int
) -> DataFrame:
    """Allocate targets by water-filling: raise words per unit weight until no new cap is hit."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        corpus_size, capped_size, active_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (size_ratio * corpus_size - (capped_size or 0)) / active_weight
            if active_weight
            else scale
        )
        if next_scale <= scale:
            target = F.least(cap.cast("double"), weight * scale)
            return sources.select("source_key", "source_size", target.alias("target"))
        scale = next_scale


def _compute_bucket_quotas(
    buckets: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute each bucket's full ``epochs`` and its ``quota`` of rows that get one extra copy."""

    def fit_source_budget(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        source = histogram.slice(0, 1).to_pylist()[0]
        sizes = histogram["size"].to_numpy()
        counts = histogram["documents"].to_numpy()
        epochs, budget = divmod(round(source["target"]), max(source["source_size"], 1))
        rng = np.random.default_rng([seed, zlib.crc32(source["source_key"].encode())])
        is_nonempty = sizes > 0
        sample_counts = np.zeros_like(counts)
        sample_counts[is_nonempty] = fit_budget(
            sizes[is_nonempty], counts[is_nonempty], budget, rng
        )
        histogram = histogram.append_column("epochs", [is_nonempty * epochs])
        return histogram.append_column("chosen", [sample_counts])

    histogram = buckets.groupBy(*_STRATUM_COLUMNS).agg(
        F.sum("count").alias("documents")
    )
    histogram = histogram.join(targets, "source_key")
    schema = f"{histogram.schema.toDDL()}, epochs long, chosen long"
    allocations = histogram.groupBy("source_key").applyInArrow(
        fit_source_budget, schema
    )
    offset = F.sum("count").over(
        Window.partitionBy(*_STRATUM_COLUMNS).orderBy("lot")
    ) - F.col("count")
    quota = (F.col("chosen") - offset).alias("quota")
    return buckets.join(allocations, _STRATUM_COLUMNS).select(
        *_STRATUM_COLUMNS, "lot", "source_size", "target", "epochs", quota
    )
