"""Jobs that quarantine invalid rows and deliveries, and reprocess the rows that can be repaired."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from zaranda.functions import values as V
from zaranda.operators import curation
from zaranda.plans.curation import load_curated
from zaranda.sources.parquet import ParquetTable, overwrite_table
from zaranda.sources.workspace import materialize, scratch_tables, unique_name
from zaranda.tables import PARTITION_BY_CAMPAIGN, NULL_LIMIT_PCT, TableSpec

log = logging.getLogger(__name__)

_REPAIRED_FIELD = StructField("repaired", ArrayType(StringType()))
_QUARANTINE_ID_FIELD = StructField("quarantine_id", StringType())


def quarantine_rejects(landed: DataFrame, spec: TableSpec, path: str) -> ParquetTable:
    """Write the rows rejected by curation to a quarantine table, and reconcile the row counts.

    The rows get a new ``quarantine_id`` to distinguish them from identical rows in other inputs.
    """
    metrics = Observation()
    is_valid = F.col("reasons").isNull()
    with_reasons = landed.withColumn("reasons", curation.rejection_reasons(spec))
    observed = with_reasons.observe(
        metrics, F.count("*").alias("read"), F.count_if(is_valid).alias("kept")
    )
    rejected = observed.filter(~is_valid).withColumn(
        _QUARANTINE_ID_FIELD.name, F.lit(unique_name("held"))
    )
    quarantine = ParquetTable.like(rejected, path)
    quarantine.overwrite(rejected)
    n_read = metrics.get["read"]
    n_valid = metrics.get["kept"]
    n_quarantined = quarantine.read().count()
    if n_valid + n_quarantined != n_read:
        raise RuntimeError(
            f"{spec.name}: read {n_read} rows, but kept {n_valid} and rejected {n_quarantined}."
        )
    log.info(
        "%s: read %d rows, kept %d, quarantined %d",
        spec.name,
        n_read,
        n_valid,
        n_quarantined,
    )
    return quarantine


def replay_repairs(
    quarantine: ParquetTable, curated: ParquetTable, spec: TableSpec
) -> int:
    """Repair rows quarantined only for locale-specific formats and move them to the curated table.

    Returns the number of rows removed from quarantine. Rows are appended before they are removed,
    skipping any already loaded from the same quarantine, so an interrupted or repeated replay
    neither loses nor duplicates rows.
    """
    curated = _with_repair_columns(curated)
    quarantine.recover()
    candidates = curation.repair_notation(
        quarantine.read().withColumn("as held", F.struct("*")), spec
    )
    with scratch_tables(curated.spark) as store:
        recovered = store(curation.curate(candidates, spec).to(curated.schema))
        n_recovered = recovered.count()
        if n_recovered:
            curated.recover()
            already_replayed = curated.scan(
                within=recovered, having=_REPAIRED_FIELD.name
            )
            curated.append(recovered.exceptAll(already_replayed.to(curated.schema)))
            quarantine.rewrite(
                candidates.filter(~curation.passes_curation(spec)).select("`as held`.*")
            )
    log.info("%s: recovered %d rows from quarantine", spec.name, n_recovered)
    return n_recovered


def read_repaired_rows(curated: ParquetTable) -> DataFrame:
    """Read the rows added by :func:`replay_repairs`; ``repaired`` lists the modified columns."""
    return _with_repair_columns(curated).scan(having=_REPAIRED_FIELD.name)


def _with_repair_columns(table: ParquetTable) -> ParquetTable:
    """Add the repair columns to the table schema. They read as null from files that lack them."""
    repair_fields = {
        field.name: field for field in (_REPAIRED_FIELD, _QUARANTINE_ID_FIELD)
    }
    base_fields = [field for field in table.schema if field.name not in repair_fields]
    return replace(table, schema=StructType([*base_fields, *repair_fields.values()]))


def gate_deliveries(
    landed: DataFrame,
    spec: TableSpec,
    published_path: str,
    quarantine_path: str,
    max_null_key_pct: float = NULL_LIMIT_PCT,
    layout: Sequence[str] = PARTITION_BY_CAMPAIGN,
) -> DataFrame:
    """Publish deliveries whose missing-key rate is within the limit; quarantine the rest in full.

    All deliveries are checked before anything is written, so no quarantined row is ever published.
    Returns each delivery's decision with its row counts read back from both outputs.
    """
    is_missing_key = ~curation.has_keys(spec)
    exceeds_limit = V.exceeds_percentage("null_key_rows", "n_rows", max_null_key_pct)
    decisions = materialize(
        landed.groupBy("entrega_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_missing_key).alias("null_key_rows"),
        )
        .withColumn("decision", F.when(exceeds_limit, "held").otherwise("published"))
    )
    rejected_ids = materialize(
        decisions.filter(F.col("decision") == "held").select("entrega_id")
    )
    quarantined = overwrite_table(
        landed.join(rejected_ids, "entrega_id", "left_semi"), quarantine_path
    )
    accepted = landed.join(rejected_ids, "entrega_id", "left_anti")
    published = load_curated(accepted, spec, published_path, layout=layout).table.read()
    for output, count_col in (
        (published, "rows_published"),
        (quarantined, "rows_held"),
    ):
        row_counts = output.groupBy("entrega_id").agg(F.count("*").alias(count_col))
        decisions = decisions.join(row_counts, "entrega_id", "left").fillna(
            {count_col: 0}
        )
    return decisions
