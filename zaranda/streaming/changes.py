"""A keyed merge-on-read table whose update cost scales with the number of changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zaranda.sources.parquet import ParquetTable

COMPACT_EVERY = 24


class ChangeTable:
    """A table that resolves each ``key`` value, including null, to the rows of its latest batch.

    Each batch writes only its own rows, to one of ``compact_every`` rotating slot partitions. A
    write to slot 0 compacts all current rows into it, so the other slots can be reused.
    Do not change ``compact_every`` for an existing table.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: str, key: str, compact_every: int
    ) -> None:
        schema_ddl = f"{columns}, batch_id bigint, slot int"
        self._table = ParquetTable.declared(spark, path, schema_ddl, ["slot"])
        self._key, self._slots = key, compact_every

    def read(self) -> DataFrame:
        """Return the latest rows for each key."""
        return self._latest(self._table.read())

    def read_keys_of(self, df: DataFrame) -> DataFrame:
        """Recover any interrupted write, then return the latest rows for the keys in ``df``."""
        self._table.recover()
        keys_df = df.select(F.col(self._key).alias("wanted"))
        join_condition = F.col(self._key).eqNullSafe(F.col("wanted"))
        return self._latest(
            self._table.read().join(keys_df, join_condition, "left_semi")
        )

    def update(self, df: DataFrame, batch_id: int) -> None:
        """Replace all rows for the keys in ``df``. Idempotent; must be called for every batch."""
        slot = batch_id % self._slots
        batch_cols = {"batch_id": F.lit(batch_id).cast("long"), "slot": F.lit(slot)}
        self._table.recover()
        if slot == 0 and self._table.exists():
            incoming_df = df.withColumns(
                {**batch_cols, "batch_id": batch_cols["batch_id"] + 1}
            )
            df = self._latest(self._table.read().unionByName(incoming_df))
        self._table.rewrite(df.withColumns(batch_cols))

    def _latest(self, df: DataFrame) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(self._key).orderBy(F.desc("batch_id")))
        return (
            df.withColumn("age", rank)
            .filter(F.col("age") == 1)
            .drop("age", "batch_id", "slot")
        )
