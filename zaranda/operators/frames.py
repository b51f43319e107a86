"""DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, records: Sequence[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small sequence of dicts, ignoring keys not in the schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def make_struct(**fields: Column) -> Column:
    """Build a struct column with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator expression that emits one row per struct, with its fields as columns."""
    return F.inline(F.array(*structs))


def select_without_inlining(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Select expensive expressions so that each is evaluated once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. It
    does not inline through a generator, so those filters read the computed value instead.
    """
    return df.select(explode_structs([make_struct(**columns)]))
