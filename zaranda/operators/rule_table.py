"""Data quality suite driven by a configuration table of checks and tolerances."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from zaranda.functions import values as V
from zaranda.operators.frames import make_struct, explode_structs, union_all
from zaranda.tables import TableSpec

# Maximum number of rules compiled into one aggregation. Each extra batch rescans the table.
RULES_PER_SCAN = 200

_FAILURE_PREDICATES = {
    "not_null": lambda rule: ~V.is_present(rule.columna),
    "not_blank": lambda rule: ~V.is_not_blank(rule.columna),
    "range": lambda rule: V.is_out_of_range(rule.columna, rule.minimo, rule.maximo),
    "date_format": lambda rule: ~V.is_date_shaped(rule.columna),
    "date_real": lambda rule: ~V.is_real_date(rule.columna),
}


def apply_rules(rules: DataFrame, landed: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Evaluate each rule as ``passed``, ``failed`` or ``skipped``, and return its failure metrics.

    A rule is skipped if it references an unknown table, column or rule type. It passes if the
    percentage of failing rows is at most ``tolerancia_pct``, which defaults to 0 when null.
    """
    count_dfs = [
        rules.selectExpr("regla_id", "0L AS total_rows", "0L AS failing_rows").limit(0)
    ]
    for spec, df in landed.items():
        count_dfs += [
            _count_rule_failures(df, batch)
            for batch in _applicable_batches(rules, spec)
        ]
    total = F.col("total_rows")
    failing_pct = F.when(total == 0, 0.0).otherwise(V.percentage("failing_rows", total))
    status = (
        F.when(total.isNull(), "skipped")
        .when(failing_pct <= F.coalesce("tolerancia_pct", F.lit(0.0)), "passed")
        .otherwise("failed")
    )
    return rules.join(union_all(count_dfs), "regla_id", "left").select(
        "regla_id",
        status.alias("status"),
        total,
        "failing_rows",
        failing_pct.alias("failing_pct"),
    )


def _applicable_batches(rules: DataFrame, spec: TableSpec) -> Iterator[list[Row]]:
    applicable_rules = rules.filter(
        (F.col("tabla") == spec.name)
        & F.col("columna").isin(*spec.columns)
        & F.col("tipo").isin(*_FAILURE_PREDICATES)
    ).toLocalIterator()
    while batch := list(islice(applicable_rules, RULES_PER_SCAN)):
        yield batch


def _count_rule_failures(df: DataFrame, batch: list[Row]) -> DataFrame:
    failure_counts = F.array(
        *(F.count_if(_FAILURE_PREDICATES[rule.tipo](rule)) for rule in batch)
    )
    counts = df.agg(F.count("*").alias("total_rows"), failure_counts.alias("failing"))
    return counts.select(
        "total_rows",
        explode_structs(
            make_struct(
                regla_id=F.lit(rule.regla_id).cast("bigint"),
                failing_rows=F.col("failing")[i],
            )
            for i, rule in enumerate(batch)
        ),
    )
