"""Lot and campaign effects on yield, from a two-way additive model with a ridge penalty of 1."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zaranda.operators.frames import create_small_df
from zaranda.sources.workspace import materialize

# The direct solver holds a square matrix with one row per campaign in driver memory.
MAX_DIRECT_CAMPAIGNS = 200
# The iterative solver stops once every campaign effect is accurate to within this many kg/ha.
_TOLERANCE = 1e-4


def fit_lot_and_campaign_effects(
    lot_means_df: DataFrame, max_direct_campaigns: int = MAX_DIRECT_CAMPAIGNS
) -> DataFrame:
    """Return the adjusted yield (overall mean plus fitted effect) of each lot and campaign.

    The effects minimise the squared residuals of the ``rinde_mean`` cells plus an L2 penalty.
    Given the campaign effects, each lot's effect follows from its own cells, so only campaign
    effects need solving for: directly up to ``max_direct_campaigns``, and iteratively above that.
    """
    cells_df = materialize(lot_means_df.select("lote_id", "campana", "rinde_mean"))
    overall_mean = cells_df.agg(F.avg("rinde_mean")).first()[0] or 0.0
    cells_df = cells_df.withColumn("excess", F.col("rinde_mean") - overall_mean)
    names = [
        name
        for (name,) in cells_df.select("campana")
        .distinct()
        .take(max_direct_campaigns + 1)
    ]
    is_small = len(names) <= max_direct_campaigns
    campaigns_df = (
        _solve_directly(cells_df, names)
        if is_small
        else _solve_conjugate_gradient(cells_df)
    )
    joined_df = cells_df.join(campaigns_df.select("campana", "effect"), "campana")
    lots_df = _fit_lot_effects(joined_df, F.col("excess") - F.col("effect"))

    def to_report(effects_df: DataFrame, factor: str, level_col: str) -> DataFrame:
        return effects_df.select(
            F.lit(factor).alias("factor"),
            F.col(level_col).alias("member"),
            "n_cells",
            (F.col("effect") + overall_mean).alias("adjusted_yield"),
        )

    return to_report(lots_df, "lot", "lote_id").union(
        to_report(campaigns_df, "campaign", "campana")
    )


def _fit_lot_effects(cells_df: DataFrame, target: Column) -> DataFrame:
    """Fit ridge-penalised lot effects to ``target``."""
    return cells_df.groupBy("lote_id").agg(
        F.count("*").alias("n_cells"),
        (F.sum(target) / (F.count("*") + 1)).alias("effect"),
    )


def _solve_directly(cells_df: DataFrame, campaigns: list[str]) -> DataFrame:
    """Solve the normal equations for the campaign effects after eliminating the lot effects.

    Spark aggregates one equation per campaign. Lots harvested in the same set of campaigns
    contribute the same coefficients, so they are pre-aggregated.
    """
    lots_df = cells_df.groupBy("lote_id").agg(
        F.sort_array(F.collect_list("campana")).alias("campaigns"),
        F.collect_list(F.struct("campana", "excess")).alias("cells"),
        F.sum("excess").alias("lot_excess"),
    )
    shrinkage = F.size("campaigns") + 1
    campaign_sets_df = (
        lots_df.select("campaigns", "lot_excess", F.inline("cells"))
        .groupBy("campana", "campaigns")
        .agg(
            F.count("*").alias("n_lots"),
            F.sum(F.col("excess") - F.col("lot_excess") / shrinkage).alias("target"),
        )
    )
    weight = F.col("n_lots") / shrinkage
    weight_sums = (
        F.sum(F.when(F.array_contains("campaigns", name), weight)) for name in campaigns
    )
    equations_df = campaign_sets_df.groupBy("campana").agg(
        F.sum("n_lots").alias("n_cells"),
        F.sum("target").alias("target"),
        F.array(*weight_sums).alias("shared"),
    )
    rows = sorted(equations_df.collect(), key=lambda row: campaigns.index(row.campana))
    coupling = [[coefficient or 0.0 for coefficient in row.shared] for row in rows]
    matrix = np.diag([row.n_cells + 1.0 for row in rows]) - np.array(coupling)
    effects = np.linalg.solve(matrix, [row.target for row in rows]) if rows else []
    records = [{**row.asDict(), "effect": effect} for row, effect in zip(rows, effects)]
    return create_small_df(
        cells_df.sparkSession, records, "campana string, n_cells bigint, effect double"
    )


def _solve_conjugate_gradient(cells_df: DataFrame) -> DataFrame:
    """Solve the normal equations by preconditioned conjugate gradient, with all vectors in Spark.

    The ridge penalty keeps every eigenvalue at 1 or more, so the residual norm bounds the error of
    each effect.
    """
    effect, residual, direction = map(F.col, ("effect", "residual", "direction"))
    preconditioned = residual / (F.col("n_cells") + 1)
    residual_aggs = F.sum(residual * preconditioned), F.sqrt(F.sum(residual * residual))
    state_df = materialize(
        _sum_campaign_residuals(cells_df, "excess")
    ).withColumnRenamed("left", "residual")
    state_df = state_df.withColumns({"effect": F.lit(0.0), "direction": preconditioned})
    rho, residual_norm = state_df.agg(*residual_aggs).first()
    while residual_norm > _TOLERANCE:
        direction_df = cells_df.join(state_df.select("campana", "direction"), "campana")
        state_df = materialize(
            state_df.join(
                _sum_campaign_residuals(direction_df, "direction"),
                ["campana", "n_cells"],
            )
        )
        matvec = F.col("left") + direction
        step = rho / state_df.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "effect": effect + step * direction,
            "residual": residual - step * matvec,
        }
        state_df = state_df.withColumns(updates).drop("left")
        prev_rho, (rho, residual_norm) = rho, state_df.agg(*residual_aggs).first()
        state_df = state_df.withColumn(
            "direction", preconditioned + rho / prev_rho * direction
        )
    return state_df


def _sum_campaign_residuals(cells_df: DataFrame, column: str) -> DataFrame:
    """Fit lot effects to ``column`` and sum the residuals per campaign."""
    return (
        cells_df.join(_fit_lot_effects(cells_df, F.col(column)), "lote_id")
        .groupBy("campana")
        .agg(
            F.count("*").alias("n_cells"),
            F.sum(F.col(column) - F.col("effect")).alias("left"),
        )
    )
