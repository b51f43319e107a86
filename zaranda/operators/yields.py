"""Yield reports for BI. All of them take landed yield rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zaranda.functions import values as V
from zaranda.operators.curation import curate, select_valid_rows
from zaranda.operators.frames import make_struct, explode_structs
from zaranda.operators.medians import exact_medians, large_group_medians
from zaranda.sources.workspace import materialize
from zaranda.tables import RINDE

# Bin count and bin width (kg/ha) of the histograms used to measure drift.
_DRIFT_BINS = 10
_DRIFT_BIN_WIDTH = 2000
# Sentinel for the all-campaigns total; a curated campaign is never an empty string.
_OVERALL = ""


def curated_yields(landed: DataFrame) -> DataFrame:
    """Select ``lote_id``, sanitised ``campana`` and numeric ``rinde`` from the curated rows."""
    return curate(landed, RINDE).select(
        "lote_id", "campana", V.to_number("rinde").alias("rinde")
    )


def mean_yield_by_lot(landed: DataFrame) -> DataFrame:
    """Compute ``rinde_mean`` per lot and campaign."""
    return (
        curated_yields(landed)
        .groupBy(*RINDE.keys)
        .agg(F.avg("rinde").alias("rinde_mean"))
    )


def yearly_mean_yield_by_lot(landed: DataFrame) -> DataFrame:
    """Compute :func:`mean_yield_by_lot` for campaigns formatted as a year, and add ``year``."""
    lot_means = mean_yield_by_lot(landed.filter(V.is_year("campana")))
    return lot_means.withColumn("year", F.col("campana").try_cast("int"))


def aggregate_harvests(landed: DataFrame) -> DataFrame:
    """Compute harvest start and end dates and mean yield from valid rows per lot and campaign."""
    valid_rows = select_valid_rows(landed, RINDE)
    return valid_rows.groupBy("lote_id", V.sanitize("campana").alias("campana")).agg(
        F.min("fecha_cosecha").alias("harvest_start"),
        F.max("fecha_cosecha").alias("harvest_end"),
        F.avg("rinde").alias("rinde_mean"),
    )


def campaign_summary(landed: DataFrame) -> DataFrame:
    """Compute yield statistics per campaign, plus a grand total row with a null ``campana``."""
    scopes = F.explode(F.array("campana", F.lit(_OVERALL))).alias("scope")
    yields = curated_yields(landed).select(scopes, "lote_id", "rinde")
    stats = yields.groupBy("scope").agg(
        F.count_distinct("lote_id").alias("n_lots"),
        F.avg("rinde").alias("rinde_mean"),
        F.stddev_samp("rinde").alias("rinde_stddev"),
        F.min("rinde").alias("rinde_min"),
        F.max("rinde").alias("rinde_max"),
    )
    medians = large_group_medians(yields, ["scope"], "rinde")
    return stats.join(medians, "scope").select(
        F.nullif("scope", F.lit(_OVERALL)).alias("campana"),
        "n_rows",
        "n_lots",
        "rinde_mean",
        F.col("median").alias("rinde_median"),
        "rinde_stddev",
        "rinde_min",
        "rinde_max",
    )


def top_lots(landed: DataFrame, places: int = 10) -> DataFrame:
    """Return the lots with the highest median yield in each campaign; tied lots share a rank.

    Filtering on the rank lets Spark keep only each task's top rows before shuffling by campaign.
    Lots are counted in a separate aggregation to preserve that optimisation.
    """
    yields = curated_yields(landed)
    medians = materialize(exact_medians(yields, RINDE.keys, "rinde"))
    rank = F.rank().over(Window.partitionBy("campana").orderBy(F.desc("median")))
    top_ranked = medians.withColumn("lot_rank", rank).filter(
        F.col("lot_rank") <= places
    )
    lot_counts = medians.groupBy("campana").agg(F.count("*").alias("lots_ranked"))
    median = F.col("median").alias("rinde_median")
    return top_ranked.join(lot_counts, "campana").select(
        "campana", "lote_id", "lot_rank", median, "n_rows", "lots_ranked"
    )


def year_over_year(landed: DataFrame) -> DataFrame:
    """Compare each lot's mean yield with its previous year and with the campaign mean across lots."""
    lot_means = materialize(yearly_mean_yield_by_lot(landed))
    prev_year_window = (
        Window.partitionBy("lote_id").orderBy("year").rangeBetween(-1, -1)
    )
    campaign_means = lot_means.groupBy("campana").agg(
        F.avg("rinde_mean").alias("campaign_mean")
    )
    return (
        lot_means.withColumn(
            "previous_mean", F.max("rinde_mean").over(prev_year_window)
        )
        # Safe to broadcast: campaigns are four-digit years, so there are at most 10,000 rows.
        .join(F.broadcast(campaign_means), "campana", "left").select(
            "lote_id",
            "campana",
            "rinde_mean",
            "previous_mean",
            "campaign_mean",
            F.try_divide("rinde_mean", "previous_mean").alias("ratio_to_previous"),
            F.try_divide("rinde_mean", "campaign_mean").alias("ratio_to_campaign"),
        )
    )


def harvest_progress(landed: DataFrame) -> DataFrame:
    """Count the lots whose harvest starts, finishes or is in progress, per campaign and day."""
    events = aggregate_harvests(landed).select(
        "campana",
        explode_structs(
            make_struct(
                harvest_day=F.col(date_col), starts=F.lit(date_col == "harvest_start")
            )
            for date_col in ("harvest_start", "harvest_end")
        ),
    )
    daily_counts = events.groupBy("campana", "harvest_day").agg(
        F.count_if("starts").alias("lots_started"),
        F.count_if(~F.col("starts")).alias("lots_finished"),
    )
    campaign_window = Window.partitionBy("campana")
    running_window = campaign_window.orderBy("harvest_day")
    n_finished = F.sum("lots_finished")
    return daily_counts.withColumns(
        {
            "lots_open": F.sum("lots_started").over(running_window)
            - n_finished.over(running_window),
            "finished_pct": V.percentage(
                n_finished.over(running_window), n_finished.over(campaign_window)
            ),
        }
    )


def distribution_drift(landed: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each campaign's yields against the prior year.

    Add-one smoothing prevents an empty bin from making the index infinite.
    """
    yields = curated_yields(landed.filter(V.is_year("campana")))
    bin_no = F.least(
        F.floor(F.floor("rinde") / _DRIFT_BIN_WIDTH), F.lit(_DRIFT_BINS - 1)
    )
    bin_counts = F.array(*(F.count_if(F.col("bin") == n) for n in range(_DRIFT_BINS)))
    histograms = (
        yields.withColumn("bin", bin_no)
        .groupBy("campana")
        .agg(make_struct(rows=F.count("*"), bins=bin_counts).alias("histogram"))
    )
    # Emit each histogram twice: for its own year and as the baseline for the next year.
    exploded = histograms.withColumn("age", F.explode(F.lit([0, 1])))
    year_offset = F.col("age")
    histogram = F.col("histogram")
    histogram_pairs = exploded.groupBy(
        (F.col("campana").try_cast("int") + year_offset).alias("year")
    ).agg(
        F.max(F.when(year_offset == 0, histogram)).alias("current"),
        F.max(F.when(year_offset == 1, histogram)).alias("previous"),
    )

    def psi_term(bin_index: int) -> Column:
        p, q = (
            (F.col(period).bins[bin_index] + 1) / (F.col(period).rows + _DRIFT_BINS)
            for period in ("current", "previous")
        )
        return (p - q) * F.ln(p / q)

    return histogram_pairs.dropna().select(
        F.format_string("%04d", "year").alias("campana"),
        F.col("current.rows").alias("n_rows"),
        F.col("previous.rows").alias("previous_rows"),
        sum(map(psi_term, range(_DRIFT_BINS))).alias("drift"),
    )
