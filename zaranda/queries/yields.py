"""Reports on crop yields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zaranda.operators import yields
from zaranda.queries import sql
from zaranda.queries.common import read_archived_table
from zaranda.tables import RINDE

_YEARLY_CTE = rf"""{sql.YIELDS_CTE}, yearly AS (
    SELECT *, try_cast(campana AS INT) AS year_no FROM curated_yields
    WHERE regexp_full_match(campana, '\d{{4}}')
)"""


def yield_campaign_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the curated yields per campaign and overall."""
    return yields.campaign_summary(read_archived_table(spark, sf_dir, RINDE))


YIELD_CAMPAIGN_SUMMARY_SQL = f"""
WITH {sql.YIELDS_CTE}
SELECT campana, count(*) AS n_rows, count(DISTINCT lote_id) AS n_lots, avg(y) AS rinde_mean,
       median(y) AS rinde_median, stddev_samp(y) AS rinde_stddev, min(y) AS rinde_min,
       max(y) AS rinde_max
FROM curated_yields GROUP BY ROLLUP (campana) HAVING n_rows > 0"""


def top_lots_per_campaign(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the ten lots with the highest median yield in each campaign."""
    return yields.top_lots(read_archived_table(spark, sf_dir, RINDE))


TOP_LOTS_PER_CAMPAIGN_SQL = f"""
WITH {sql.YIELDS_CTE}, lots AS (
    SELECT campana, lote_id, count(*) AS n_rows, list(y ORDER BY y) AS ys,
           (ys[(n_rows + 1) // 2] + ys[n_rows // 2 + 1]) / 2 AS rinde_median
    FROM curated_yields GROUP BY campana, lote_id
)
SELECT campana, lote_id,
       (rank() OVER (PARTITION BY campana ORDER BY rinde_median DESC))::INT AS lot_rank,
       rinde_median, n_rows, count(*) OVER (PARTITION BY campana) AS lots_ranked
FROM lots QUALIFY lot_rank <= 10"""


def yield_year_over_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each lot's mean yield with its prior-year mean and with the campaign mean."""
    return yields.year_over_year(read_archived_table(spark, sf_dir, RINDE))


YIELD_YEAR_OVER_YEAR_SQL = f"""
WITH {_YEARLY_CTE}, means AS (
    SELECT lote_id, campana, year_no, avg(y) AS y FROM yearly GROUP BY lote_id, campana, year_no
)
SELECT a.lote_id, a.campana, a.y AS rinde_mean, b.y AS previous_mean,
       avg(a.y) OVER (PARTITION BY a.campana) AS campaign_mean,
       a.y / nullif(b.y, 0) AS ratio_to_previous,
       a.y / nullif(campaign_mean, 0) AS ratio_to_campaign
FROM means a LEFT JOIN means b ON a.lote_id = b.lote_id AND a.year_no = b.year_no + 1"""


def harvest_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the lots that started and finished harvesting per campaign and day."""
    return yields.harvest_progress(read_archived_table(spark, sf_dir, RINDE))


HARVEST_PROGRESS_SQL = f"""
WITH {sql.YIELDS_CTE}, lots AS (
    SELECT campana, min(day) AS began, max(day) AS ended FROM valid_yields GROUP BY campana, lote_id
), days AS (
    SELECT DISTINCT campana, unnest([began, ended]) AS harvest_day FROM lots
)
SELECT campana, harvest_day, count(*) FILTER (began = harvest_day) AS lots_started,
       count(*) FILTER (ended = harvest_day) AS lots_finished,
       count(*) FILTER (began <= harvest_day AND ended > harvest_day) AS lots_open,
       100 * count(*) FILTER (ended <= harvest_day) / count(*) AS finished_pct
FROM days JOIN lots USING (campana) GROUP BY campana, harvest_day"""


def yield_distribution_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure year-over-year yield distribution drift with the population stability index."""
    return yields.distribution_drift(read_archived_table(spark, sf_dir, RINDE))


YIELD_DISTRIBUTION_DRIFT_SQL = f"""
WITH {_YEARLY_CTE}, shares AS (
    SELECT campana, year_no, bin, count(*) AS n,
           (count(*) FILTER (y >= 2000 * bin AND (y < 2000 * (bin + 1) OR bin = 9)) + 1) / (n + 10)
               AS p
    FROM (SELECT *, unnest(range(10)) AS bin FROM yearly) GROUP BY campana, year_no, bin
)
SELECT a.campana, a.n AS n_rows, b.n AS previous_rows, sum((a.p - b.p) * ln(a.p / b.p)) AS drift
FROM shares a JOIN shares b ON a.year_no = b.year_no + 1 AND a.bin = b.bin GROUP BY ALL"""
