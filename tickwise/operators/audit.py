"""Freshness of the quote layers, the expected trading date of each run, and the run audit row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.times import back_to_friday, parse_trade_date, utc_date
from tickwise.operators.quotes import QUOTE_SNAPSHOT_SQL, STAGED_QUOTES_SQL

FINISHED_STATES = ["success", "failed"]
RECENT_RUNS = 10
AUDIT_COLUMNS = [
    "run_id",
    "started_at",
    "end_at",
    "latest_staging_liveshare_row_count",
    "latest_intermediate_liveshare_row_count",
    "current_staging_trade_date",
    "current_intermediate_trade_date",
    "status",
]


def layer_freshness(staged: DataFrame, snapshot: DataFrame) -> DataFrame:
    """One row: newest trade date and row counts of the staging layer and the snapshot.

    Staging dates are compared as dates, never as text; the staging count is
    of distinct (symbol, trade date) pairs on the newest date, a NULL symbol
    counting as one value.
    """
    dated = staged.withColumn("_td", parse_trade_date(F.col("trade_date")))
    newest = dated.select(F.max("_td")).scalar()
    staging_count = dated.where(F.col("_td") == newest).select(
        F.countDistinct(F.struct("stock_symbol", "trade_date"))
    ).scalar()
    return snapshot.agg(
        F.max("trade_date").alias("current_intermediate_trade_date"),
        F.count(F.lit(1)).alias("latest_intermediate_liveshare_row_count"),
    ).select(
        newest.alias("current_staging_trade_date"),
        staging_count.alias("latest_staging_liveshare_row_count"),
        "current_intermediate_trade_date",
        "latest_intermediate_liveshare_row_count",
    )


def expected_trading_date(runs: DataFrame) -> DataFrame:
    """Per run with a start time: its UTC run date and the trading date it should expect.

    Weekend dates move back to Friday (Saturday by 1 day, Sunday by 2).
    """
    run_date = utc_date(F.col("start_date"))
    return runs.where(F.col("start_date").isNotNull()).select(
        "dag_run_id", run_date.alias("run_date"), back_to_friday(run_date).alias("expected_trading_date")
    )


def audit_row(runs: DataFrame, freshness: DataFrame) -> DataFrame:
    """Exactly one audit row: the latest finished run among the ten newest, plus layer freshness.

    Runs are ordered by end time descending with unfinished (NULL) ends first,
    ties by run id descending. Without a finished run the run fields are NULL
    and the status is 'UNKNOWN'.
    """
    order = [F.col("end_date").desc_nulls_first(), F.col("dag_run_id").desc_nulls_first()]
    recent = runs.orderBy(*order).limit(RECENT_RUNS)
    finished = recent.where(F.col("state").isin(*FINISHED_STATES)).orderBy(*order).limit(1)
    picked = finished.select(F.struct("dag_run_id", "start_date", "end_date", "state").alias("r"))
    run = picked.agg(F.first("r").alias("r")).scalar()
    return freshness.select(
        run["dag_run_id"].alias("run_id"),
        run["start_date"].alias("started_at"),
        run["end_date"].alias("end_at"),
        "latest_staging_liveshare_row_count",
        "latest_intermediate_liveshare_row_count",
        "current_staging_trade_date",
        "current_intermediate_trade_date",
        F.coalesce(run["state"], F.lit("UNKNOWN")).alias("status"),
    )


# Reference SQL (DuckDB) over the raw tables.

LAYER_FRESHNESS_SQL = f"""
WITH staged AS ({STAGED_QUOTES_SQL}),
snapshot AS ({QUOTE_SNAPSHOT_SQL}),
s AS (
  SELECT max(CAST(NULLIF(trade_date, '') AS DATE)) AS d FROM staged
)
SELECT (SELECT d FROM s) AS current_staging_trade_date,
  (SELECT count(*) FROM (SELECT DISTINCT stock_symbol, trade_date FROM staged
                         WHERE CAST(NULLIF(trade_date, '') AS DATE) = (SELECT d FROM s))) AS latest_staging_liveshare_row_count,
  (SELECT max(trade_date) FROM snapshot) AS current_intermediate_trade_date,
  (SELECT count(*) FROM snapshot) AS latest_intermediate_liveshare_row_count
"""

EXPECTED_TRADING_DATE_SQL = """
SELECT dag_run_id, run_date,
  CASE WHEN dayofweek(run_date) = 6 THEN run_date - INTERVAL 1 DAY
       WHEN dayofweek(run_date) = 0 THEN run_date - INTERVAL 2 DAY
       ELSE run_date END::DATE AS expected_trading_date
FROM (SELECT dag_run_id, CAST(timezone('UTC', start_date) AS DATE) AS run_date FROM run_log WHERE start_date IS NOT NULL)
"""

WORKFLOW_AUDIT_SQL = f"""
WITH recent AS (
  SELECT * FROM run_log ORDER BY end_date DESC NULLS FIRST, dag_run_id DESC NULLS FIRST LIMIT {RECENT_RUNS}
),
picked AS (
  SELECT * FROM recent WHERE state IN ('success', 'failed')
  ORDER BY end_date DESC NULLS FIRST, dag_run_id DESC NULLS FIRST LIMIT 1
),
fresh AS ({LAYER_FRESHNESS_SQL})
SELECT p.dag_run_id AS run_id, p.start_date AS started_at, p.end_date AS end_at,
  f.latest_staging_liveshare_row_count, f.latest_intermediate_liveshare_row_count,
  f.current_staging_trade_date, f.current_intermediate_trade_date, coalesce(p.state, 'UNKNOWN') AS status
FROM fresh f LEFT JOIN picked p ON true
"""
