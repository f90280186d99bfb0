"""The daily quote job and the history builders.

Each job writes its tables under a warehouse folder and returns the main
result read back from storage, so callers get a short lineage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import daily as reports
from tickwise.operators.companies import company_versions
from tickwise.operators.dimensions import CALENDAR_END, CALENDAR_START, dim_date, dim_market, dim_price_band
from tickwise.operators.quality import RULES, rule_report
from tickwise.operators.quotes import (
    HISTORY_COLUMNS,
    market_snapshot,
    quote_history_backfill,
    replay_history,
    run_timestamp,
    stage_quotes,
    with_history_calendar,
)
from tickwise.operators.repair import history_differences
from tickwise.operators.star import FACT_COLUMNS, stock_history_facts
from tickwise.plans.workspace import Steps
from tickwise.sinks import append_above_high_water_mark, append_table, publish_partitions, read_partition, replace_partitions, replace_table

DAILY_REPORTS = {
    "daily_market_summary": reports.daily_market_summary,
    "daily_top_turnover": reports.daily_top_turnover,
    "daily_top_volume": reports.daily_top_volume,
    "daily_most_volatile": reports.daily_most_volatile,
    "daily_gainers_losers": reports.daily_gainers_losers,
}


def _rebuild_report(name: str, snapshot: DataFrame, warehouse: str) -> None:
    replace_table(DAILY_REPORTS[name](snapshot), f"{warehouse}/reports/{name}")


def extend_history(spark: SparkSession, snapshot: DataFrame, path: str, mark: Column | None = None) -> None:
    """Append the snapshot to the history at ``path``, only above the history's greatest stamp.

    ``mark`` is the greatest stamp before this run, if that is known. Then only the
    snapshot's own date is read, which holds all that a stopped attempt may have appended.
    """
    rows = with_history_calendar(snapshot).select(*HISTORY_COLUMNS)
    if mark is None:
        append_above_high_water_mark(spark, rows, path, "as_of_date", ["trade_date"])
        return
    stored = read_partition(spark, path, "trade_date", newest_day(snapshot), rows.schema)
    mark = F.greatest(mark, stored.select(F.max("as_of_date")).scalar())
    append_table(rows.where(mark.isNull() | (F.col("as_of_date") > mark)), path, ["trade_date"])


def newest_day(snapshot: DataFrame):
    """The snapshot's newest trade date, None without rows."""
    return snapshot.select(F.max("trade_date")).first()[0]


def daily_transform(
    spark: SparkSession, raw_quotes: DataFrame, warehouse: str, run_ts=None, run_id: str | None = None, history_mark: Column | None = None
) -> DataFrame:
    """Stage, snapshot, extend the history, rebuild the daily reports and check the snapshot.

    Steps, each safe to repeat:

    1. staged rows of the newest trade date replace that date's staging partition;
    2. the snapshot table is replaced;
    3. the snapshot is appended to the history only above the history's greatest stamp;
    4. every daily report is rebuilt from the stored snapshot;
    5. the snapshot's key must be unique and six columns not NULL; the rule report is stored.

    A run restarted with its ``run_id`` skips the steps it finished; any other
    run does them all. ``history_mark`` is as for ``extend_history``. Returns the stored snapshot.
    """
    steps = Steps(spark, warehouse, run_id)
    ts = run_timestamp(raw_quotes, run_ts)
    snapshot_path = f"{warehouse}/snapshot"
    steps.run("daily.stage", lambda: publish_partitions(stage_quotes(raw_quotes, ts), f"{warehouse}/staging/quotes", "trade_date"))
    steps.run("daily.snapshot", lambda: replace_table(market_snapshot(raw_quotes, ts), snapshot_path))
    snapshot = spark.read.parquet(snapshot_path)
    steps.run("daily.history", lambda: extend_history(spark, snapshot, f"{warehouse}/history", history_mark))
    rebuilt = {f"daily.report.{n}": partial(_rebuild_report, n, snapshot, warehouse) for n in DAILY_REPORTS}
    checked = rule_report({"snapshot": snapshot}, {"snapshot": RULES["snapshot"]})
    steps.run_all(rebuilt | {"daily.check": lambda: replace_table(checked, f"{warehouse}/checks/snapshot")})
    return snapshot


def build_quote_history(spark: SparkSession, raw_quotes: DataFrame, warehouse: str, run_ts=None) -> DataFrame:
    """Write the one-pass price history partitioned by trade date, check it, and return it."""
    path = f"{warehouse}/history"
    replace_table(quote_history_backfill(raw_quotes, run_ts), path, ["trade_date"], gathered=True)
    history = spark.read.parquet(path).select(*HISTORY_COLUMNS)
    replace_table(rule_report({"history": history}, {"history": RULES["history"]}), f"{warehouse}/checks/history")
    return history


def repair_history(spark: SparkSession, raw_quotes: DataFrame, warehouse: str) -> DataFrame:
    """Bring the stored price history in line with all raw rows, and return what differed.

    Late loads and corrections never enter the append-only history. This compares
    it with the history that all rows give now, which is computed once and kept under
    ``repairs/rows``, stores the differences under ``repairs/history``, and rewrites only
    the trade dates that differ.
    A second repair finds nothing; a failed one leaves a readable history.
    """
    history, right, report = (f"{warehouse}/{name}" for name in ("history", "repairs/rows", "repairs/history"))
    stored = spark.read.parquet(history).select(*HISTORY_COLUMNS)
    replace_table(quote_history_backfill(raw_quotes).select(*HISTORY_COLUMNS), right, ["trade_date"], gathered=True)
    rows = spark.read.parquet(right).select(*HISTORY_COLUMNS)
    replace_table(history_differences(stored, rows), report)
    found = spark.read.parquet(report)
    dates = {r[0] for r in found.select(F.explode(F.array_compact(F.array("trade_date", "stored_date")))).distinct().collect()}
    if dates:  # at most one for each day of the calendar
        replace_partitions(rows.where(F.col("trade_date").isin(list(dates))), history, "trade_date", list(dates), True)
    return found.drop("stored_date")


def build_stock_facts(spark: SparkSession, raw_quotes: DataFrame, company_fetches: DataFrame, warehouse: str) -> DataFrame:
    """Write the price history as a star schema and return its fact table.

    The facts are partitioned by trade date; the company, date, market and
    price-band dimensions beside them hold every key that the facts use.
    """
    history = build_quote_history(spark, raw_quotes, warehouse)
    replace_table(company_versions(company_fetches), f"{warehouse}/star/dim_company")
    facts = stock_history_facts(history, spark.read.parquet(f"{warehouse}/star/dim_company"))
    replace_table(facts, f"{warehouse}/star/fct_stock_history", ["trade_date"])
    first, last = history.agg(F.min("trade_date"), F.max("trade_date")).first()
    days = (min(first or CALENDAR_START, CALENDAR_START), max(last or CALENDAR_END, CALENDAR_END))
    replace_table(dim_date(spark, *days), f"{warehouse}/star/dim_date")
    replace_table(dim_market(history), f"{warehouse}/star/dim_market")
    replace_table(dim_price_band(spark), f"{warehouse}/star/dim_price_band")
    return spark.read.schema(facts.schema).parquet(f"{warehouse}/star/fct_stock_history").select(*FACT_COLUMNS)


def replay_daily_runs(spark: SparkSession, raw_quotes: DataFrame, warehouse: str) -> DataFrame:
    """Write the history the scheduled daily job builds load by load, and return it."""
    path = f"{warehouse}/history"
    replace_table(replay_history(raw_quotes), path, ["trade_date"], gathered=True)
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)
