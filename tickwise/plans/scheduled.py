"""The scheduled jobs run after run in one warehouse: daily for quote fetches, weekly for broker scrapes.

Every run has its own id, made from the time of what it loads. What a run lands is
stored in a partition of its own, so landing it again replaces the same rows and no
run has to read what earlier ones have landed. A run that was stopped goes on where
it stopped, and a run that has finished does nothing when it is started again.

A daily run reads one or two dates of the price history: its size and greatest stamp
are stored with every run. So a run takes no longer when the history has more dates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.times import parse_scrape_time
from tickwise.operators.brokers import SUMMARY_COLUMNS, broker_history_backfill
from tickwise.operators.companies import COMPANY_COLUMNS
from tickwise.operators.quality import RULES, latest_day_counts, rule_report
from tickwise.operators.quotes import HISTORY_COLUMNS, with_history_calendar
from tickwise.plans.companies import company_dimension_run
from tickwise.plans.daily import daily_transform, newest_day, replay_daily_runs
from tickwise.plans.weekly import archive_broker_rows, weekly_broker_run
from tickwise.plans.workspace import Steps
from tickwise.schemas import QUOTE_TEXT_COLUMNS, RAW_BROKER_COLUMNS, RAW_BROKER_SCHEMA, RAW_COMPANY_SCHEMA, RAW_QUOTE_SCHEMA
from tickwise.sinks import publish_partitions, read_partition, read_table_or_none, replace_table
from tickwise.sources.files import list_subfolders
from tickwise.sources.pages import broker_page_rows
from tickwise.sources.payloads import company_list_rows, quote_payload_rows

DAILY_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("snapshot_rows", T.LongType()),
        T.StructField("appended_rows", T.LongType()),
        T.StructField("history_rows", T.LongType()),
        T.StructField("company_rows", T.LongType()),
    ]
)
#: What a run stores besides: the history's greatest stamp after it.
NEWEST_STAMP = T.StructField("newest_stamp", T.TimestampNTZType())
#: The partition of what a warehouse starts with.
FIRST = "0"


def _land(rows: DataFrame, path: str, run_id: str) -> None:
    """Store a run's rows in the run's own partition, replacing what an earlier attempt left there.

    All rows go to one partition, so they are written as they are read, without a
    shuffle. Rows landed by date stay in that order, and scans for a date skip the others.
    """
    publish_partitions(rows.withColumn("run", F.lit(run_id)), path, "run", gathered=True)


def _landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())])).parquet(path)


def _count(table: DataFrame):
    return table.agg(F.count(F.lit(1))).scalar()


def _history_before(spark: SparkSession, warehouse: str, at: Column) -> tuple[Column, Column]:
    """Number of rows and greatest stamp of the history before the run at ``at``, as earlier runs stored them."""
    known = spark.read.parquet(f"{warehouse}/first_history").select("history_rows", "newest_stamp")
    if read_table_or_none(spark, f"{warehouse}/runs/daily") is not None:
        runs = _landed(spark, f"{warehouse}/runs/daily", T.StructType([*DAILY_RUN_SCHEMA.fields, NEWEST_STAMP]))
        known = known.unionByName(runs.where(F.col("run_ts") < at).select(*known.columns))
    return known.select(F.max("history_rows")).scalar(), known.select(F.max("newest_stamp")).scalar()


def start_daily_warehouse(spark: SparkSession, quote_feed: DataFrame, company_feed: DataFrame, warehouse: str) -> None:
    """Fill a new warehouse with the raw rows loaded so far and the history that their runs built."""
    steps = Steps(spark, warehouse, FIRST)
    steps.run("quotes", lambda: _land(quote_feed.select(*RAW_QUOTE_SCHEMA.fieldNames()), f"{warehouse}/raw/quotes", FIRST))
    steps.run("companies", lambda: _land(company_feed.select(*RAW_COMPANY_SCHEMA.fieldNames()), f"{warehouse}/raw/companies", FIRST))
    steps.run("history", lambda: replay_daily_runs(spark, quote_feed, warehouse))

    def measure() -> None:
        history = spark.read.parquet(f"{warehouse}/history")
        replace_table(history.agg(F.count(F.lit(1)).alias("history_rows"), F.max("as_of_date").alias("newest_stamp")), f"{warehouse}/first_history")

    steps.run("history.size", measure)


def scheduled_daily_run(
    spark: SparkSession, fetched: int, previous: int | None, quote_payloads: DataFrame, company_payloads: DataFrame, warehouse: str
) -> None:
    """The daily workflow for the quote fetch at ``fetched``, after the run for the fetch at ``previous``.

    Times are microseconds since 1970. The run lands the fetch's quotes and the
    company lists that came since the run before, rebuilds the snapshot, the daily
    reports and the company tables, extends the history, checks all three, publishes
    the snapshot by trade date and stores one row of counts.
    """
    run_id, at = str(fetched), F.timestamp_micros(F.lit(fetched))
    steps = Steps(spark, warehouse, run_id)
    if steps.done("counts"):
        return
    raw, lists = f"{warehouse}/raw/quotes", f"{warehouse}/raw/companies"
    landed_at = F.unix_micros("fetched_at")
    quotes = quote_payload_rows(quote_payloads.where(landed_at == fetched)).select(*QUOTE_TEXT_COLUMNS, "loaded_at")
    steps.run("land.quotes", lambda: _land(quotes, raw, run_id))
    new = landed_at <= fetched if previous is None else (landed_at <= fetched) & (landed_at > previous)
    steps.run("land.companies", lambda: _land(company_list_rows(company_payloads.where(new)), lists, run_id))

    # Partition names are times, so a run never sees what later runs have landed.
    seen = F.col("run").cast("long") <= fetched
    raw_quotes = _landed(spark, raw, RAW_QUOTE_SCHEMA).where(seen)
    fetches = _landed(spark, lists, RAW_COMPANY_SCHEMA).where(seen & (landed_at <= fetched)).drop("run")
    rows_before, mark = _history_before(spark, warehouse, at)
    steps.run_all(
        {
            "quotes": lambda: daily_transform(spark, raw_quotes.drop("run"), warehouse, at, run_id, mark),
            "companies": lambda: company_dimension_run(spark, fetches, warehouse),
        }
    )
    snapshot = spark.read.parquet(f"{warehouse}/snapshot")
    companies = spark.read.parquet(f"{warehouse}/companies").select(*COMPANY_COLUMNS)
    day = newest_day(snapshot)

    def history_of(date) -> DataFrame:
        return read_partition(spark, f"{warehouse}/history", "trade_date", date, with_history_calendar(snapshot).select(*HISTORY_COLUMNS).schema)

    def check() -> None:
        tables = {"company": companies, "snapshot": snapshot, "history": history_of(day)}
        replace_table(rule_report(tables, {name: RULES[name] for name in tables}), f"{warehouse}/checks/daily/{run_id}")
        dates = [name.removeprefix("trade_date=") for name in list_subfolders(spark, f"{warehouse}/history") if not name.startswith(("_", "trade_date=_"))]
        replace_table(latest_day_counts(snapshot, history_of(max(dates, default=None))), f"{warehouse}/checks/reconciliation/{run_id}")

    steps.run_all({"check": check, "publish": lambda: publish_partitions(snapshot, f"{warehouse}/lake/quotes", "trade_date")})

    def count() -> None:
        appended = _count(history_of(day).where(mark.isNull() | (F.col("as_of_date") > mark)))
        row = spark.range(1).select(
            at.alias("run_ts"),
            _count(raw_quotes.where(F.col("run") == run_id)).alias("raw_rows"),
            snapshot.select(F.max("trade_date")).scalar().alias("trade_date"),
            _count(snapshot).alias("snapshot_rows"),
            appended.alias("appended_rows"),
            (rows_before + appended).alias("history_rows"),
            _count(companies).alias("company_rows"),
            F.greatest(mark, snapshot.select(F.max("as_of_date")).scalar()).alias("newest_stamp"),
        )
        _land(row, f"{warehouse}/runs/daily", run_id)

    steps.run("counts", count)


def daily_run_report(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """What each finished daily run loaded, rebuilt and appended; None before the first."""
    path = f"{warehouse}/runs/daily"
    return None if read_table_or_none(spark, path) is None else _landed(spark, path, DAILY_RUN_SCHEMA).drop("run")


def scheduled_daily_runs(
    spark: SparkSession, quote_feed: DataFrame, company_feed: DataFrame, quote_payloads: DataFrame, company_payloads: DataFrame, warehouse: str
) -> DataFrame:
    """Run the daily workflow once for each landed quote fetch, oldest first; returns one row for each run.

    Can be stopped anywhere and started again with the same ``warehouse``: no
    payload is landed twice and no count changes.
    """
    start_daily_warehouse(spark, quote_feed, company_feed, warehouse)
    fetches = sorted(r[0] for r in quote_payloads.select(F.unix_micros("fetched_at")).distinct().collect())  # one for each fetch
    for previous, fetched in zip([None, *fetches], fetches):
        scheduled_daily_run(spark, fetched, previous, quote_payloads, company_payloads, warehouse)
    report = daily_run_report(spark, warehouse)
    return spark.createDataFrame([], DAILY_RUN_SCHEMA) if report is None else report


def scheduled_weekly_run(spark: SparkSession, day: _dt.date, broker_pages: DataFrame, warehouse: str, threshold: float = 60) -> bool:
    """The weekly workflow for the broker pages scraped on ``day``; returns whether it found any broker row.

    Accepted rows go to the raw broker table and to a dated CSV archive, rejected
    pages to a list with the reason. A scrape without a single accepted row fails:
    it leaves the broker table and the history as they were.
    """
    run_id = day.isoformat()
    steps = Steps(spark, warehouse, run_id)
    accepted, rejected = broker_page_rows(broker_pages.where(F.to_date(parse_scrape_time(F.col("scraped_at"))) == F.lit(day)))
    steps.run("reject", lambda: _land(rejected, f"{warehouse}/rejects/scrapes", run_id))
    raw = f"{warehouse}/raw/brokers"
    steps.run("land", lambda: _land(accepted.select(*RAW_BROKER_COLUMNS), raw, run_id))
    brokers = _landed(spark, raw, RAW_BROKER_SCHEMA).where(F.col("run") <= run_id)
    loaded = brokers.where(F.col("run") == run_id).drop("run")
    if loaded.isEmpty():
        return False
    steps.run("archive", lambda: archive_broker_rows(loaded, warehouse, run_id))
    weekly_broker_run(spark, brokers.drop("run"), warehouse, threshold, run_id)
    return True


def scheduled_weekly_runs(spark: SparkSession, broker_feed: DataFrame, broker_pages: DataFrame, warehouse: str, threshold: float = 60) -> DataFrame:
    """Run the weekly workflow once for each landed scrape, oldest first; returns the weekly history with its load times.

    A scrape that yields no row does not stop the later ones. Can be stopped
    anywhere and started again with the same ``warehouse``.
    """
    history = f"{warehouse}/weekly/history"
    steps = Steps(spark, warehouse, FIRST)
    steps.run("brokers", lambda: _land(broker_feed.select(*RAW_BROKER_COLUMNS), f"{warehouse}/raw/brokers", FIRST))
    first = broker_history_backfill(broker_feed, threshold).withColumn("loaded_at", F.current_timestamp())
    steps.run("history", lambda: replace_table(first, history, ["scraped_date"]))
    days = sorted(r[0] for r in broker_pages.select(F.to_date(parse_scrape_time(F.col("scraped_at")))).distinct().collect())
    for day in days:
        scheduled_weekly_run(spark, day, broker_pages, warehouse, threshold)
    return spark.read.schema(first.schema).parquet(history).select(*SUMMARY_COLUMNS, "loaded_at")
