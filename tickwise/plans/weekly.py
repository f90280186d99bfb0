"""The weekly broker job: load scraped pages, stage, summarise, keep history, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.brokers import (
    SUMMARY_COLUMNS,
    broker_history_backfill,
    net_positions,
    stage_broker_holdings,
    weekly_summary,
)
from tickwise.plans.workspace import Steps
from tickwise.schemas import RAW_BROKER_COLUMNS
from tickwise.sinks import append_above_high_water_mark, append_new_keys, publish_partitions, replace_table
from tickwise.sources.pages import broker_page_rows


class NothingExtracted(RuntimeError):
    """No landed page yielded a single broker row."""


def archive_broker_rows(rows: DataFrame, warehouse: str, scrape_day: str) -> None:
    """Write the raw broker rows of one scrape as a CSV of their own, named for its day."""
    (
        rows.select(*RAW_BROKER_COLUMNS)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{warehouse}/archive/broker_holding_{scrape_day}.csv")
    )


def load_broker_pages(spark: SparkSession, pages: DataFrame, warehouse: str) -> DataFrame:
    """Turn landed pages into raw broker rows; store rejects, a dated CSV archive and the rows.

    The archive holds the rows of these pages only. Rows are appended only for
    pages not loaded before, so loading the same pages again adds nothing. Raises ``NothingExtracted`` when no page
    yields a row. Returns the accepted rows with their page id.
    """
    accepted, rejected = broker_page_rows(pages)
    scrape = f"{warehouse}/raw/broker_pages_now"
    rows_path = f"{warehouse}/raw/broker_page_rows"
    replace_table(rejected, f"{warehouse}/rejects/broker_pages")
    replace_table(accepted, scrape)
    loaded = spark.read.parquet(scrape)
    first_scrape, scrape_day = loaded.select(F.min("scraped_at"), F.max(F.substring("scraped_at", 1, 10))).first()
    if scrape_day is None:
        raise NothingExtracted("no broker rows could be extracted from the landed pages")
    append_new_keys(spark, loaded, rows_path, "page_id", since=F.col("scraped_at") >= F.lit(first_scrape))
    archive_broker_rows(loaded, warehouse, scrape_day)
    return loaded.select("page_id", *RAW_BROKER_COLUMNS)


def weekly_broker_run(spark: SparkSession, raw_brokers: DataFrame, warehouse: str, threshold: float = 60, run_id: str | None = None) -> DataFrame:
    """Summarise the newest scrape date: pressure, top brokers and sentiment per symbol-week.

    Steps, each safe to repeat: stage the newest date (replacing its staging
    partition), store the summary, append it to the weekly history only when
    its date is above the history's newest, stamped with the load time as
    ``loaded_at``, and publish it by scrape date.
    Returns the stored summary.
    """
    steps = Steps(spark, warehouse, run_id)
    staging = f"{warehouse}/staging/brokers"
    current = f"{warehouse}/weekly/current"
    steps.run("weekly.stage", lambda: publish_partitions(stage_broker_holdings(raw_brokers, incremental=True), staging, "scraped_date"))

    def summarise():
        staged = spark.read.parquet(staging)
        replace_table(weekly_summary(net_positions(staged, newest_only=True), threshold), current)

    steps.run("weekly.summary", summarise)
    summary = spark.read.parquet(current).select(*SUMMARY_COLUMNS)
    steps.run(
        "weekly.history",
        lambda: append_above_high_water_mark(spark, summary.withColumn("loaded_at", F.current_timestamp()), f"{warehouse}/weekly/history", "scraped_date", ["scraped_date"]),
    )
    steps.run("weekly.publish", lambda: publish_partitions(summary, f"{warehouse}/lake/broker_summary", "scraped_date"))
    return summary


def build_broker_history(spark: SparkSession, raw_brokers: DataFrame, warehouse: str, threshold: float = 60) -> DataFrame:
    """Write the weekly summary of every scrape date partitioned by date, and return it."""
    path = f"{warehouse}/weekly/history"
    replace_table(broker_history_backfill(raw_brokers, threshold), path, ["scraped_date"])
    return spark.read.parquet(path).select(*SUMMARY_COLUMNS)
