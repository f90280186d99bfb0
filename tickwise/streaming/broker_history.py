"""The weekly broker summary history maintained from the broker feed read as a stream.

Rows of one scrape date may arrive over several micro-batches, dates arrive
in ascending order, and the job may stop and restart anywhere. A date is
summarised once a row of a later date has arrived (or when the stream is
finished); until then its rows wait in a pending table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.brokers import SUMMARY_COLUMNS, net_positions, stage_broker_holdings, weekly_summary
from tickwise.schemas import RAW_BROKER_COLUMNS, RAW_BROKER_SCHEMA
from tickwise.sinks import read_table_or_none, replace_table
from tickwise.streaming.batches import read_batches, start_file_stream, write_batch


def paths(warehouse: str) -> dict[str, str]:
    """Folders of the pending rows, the summaries, the final flush and the checkpoint."""
    return {
        "pending": f"{warehouse}/pending/brokers",
        "history": f"{warehouse}/weekly/history",
        "final": f"{warehouse}/weekly/history_final",
        "checkpoint": f"{warehouse}/_checkpoints/broker_history",
    }


def _summarise(rows: DataFrame, dates: DataFrame, threshold: float) -> DataFrame:
    staged = stage_broker_holdings(rows.select(*RAW_BROKER_COLUMNS))
    chosen = staged.join(dates, "scraped_date", "left_semi")
    return weekly_summary(net_positions(chosen, newest_only=False), threshold).select(*SUMMARY_COLUMNS)


def _pending_rows(spark: SparkSession, root: str, upto: int | None, days: DataFrame) -> DataFrame:
    stored = read_batches(spark, root, upto=upto).withColumn("_day", F.col("_day").cast("string"))
    return stored.join(days, "_day", "left_semi")


def apply_broker_batch(spark: SparkSession, batch: DataFrame, batch_id: int, warehouse: str, threshold: float = 60) -> None:
    """Store the batch as pending rows, then summarise every date that a later date has closed.

    Pending rows are partitioned by scrape day, so summarising reads only the
    days being closed. Dates summarised by earlier batches or by a final flush
    are skipped, which keeps a replayed batch from summarising a date twice.
    """
    p = paths(warehouse)
    rows = batch.select(*RAW_BROKER_COLUMNS).withColumn("_day", F.substring("scraped_at", 1, 10))
    write_batch(rows.hint("rebalance", "_day"), p["pending"], batch_id, ["_day"])
    seen = read_batches(spark, p["pending"], upto=batch_id).select(F.col("_day").cast("string").alias("_day")).distinct()
    newest = seen.select(F.max("_day")).scalar()
    done = read_batches(spark, p["history"], before=batch_id)
    open_days = seen.where(F.col("_day") < newest)
    if done is not None:
        finished = done.select(F.date_format("scraped_date", "yyyy-MM-dd").alias("_day")).distinct()
        open_days = open_days.join(finished, "_day", "left_anti")
    flushed = read_table_or_none(spark, p["final"])
    if flushed is not None:
        open_days = open_days.join(flushed.select(F.date_format("scraped_date", "yyyy-MM-dd").alias("_day")).distinct(), "_day", "left_anti")
    pending = _pending_rows(spark, p["pending"], batch_id, open_days)
    dates = open_days.select(F.to_date("_day").alias("scraped_date"))
    write_batch(_summarise(pending, dates, threshold), p["history"], batch_id)


def finish_broker_stream(spark: SparkSession, warehouse: str, threshold: float = 60) -> None:
    """At the end of the input, summarise every pending date no batch has summarised yet."""
    p = paths(warehouse)
    seen_rows = read_batches(spark, p["pending"])
    if seen_rows is None:
        return
    seen = seen_rows.select(F.col("_day").cast("string").alias("_day")).distinct()
    done = read_batches(spark, p["history"])
    if done is not None:
        finished = done.select(F.date_format("scraped_date", "yyyy-MM-dd").alias("_day")).distinct()
        seen = seen.join(finished, "_day", "left_anti")
    pending = _pending_rows(spark, p["pending"], None, seen)
    dates = seen.select(F.to_date("_day").alias("scraped_date"))
    replace_table(_summarise(pending, dates, threshold), p["final"])


def start_broker_history_stream(spark: SparkSession, landing: str, warehouse: str, threshold: float = 60, available_now: bool = True):
    """Start or resume the stream over the landing folder; returns the ``StreamingQuery``."""
    source = spark.readStream.schema(RAW_BROKER_SCHEMA).parquet(landing)
    return start_file_stream(
        source,
        lambda df, bid: apply_broker_batch(spark, df, bid, warehouse, threshold),
        paths(warehouse)["checkpoint"],
        available_now,
    )


def read_summary_history(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """Every summarised date so far, from the batches and the final flush."""
    p = paths(warehouse)
    parts = [df.select(*SUMMARY_COLUMNS) for df in (read_batches(spark, p["history"]), read_table_or_none(spark, p["final"])) if df is not None]
    if not parts:
        return None
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out
