"""Sinks and jobs: reruns, restarts after a failure, and streams resumed from checkpoints."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tickwise import sinks
from tickwise.operators import brokers, quotes
from tickwise.plans import daily as daily_jobs
from tickwise.plans import weekly
from tickwise.schemas import RAW_BROKER_COLUMNS
from tickwise.sources.tables import read_table
from tickwise.streaming import broker_history


def _scratch(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp")


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_publish_replaces_only_batch_dates(spark):
    path = _scratch("publish") + "/table"
    first = spark.createDataFrame([(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 2), 2)], "d date, v int")
    sinks.publish_partitions(first, path, "d")
    second = spark.createDataFrame([(dt.date(2024, 1, 2), 20)], "d date, v int")
    sinks.publish_partitions(second, path, "d")
    sinks.publish_partitions(second, path, "d")
    sinks.publish_partitions(second.limit(0), path, "d")
    got = sorted((r["d"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 2), 20)]


def test_failed_replacement_keeps_the_old_table(spark):
    path = _scratch("replace") + "/table"
    sinks.replace_table(spark.range(5), path)
    with pytest.raises(Exception, match="broken"):
        sinks.replace_table(spark.range(9).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 5
    sinks.replace_table(spark.read.parquet(path).where("id > 1"), path)  # a table can be replaced from itself
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [2, 3, 4]


def test_high_water_mark_append(spark):
    path = _scratch("hwm") + "/history"
    day1 = spark.createDataFrame([(dt.datetime(2024, 1, 1, 15), "A")], "ts timestamp_ntz, s string")
    assert sinks.append_above_high_water_mark(spark, day1, path, "ts") is False
    sinks.append_above_high_water_mark(spark, day1, path, "ts")
    late = spark.createDataFrame([(dt.datetime(2023, 12, 31, 15), "late")], "ts timestamp_ntz, s string")
    sinks.append_above_high_water_mark(spark, late, path, "ts")
    day2 = spark.createDataFrame([(dt.datetime(2024, 1, 2, 15), "B")], "ts timestamp_ntz, s string")
    sinks.append_above_high_water_mark(spark, day2, path, "ts")
    assert sorted(r["s"] for r in spark.read.parquet(path).collect()) == ["A", "B"]


def test_keyed_append_is_idempotent(spark):
    path = _scratch("keyed") + "/rows"
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "payload_id bigint, v string")
    sinks.append_new_keys(spark, rows, path, "payload_id")
    sinks.append_new_keys(spark, rows, path, "payload_id")
    more = spark.createDataFrame([(2, "c"), (3, "d")], "payload_id bigint, v string")
    sinks.append_new_keys(spark, more, path, "payload_id")
    assert sorted(r["v"] for r in spark.read.parquet(path).collect()) == ["a", "b", "c", "d"]
    again = spark.createDataFrame([(1, "x"), (3, "y"), (4, "e")], "payload_id bigint, v string")
    sinks.append_new_keys(spark, again, path, "payload_id", since=F.col("v") >= "b")  # finds 1 by its row b
    assert sorted(r["v"] for r in spark.read.parquet(path).collect()) == ["a", "b", "c", "d", "e"]


def test_daily_job_rerun_changes_nothing(spark, smoke_dir):
    raw = read_table(spark, smoke_dir, "quote_feed")
    wh = _scratch("daily")
    first = sorted(daily_jobs.daily_transform(spark, raw, wh).collect())
    history_once = spark.read.parquet(f"{wh}/history").collect()
    # A second run repeats every step over the same tables.
    second = daily_jobs.daily_transform(spark, raw, wh, run_id="second")
    assert sorted(second.collect()) == first
    assert len(spark.read.parquet(f"{wh}/history").collect()) == len(history_once)
    staged = spark.read.parquet(f"{wh}/staging/quotes")
    assert staged.count() == quotes.stage_quotes(raw).count()


def _land_loads(spark, raw, landing, lower, upper):
    part = raw
    if lower is not None:
        part = part.where(F.col("loaded_at") >= F.lit(lower))
    if upper is not None:
        part = part.where(F.col("loaded_at") < F.lit(upper))
    part.write.mode("append").parquet(landing)


def test_broker_stream_matches_backfill(spark, smoke_dir):
    raw = read_table(spark, smoke_dir, "broker_feed").select(*RAW_BROKER_COLUMNS)
    stamps = [r[0] for r in raw.select("scraped_at").distinct().orderBy("scraped_at").collect()]
    wh = _scratch("bstream")
    landing = f"{wh}/landing"
    edges = [None] + [stamps[len(stamps) * i // 4] for i in range(1, 4)] + [None]
    for lower, upper in zip(edges, edges[1:]):
        part = raw
        if lower is not None:
            part = part.where(F.col("scraped_at") >= F.lit(lower))
        if upper is not None:
            part = part.where(F.col("scraped_at") < F.lit(upper))
        part.write.mode("append").parquet(landing)
        broker_history.start_broker_history_stream(spark, landing, wh).awaitTermination()
    broker_history.finish_broker_stream(spark, wh)
    broker_history.finish_broker_stream(spark, wh)
    assert _same(broker_history.read_summary_history(spark, wh), brokers.broker_history_backfill(raw))


def test_cluster_settings_scale_with_input():
    from tickwise.plans.session import cluster_settings

    small = cluster_settings(10 * 1024**3, executors=4, cores_per_executor=4)
    huge = cluster_settings(100 * 1024**4, executors=1000, cores_per_executor=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 48
    assert int(huge["spark.sql.shuffle.partitions"]) == 409_600
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_scheduled_runs_share_one_warehouse(spark, smoke_dir):
    quote_feed = read_table(spark, smoke_dir, "quote_feed")
    days = [r[0] for r in quote_feed.select("trade_date").where("trade_date > ''").distinct().orderBy("trade_date").collect()][-3:]
    wh = _scratch("three-days")
    for day in days:
        snapshot = daily_jobs.daily_transform(spark, quote_feed.where(F.col("trade_date") <= day), wh)
        assert {str(r[0]) for r in snapshot.select("trade_date").distinct().collect()} == {day}
    assert [str(r[0]) for r in spark.read.parquet(f"{wh}/history").select("trade_date").distinct().orderBy("trade_date").collect()] == days

    feed = read_table(spark, smoke_dir, "broker_feed")
    weeks = [r[0] for r in feed.select(F.substring("scraped_at", 1, 10)).distinct().orderBy(F.substring("scraped_at", 1, 10)).collect()][-3:]
    for week in weeks:
        summary = weekly.weekly_broker_run(spark, feed.where(F.substring("scraped_at", 1, 10) <= week), wh)
        assert {str(r[0]) for r in summary.select("scraped_date").distinct().collect()} == {week}
    history = spark.read.parquet(f"{wh}/weekly/history")
    assert history.select("scraped_date").distinct().count() == 3 and history.where("loaded_at is null").isEmpty()
