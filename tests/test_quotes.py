"""The quote core against its reference SQL, plus a load-by-load replay brute force."""

from __future__ import annotations

import datetime as dt
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tickwise.operators import quotes
from tickwise.schemas import QUOTE_TEXT_COLUMNS, RAW_QUOTE_SCHEMA
from tickwise.sources.tables import read_table


def test_staged_quotes(spark, duck, small_dir):
    assert_same(quotes.stage_quotes(read_table(spark, small_dir, "quote_feed")), duck, quotes.STAGED_QUOTES_SQL)


def test_typed_quotes(spark, duck, small_dir):
    assert_same(quotes.type_quotes(read_table(spark, small_dir, "quote_feed")), duck, quotes.TYPED_QUOTES_SQL)


def test_snapshot(spark, duck, small_dir):
    assert_same(quotes.market_snapshot(read_table(spark, small_dir, "quote_feed")), duck, quotes.QUOTE_SNAPSHOT_SQL)


def test_history(spark, duck, small_dir):
    assert_same(quotes.quote_history_backfill(read_table(spark, small_dir, "quote_feed")), duck, quotes.QUOTE_HISTORY_SQL)


def test_replay(spark, duck, small_dir):
    assert_same(quotes.replay_history(read_table(spark, small_dir, "quote_feed")), duck, quotes.QUOTE_REPLAY_SQL)


def test_replay_equals_running_the_daily_job_load_by_load(spark, smoke_dir):
    """Brute force: run the snapshot for each load in order and apply the high-water mark by hand."""
    raw = read_table(spark, smoke_dir, "quote_feed").cache()
    loads = [r[0] for r in raw.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    mark = None
    appended = None
    for load in loads:
        seen = raw.where(F.col("loaded_at") <= F.lit(load))
        snap = quotes.market_snapshot(seen, F.lit(load))
        stamp = snap.select(F.max("as_of_date")).first()[0]
        if stamp is None or (mark is not None and stamp <= mark):
            continue
        rows = quotes.with_history_calendar(snap).select(*quotes.HISTORY_COLUMNS)
        rows = spark.createDataFrame(rows.collect(), rows.schema)
        appended = rows if appended is None else appended.unionByName(rows)
        mark = stamp
    replayed = quotes.replay_history(raw)
    assert appended is not None
    assert replayed.exceptAll(appended).count() == 0
    assert appended.exceptAll(replayed).count() == 0
    raw.unpersist()


def test_replay_of_many_loads_on_one_day(spark):
    # Made-up loads: two symbols, 50 loads of one day; every fifth load carries a newer stamp.
    start = dt.datetime(2024, 1, 2, 10)
    rows = []
    for i in range(50):
        stamp = (start + dt.timedelta(minutes=i - i % 5)).isoformat()
        for symbol in ("AAA", "BBB"):
            values = dict.fromkeys(QUOTE_TEXT_COLUMNS, "1") | {"stock_symbol": symbol, "as_of_date": stamp, "trade_date": "2024-01-02"}
            rows.append((*[values[c] for c in QUOTE_TEXT_COLUMNS], start + dt.timedelta(minutes=i)))
    raw = spark.createDataFrame(rows, RAW_QUOTE_SCHEMA)
    found = sorted((r.loaded_at.minute, r.as_of_date.minute, r.stock_symbol) for r in quotes.replay_history(raw).collect())
    assert found == [(i, i, s) for i in range(0, 50, 5) for s in ("AAA", "BBB")]
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.register("quote_feed", raw.toArrow())
    assert_same(quotes.replay_history(raw), con, quotes.QUOTE_REPLAY_SQL)


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_whole_rows_are_shuffled_once(spark, small_dir):
    raw = read_table(spark, small_dir, "quote_feed")
    # Load times and stamps by symbol, the closes of the dates, then the rows.
    assert shuffles(quotes.quote_history_backfill(raw)) == 3
    # The same for runs, and the schedule's loads in both readings.
    assert shuffles(quotes.replay_history(raw)) == 5


def test_histories_are_dealt_out_by_date(spark, small_dir):
    # A table stored by date then needs no other shuffle.
    raw = read_table(spark, small_dir, "quote_feed")
    for rows, group in ((quotes.quote_history_backfill(raw), "_td"), (quotes.replay_history(raw), "_run")):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert re.search(rf"hashpartitioning\({group}#\d+, \d+\), REPARTITION_BY_COL", plan)


def test_either_spelling_of_the_close_and_malformed_stamps(spark):
    def quote(stamp, load, symbol="A", volume="1"):  # made up
        values = {"stock_symbol": symbol, "volume": volume, "as_of_date": stamp, "trade_date": "2024-09-01"}
        return tuple(values.get(c) for c in RAW_QUOTE_SCHEMA.fieldNames()[:-1]) + (dt.datetime(2024, 9, load),)

    rows = [quote("2024-09-01T15:00:00", 2), quote("2024-09-01 15:00:00", 2), quote("2024-09-01T14:59:59", 2), quote("2024-09-01T15:00:00", 2, volume="0")]
    rows += [quote("2024-09-01T15:00:00", 1, "B"), quote("2024-09-01T14:00:00", 2, "B"), quote("2024-09-01T15:00:00", 1, None)]
    replaced = quote("late", 1)
    found = quotes.quote_history_backfill(spark.createDataFrame([*rows, replaced], RAW_QUOTE_SCHEMA), keep_stamp_text=True).collect()
    assert sorted((r.stock_symbol or "", r.as_of_text[10], r.volume) for r in found) == [("", "T", 1), ("A", " ", 1), ("A", "T", 0)]
    with pytest.raises(Exception, match="late"):
        quotes.quote_history_backfill(spark.createDataFrame([*rows, quote("late", 3)], RAW_QUOTE_SCHEMA)).collect()


def test_more_quotes_are_dealt_to_more_tasks(spark, small_dir, monkeypatch):
    raw, cores = read_table(spark, small_dir, "quote_feed"), spark.sparkContext.defaultParallelism
    monkeypatch.setattr("tickwise.functions.partitions.ROWS_EACH", raw.count() // (cores + 5))
    for history in (quotes.quote_history_backfill(raw), quotes.replay_history(raw)):
        assert history.rdd.getNumPartitions() >= cores + 5
