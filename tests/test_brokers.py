"""Broker staging, positions and weekly summaries against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tickwise.operators import brokers, quotes
from tickwise.sources.tables import read_table


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return read_table(spark, small_dir, "broker_feed")


def test_stage(raw, duck):
    assert_same(brokers.stage_broker_holdings(raw), duck, brokers.STAGED_BROKER_SQL)


def test_positions(raw, duck):
    assert_same(brokers.net_positions(brokers.stage_broker_holdings(raw)), duck, brokers.NET_POSITIONS_SQL)


def test_pressure(raw, duck):
    positions = brokers.net_positions(brokers.stage_broker_holdings(raw))
    assert_same(brokers.broker_pressure(positions), duck, brokers.BROKER_PRESSURE_SQL)


def test_top_brokers(raw, duck):
    positions = brokers.net_positions(brokers.stage_broker_holdings(raw))
    assert_same(brokers.top_brokers(positions), duck, brokers.TOP_BROKERS_SQL)


def test_weekly_summary(raw, duck):
    assert_same(brokers.weekly_broker_summary(raw), duck, brokers.WEEKLY_BROKER_SUMMARY_SQL)


def test_history(raw, duck):
    assert_same(brokers.broker_history_backfill(raw), duck, brokers.BROKER_HISTORY_SQL)


def test_flow_vs_return(spark, raw, duck, small_dir):
    history = quotes.quote_history_backfill(read_table(spark, small_dir, "quote_feed"))
    assert_same(brokers.broker_flow_vs_return(raw, history), duck, brokers.BROKER_FLOW_VS_RETURN_SQL)


def test_net_equals_buy_minus_sell(raw):
    positions = brokers.net_positions(brokers.stage_broker_holdings(raw), newest_only=False)
    assert positions.where(F.col("net_qty") != F.col("buy_qty") - F.col("sell_qty")).count() == 0


def test_concentration(raw, duck):
    positions = brokers.net_positions(brokers.stage_broker_holdings(raw), newest_only=False)
    assert_same(brokers.broker_concentration(positions), duck, brokers.BROKER_CONCENTRATION_SQL)


def test_flow_of_a_long_period_has_its_prices(spark):
    import datetime as dt

    raw = spark.createDataFrame(
        [("7", 10.0, "Buy", "ABC", "2024-01-20 to 2024-03-05", "2024-03-09T10:00:00")],
        "broker string, quantity double, type string, symbol string, period_range string, scraped_at string",
    )
    days = [(dt.date(2024, 1, 19), 90), (dt.date(2024, 2, 1), 100), (dt.date(2024, 3, 5), 110), (dt.date(2024, 3, 6), 999)]
    history = spark.createDataFrame(
        [("ABC", d, dt.datetime.combine(d, dt.time(15)), str(d), p) for d, p in days],
        "stock_symbol string, trade_date date, as_of_date timestamp_ntz, stock_date_key string, closing_price int",
    ).withColumn("closing_price", F.col("closing_price").cast("decimal(18,4)"))
    row = brokers.broker_flow_vs_return(raw, history).first()
    assert (row.trading_days, row.first_close, row.last_close, round(row.week_return_pct, 6)) == (2, 100, 110, 10)


def test_sentiment_at_the_threshold(spark):
    # Made-up weeks: buyers hold exactly 60 %, just under it, exactly 40 % and none of an empty week.
    day = dt.date(2024, 1, 5)
    shares = {"AAA": (600, 400), "BBB": (59999, 40001), "CCC": (400, 600), "DDD": (0, 0)}
    rows = [(day, s, "2024-01-01 - 2024-01-05", "7", buy, sell, buy - sell) for s, (buy, sell) in shares.items()]
    positions = spark.createDataFrame(
        rows, "scraped_date date, symbol string, period_range string, broker_id string, buy_qty long, sell_qty long, net_qty long"
    )
    found = {r.symbol: (r.sentiment_status, r.weekly_buy_pressure_pct) for r in brokers.weekly_summary(positions).collect()}
    assert found == {"AAA": ("BULLISH", 60), "BBB": ("NEUTRAL", 60), "CCC": ("BEARISH", 40), "DDD": ("NEUTRAL", None)}


def test_summary_shuffles_positions_once_after_scrapes_collapse(raw):
    plan = brokers.broker_history_backfill(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_holdings_are_not_sorted_before_their_shuffle(raw):
    plan = brokers.broker_history_backfill(raw)._jdf.queryExecution().executedPlan().toString()
    before = plan.rpartition("Exchange hashpartitioning")[2]
    assert "Scan" in before and "Sort" not in before and "Aggregate" not in before


def test_top_brokers_with_equal_quantities_and_several_periods(spark):
    # Made-up positions of one symbol and day; ranks count over both periods.
    held = [("4", "p", 5), ("2", "p", 5), ("3", "q", 5), (None, "p", -1), ("1", "q", -7), ("9", "p", -7), ("5", "p", -7)]
    rows = [(dt.date(2024, 1, 5), "A", b, p, max(n, 0), max(-n, 0), n) for b, p, n in held]
    positions = spark.createDataFrame(rows, "scraped_date date, symbol string, broker_id string, period_range string, buy_qty long, sell_qty long, net_qty long")
    found = {r.period_range: tuple(r)[3:] for r in brokers.top_brokers(positions).collect()}
    assert found == {"p": ("2 (5)", None, "4 (5)", None, "5 (7)", "9 (7)"), "q": (None, "3 (5)", None, "1 (7)", None, None)}


def test_sentiment_alone_ranks_no_brokers(raw):
    summary = brokers.broker_history_backfill(raw)
    plan = summary.select("symbol", "sentiment_status")._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "collect_list" not in plan


def test_more_rows_are_dealt_to_more_tasks(spark, raw, monkeypatch):
    each = raw.count() // (spark.sparkContext.defaultParallelism + 5)
    monkeypatch.setattr("tickwise.functions.partitions.ROWS_EACH", each)
    positions = brokers.net_positions(brokers.stage_broker_holdings(raw), newest_only=False)
    assert positions.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism + 5
