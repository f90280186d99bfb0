"""Accumulation, sentiment backtest and trading profit: hand-made weeks and the reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same
from tickwise.operators import broker_signals as signals
from tickwise.plans import queries

WEEKS = {n: f"2024-09-{d:02d} to 2024-09-{d + 4:02d}" for n, d in enumerate((1, 8, 15, 22), 1)}


def day(number: int) -> dt.date:
    return dt.date(2024, 9, number)


def positions(spark, rows):
    """Made-up positions: symbol, broker, week, bought, sold and the day of the scrape."""
    table = [(day(scraped), s, b, WEEKS[w], buy, sell, buy - sell) for s, b, w, buy, sell, scraped in rows]
    return spark.createDataFrame(table, "scraped_date date, symbol string, broker_id string, period_range string, buy_qty long, sell_qty long, net_qty long")


def prices(spark, rows):
    """Made-up quotes: symbol, day, close, volume and amount."""
    table = [(s, day(d), close, volume, amount) for s, d, close, volume, amount in rows]
    history = spark.createDataFrame(table, "stock_symbol string, trade_date date, c int, volume long, a int")
    return history.selectExpr("stock_symbol", "trade_date", "cast(c as decimal(18,4)) closing_price", "volume", "cast(a as decimal(24,4)) amount")


def test_accumulation_and_streaks(spark):
    rows = [("A", "1", 1, 10, 0, 6), ("A", "1", 2, 5, 0, 13), ("A", "1", 3, 0, 3, 20), ("A", "2", 1, 4, 0, 6), ("A", "2", 3, 4, 0, 20), ("A", "2", 4, 1, 1, 27)]
    rows += [("A", "1", 1, 99, 0, 5), ("A", "3", 1, 7, 0, 5)]  # an earlier scrape of week 1, which the later one replaces
    found = {(r.broker_id, r.week_start.day): (r.accumulated_qty, r.streak_weeks) for r in signals.broker_accumulation(positions(spark, rows)).collect()}
    assert found == {("1", 1): (10, 1), ("1", 8): (15, 2), ("1", 15): (12, 1), ("2", 1): (4, 1), ("2", 15): (8, 1), ("2", 22): (8, 0)}


def test_backtest_compares_with_the_week_after(spark):
    quotes = prices(spark, [("A", 3, 100, 1, 1), ("A", 5, None, 1, 1), ("A", 9, 110, 1, 1), ("B", 2, 50, 1, 1), ("B", 12, 45, 1, 1), ("B", 12, 40, 1, 1), ("C", 4, 9, 1, 1), ("D", 2, 0, 1, 1), ("D", 9, 5, 1, 1)])
    table = [(day(6), WEEKS[1], s, status) for s, status in (("A", "BULLISH"), ("B", "BEARISH"), ("C", "BULLISH"), ("D", "NEUTRAL"), (None, "NEUTRAL"))]
    summaries = spark.createDataFrame([*table, (day(5), WEEKS[1], "A", "BEARISH")], "scraped_date date, period_range string, symbol string, sentiment_status string")
    found = {r[0]: tuple(None if x is None else round(x, 9) for x in r[1:]) for r in signals.broker_sentiment_backtest(summaries, quotes).collect()}
    assert found == {"BULLISH": (2, 1, 10, 10, 100), "BEARISH": (1, 1, -10, -10, 0), "NEUTRAL": (2, 0, None, None, None)}


def test_trading_profit(spark):
    quotes = prices(spark, [("A", 1, 9, 10, 100), ("A", 5, 12, 10, 140), ("A", 30, 15, 1, 1), ("A", 6, 99, 500, 1), ("B", 2, None, 5, 50)])
    found = signals.broker_trading_profit(positions(spark, [("A", "1", 1, 10, 4, 6), ("B", "1", 1, 7, 0, 6), ("C", "2", 1, 7, 0, 6)]), quotes)
    assert {tuple(r) for r in found.collect()} == {("1", 2, 1, 168.0, 18.0, 100 * 18 / 168), ("2", 1, 0, 0.0, 0.0, None)}


@pytest.mark.parametrize(
    "name, sql",
    [
        ("broker_accumulation", signals.BROKER_ACCUMULATION_SQL),
        ("broker_sentiment_backtest", signals.BROKER_SENTIMENT_BACKTEST_SQL),
        ("broker_trading_profit", signals.BROKER_TRADING_PROFIT_SQL),
    ],
)
def test_query_matches_sql(spark, duck, small_dir, name, sql):
    assert_same(getattr(queries, name)(spark, small_dir), duck, sql)
