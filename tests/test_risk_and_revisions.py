"""Versions of quotes and risk profiles: hand-made rows and the reference SQL."""

from __future__ import annotations

import datetime as dt
from tickwise.operators.risk import STOCK_RISK_PROFILE_SQL, market_sensitivity, worst_falls
from tickwise.plans import queries


def day(number: int) -> dt.date:
    return dt.date(2024, 9, number)


def test_worst_fall(spark):
    closes = {"A": [10, 12, 12, 6, 9, 12, 11], "B": [5, 5, 6], "C": [8, 4, 7], "D": [0]}
    rows = [(s, day(i + 1), "t", c) for s, values in closes.items() for i, c in enumerate(values)]
    history = spark.createDataFrame(rows, "stock_symbol string, trade_date date, as_of_text string, closing_price int")
    history = history.withColumn("closing_price", history.closing_price.cast("decimal(18,4)"))
    found = {r[0]: tuple(x.day if isinstance(x, dt.date) else x for x in r[1:]) for r in worst_falls(history).collect()}
    assert found == {"A": (-50, 3, 4, 6), "B": (0, None, None, None), "C": (-50, 1, 2, None)}


def test_symbols_with_equal_returns_have_no_sensitivity(spark):
    returns = {"A": [1, 2, 4], "B": [0, 0, 0], "C": [3], "D": [None, None]}
    rows = [(s, day(i + 1), x) for s, values in returns.items() for i, x in enumerate(values)]
    history = spark.createDataFrame(rows, "stock_symbol string, trade_date date, percent_change int")
    found = {r.stock_symbol: (r.trading_days, r.beta, r.market_correlation) for r in market_sensitivity(history).collect()}
    assert {s: found[s] for s in "BCD"} == {"B": (3, None, None), "C": (1, None, None), "D": (2, None, None)}
    assert found["A"][0] == 3 and 0 < found["A"][2] < 1
