"""Weekly direction forecasts on made-up prices that follow a rule, and on the test tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tickwise.operators.forecast import forecast_direction, weekly_cases
from tickwise.plans import queries
from tickwise.plans.forecast import model_path, weekly_direction_forecast

FIRST, WEEKS = dt.date(2024, 1, 7), 20


def made_up(spark, follow: str, last_close: int | None = None):
    """Prices of 30 symbols that rise exactly after falling weeks, after BULLISH weeks, or at random."""
    rng = random.Random(2)
    history, summaries = [], []
    for s in range(30):
        close, fell = 1000, rng.random() < 0.5
        for w in range(WEEKS):
            day = FIRST + dt.timedelta(7 * w)
            history += [(f"S{s}", day, 1.0), (f"S{s}", day + dt.timedelta(2), float(close)), (f"S{s}", day + dt.timedelta(3), None)]
            mood = rng.choice(["BULLISH", "BEARISH", "NEUTRAL"])
            summaries.append((f"S{s}", f"{day} to {day + dt.timedelta(4)}", day + dt.timedelta(5), mood))
            up = {"prices": fell, "brokers": mood == "BULLISH", "nothing": rng.random() < 0.5}[follow]
            close, fell = close + (9 if up else -9), not up
    if last_close is not None:
        history = [h if h[1] < FIRST + dt.timedelta(7 * (WEEKS - 1)) else (h[0], h[1], float(last_close)) for h in history]
    history.append((None, FIRST, 5.0))
    table = spark.createDataFrame(history, "stock_symbol string, trade_date date, closing_price double")
    return table.withColumn("closing_price", table.closing_price.cast("decimal(18,4)")), spark.createDataFrame(
        summaries, "symbol string, period_range string, scraped_date date, sentiment_status string"
    )


@pytest.mark.parametrize("follow", ["prices", "brokers", "nothing"])
def test_forecasts_follow_the_rule(spark, tmp_path, follow):
    history, summaries = made_up(spark, follow)
    found = weekly_direction_forecast(spark, history, summaries, f"{tmp_path}/a").collect()
    assert {r.week_start for r in found} == {FIRST + dt.timedelta(7 * w) for w in range(16, 20)} and len(found) == 120
    assert all((r.rose is None) == (r.week_start == FIRST + dt.timedelta(7 * 19)) and r.close > 1 for r in found)
    if follow == "nothing":
        assert all(0.4 < r.rise_probability < 0.6 for r in found)
    else:
        assert all((r.rise_probability > 0.5) == r.rose for r in found if r.rose is not None)

    # Later prices change neither the model nor earlier forecasts, and the stored model gives the same ones.
    changed, _ = made_up(spark, follow, last_close=7)
    again = weekly_direction_forecast(spark, changed, summaries, f"{tmp_path}/b").collect()
    early = {(r.symbol, r.week_start): r.rise_probability for r in found if r.week_start < FIRST + dt.timedelta(7 * 19)}
    assert early == {(r.symbol, r.week_start): r.rise_probability for r in again if (r.symbol, r.week_start) in early}
    stored = forecast_direction(LogisticRegressionModel.load(model_path(f"{tmp_path}/a")), weekly_cases(history, summaries))
    assert early.items() <= {(r.symbol, r.week_start): r.rise_probability for r in stored.collect()}.items()


def test_short_and_empty_histories(spark, tmp_path):
    history, summaries = made_up(spark, "nothing")
    one_week = history.where(history.trade_date < FIRST + dt.timedelta(7))
    assert {r.rise_probability for r in weekly_direction_forecast(spark, one_week, summaries, f"{tmp_path}/a").collect()} == {0.5}
    assert weekly_direction_forecast(spark, history.limit(0), summaries.limit(0), f"{tmp_path}/b").count() == 0


def test_query_covers_the_newest_weeks(spark, small_dir):
    found = queries.weekly_direction_forecast(spark, small_dir).collect()
    assert len({(r.symbol, r.week_start) for r in found}) == len(found) > 0
    assert all(r.symbol is not None and 0 <= r.rise_probability <= 1 for r in found)
