"""Forecasts of whether each symbol's price will rise over the coming week.

A case is a symbol-week with a close. What is known at its end (the direction of
this week and the one before, and the brokers' sentiment) falls into a few dozen
combinations, so the model learns from one row for each of them, however many
symbols and weeks there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.times import period_bounds
from tickwise.operators.broker_signals import WEEK, daily_closes

SIGNALS = ["move", "move_before", "sentiment"]
#: Shares of the history's weeks: to learn from, and to fit trial models on that the weeks between test.
LEARNED, FITTED = 0.8, 0.6
#: From a nearly constant forecast to one that follows the signals freely.
PENALTIES = (100.0, 0.1, 0.001)
#: A weaker penalty must lower the loss by more than this share.
WORTH = 0.02


def week_of(day: Column) -> Column:
    """The Sunday that a date's week starts on."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def week_at(history: DataFrame, share: float) -> dt.date:
    """Start of the last of the first ``share`` of the history's weeks; a date before all weeks if that is none."""
    weeks = F.sort_array(F.collect_set(week_of(F.col("trade_date"))))  # a few dozen for each year
    found = history.select(weeks.alias("w")).select(F.get("w", F.floor(F.size("w") * F.lit(share) + 1e-9).cast("int") - 1)).first()
    return found[0] or dt.date(1000, 1, 1)


def weekly_cases(history: DataFrame, summaries: DataFrame) -> DataFrame:
    """``symbol, week_start, close, rose`` and the signals known at the end of each symbol-week.

    The close is that of the week's latest day having one. ``rose`` compares the next
    calendar week's close and is NULL without one. Signals are NULL where the week
    before has no close or no broker summary was scraped by the end of the week.
    """
    closes = daily_closes(history).groupBy("symbol", week_of(F.col("trade_date")).alias("week_start")).agg(F.max_by("close", "trade_date").alias("close"))
    weeks = Window.partitionBy("symbol").orderBy("week_start")

    def beside(name: str, step: int) -> Column:
        return F.when(F.lag("week_start", step).over(weeks) == F.date_sub("week_start", WEEK * step), F.lag(name, step).over(weeks))

    cases = closes.withColumns({"rose": beside("close", -1) > F.col("close"), "move": F.signum(F.col("close") - beside("close", 1)).cast("int")})
    cases = cases.withColumn("move_before", beside("move", 1))
    start, _ = period_bounds(F.col("period_range"))
    known = summaries.withColumn("week_start", week_of(start)).where(F.col("scraped_date") < F.date_add("week_start", WEEK))
    moods = known.groupBy("symbol", "week_start").agg(F.max_by("sentiment_status", F.struct("scraped_date", "period_range")).alias("sentiment"))
    return cases.join(moods, ["symbol", "week_start"], "left")


def _with_features(cases: DataFrame) -> DataFrame:
    tests = [F.col(c) == value for c in ("move", "move_before") for value in (-1, 1)]
    tests += [F.col("sentiment") == value for value in ("BULLISH", "BEARISH")]
    tests += [F.col(c).isNotNull() for c in SIGNALS]
    return cases.withColumn("features", array_to_vector(F.array(*(F.coalesce(t, F.lit(False)).cast("double") for t in tests))))


def _with_probability(model: LogisticRegressionModel, cases: DataFrame) -> DataFrame:
    return model.transform(_with_features(cases)).withColumn("rise_probability", vector_to_array("probability")[1])


def train_direction_model(cases: DataFrame, fitted_to: dt.date, learned_to: dt.date) -> LogisticRegressionModel:
    """Logistic regression on the signals of cases whose next week starts by ``learned_to``.

    Symbols move together, so a few odd weeks can make useless signals look good. The
    penalty is therefore chosen on the weeks after ``fitted_to``: the strongest one
    whose log loss is about as low as the lowest. Without any case the forecast is 0.5.
    """
    ends = F.date_add("week_start", WEEK)
    learned = cases.where(F.col("rose").isNotNull() & (ends <= F.lit(learned_to)))
    counts = learned.groupBy(*SIGNALS, F.col("rose").cast("double").alias("label"), (ends > F.lit(fitted_to)).alias("late")).agg(F.count("*").cast("double").alias("weight"))
    # One case without signals that half rose keeps both outcomes possible.
    half = cases.sparkSession.createDataFrame([(None, None, None, label, False, 0.5) for label in (0.0, 1.0)], counts.schema)
    counts = _with_features(counts.union(half)).coalesce(1).checkpoint()

    def fit(rows: DataFrame, penalty: float) -> LogisticRegressionModel:
        return LogisticRegression(weightCol="weight", regParam=penalty).fit(rows)

    def loss(penalty: float) -> float:
        scored = _with_probability(fit(counts.where("not late"), penalty), counts.where("late").drop("features"))
        right = F.when(F.col("label") == 1, F.col("rise_probability")).otherwise(1 - F.col("rise_probability"))
        return scored.agg(F.sum(-F.log(F.greatest(right, F.lit(1e-15))) * F.col("weight"))).first()[0] or 0.0

    losses = {penalty: loss(penalty) for penalty in PENALTIES}
    enough = min(losses.values()) * (1 + WORTH)
    return fit(counts, next(p for p in PENALTIES if losses[p] <= enough))


def forecast_direction(model: LogisticRegressionModel, cases: DataFrame) -> DataFrame:
    """``symbol, week_start, close, rise_probability, rose`` of every case."""
    return _with_probability(model, cases).select("symbol", "week_start", "close", "rise_probability", "rose")
