"""Train the weekly direction model, store it, and forecast the weeks it has not seen."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.forecast import FITTED, LEARNED, forecast_direction, train_direction_model, week_at, weekly_cases


def model_path(warehouse: str) -> str:
    """Where the trained model lies; load it with ``LogisticRegressionModel.load`` to forecast later weeks."""
    return f"{warehouse}/models/weekly_direction"


def weekly_direction_forecast(spark: SparkSession, history: DataFrame, summaries: DataFrame, warehouse: str) -> DataFrame:
    """Learn from the first four fifths of the history's weeks and forecast all cases of the others."""
    history.select("stock_symbol", "trade_date", "closing_price").write.parquet(f"{warehouse}/closes")
    history = spark.read.parquet(f"{warehouse}/closes")
    # Stored, so that the period labels are parsed once for each summary and not for each raw row.
    summaries.select("symbol", "period_range", "scraped_date", "sentiment_status").write.parquet(f"{warehouse}/sentiments")
    summaries = spark.read.parquet(f"{warehouse}/sentiments")
    weekly_cases(history, summaries).write.parquet(f"{warehouse}/weekly_cases")
    cases = spark.read.parquet(f"{warehouse}/weekly_cases")
    learned_to = week_at(history, LEARNED)
    train_direction_model(cases, week_at(history, FITTED), learned_to).write().save(model_path(warehouse))
    model = LogisticRegressionModel.load(model_path(warehouse))
    return forecast_direction(model, cases.where(F.col("week_start") > F.lit(learned_to)))
