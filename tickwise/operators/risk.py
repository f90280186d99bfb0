"""How strongly each symbol moves with the market, and how deep and long its worst fall was."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.quotes import QUOTE_HISTORY_WITH_TEXT_SQL


def market_sensitivity(history: DataFrame) -> DataFrame:
    """``stock_symbol, trading_days, beta, market_correlation`` against the mean return of each date.

    Both figures are NULL unless the symbol's and the market's returns vary. The
    correlation is written out, as ``corr`` fails on a symbol whose returns are all equal.
    """
    market = history.groupBy(F.col("trade_date").alias("_date")).agg(F.avg(F.col("percent_change").cast("double")).alias("_market"))
    rows = history.where("stock_symbol is not null").join(market, F.col("trade_date") == F.col("_date"))
    own = F.col("percent_change").cast("double")
    both = F.when(own.isNotNull(), F.col("_market"))
    varies = (F.min(own) < F.max(own)) & (F.min(both) < F.max(both))
    covariance, spread = F.covar_samp(own, both), F.stddev_samp(own) * F.stddev_samp(both)
    return rows.groupBy("stock_symbol").agg(
        F.count_distinct("trade_date").alias("trading_days"),
        F.when(varies, F.try_divide(covariance, F.var_samp(both))).alias("beta"),
        F.when(varies, F.try_divide(covariance, spread)).alias("market_correlation"),
    )


def worst_falls(history: DataFrame) -> DataFrame:
    """``stock_symbol, max_drawdown_pct, peak_date, trough_date, recovery_date`` of symbols with a close above 0.

    Without any fall the drawdown is 0 and the dates are NULL. ``history`` needs the
    stamps' raw text, ``as_of_text``, which orders rows of one day. Windows hold one
    symbol's days.
    """
    symbol = Window.partitionBy("stock_symbol")
    order = symbol.orderBy("trade_date", F.col("as_of_text").asc_nulls_first())
    rows = history.where("stock_symbol is not null and closing_price > 0").select("stock_symbol", "trade_date", "as_of_text", "closing_price")
    rows = rows.withColumn("n", F.row_number().over(order))
    peak = F.max(F.struct("closing_price", "n", "trade_date")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("peak", peak)
    fall = (F.col("closing_price").cast("double") / F.col("peak.closing_price").cast("double") - 1) * 100
    worst = F.min(F.struct(fall.alias("fall"), "n", "trade_date", "peak")).over(symbol)
    rows = rows.withColumn("worst", worst)
    recovered = (F.col("n") > F.col("worst.n")) & (F.col("closing_price") >= F.col("worst.peak.closing_price"))
    found = rows.groupBy("stock_symbol").agg(F.first("worst").alias("worst"), F.min(F.when(recovered, F.col("trade_date"))).alias("recovery"))
    fell = F.col("worst.fall") < 0
    return found.select(
        "stock_symbol",
        F.col("worst.fall").alias("max_drawdown_pct"),
        F.when(fell, F.col("worst.peak.trade_date")).alias("peak_date"),
        F.when(fell, F.col("worst.trade_date")).alias("trough_date"),
        F.when(fell, F.col("recovery")).alias("recovery_date"),
    )


def stock_risk_profile(history: DataFrame) -> DataFrame:
    """One row for each symbol: its sensitivity to the market and its worst fall."""
    return market_sensitivity(history).join(worst_falls(history), "stock_symbol", "left")


# Reference SQL (DuckDB) over the raw ``quote_feed`` table.

STOCK_RISK_PROFILE_SQL = f"""
WITH history AS ({QUOTE_HISTORY_WITH_TEXT_SQL}),
returns AS (
  SELECT stock_symbol, trade_date, CAST(percent_change AS DOUBLE) AS x,
    CASE WHEN percent_change IS NOT NULL THEN avg(CAST(percent_change AS DOUBLE)) OVER (PARTITION BY trade_date) END AS m
  FROM history
),
market AS (
  SELECT stock_symbol, count(DISTINCT trade_date) AS trading_days,
    CASE WHEN min(x) < max(x) AND min(m) < max(m) THEN covar_samp(x, m) / var_samp(m) END AS beta,
    CASE WHEN min(x) < max(x) AND min(m) < max(m) THEN corr(x, m) END AS market_correlation
  FROM returns WHERE stock_symbol IS NOT NULL GROUP BY stock_symbol
),
closes AS (
  SELECT stock_symbol, trade_date, closing_price AS c, row_number() OVER w AS n, max(closing_price) OVER w AS top
  FROM history WHERE stock_symbol IS NOT NULL AND closing_price > 0
  WINDOW w AS (PARTITION BY stock_symbol ORDER BY trade_date, as_of_text ROWS UNBOUNDED PRECEDING)
),
troughs AS (
  SELECT *, (CAST(c AS DOUBLE) / CAST(top AS DOUBLE) - 1) * 100 AS fall FROM closes
  QUALIFY row_number() OVER (PARTITION BY stock_symbol ORDER BY CAST(c AS DOUBLE) / CAST(top AS DOUBLE), n) = 1
)
SELECT m.stock_symbol, trading_days, beta, market_correlation, fall AS max_drawdown_pct,
  CASE WHEN fall < 0 THEN (SELECT arg_max(trade_date, n) FROM closes p WHERE p.stock_symbol = t.stock_symbol AND p.n < t.n AND p.c = t.top) END AS peak_date,
  CASE WHEN fall < 0 THEN trade_date END AS trough_date,
  CASE WHEN fall < 0 THEN (SELECT arg_min(trade_date, n) FROM closes p WHERE p.stock_symbol = t.stock_symbol AND p.n > t.n AND p.c >= t.top) END AS recovery_date
FROM market m LEFT JOIN troughs t ON t.stock_symbol = m.stock_symbol
"""
