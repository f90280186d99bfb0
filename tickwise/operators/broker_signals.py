"""What broker flows say about prices: accumulation, a test of the weekly sentiment, and trading profit.

All three start from the positions or summaries of each symbol-week's newest
scrape. A symbol-week holds at most one row per listed broker, so windows over a
broker's weeks in a symbol stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.numbers import percent_change
from tickwise.functions.times import period_bounds
from tickwise.operators.brokers import ALL_NET_POSITIONS_SQL, BROKER_HISTORY_SQL
from tickwise.operators.quotes import QUOTE_HISTORY_SQL

WEEK = 7


def newest_scrape(rows: DataFrame) -> DataFrame:
    """Rows of each (symbol, period_range)'s greatest ``scraped_date``."""
    newest = F.max("scraped_date").over(Window.partitionBy("symbol", "period_range"))
    return rows.withColumn("_newest", newest).where(F.col("scraped_date") == F.col("_newest")).drop("_newest")


def broker_accumulation(positions: DataFrame) -> DataFrame:
    """Each broker's net position in each symbol, added up week by week.

    ``accumulated_qty`` covers this and all earlier weeks. ``streak_weeks`` counts
    the successive weeks up to this one in which the broker bought (or sold) more
    than the opposite; a week without a row ends a streak but not the accumulation,
    and a net of 0 has no streak.
    """
    week, _ = period_bounds(F.col("period_range"))
    rows = newest_scrape(positions).select("symbol", "broker_id", "period_range", week.alias("week_start"), "net_qty")
    weeks = Window.partitionBy("symbol", "broker_id").orderBy("week_start")
    so_far = weeks.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    side = F.signum("net_qty")
    goes_on = (F.lag("week_start").over(weeks) == F.date_sub("week_start", WEEK)) & (F.lag(side).over(weeks) == side)
    rows = rows.withColumn("accumulated_qty", F.sum("net_qty").over(so_far)).withColumn("_starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    rows = rows.withColumn("_streak", F.sum("_starts").over(weeks.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    length = F.row_number().over(Window.partitionBy("symbol", "broker_id", "_streak").orderBy("week_start"))
    return rows.select("symbol", "broker_id", "period_range", "week_start", "net_qty", "accumulated_qty", F.when(side != 0, length).otherwise(0).alias("streak_weeks"))


def daily_closes(history: DataFrame) -> DataFrame:
    """``symbol, trade_date, close``: the greatest close of each symbol on each day that has one."""
    closes = history.where(F.col("stock_symbol").isNotNull() & F.col("closing_price").isNotNull())
    return closes.groupBy(F.col("stock_symbol").alias("symbol"), "trade_date").agg(F.max("closing_price").alias("close"))


def _latest_close(rows: DataFrame, closes: DataFrame, start: Column, end: Column, name: str) -> DataFrame:
    """Add ``name``, the symbol's close on the latest day from ``start`` to ``end`` that has one, or NULL.

    The few days of a period are looked up by equality, so no range join is needed.
    """
    days = F.when(start <= end, F.sequence(start, end))
    asked = rows.select("symbol", "period_range", F.explode(days).alias("trade_date"))
    found = asked.join(closes, ["symbol", "trade_date"]).groupBy("symbol", "period_range").agg(F.max_by("close", "trade_date").alias(name))
    return rows.join(found, ["symbol", "period_range"], "left")


def broker_sentiment_backtest(summaries: DataFrame, history: DataFrame) -> DataFrame:
    """How prices moved in the week after each weekly sentiment, by sentiment.

    A signal is a symbol-week's newest summary. Its return runs from the last close
    of that week to the last close of the next one; signals without both, or with
    an entry of 0, are not evaluated. The excess is the return minus the mean of all
    signals evaluated in the same week, which takes out the market's own move.
    """
    signals = newest_scrape(summaries).select("symbol", "period_range", "sentiment_status")
    closes = daily_closes(history)
    start, end = period_bounds(F.col("period_range"))
    priced = _latest_close(signals, closes, start, end, "entry")
    priced = _latest_close(priced, closes, F.date_add(start, WEEK), F.date_add(end, WEEK), "exit")
    moved = priced.select("period_range", "sentiment_status", percent_change(F.col("exit"), F.col("entry")).alias("return"))
    market = moved.groupBy("period_range").agg(F.avg("return").alias("market"))
    return (
        moved.join(market, "period_range")
        .groupBy("sentiment_status")
        .agg(
            F.count(F.lit(1)).alias("signals"),
            F.count("return").alias("evaluated"),
            F.avg("return").alias("mean_return_pct"),
            F.avg(F.col("return") - F.col("market")).alias("mean_excess_pct"),
            (100 * F.avg((F.col("return") > 0).cast("double"))).alias("up_share_pct"),
        )
    )


def broker_trading_profit(positions: DataFrame, history: DataFrame) -> DataFrame:
    """What the clients of each broker have gained or lost on their weekly trades so far.

    Trades of a week are valued at the symbol's mean price of that week (turnover
    over volume) and compared with its last close. Positions without both prices
    count in ``positions`` only.
    """
    start, end = period_bounds(F.col("period_range"))
    held = newest_scrape(positions)
    traded = history.where("stock_symbol is not null and amount is not null and volume is not null")
    traded = traded.groupBy(F.col("stock_symbol").alias("symbol"), "trade_date").agg(F.sum("amount").alias("amount"), F.sum("volume").alias("volume"))
    weeks = held.select("symbol", "period_range").distinct()
    days = weeks.select("symbol", "period_range", F.explode(F.when(start <= end, F.sequence(start, end))).alias("trade_date"))
    totals = days.join(traded, ["symbol", "trade_date"]).groupBy("symbol", "period_range").agg(F.sum("amount").alias("amount"), F.sum("volume").alias("volume"))
    prices = totals.select("symbol", "period_range", F.try_divide(F.col("amount").cast("double"), F.col("volume").cast("double")).alias("week_price"))
    last = daily_closes(history).groupBy("symbol").agg(F.max_by("close", "trade_date").cast("double").alias("last_price"))
    valued = held.join(prices, ["symbol", "period_range"], "left").join(last, "symbol", "left")
    priced = F.col("week_price").isNotNull() & F.col("last_price").isNotNull()
    turnover = F.when(priced, (F.col("buy_qty") + F.col("sell_qty")) * F.col("week_price"))
    profit = F.when(priced, F.col("net_qty") * (F.col("last_price") - F.col("week_price")))
    totals = valued.groupBy("broker_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(priced).alias("priced"),
        F.coalesce(F.sum(turnover), F.lit(0.0)).alias("turnover"),
        F.coalesce(F.sum(profit), F.lit(0.0)).alias("profit"),
    )
    return totals.withColumn("profit_pct", F.try_divide(100 * F.col("profit"), F.col("turnover")))


# Reference SQL (DuckDB) over the raw tables.

_NEWEST_SQL = "QUALIFY scraped_date = max(scraped_date) OVER (PARTITION BY symbol, period_range)"
_START_SQL, _END_SQL = ("CAST(regexp_extract(period_range, '(\\d{4}-\\d{2}-\\d{2}) to (\\d{4}-\\d{2}-\\d{2})', %d) AS DATE)" % i for i in (1, 2))

BROKER_ACCUMULATION_SQL = f"""
WITH positions AS ({ALL_NET_POSITIONS_SQL}),
newest AS (SELECT *, {_START_SQL} AS week_start FROM (SELECT * FROM positions {_NEWEST_SQL})),
flagged AS (
  SELECT *, coalesce(lag(week_start) OVER w = week_start - 7 AND lag(sign(net_qty)) OVER w = sign(net_qty), false) AS goes_on
  FROM newest WINDOW w AS (PARTITION BY symbol, broker_id ORDER BY week_start)
),
runs AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY symbol, broker_id ORDER BY week_start) AS run FROM flagged)
SELECT symbol, broker_id, period_range, week_start, net_qty,
  CAST(sum(net_qty) OVER (PARTITION BY symbol, broker_id ORDER BY week_start) AS BIGINT) AS accumulated_qty,
  CAST(CASE WHEN net_qty = 0 THEN 0 ELSE row_number() OVER (PARTITION BY symbol, broker_id, run ORDER BY week_start) END AS INTEGER) AS streak_weeks
FROM runs
"""

_CLOSES_SQL = """SELECT stock_symbol, trade_date, max(closing_price) AS close FROM history
  WHERE closing_price IS NOT NULL GROUP BY stock_symbol, trade_date"""

BROKER_SENTIMENT_BACKTEST_SQL = f"""
WITH history AS ({QUOTE_HISTORY_SQL}),
closes AS ({_CLOSES_SQL}),
signals AS (SELECT *, {_START_SQL} AS s, {_END_SQL} AS e FROM (SELECT * FROM ({BROKER_HISTORY_SQL}) {_NEWEST_SQL})),
priced AS (
  SELECT period_range, sentiment_status,
    (SELECT arg_max(close, trade_date) FROM closes WHERE stock_symbol = symbol AND trade_date BETWEEN s AND e) AS entry,
    (SELECT arg_max(close, trade_date) FROM closes WHERE stock_symbol = symbol AND trade_date BETWEEN s + 7 AND e + 7) AS exit
  FROM signals
),
moved AS (SELECT *, CASE WHEN entry <> 0 THEN (CAST(exit AS DOUBLE) / CAST(entry AS DOUBLE) - 1) * 100 END AS ret FROM priced),
excess AS (SELECT *, ret - avg(ret) OVER (PARTITION BY period_range) AS ex FROM moved)
SELECT sentiment_status, count(*) AS signals, count(ret) AS evaluated, avg(ret) AS mean_return_pct, avg(ex) AS mean_excess_pct,
  100 * avg(CASE WHEN ret > 0 THEN 1.0 WHEN ret <= 0 THEN 0.0 END) AS up_share_pct
FROM excess GROUP BY sentiment_status
"""

BROKER_TRADING_PROFIT_SQL = f"""
WITH history AS ({QUOTE_HISTORY_SQL}),
closes AS ({_CLOSES_SQL}),
positions AS (SELECT *, {_START_SQL} AS s, {_END_SQL} AS e FROM (SELECT * FROM ({ALL_NET_POSITIONS_SQL}) {_NEWEST_SQL})),
weeks AS (
  SELECT p.symbol, p.period_range, CAST(sum(h.amount) AS DOUBLE) / nullif(CAST(sum(h.volume) AS DOUBLE), 0) AS week_price
  FROM (SELECT DISTINCT symbol, period_range, s, e FROM positions) p
  JOIN history h ON h.stock_symbol = p.symbol AND h.trade_date BETWEEN p.s AND p.e AND h.amount IS NOT NULL AND h.volume IS NOT NULL
  GROUP BY p.symbol, p.period_range
),
last_closes AS (SELECT stock_symbol, CAST(arg_max(close, trade_date) AS DOUBLE) AS last_price FROM closes GROUP BY stock_symbol),
valued AS (
  SELECT p.*, CASE WHEN last_price IS NOT NULL THEN week_price END AS price, last_price
  FROM positions p LEFT JOIN weeks w ON w.symbol = p.symbol AND w.period_range = p.period_range LEFT JOIN last_closes l ON l.stock_symbol = p.symbol
)
SELECT *, 100 * profit / nullif(turnover, 0) AS profit_pct FROM (
  SELECT broker_id, count(*) AS positions, count(price) AS priced, coalesce(sum((buy_qty + sell_qty) * price), 0) AS turnover,
    coalesce(sum(net_qty * (last_price - price)), 0) AS profit
  FROM valued GROUP BY broker_id
)
"""
