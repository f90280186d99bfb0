"""Daily reports over the market snapshot (or, per date, over the history).

Every leaderboard breaks ties by ascending symbol then company name (binary
order, NULLs last) and finally by ``stock_date_key``, so results are
deterministic however the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.numbers import PRICE_TYPE, exact_mean, safe_ratio
from tickwise.functions.sql import exact_mean_sql, rounded_ratio_sql
from tickwise.operators.companies import COMPANY_DIMENSION_SQL
from tickwise.operators.quotes import QUOTE_HISTORY_SQL, QUOTE_SNAPSHOT_SQL
from tickwise.operators.ranking import symbol_tiebreak, top_k, top_k_per_group, two_sided


def market_summary_by_date(quotes: DataFrame) -> DataFrame:
    """Per trade date: distinct symbols, volume, turnover, mean return, gainers, losers.

    Sums are 0 when every value is NULL; gainers and losers count rows.
    One partial aggregate per map task, then one small shuffle by date.
    """
    pc = F.col("percent_change")
    return quotes.groupBy("trade_date").agg(
        F.countDistinct("stock_symbol").alias("total_stocks"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("total_volume"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,4)").alias("total_amount"),
        exact_mean(pc, 6).alias("avg_return"),
        F.count_if(pc > 0).alias("gainers"),
        F.count_if(pc < 0).alias("losers"),
    )


def daily_market_summary(snapshot: DataFrame) -> DataFrame:
    """Market summary of the snapshot, one row per trade date present."""
    return market_summary_by_date(snapshot)


def daily_market_summary_series(history: DataFrame) -> DataFrame:
    """The daily market summary for every trade date of the history: market breadth over time."""
    return market_summary_by_date(history)


def _change_columns(df: DataFrame) -> DataFrame:
    return df.withColumn("change_rs", F.col("difference_rs"))


def daily_top_turnover(snapshot: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` symbols with the highest traded amount."""
    order = [F.col("amount").desc(), *symbol_tiebreak("stock_date_key")]
    ranked = top_k(_change_columns(snapshot).where(F.col("amount").isNotNull()), order, n)
    return ranked.select(
        "stock_symbol", "company_name", "trade_date", "amount", "closing_price", "percent_change", "change_rs",
        F.col("rank").cast("int"),
    )


def daily_top_volume(snapshot: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` symbols with the highest traded volume."""
    order = [F.col("volume").desc(), *symbol_tiebreak("stock_date_key")]
    ranked = top_k(_change_columns(snapshot).where(F.col("volume").isNotNull()), order, n)
    return ranked.select(
        "stock_symbol", "company_name", "trade_date", "volume", "closing_price", "percent_change", "change_rs",
        F.col("rank").cast("int"),
    )


def intraday_range(df: DataFrame) -> DataFrame:
    """Add ``true_range`` (high - low) and the unrounded ``_volatility`` (range / previous close * 100)."""
    tr = (F.col("max_price") - F.col("min_price")).cast(PRICE_TYPE)
    return df.withColumn("true_range", tr).withColumn(
        "_volatility", safe_ratio(F.col("true_range"), F.col("previous_closing")) * F.lit(100)
    )


def daily_most_volatile(snapshot: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` symbols with the widest intraday range relative to the previous close.

    Ranked on the unrounded percentage (NULL, from a zero or missing previous
    close, ranks last); the output is rounded to 4 places.
    """
    both = snapshot.where(F.col("max_price").isNotNull() & F.col("min_price").isNotNull())
    order = [F.col("_volatility").desc_nulls_last(), *symbol_tiebreak("stock_date_key")]
    ranked = top_k(intraday_range(both), order, n)
    return ranked.select(
        "stock_symbol", "company_name", "trade_date", "max_price", "min_price", "true_range",
        F.round("_volatility", 4).cast("decimal(38,4)").alias("volatility_pct"),
        "percent_change", "volume", F.col("rank").cast("int"),
    )


_MOVER_COLUMNS = [
    "stock_symbol", "company_name", "trade_date", "previous_closing", "closing_price", "percent_change",
    "change_rs", "volume",
]


def daily_gainers_losers(snapshot: DataFrame, n: int = 10) -> DataFrame:
    """Top and bottom ``n`` symbols by percent change on the newest trade date.

    No sign filter: with fewer than 2n rows a symbol appears on both sides.
    """
    newest = snapshot.select(F.max("trade_date")).scalar()
    day = _change_columns(snapshot).where((F.col("trade_date") == newest) & F.col("percent_change").isNotNull())
    best = [F.col("percent_change").desc(), *symbol_tiebreak("stock_date_key")]
    worst = [F.col("percent_change").asc(), *symbol_tiebreak("stock_date_key")]
    return two_sided(day, best, worst, n).select(*_MOVER_COLUMNS, F.col("rank").cast("int"), "side")


def daily_top_turnover_series(history: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-turnover symbols of every trading day."""
    order = [F.col("amount").desc(), *symbol_tiebreak("stock_date_key")]
    ranked = top_k_per_group(_change_columns(history).where(F.col("amount").isNotNull()), ["trade_date"], order, n)
    return ranked.select(
        "trade_date", F.col("rank").cast("int"), "stock_symbol", "company_name", "amount", "closing_price",
        "percent_change", "change_rs",
    )


def daily_gainers_losers_series(history: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best and worst symbols by percent change on every trading day."""
    day = _change_columns(history).where(F.col("percent_change").isNotNull())
    best = [F.col("percent_change").desc(), *symbol_tiebreak("stock_date_key")]
    worst = [F.col("percent_change").asc(), *symbol_tiebreak("stock_date_key")]
    return two_sided(day, best, worst, n, group=["trade_date"]).select(
        "trade_date", "side", F.col("rank").cast("int"), "stock_symbol", "company_name", "previous_closing",
        "closing_price", "percent_change", "change_rs", "volume",
    )


def companies_not_traded(companies: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Companies whose symbol is NOT IN the snapshot's symbols, with SQL NOT IN semantics.

    One NULL snapshot symbol empties the result; a company with a NULL symbol is
    returned only when the snapshot is empty. Built as a plain anti join plus two
    scalar existence checks, so the planner may shuffle instead of broadcasting
    the symbol list when it is large.
    """
    symbols = snapshot.select("stock_symbol")
    has_null = symbols.where(F.col("stock_symbol").isNull()).exists()
    is_empty = ~symbols.exists()
    traded = symbols.where(F.col("stock_symbol").isNotNull()).distinct()
    remaining = companies.join(traded, on="stock_symbol", how="left_anti")
    keep = ~has_null & (F.col("stock_symbol").isNotNull() | is_empty)
    return remaining.where(keep).select(*companies.columns)


def companies_outside_ordinary_market(companies: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The not-traded companies with only their identifying and sector columns."""
    return companies_not_traded(companies, snapshot).select(
        "company_id", "source_company_id", "company_name", "stock_symbol", "sector_id", "sector_name"
    )


# Reference SQL (DuckDB) over the raw tables.

def _over_snapshot(select: str) -> str:
    return f"WITH snapshot AS ({QUOTE_SNAPSHOT_SQL})\n{select}"


def _over_history(select: str) -> str:
    return f"WITH history AS ({QUOTE_HISTORY_SQL})\n{select}"


_TIES_SQL = "stock_symbol ASC NULLS LAST, company_name ASC NULLS LAST, stock_date_key ASC"


def _summary_sql(table: str) -> str:
    return f"""
SELECT trade_date,
  count(DISTINCT stock_symbol) AS total_stocks,
  CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)) AS total_amount,
  {exact_mean_sql('percent_change', 4, 6)} AS avg_return,
  count(*) FILTER (WHERE percent_change > 0) AS gainers,
  count(*) FILTER (WHERE percent_change < 0) AS losers
FROM {table} GROUP BY trade_date
"""


def _top_sql(table: str, cols: str, value: str, n: int = 10) -> str:
    return f"""
SELECT * FROM (
  SELECT {cols},
    CAST(row_number() OVER (ORDER BY {value} DESC, {_TIES_SQL}) AS INTEGER) AS rank
  FROM {table} WHERE {value} IS NOT NULL
) WHERE rank <= {n}
"""


DAILY_MARKET_SUMMARY_SQL = _over_snapshot(_summary_sql("snapshot"))
DAILY_MARKET_SUMMARY_SERIES_SQL = _over_history(_summary_sql("history"))

DAILY_TOP_TURNOVER_SQL = _over_snapshot(
    _top_sql(
        "snapshot",
        "stock_symbol, company_name, trade_date, amount, closing_price, percent_change, difference_rs AS change_rs",
        "amount",
    )
)

DAILY_TOP_VOLUME_SQL = _over_snapshot(
    _top_sql(
        "snapshot",
        "stock_symbol, company_name, trade_date, volume, closing_price, percent_change, difference_rs AS change_rs",
        "volume",
    )
)

VOLATILITY_ROWS_SQL = f"""
SELECT *, CAST(max_price - min_price AS DECIMAL(18,4)) AS true_range,
  CASE WHEN previous_closing <> 0 THEN CAST(max_price - min_price AS DOUBLE) * 100 / CAST(previous_closing AS DOUBLE) END AS _v,
  {rounded_ratio_sql('(max_price - min_price) * 1000000', 'previous_closing * 10000', 4)} AS _v4
FROM {{table}} WHERE max_price IS NOT NULL AND min_price IS NOT NULL
"""

DAILY_MOST_VOLATILE_SQL = _over_snapshot(f"""
SELECT stock_symbol, company_name, trade_date, max_price, min_price, true_range,
  _v4 AS volatility_pct, percent_change, volume, rank
FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY _v DESC NULLS LAST, {_TIES_SQL}) AS INTEGER) AS rank
  FROM ({VOLATILITY_ROWS_SQL.format(table='snapshot')})
) WHERE rank <= 10
""")

_MOVER_SQL = (
    "stock_symbol, company_name, trade_date, previous_closing, closing_price, percent_change, "
    "difference_rs AS change_rs, volume"
)

DAILY_GAINERS_LOSERS_SQL = _over_snapshot(f"""
, day AS (SELECT * FROM snapshot WHERE trade_date = (SELECT max(trade_date) FROM snapshot) AND percent_change IS NOT NULL)
SELECT * FROM (
  SELECT {_MOVER_SQL}, CAST(row_number() OVER (ORDER BY percent_change DESC, {_TIES_SQL}) AS INTEGER) AS rank, 'gainer' AS side FROM day
) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT {_MOVER_SQL}, CAST(row_number() OVER (ORDER BY percent_change ASC, {_TIES_SQL}) AS INTEGER) AS rank, 'loser' AS side FROM day
) WHERE rank <= 10
""").replace("\n\n, day AS", "\n, day AS").replace(")\n, day AS", "),\nday AS")

DAILY_TOP_TURNOVER_SERIES_SQL = _over_history(f"""
SELECT trade_date, rank, stock_symbol, company_name, amount, closing_price, percent_change, change_rs FROM (
  SELECT *, difference_rs AS change_rs,
    CAST(row_number() OVER (PARTITION BY trade_date ORDER BY amount DESC, {_TIES_SQL}) AS INTEGER) AS rank
  FROM history WHERE amount IS NOT NULL
) WHERE rank <= 10
""")

DAILY_GAINERS_LOSERS_SERIES_SQL = _over_history(f"""
SELECT trade_date, side, rank, stock_symbol, company_name, previous_closing, closing_price, percent_change, change_rs, volume FROM (
  SELECT *, difference_rs AS change_rs, 'gainer' AS side,
    CAST(row_number() OVER (PARTITION BY trade_date ORDER BY percent_change DESC, {_TIES_SQL}) AS INTEGER) AS rank
  FROM history WHERE percent_change IS NOT NULL
) WHERE rank <= 10
UNION ALL
SELECT trade_date, side, rank, stock_symbol, company_name, previous_closing, closing_price, percent_change, change_rs, volume FROM (
  SELECT *, difference_rs AS change_rs, 'loser' AS side,
    CAST(row_number() OVER (PARTITION BY trade_date ORDER BY percent_change ASC, {_TIES_SQL}) AS INTEGER) AS rank
  FROM history WHERE percent_change IS NOT NULL
) WHERE rank <= 10
""")

def _not_traded_sql(columns: str) -> str:
    return f"""
WITH companies AS ({COMPANY_DIMENSION_SQL}),
snapshot AS ({QUOTE_SNAPSHOT_SQL})
SELECT {columns} FROM companies WHERE stock_symbol NOT IN (SELECT stock_symbol FROM snapshot)
"""


COMPANIES_NOT_TRADED_SQL = _not_traded_sql("*")
COMPANIES_OUTSIDE_ORDINARY_MARKET_SQL = _not_traded_sql(
    "company_id, source_company_id, company_name, stock_symbol, sector_id, sector_name"
)


def sector_breadth(history: DataFrame, companies: DataFrame) -> DataFrame:
    """Market breadth per trade date and sector: symbols, gainers, losers, turnover, mean return.

    Each history row takes the sector of its symbol in the company table;
    symbols the table does not list fall in a NULL sector. The company table
    holds one row per listed company, and adaptive execution broadcasts it
    once it has measured it.
    """
    sectors = companies.where(F.col("stock_symbol").isNotNull()).groupBy("stock_symbol").agg(
        F.min("sector_id").alias("sector_id")
    )
    pc = F.col("percent_change")
    return (
        history.join(sectors, "stock_symbol", "left")
        .groupBy("trade_date", "sector_id")
        .agg(
            F.countDistinct("stock_symbol").alias("symbols"),
            F.count_if(pc > 0).alias("gainers"),
            F.count_if(pc < 0).alias("losers"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,4)").alias("turnover"),
            exact_mean(pc, 6).alias("avg_return"),
        )
    )


SECTOR_BREADTH_SQL = f"""
WITH history AS ({QUOTE_HISTORY_SQL}),
companies AS ({COMPANY_DIMENSION_SQL}),
sectors AS (SELECT stock_symbol, min(sector_id) AS sector_id FROM companies WHERE stock_symbol IS NOT NULL GROUP BY stock_symbol)
SELECT h.trade_date, s.sector_id, count(DISTINCT h.stock_symbol) AS symbols,
  count(*) FILTER (WHERE h.percent_change > 0) AS gainers, count(*) FILTER (WHERE h.percent_change < 0) AS losers,
  CAST(coalesce(sum(h.amount), 0) AS DECIMAL(38,4)) AS turnover,
  {exact_mean_sql('h.percent_change', 4, 6)} AS avg_return
FROM history h LEFT JOIN sectors s ON h.stock_symbol = s.stock_symbol
GROUP BY h.trade_date, s.sector_id
"""
