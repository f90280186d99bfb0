"""Weekly broker holdings: staging, net positions, buy/sell pressure, top
brokers and sentiment.

Shuffle plan: one exchange of the staged rows on (date, symbol) serves the latest
scrape per broker and side, the per-broker sums, the broker ranking window and the
per-period aggregate. Nothing is sorted or hashed before it, where a task's share of
a well compressed file can be many times larger than a shuffle partition. A
symbol-week holds at most one row per listed broker and period, so no window
partition grows with the market.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.numbers import percent_change
from tickwise.functions.partitions import deal_out
from tickwise.functions.sql import rounded_ratio_sql
from tickwise.functions.times import parse_scrape_time, period_bounds
from tickwise.operators.quotes import QUOTE_HISTORY_SQL

POSITION_KEYS = ["scraped_date", "symbol", "broker_id", "period_range"]
WEEK_KEYS = ["scraped_date", "symbol", "period_range"]
TOP_BROKERS = 3
TOP_BROKER_COLUMNS = [f"rank_{i}_{kind}" for kind in ("buyer", "dumper") for i in range(1, TOP_BROKERS + 1)]
SUMMARY_COLUMNS = [
    "scraped_date",
    "period_range",
    "symbol",
    "total_buy_qty",
    "total_sell_qty",
    "weekly_buy_pressure_pct",
    "weekly_sell_pressure_pct",
    *TOP_BROKER_COLUMNS,
    "sentiment_status",
]


def stage_broker_holdings(raw: DataFrame, incremental: bool = False) -> DataFrame:
    """Rename, make quantities whole and positive, parse the scrape time and date.

    ``quantity`` is the absolute value rounded half away from zero (2.5 gives 3).
    With ``incremental`` only rows of the newest scrape date are returned; the
    scrape time's text begins with that date, which the file scan can filter on.
    """
    if incremental:
        newest = raw.select(F.max(F.to_date(parse_scrape_time(F.col("scraped_at"))))).first()[0]
        raw = raw.where(F.col("scraped_at").startswith(newest.isoformat()) if newest else F.lit(False))
    staged = raw.select(
        F.col("broker").alias("broker_id"),
        F.round(F.abs(F.col("quantity")), 0).cast("bigint").alias("quantity"),
        F.col("type").alias("transaction_type"),
        F.col("symbol"),
        F.col("period_range"),
        parse_scrape_time(F.col("scraped_at")).alias("scraped_at"),
    )
    return staged.withColumn("scraped_date", F.to_date(F.col("scraped_at")))


def net_positions(staged: DataFrame, newest_only: bool = True) -> DataFrame:
    """Net buy and sell quantity per (scrape date, symbol, broker, period).

    Per side as stored (so 'Buy' and 'buy' are separate sides here) the row with
    the greatest ``scraped_at`` wins, ties to the smallest quantity, NULL last.
    The sums then normalise the side (lower-case, trimmed): NULL quantities and
    unknown sides add 0. ``newest_only`` keeps the newest scrape date only.

    Both steps run on rows dealt by (date, symbol), which also serves everything
    computed for a symbol-week.
    """
    rows = staged
    if newest_only:
        rows = staged.where(F.col("scraped_date") == staged.select(F.max("scraped_date")).scalar())
    side_key = [*POSITION_KEYS, "transaction_type"]
    # Greatest scrape time first, then a non-NULL quantity, then the smallest one.
    latest = F.max(
        F.struct(
            F.col("scraped_at").alias("at"),
            F.col("quantity").isNotNull().alias("has_qty"),
            F.negative(F.col("quantity")).alias("neg_qty"),
        )
    )
    picked = deal_out(rows, rows, "scraped_date", "symbol").groupBy(*side_key).agg(latest.alias("_pick")).select(
        *side_key, F.negative(F.col("_pick.neg_qty")).alias("quantity")
    )
    side = F.lower(F.trim(F.col("transaction_type")))
    qty = F.coalesce(F.col("quantity"), F.lit(0).cast("bigint"))
    buy = F.sum(F.when(side == "buy", qty).otherwise(F.lit(0).cast("bigint")))
    sell = F.sum(F.when(side == "sell", qty).otherwise(F.lit(0).cast("bigint")))
    return (
        picked.groupBy(*POSITION_KEYS)
        .agg(buy.cast("bigint").alias("buy_qty"), sell.cast("bigint").alias("sell_qty"))
        .withColumn("net_qty", (F.col("buy_qty") - F.col("sell_qty")).cast("bigint"))
    )


def _pressure(buy: Column, total: Column) -> Column:
    share = buy.cast("decimal(20,0)") * F.lit(100) / total.cast("decimal(20,0)")
    return F.when(total != 0, F.round(share, 2)).cast("decimal(38,2)")


def broker_pressure(positions: DataFrame) -> DataFrame:
    """Weekly buy and sell totals per symbol and their percentage shares (NULL for zero volume)."""
    totals = positions.groupBy(*WEEK_KEYS).agg(
        F.sum("buy_qty").cast("bigint").alias("total_buy_qty"),
        F.sum("sell_qty").cast("bigint").alias("total_sell_qty"),
    )
    total = F.col("total_buy_qty") + F.col("total_sell_qty")
    return totals.withColumn("weekly_buy_pressure_pct", _pressure(F.col("total_buy_qty"), total)).withColumn(
        "weekly_sell_pressure_pct", _pressure(F.col("total_sell_qty"), total)
    )


def _weekly_totals(positions: DataFrame) -> DataFrame:
    """Totals and the ``rank_..`` labels of each (scrape date, symbol, period).

    Ranks count within (scrape date, symbol), by net quantity, ties by broker then
    period. The three first of a date are among the three first of its periods, so only
    those are compared across periods. Without the labels, a query skips all ranking.
    """
    broker = [F.col("broker_id").isNull().alias("no_broker"), F.col("broker_id").alias("broker")]
    weeks = positions.groupBy(*WEEK_KEYS).agg(
        F.sum("buy_qty").cast("bigint").alias("total_buy_qty"),
        F.sum("sell_qty").cast("bigint").alias("total_sell_qty"),
        F.collect_list(F.struct(F.col("net_qty").alias("order"), *broker)).alias("_by_net"),
    )

    def firsts(falling: bool) -> Column:
        def ranked(r: Column) -> Column:
            order = F.negative(r["order"]) if falling else r["order"]
            return F.struct(order.alias("order"), r["no_broker"].alias("no_broker"), r["broker"].alias("broker"))

        def dated(r: Column) -> Column:
            return F.struct(r["order"], r["no_broker"], r["broker"], F.col("period_range").isNull().alias("no_period"), F.col("period_range").alias("period"))

        return F.transform(F.slice(F.sort_array(F.transform("_by_net", ranked)), 1, TOP_BROKERS), dated)

    group = Window.partitionBy("scraped_date", "symbol")
    labels = {}
    for kind, falling in (("buyer", True), ("dumper", False)):
        tops = F.slice(F.sort_array(F.flatten(F.collect_list(f"_{kind}s").over(group))), 1, TOP_BROKERS)
        weeks = weeks.withColumn(f"_{kind}s", firsts(falling)).withColumn(f"_{kind}s", tops)
        for i in range(1, TOP_BROKERS + 1):
            top = F.get(f"_{kind}s", F.lit(i - 1))
            net = F.negative(top["order"]) if falling else F.abs(top["order"])
            label = F.concat(top["broker"], F.lit(" ("), net.cast("string"), F.lit(")"))
            labels[f"rank_{i}_{kind}"] = F.when(top["period"].eqNullSafe(F.col("period_range")), label)
    return weeks.select(*WEEK_KEYS, "total_buy_qty", "total_sell_qty", *[label.alias(c) for c, label in labels.items()])


def top_brokers(positions: DataFrame) -> DataFrame:
    """The three biggest net buyers and net sellers per symbol-week as 'broker (qty)' text.

    Ranks run within (scrape date, symbol) by net quantity, ties by broker then
    period; each (date, symbol, period) row shows the ranked brokers of its own
    period and NULL for unfilled ranks. No sign filter: a net seller can be a
    top buyer when few brokers traded.
    """
    return _weekly_totals(positions).select(*WEEK_KEYS, *TOP_BROKER_COLUMNS)


def _sentiment(threshold: float) -> Column:
    t = F.lit(Decimal(str(threshold)))
    buy, sell = F.col("total_buy_qty"), F.col("total_sell_qty")
    total = buy + sell
    return (
        F.when((total > 0) & (buy * F.lit(100) >= t * total), "BULLISH")
        .when((total > 0) & (sell * F.lit(100) >= t * total), "BEARISH")
        .otherwise("NEUTRAL")
    )


def weekly_summary(positions: DataFrame, threshold: float = 60) -> DataFrame:
    """Pressure, top brokers and sentiment per (scrape date, symbol, period).

    A week whose key has a NULL part gets NULL broker labels, as an equi-join on the
    keys would.
    Sentiment is BULLISH when the unrounded buy share reaches ``threshold``
    percent, BEARISH when the sell share does, otherwise NEUTRAL.
    """
    keys_present = F.col("scraped_date").isNotNull() & F.col("symbol").isNotNull() & F.col("period_range").isNotNull()
    summary = _weekly_totals(positions).withColumns({c: F.when(keys_present, F.col(c)) for c in TOP_BROKER_COLUMNS})
    total = F.col("total_buy_qty") + F.col("total_sell_qty")
    return (
        summary.withColumn("weekly_buy_pressure_pct", _pressure(F.col("total_buy_qty"), total))
        .withColumn("weekly_sell_pressure_pct", _pressure(F.col("total_sell_qty"), total))
        .withColumn("sentiment_status", _sentiment(threshold))
        .select(*SUMMARY_COLUMNS)
    )


def weekly_broker_summary(raw: DataFrame, threshold: float = 60) -> DataFrame:
    """The weekly broker summary of the newest scrape date of a raw broker table."""
    return weekly_summary(net_positions(stage_broker_holdings(raw, incremental=True), newest_only=False), threshold)


def broker_history_backfill(raw: DataFrame, threshold: float = 60) -> DataFrame:
    """The weekly broker summary of every scrape date, each date computed on its own rows."""
    return weekly_summary(net_positions(stage_broker_holdings(raw), newest_only=False), threshold)


def broker_flow_vs_return(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Each symbol-week's net broker flow next to its price change over the same trading week.

    Flow comes from the symbol-week's newest scrape date. Each flow row is
    expanded to the months of its period label, joined to the history's daily
    closes on (symbol, month) and then filtered by date, so periods of any
    length work without a range join and the flow rows are computed once. The daily closes are one row per
    symbol and day, and AQE broadcasts whichever join side turns out small.
    """
    positions = net_positions(stage_broker_holdings(raw), newest_only=False)
    per_scrape = positions.groupBy("symbol", "period_range", "scraped_date").agg(
        F.count("broker_id").alias("brokers"),  # each broker has one row here
        F.sum("buy_qty").cast("bigint").alias("gross_buy"),
        F.sum("net_qty").cast("bigint").alias("net_flow"),
    )
    newest = Window.partitionBy("symbol", "period_range")
    flows = (
        per_scrape.withColumn("_newest", F.max("scraped_date").over(newest))
        .where(F.col("scraped_date") == F.col("_newest"))
        .drop("_newest")
    )
    start, end = period_bounds(F.col("period_range"))
    months = F.sequence(F.trunc(start, "MM"), F.trunc(end, "MM"), F.expr("interval 1 month"))
    months = F.when(start <= end, months).otherwise(F.array().cast("array<date>"))
    periods = flows.select("*", start.alias("_start"), end.alias("_end"), F.explode_outer(months).alias("_month"))
    stamp = F.struct(F.col("as_of_date"), F.col("stock_date_key"))
    daily = (
        history.where(F.col("stock_symbol").isNotNull())
        .groupBy(F.col("stock_symbol").alias("symbol"), "trade_date")
        .agg(
            F.min_by("closing_price", stamp).alias("_open_close"),
            F.max_by("closing_price", stamp).alias("_last_close"),
            F.lit(True).alias("_present"),
        )
    )
    daily = daily.withColumn("_month", F.trunc("trade_date", "MM"))
    traded = F.when(F.col("_present") & F.col("trade_date").between(F.col("_start"), F.col("_end")), F.col("trade_date"))
    priced = periods.join(daily, ["symbol", "_month"], "left").withColumn("_traded", traded)
    result = priced.groupBy("symbol", "period_range", "scraped_date", "brokers", "gross_buy", "net_flow").agg(
        F.countDistinct("_traded").alias("trading_days"),
        F.min_by("_open_close", F.col("_traded")).alias("first_close"),
        F.max_by("_last_close", F.col("_traded")).alias("last_close"),
    )
    return result.select(
        "symbol",
        "period_range",
        "scraped_date",
        "brokers",
        "gross_buy",
        "net_flow",
        F.col("trading_days").cast("bigint").alias("trading_days"),
        "first_close",
        "last_close",
        percent_change(F.col("last_close"), F.col("first_close")).alias("week_return_pct"),
    )


# Reference SQL (DuckDB) over the raw ``broker_feed`` table.

STAGED_BROKER_SQL = """
SELECT broker AS broker_id, CAST(round(abs(quantity), 0) AS BIGINT) AS quantity, type AS transaction_type,
  symbol, period_range, CAST(scraped_at AS TIMESTAMP) AS scraped_at, CAST(CAST(scraped_at AS TIMESTAMP) AS DATE) AS scraped_date
FROM broker_feed
"""


def _positions_sql(newest_only: bool) -> str:
    where = "WHERE scraped_date = (SELECT max(scraped_date) FROM staged)" if newest_only else ""
    return f"""
WITH staged AS ({STAGED_BROKER_SQL}),
picked AS (
  SELECT * FROM staged {where}
  QUALIFY row_number() OVER (
    PARTITION BY scraped_date, symbol, broker_id, transaction_type, period_range
    ORDER BY scraped_at DESC, quantity ASC NULLS LAST) = 1
)
SELECT scraped_date, symbol, broker_id, period_range, buy_qty, sell_qty, CAST(buy_qty - sell_qty AS BIGINT) AS net_qty
FROM (
  SELECT scraped_date, symbol, broker_id, period_range,
    CAST(sum(CASE WHEN lower(trim(transaction_type)) = 'buy' THEN coalesce(quantity, 0) ELSE 0 END) AS BIGINT) AS buy_qty,
    CAST(sum(CASE WHEN lower(trim(transaction_type)) = 'sell' THEN coalesce(quantity, 0) ELSE 0 END) AS BIGINT) AS sell_qty
  FROM picked GROUP BY scraped_date, symbol, broker_id, period_range
)
"""


NET_POSITIONS_SQL = _positions_sql(True)
ALL_NET_POSITIONS_SQL = _positions_sql(False)

_PRESSURE_SQL = f"""
SELECT scraped_date, symbol, period_range, total_buy_qty, total_sell_qty,
  {rounded_ratio_sql('total_buy_qty * 100', 'total_buy_qty + total_sell_qty', 2)} AS weekly_buy_pressure_pct,
  {rounded_ratio_sql('total_sell_qty * 100', 'total_buy_qty + total_sell_qty', 2)} AS weekly_sell_pressure_pct
FROM (
  SELECT scraped_date, symbol, period_range,
    CAST(sum(buy_qty) AS BIGINT) AS total_buy_qty, CAST(sum(sell_qty) AS BIGINT) AS total_sell_qty
  FROM positions GROUP BY scraped_date, symbol, period_range
)
"""

_RANK_LABELS_SQL = ",\n  ".join(
    [f"max(CASE WHEN _br = {i} THEN broker_id || ' (' || CAST(net_qty AS VARCHAR) || ')' END) AS rank_{i}_buyer" for i in range(1, TOP_BROKERS + 1)]
    + [f"max(CASE WHEN _dr = {i} THEN broker_id || ' (' || CAST(abs(net_qty) AS VARCHAR) || ')' END) AS rank_{i}_dumper" for i in range(1, TOP_BROKERS + 1)]
)

_TOP_BROKERS_SQL = f"""
SELECT scraped_date, symbol, period_range,
  {_RANK_LABELS_SQL}
FROM (
  SELECT *,
    row_number() OVER (PARTITION BY scraped_date, symbol ORDER BY net_qty DESC, broker_id ASC NULLS LAST, period_range ASC NULLS LAST) AS _br,
    row_number() OVER (PARTITION BY scraped_date, symbol ORDER BY net_qty ASC, broker_id ASC NULLS LAST, period_range ASC NULLS LAST) AS _dr
  FROM positions
) GROUP BY scraped_date, symbol, period_range
"""


def _summary_sql(positions_sql: str, threshold: float = 60) -> str:
    ranks = ", ".join(f"t.rank_{i}_{k}" for k in ("buyer", "dumper") for i in range(1, TOP_BROKERS + 1))
    return f"""
WITH positions AS ({positions_sql}),
pressure AS ({_PRESSURE_SQL}),
tops AS ({_TOP_BROKERS_SQL})
SELECT p.scraped_date, p.period_range, p.symbol, p.total_buy_qty, p.total_sell_qty,
  p.weekly_buy_pressure_pct, p.weekly_sell_pressure_pct, {ranks},
  CASE WHEN p.total_buy_qty + p.total_sell_qty > 0 AND p.total_buy_qty * 100 >= {threshold} * (p.total_buy_qty + p.total_sell_qty) THEN 'BULLISH'
       WHEN p.total_buy_qty + p.total_sell_qty > 0 AND p.total_sell_qty * 100 >= {threshold} * (p.total_buy_qty + p.total_sell_qty) THEN 'BEARISH'
       ELSE 'NEUTRAL' END AS sentiment_status
FROM pressure p LEFT JOIN tops t
  ON p.scraped_date = t.scraped_date AND p.symbol = t.symbol AND p.period_range = t.period_range
"""


BROKER_PRESSURE_SQL = f"WITH positions AS ({NET_POSITIONS_SQL})\n{_PRESSURE_SQL}"
TOP_BROKERS_SQL = f"WITH positions AS ({NET_POSITIONS_SQL})\n{_TOP_BROKERS_SQL}"
WEEKLY_BROKER_SUMMARY_SQL = _summary_sql(NET_POSITIONS_SQL)
BROKER_HISTORY_SQL = _summary_sql(ALL_NET_POSITIONS_SQL)

BROKER_FLOW_VS_RETURN_SQL = f"""
WITH positions AS ({ALL_NET_POSITIONS_SQL}),
history AS ({QUOTE_HISTORY_SQL}),
per_scrape AS (
  SELECT symbol, period_range, scraped_date, count(DISTINCT broker_id) AS brokers,
    CAST(sum(buy_qty) AS BIGINT) AS gross_buy, CAST(sum(net_qty) AS BIGINT) AS net_flow
  FROM positions GROUP BY symbol, period_range, scraped_date
),
flows AS (SELECT * FROM per_scrape QUALIFY scraped_date = max(scraped_date) OVER (PARTITION BY symbol, period_range)),
weeks AS (
  SELECT *,
    TRY_CAST(NULLIF(regexp_extract(period_range, '^\\s*(\\d{{4}}-\\d{{2}}-\\d{{2}})\\s+to\\s+(\\d{{4}}-\\d{{2}}-\\d{{2}})\\s*$', 1), '') AS DATE) AS ws,
    TRY_CAST(NULLIF(regexp_extract(period_range, '^\\s*(\\d{{4}}-\\d{{2}}-\\d{{2}})\\s+to\\s+(\\d{{4}}-\\d{{2}}-\\d{{2}})\\s*$', 2), '') AS DATE) AS we
  FROM flows
),
prices AS (
  SELECT w.symbol, w.period_range, count(DISTINCT h.trade_date) AS trading_days,
    first(h.closing_price ORDER BY h.trade_date, h.as_of_date, h.stock_date_key) AS first_close,
    first(h.closing_price ORDER BY h.trade_date DESC, h.as_of_date DESC, h.stock_date_key DESC) AS last_close
  FROM weeks w JOIN history h
    ON h.stock_symbol = w.symbol AND h.trade_date BETWEEN w.ws AND w.we
  GROUP BY w.symbol, w.period_range
)
SELECT f.symbol, f.period_range, f.scraped_date, f.brokers, f.gross_buy, f.net_flow,
  CAST(coalesce(p.trading_days, 0) AS BIGINT) AS trading_days, p.first_close, p.last_close,
  CASE WHEN p.first_close <> 0 THEN (CAST(p.last_close AS DOUBLE) / CAST(p.first_close AS DOUBLE) - 1) * 100 END AS week_return_pct
FROM flows f LEFT JOIN prices p ON f.symbol = p.symbol AND f.period_range = p.period_range
"""


def broker_concentration(positions: DataFrame, top: int = TOP_BROKERS) -> DataFrame:
    """How much of each symbol-week's traded quantity the ``top`` most active brokers hold.

    A broker's activity is its bought plus sold quantity; the ``top`` brokers by
    activity (ties by broker id) are found with a per-week ``row_number``, which
    Catalyst limits before the shuffle. ``top_share_pct`` is their share of
    the week's gross quantity, rounded to 2 places, NULL for a week without
    volume.
    """
    gross = (F.col("buy_qty") + F.col("sell_qty")).cast("bigint")
    w = Window.partitionBy(*WEEK_KEYS).orderBy(gross.desc(), F.col("broker_id").asc_nulls_last())
    ranked = positions.withColumn("_gross", gross).withColumn("_rank", F.row_number().over(w))
    weeks = ranked.groupBy(*WEEK_KEYS).agg(
        F.countDistinct("broker_id").alias("brokers"),
        F.sum("_gross").cast("bigint").alias("gross_qty"),
        F.sum(F.when(F.col("_rank") <= top, F.col("_gross")).otherwise(F.lit(0).cast("bigint"))).cast("bigint").alias("top_qty"),
    )
    return weeks.withColumn("top_share_pct", _pressure(F.col("top_qty"), F.col("gross_qty")))


BROKER_CONCENTRATION_SQL = f"""
WITH positions AS ({ALL_NET_POSITIONS_SQL})
SELECT scraped_date, symbol, period_range, brokers, gross_qty, top_qty,
  {rounded_ratio_sql('top_qty * 100', 'gross_qty', 2)} AS top_share_pct
FROM (
  SELECT scraped_date, symbol, period_range, count(DISTINCT broker_id) AS brokers,
    CAST(sum(g) AS BIGINT) AS gross_qty, CAST(sum(CASE WHEN r <= {TOP_BROKERS} THEN g ELSE 0 END) AS BIGINT) AS top_qty
  FROM (
    SELECT *, buy_qty + sell_qty AS g,
      row_number() OVER (PARTITION BY scraped_date, symbol, period_range ORDER BY buy_qty + sell_qty DESC, broker_id ASC NULLS LAST) AS r
    FROM positions
  ) GROUP BY scraped_date, symbol, period_range
)
"""
