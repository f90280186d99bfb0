"""Daily quotes: staging, typing, the market snapshot and the price history.

The feed lands one row per symbol and load. A trading day can be loaded more
than once (an evening load, hours-later corrections, the Friday reload of the
Thursday snapshot) and rows can arrive loads late. Everything below is built
from one idea, ``closing_rows``: within a group (a trade date, or one run of
the daily job), keep each symbol's latest load, one row per stamp, and only
the rows stamped at the group's closing time.

Partitioning: one shuffle of whole rows serves both the latest-load filter and the
deduplication; the groups' closing times are a small aggregate that is broadcast.
The snapshot's single date is dealt out by symbol. A history has many dates, each with
a row for each listed symbol and load; it is dealt out by date and can be stored by
date without another shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.keys import surrogate_key
from tickwise.functions.sql import surrogate_key_sql
from tickwise.functions.numbers import AMOUNT_TYPE, PRICE_TYPE, to_bigint, to_decimal
from tickwise.functions.partitions import deal_out
from tickwise.functions.text import blank_to_null
from tickwise.functions.times import iso_week, parse_trade_date, parse_wall_time, trading_day_name, try_wall_time
from tickwise.schemas import QUOTE_STAGED_COLUMNS

TYPED_QUOTE_COLUMNS = [
    "stock_date_key",
    "stock_symbol",
    "company_name",
    "no_of_transactions",
    "max_price",
    "min_price",
    "opening_price",
    "closing_price",
    "amount",
    "previous_closing",
    "difference_rs",
    "percent_change",
    "volume",
    "ltv",
    "as_of_date",
    "as_of_date_string",
    "trade_date",
    "loaded_at",
]
HISTORY_COLUMNS = TYPED_QUOTE_COLUMNS + ["no_of_weeks", "no_of_days"]

_DECIMAL_TYPES = {
    "max_price": PRICE_TYPE,
    "min_price": PRICE_TYPE,
    "opening_price": PRICE_TYPE,
    "closing_price": PRICE_TYPE,
    "amount": AMOUNT_TYPE,
    "previous_closing": PRICE_TYPE,
    "difference_rs": PRICE_TYPE,
    "percent_change": PRICE_TYPE,
    "ltv": PRICE_TYPE,
}


def run_timestamp(raw: DataFrame, run_ts=None) -> Column:
    """The run's timestamp: a given value, or the greatest ``loaded_at`` of ``raw``."""
    if run_ts is None:
        return raw.select(F.max("loaded_at")).scalar()
    if isinstance(run_ts, Column):
        return run_ts
    if isinstance(run_ts, (_dt.datetime, str)):
        return F.lit(run_ts).cast("timestamp")
    raise TypeError(f"run_ts must be a datetime, text or Column, not {type(run_ts)!r}")


def _newest_trade_date_rows(raw: DataFrame) -> DataFrame:
    """Rows of the newest trade date, filtered by its text so that the file scan skips the rest.

    Each date's text is parsed once, not once for every row.
    """
    day = parse_trade_date(F.col("trade_date"))
    newest = raw.select("trade_date").distinct().select(F.max(day)).first()[0]
    return raw.withColumn("_td", day).where(F.col("trade_date") == newest.isoformat() if newest else F.lit(False))


def _latest_load(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows of each (group, symbol)'s latest load; NULL symbols form one group.

    The latest load per key is a map-side-combined aggregate joined back
    null-safely, so a heavy key is split by adaptive skew handling instead of
    being buffered whole by a window.
    """
    latest = rows.groupBy(*[F.col(c).alias(f"_k_{c}") for c in (*by, "stock_symbol")]).agg(
        F.max("loaded_at").alias("_latest_load")
    )
    cond = F.col("loaded_at") == F.col("_latest_load")
    for c in (*by, "stock_symbol"):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    return rows.join(latest, cond).drop(*[f"_k_{c}" for c in (*by, "stock_symbol")], "_latest_load")


def stage_quotes(raw: DataFrame, run_ts=None) -> DataFrame:
    """Raw quote rows of the newest trade date, each symbol's latest load only.

    NULL symbols form one group; exact repeats within the latest load stay.
    Text is returned unchanged (``data_type`` dropped) and ``loaded_at`` is
    restamped with the run's timestamp.
    """
    ts = run_timestamp(raw, run_ts)
    staged = _latest_load(_newest_trade_date_rows(raw), ["_td"])
    return staged.select(*QUOTE_STAGED_COLUMNS, ts.alias("loaded_at"))


def closing_stamps(rows: DataFrame, by: list[str]) -> DataFrame:
    """Per group ``by`` (renamed ``_close_...``) the greatest stamp among its symbols' latest loads, ``_close_ts``.

    A malformed stamp fails the job if it is part of a symbol's latest load.
    """
    stamp = try_wall_time(F.col("as_of_date"))
    malformed = F.when(stamp.isNull(), blank_to_null(F.col("as_of_date")))
    newest = F.max(F.struct("loaded_at", malformed.alias("malformed"), stamp.alias("stamp")))
    latest = rows.groupBy(*by, "stock_symbol").agg(newest.alias("_newest"))
    checked = F.coalesce(parse_wall_time(F.col("_newest.malformed")), F.col("_newest.stamp"))
    return latest.groupBy(*[F.col(c).alias(f"_close_{c}") for c in by]).agg(F.max(checked).alias("_close_ts"))


def closing_rows(rows: DataFrame, by: list[str], closes: DataFrame | None = None, table: DataFrame | None = None) -> DataFrame:
    """Per group ``by``: latest load per symbol, one row per stamp, closing stamp only.

    Within (group, symbol, raw ``as_of_date`` text) the least row by the raw
    columns in feed order (NULLs last) among the symbol's latest load is kept.
    Then only rows whose parsed ``as_of_date`` equals the group's greatest
    survive, so a symbol stamped a second before the close drops out. Adds
    ``_as_of_ts``.

    Whole rows are shuffled once, by (group, symbol). Given the raw ``table`` that they
    come from, they are dealt out by group instead, to more tasks the larger it is.
    They are sorted only after that: a task's share of a well compressed file can be
    far larger than a shuffle partition and would spill. The closing stamps come first,
    from the stamps and load times alone; there is one for each date or run, so
    they are broadcast. An instant has two spellings, with 'T' or a blank, and
    each symbol keeps the least row of either. Given some of the ``closing_stamps``
    as ``closes``, only their groups are returned.
    """
    closes = closing_stamps(rows, by) if closes is None else closes
    same_group = F.lit(True)
    for c in by:
        same_group = same_group & F.col(c).eqNullSafe(F.col(f"_close_{c}"))
    closing = rows.where(F.col("loaded_at").isNotNull()).join(F.broadcast(closes), same_group)
    fields = [F.negative(F.unix_micros(F.col("loaded_at"))).alias("_newest_first")]
    for i, c in enumerate(QUOTE_STAGED_COLUMNS):
        if c != "stock_symbol":
            fields += [F.col(c).isNull().alias(f"_null_{i}"), F.col(c).alias(c)]
    at_close, blank = try_wall_time(F.col("as_of_date")) == F.col("_close_ts"), F.col("as_of_date").contains(" ")
    dealt = closing.repartition(*by, "stock_symbol") if table is None else deal_out(closing, table, *by)
    picked = dealt.groupBy(*by, "stock_symbol").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.first("_close_ts").alias("_as_of_ts"),
        *[F.min(F.when(at_close & spelling, F.struct(*fields))).alias(name) for name, spelling in (("_t", ~blank), ("_blank", blank))],
    )
    newest = F.filter(F.array("_t", "_blank"), lambda r: r["_newest_first"] == F.negative(F.unix_micros(F.col("loaded_at"))))
    kept = picked.select(*by, "stock_symbol", "loaded_at", "_as_of_ts", F.explode(newest).alias("_row"))
    columns = [F.col(c) if c == "stock_symbol" else F.col(f"_row.{c}").alias(c) for c in QUOTE_STAGED_COLUMNS]
    return kept.select(*by, *columns, "loaded_at", "_as_of_ts")


def type_quotes(raw: DataFrame, loaded_at: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed quote rows plus ``stock_date_key``; one output row per input row.

    '' becomes NULL, counts become bigint, prices decimal(18,4) and amount
    decimal(24,4) (extra places rounded half away from zero), ``as_of_date``
    a wall-clock TIMESTAMP_NTZ and ``trade_date`` a DATE. The key hashes the
    symbol and the *raw* stamp text, so two spellings of an instant give two keys.
    """
    cols = {
        "stock_date_key": surrogate_key(F.col("stock_symbol"), F.col("as_of_date")),
        "stock_symbol": F.col("stock_symbol"),
        "company_name": F.col("company_name"),
        "no_of_transactions": to_bigint(F.col("no_of_transactions")),
        "volume": to_bigint(F.col("volume")),
        "as_of_date": parse_wall_time(F.col("as_of_date")),
        "as_of_date_string": F.col("as_of_date_string"),
        "trade_date": parse_trade_date(F.col("trade_date")),
        "loaded_at": F.col("loaded_at") if loaded_at is None else loaded_at,
    }
    for name, dtype in _DECIMAL_TYPES.items():
        cols[name] = to_decimal(F.col(name), dtype)
    return raw.select(*[cols[c].alias(c) for c in TYPED_QUOTE_COLUMNS], *keep)


def market_snapshot(raw: DataFrame, run_ts=None) -> DataFrame:
    """The daily market snapshot: one typed row per symbol at the newest closing stamp.

    Staging keeps the newest trade date and each symbol's latest load; then
    ``closing_rows`` keeps the table-wide closing stamp. This is the input of
    every daily report.
    """
    ts = run_timestamp(raw, run_ts)
    staged = _newest_trade_date_rows(raw)
    return type_quotes(closing_rows(staged, ["_td"]), loaded_at=ts)


def with_history_calendar(typed: DataFrame) -> DataFrame:
    """Add ``no_of_weeks`` (ISO week of the stamp) and ``no_of_days`` (day name)."""
    return typed.withColumn("no_of_weeks", iso_week(F.col("as_of_date"))).withColumn(
        "no_of_days", trading_day_name(F.col("as_of_date"))
    )


def quote_history_backfill(raw: DataFrame, run_ts=None, keep_stamp_text: bool = False) -> DataFrame:
    """The whole daily price history in one pass.

    Every trade date is treated as the daily run treats its newest date: the
    latest load per symbol wins (so late loads and corrections replace earlier
    ones), then the day's closing stamp. Equals a day-by-day replay whenever
    stamps rise with the trade date.
    """
    ts = run_timestamp(raw, run_ts)
    dated = raw.withColumn("_td", parse_trade_date(F.col("trade_date"))).where(F.col("_td").isNotNull())
    closing = closing_rows(dated, ["_td"], table=raw).withColumn("as_of_text", F.col("as_of_date"))
    keep = ("as_of_text",) if keep_stamp_text else ()
    return with_history_calendar(type_quotes(closing, loaded_at=ts, keep=keep))


def run_schedule(raw: DataFrame) -> DataFrame:
    """One row per load ``_run`` with ``_run_td``, the newest trade date any run up to it has seen.

    The table has one row per distinct ``loaded_at``: it grows with the calendar
    (about one load a day), never with the number of companies, so its
    running maximum is a cheap window over a small relation.
    """
    per_load = raw.groupBy("loaded_at").agg(F.max(parse_trade_date(F.col("trade_date"))).alias("_load_td"))
    upto = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_load.select(F.col("loaded_at").alias("_run"), F.max("_load_td").over(upto).alias("_run_td"))


def replay_runs(raw: DataFrame, runs: DataFrame, high_water_mark: Column | None = None) -> DataFrame:
    """History rows appended by a sequence of daily runs, computed in one plan.

    ``runs`` holds ``_run`` (the run's load time) and ``_run_td`` (its newest
    trade date); every load is one run. Run L sees raw rows loaded at or before
    L; its snapshot comes from rows of ``_run_td``. A run appends when its
    closing stamp is strictly above every earlier run's (and above
    ``high_water_mark``, the history's greatest stamp before these runs, when
    given). Appended rows carry ``loaded_at`` = L.

    Each run reads its own load only. A row of an earlier load was part of that
    load's run, so its stamp is not above the mark any more: it can neither
    make this run append nor be appended. Work therefore grows with the rows,
    however often a date is loaded. Runs are broadcast: there is one for each load.
    """
    dated = raw.withColumn("_td", parse_trade_date(F.col("trade_date"))).where(F.col("_td").isNotNull())
    candidates = dated.join(
        F.broadcast(runs), (dated["_td"] == runs["_run_td"]) & (dated["loaded_at"] == runs["_run"]), "inner"
    ).drop("_run_td")
    closes = closing_stamps(candidates, ["_run"])
    before = Window.orderBy("_close__run").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.max("_close_ts").over(before)
    if high_water_mark is not None:
        prior = F.greatest(prior, high_water_mark)
    appended = closes.withColumn("_prior", prior).where(F.col("_prior").isNull() | (F.col("_close_ts") > F.col("_prior")))
    kept = closing_rows(candidates, ["_run"], appended.drop("_prior"), table=raw)
    return with_history_calendar(type_quotes(kept, loaded_at=F.col("_run")))


def replay_history(raw: DataFrame) -> DataFrame:
    """The history the scheduled daily job builds, replaying every load in order.

    One run per distinct ``loaded_at``; each appends its snapshot only when its
    stamp is strictly above the history's high-water mark. Friday reloads,
    same-stamp corrections and rows arriving after a later day was appended
    never enter.
    """
    return replay_runs(raw, run_schedule(raw))


# Reference SQL (DuckDB) over the raw ``quote_feed`` table.

_WALL_TIME_SQL = r"strptime(regexp_replace(NULLIF({c}, ''), '^(\d{{4}}-\d{{2}}-\d{{2}}) ', '\1T'), '%Y-%m-%dT%H:%M:%S')"
_STAMP_ORDER_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in QUOTE_STAGED_COLUMNS)


def _typed_select_sql(loaded_at: str) -> str:
    exprs = {
        "stock_date_key": surrogate_key_sql("stock_symbol", "as_of_date"),
        "stock_symbol": "stock_symbol",
        "company_name": "company_name",
        "no_of_transactions": "CAST(NULLIF(no_of_transactions, '') AS BIGINT)",
        "volume": "CAST(NULLIF(volume, '') AS BIGINT)",
        "as_of_date": _WALL_TIME_SQL.format(c="as_of_date"),
        "as_of_date_string": "as_of_date_string",
        "trade_date": "CAST(NULLIF(trade_date, '') AS DATE)",
        "loaded_at": loaded_at,
    }
    for c in _DECIMAL_TYPES:
        exprs[c] = f"CAST(NULLIF({c}, '') AS DECIMAL({'24' if c == 'amount' else '18'},4))"
    return ",\n  ".join(f"{exprs[c]} AS {c}" for c in TYPED_QUOTE_COLUMNS)


def _closing_sql(source: str, by: str) -> str:
    return f"""
latest AS (SELECT * FROM {source} QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY {by}, stock_symbol)),
one AS (
  SELECT *, {_WALL_TIME_SQL.format(c='as_of_date')} AS _ts FROM latest
  QUALIFY row_number() OVER (PARTITION BY {by}, stock_symbol, as_of_date ORDER BY {_STAMP_ORDER_SQL}) = 1
),
closing AS (SELECT * FROM one QUALIFY _ts = max(_ts) OVER (PARTITION BY {by}))"""


_CALENDAR_SQL = """CAST(week(_ts) AS INTEGER) AS no_of_weeks,
  CASE WHEN _ts IS NULL OR dayofweek(_ts) = 6 THEN 'Weekend/Holiday' ELSE dayname(_ts) END AS no_of_days"""

STAGED_QUOTES_SQL = f"""
WITH q AS (SELECT *, CAST(NULLIF(trade_date, '') AS DATE) AS _td FROM quote_feed),
newest AS (SELECT * FROM q WHERE _td = (SELECT max(_td) FROM q))
SELECT {', '.join(QUOTE_STAGED_COLUMNS)}, (SELECT max(loaded_at) FROM quote_feed) AS loaded_at
FROM newest QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY _td, stock_symbol)
"""

TYPED_QUOTES_SQL = f"SELECT {_typed_select_sql('loaded_at')} FROM quote_feed"

QUOTE_SNAPSHOT_SQL = f"""
WITH q AS (SELECT *, CAST(NULLIF(trade_date, '') AS DATE) AS _td FROM quote_feed),
newest AS (SELECT * FROM q WHERE _td = (SELECT max(_td) FROM q)),{_closing_sql('newest', '_td')}
SELECT {_typed_select_sql('(SELECT max(loaded_at) FROM quote_feed)')} FROM closing
"""

QUOTE_HISTORY_SQL = f"""
WITH q AS (SELECT *, CAST(NULLIF(trade_date, '') AS DATE) AS _td FROM quote_feed WHERE NULLIF(trade_date, '') IS NOT NULL),{_closing_sql('q', '_td')}
SELECT {_typed_select_sql('(SELECT max(loaded_at) FROM quote_feed)')},
  {_CALENDAR_SQL}
FROM closing
"""

# The history with the raw stamp text kept as ``as_of_text`` (for ordering rows within a day).
QUOTE_HISTORY_WITH_TEXT_SQL = QUOTE_HISTORY_SQL.replace(
    "\nFROM closing\n", ",\n  closing.as_of_date AS as_of_text\nFROM closing\n"
)

QUOTE_REPLAY_SQL = f"""
WITH q AS (SELECT *, CAST(NULLIF(trade_date, '') AS DATE) AS _td FROM quote_feed),
runs AS (
  SELECT loaded_at AS _run,
         max(max(_td)) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _run_td
  FROM q GROUP BY loaded_at
),
cand AS (SELECT q.*, runs._run FROM q JOIN runs ON q._td = runs._run_td AND q.loaded_at <= runs._run),{_closing_sql('cand', '_run')},
closes AS (SELECT _run, max(_ts) AS _close FROM closing GROUP BY _run),
appended AS (
  SELECT _run FROM (
    SELECT _run, _close,
           max(_close) OVER (ORDER BY _run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _prior
    FROM closes
  ) WHERE _prior IS NULL OR _close > _prior
)
SELECT {_typed_select_sql('_run')},
  {_CALENDAR_SQL}
FROM closing WHERE _run IN (SELECT _run FROM appended)
"""
