"""Differences between a stored price history and the one that all raw rows give now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.quotes import HISTORY_COLUMNS, QUOTE_HISTORY_SQL, QUOTE_REPLAY_SQL

#: Columns that a repair brings in line; the load time says when a row was stored and may differ.
COMPARED = [c for c in HISTORY_COLUMNS if c not in ("stock_date_key", "loaded_at")]


def history_differences(stored: DataFrame, right: DataFrame) -> DataFrame:
    """One row for each ``stock_date_key`` that the two histories don't share or hold different values for.

    ``change`` is 'missing' (only ``right`` has the key), 'surplus' (only
    ``stored`` has it) or 'changed', then with the differing columns. Two NULLs are
    equal. ``stored_date`` is the key's trade date in ``stored``.
    """
    a = stored.select("stock_date_key", F.struct(*COMPARED).alias("_old"))
    b = right.select("stock_date_key", F.struct(*COMPARED).alias("_new"))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), c) for c in COMPARED)))
    change = F.when(F.col("_old").isNull(), "missing").when(F.col("_new").isNull(), "surplus").when(F.size(differing) > 0, "changed")
    shown = F.coalesce("_new", "_old")
    return (
        a.join(b, "stock_date_key", "full_outer")
        .withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            "stock_date_key",
            shown["stock_symbol"].alias("stock_symbol"),
            shown["trade_date"].alias("trade_date"),
            "change",
            F.when(F.col("change") == "changed", F.array_join(differing, ",")).alias("changed_columns"),
            F.col("_old.trade_date").alias("stored_date"),
        )
    )


# Reference SQL (DuckDB) over the raw ``quote_feed`` table.

_DIFFERING_SQL = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in COMPARED)

HISTORY_DIFFERENCES_SQL = f"""
WITH o AS ({QUOTE_REPLAY_SQL}), n AS ({QUOTE_HISTORY_SQL})
SELECT coalesce(n.stock_date_key, o.stock_date_key) AS stock_date_key,
  CASE WHEN n.stock_date_key IS NULL THEN o.stock_symbol ELSE n.stock_symbol END AS stock_symbol,
  coalesce(n.trade_date, o.trade_date) AS trade_date,
  CASE WHEN o.stock_date_key IS NULL THEN 'missing' WHEN n.stock_date_key IS NULL THEN 'surplus' ELSE 'changed' END AS change,
  CASE WHEN o.stock_date_key IS NOT NULL AND n.stock_date_key IS NOT NULL THEN concat_ws(',', {_DIFFERING_SQL}) END AS changed_columns
FROM o FULL JOIN n ON o.stock_date_key = n.stock_date_key
WHERE o.stock_date_key IS NULL OR n.stock_date_key IS NULL OR concat_ws(',', {_DIFFERING_SQL}) <> ''
"""
