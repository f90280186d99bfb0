"""Turnover of sectors over time, with each company in the sector it had on the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.companies import valid_on


def sector_rotation(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Each sector's share of weekly market turnover and its change from the week before.

    A symbol's sector comes from the company version that is valid at the
    midnight (UTC) ending the trade date; symbols without one share the NULL
    sector. Weeks start on Sunday. Every week of the history has a row for every
    sector, so that a week's shares sum to 100 and its changes to 0. Shares are
    NULL in a week without turnover, changes also in the first week.
    """
    traded = history.groupBy("stock_symbol", "trade_date").agg(F.sum("amount").alias("amount"))
    valid = (F.col("stock_symbol") == F.col("_symbol")) & valid_on(F.col("trade_date"), F.col("valid_from"), F.col("valid_to"))
    named = versions.select(
        F.col("stock_symbol").alias("_symbol"), "valid_from", "valid_to", F.lower(F.trim("sector_name")).alias("sector")
    )
    week = F.date_sub("trade_date", F.dayofweek("trade_date") - 1)
    weekly = traded.join(named, valid, "left").groupBy(week.alias("week_start"), "sector").agg(F.sum("amount").alias("turnover"))

    # A market has a few dozen sectors, so one array holds them all.
    sectors = weekly.select(F.collect_set(F.struct("sector"))).scalar()
    grid = weekly.select("week_start").distinct().select("week_start", F.explode(sectors).alias("_one")).select("week_start", F.col("_one.sector").alias("_sector"))
    same = (grid["week_start"] == weekly["week_start"]) & F.col("_sector").eqNullSafe(F.col("sector"))
    zero = F.lit(0).cast("decimal(38,4)")
    full = grid.join(weekly, same, "left").select(
        grid["week_start"], F.col("_sector").alias("sector"), F.coalesce(F.col("turnover").cast("decimal(38,4)"), zero).alias("turnover")
    )
    amount = F.col("turnover").cast("double")
    share = F.try_divide(100 * amount, F.sum(amount).over(Window.partitionBy("week_start")))
    before = F.lag("share_pct").over(Window.partitionBy("sector").orderBy("week_start"))
    return full.withColumn("share_pct", share).withColumn("share_change", F.col("share_pct") - before)
