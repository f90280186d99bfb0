"""Top-k and numbering helpers that never funnel a whole table into one task.

* ``top_k``: global top n via ``orderBy().limit()``, planned as
  ``TakeOrderedAndProject`` — each partition keeps its own n best rows and only
  those are merged, so the merge is bounded by n x partitions.
* ``top_k_per_group``: ``row_number() <= n`` over a partitioned window; Catalyst
  inserts a partial ``WindowGroupLimit`` before the shuffle, so even a hot
  group ships at most n rows per map task.
* ``dense_number``: 1..N numbering of a whole table by range partitioning plus
  per-partition offsets, instead of an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def symbol_tiebreak(*extra: str) -> list[Column]:
    """Leaderboard tie-breakers: ascending stock_symbol, company_name, then ``extra``.

    Text compares in binary order and NULLs sort last.
    """
    return [F.col(c).asc_nulls_last() for c in ("stock_symbol", "company_name", *extra)]


def top_k(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, numbered 1..n in ``rank_col``."""
    if n <= 0:
        raise ValueError("n must be positive")
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group by ``order``, numbered 1..n."""
    if n <= 0:
        raise ValueError("n must be positive")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def two_sided(df: DataFrame, best: list[Column], worst: list[Column], n: int, group: list[str] | None = None) -> DataFrame:
    """Top ``n`` by ``best`` tagged side 'gainer' and by ``worst`` tagged 'loser'.

    The two sides are separate branches: a single plan filtering
    ``rank_a <= n OR rank_b <= n`` cannot push a limit below the shuffle.
    """
    if group:
        gainers = top_k_per_group(df, group, best, n)
        losers = top_k_per_group(df, group, worst, n)
    else:
        gainers = top_k(df, best, n)
        losers = top_k(df, worst, n)
    return gainers.withColumn("side", F.lit("gainer")).unionByName(losers.withColumn("side", F.lit("loser")))


def dense_number(df: DataFrame, order: list[Column], col: str) -> DataFrame:
    """Number every row 1..N by ``order`` (which must be a total order).

    Range-partitions and sorts by ``order``, counts rows per partition, turns
    the counts (one row per partition) into offsets and adds each row's
    position inside its partition. No step moves the table to one task. The
    sorted rows are stored in the checkpoint directory first: sorted anew, they
    could be cut into other partitions than the ones that were counted.
    """
    sorted_df = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint()
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    tagged = sorted_df.withColumn("_part", F.shiftright(F.col("_row_id"), 33)).withColumn(
        "_pos", F.col("_row_id") - F.shiftleft(F.col("_part"), 33)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(col, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
        .drop("_row_id", "_part", "_pos", "_offset")
    )
