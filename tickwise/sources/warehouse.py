"""Column-projected scans of published warehouse tables for export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns the quote and broker exports read.
QUOTE_EXPORT_COLUMNS = [
    "stock_date_key", "stock_symbol", "company_name", "no_of_transactions", "max_price", "min_price",
    "opening_price", "closing_price", "amount", "previous_closing", "difference_rs", "percent_change",
    "volume", "ltv", "as_of_date", "as_of_date_string", "trade_date", "loaded_at",
]
BROKER_EXPORT_COLUMNS = [
    "scraped_date", "period_range", "symbol", "total_buy_qty", "total_sell_qty", "weekly_buy_pressure_pct",
    "weekly_sell_pressure_pct", "rank_1_buyer", "rank_2_buyer", "rank_3_buyer", "rank_1_dumper",
    "rank_2_dumper", "rank_3_dumper", "sentiment_status",
]


def scan_warehouse_table(
    spark: SparkSession,
    source: str,
    columns: list[str],
    partition_column: str | None = None,
    lower=None,
    upper=None,
    num_partitions: int | None = None,
    table: str | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read only ``columns`` of a published table, split into parallel ranges.

    ``source`` is either a JDBC URL (then ``table`` names the table and the
    read is split into ``num_partitions`` ranges of ``partition_column``
    between ``lower`` and ``upper``), or the path of a partitioned Parquet
    table (then files are split by Spark and ``lower``/``upper`` become a
    range filter that prunes partitions). Rows outside the range are kept by
    JDBC (the bounds only set the split) and dropped for Parquet.
    """
    if source.startswith("jdbc:"):
        if table is None:
            raise ValueError("a JDBC source needs a table name")
        if partition_column is not None:
            df = spark.read.jdbc(
                source, table, column=partition_column, lowerBound=lower, upperBound=upper,
                numPartitions=num_partitions or spark.sparkContext.defaultParallelism, properties=properties or {},
            )
        else:
            df = spark.read.jdbc(source, table, properties=properties or {})
        return df.select(*columns)
    df = spark.read.parquet(source)
    if partition_column is not None:
        if lower is not None:
            df = df.where(F.col(partition_column) >= F.lit(lower))
        if upper is not None:
            df = df.where(F.col(partition_column) <= F.lit(upper))
    return df.select(*columns)
