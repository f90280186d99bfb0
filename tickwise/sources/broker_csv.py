"""Dated broker-holding CSV files written by the weekly scrape."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.sources.files import first_line, list_files

TEXT_COLUMNS = ["broker", "type", "symbol", "period_range", "scraped_at"]
CSV_COLUMNS = ["broker", "quantity", "type", "symbol", "period_range", "scraped_at", "file_date"]
FILE_DATE = r"(\d{4}-\d{2}-\d{2})[^/]*\.csv$"


def normalise_header(name: str) -> str:
    """Trim, lower-case and turn blanks into '_' ('Period Range' -> 'period_range')."""
    return re.sub(r"\s", "_", name.strip().lower())


def _split_header(line: str) -> list[str]:
    return [c.strip('"') for c in line.split(",")]


def read_broker_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``*.csv`` file under ``path`` as raw broker rows plus ``file_date``.

    Headers are normalised per file, so files whose columns differ in order,
    case or spacing load alike. Values are text exactly as written (broker
    '007' stays '007'); ``quantity`` becomes decimal(18,4), NULL when empty.
    An absent text column gives '' and an absent quantity NULL. A missing path
    raises ``FileNotFoundError``; a header-only file gives no rows.
    """
    files = list_files(spark, path, "*.csv")
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for f in files:
        line = first_line(spark, f)
        if line is None:
            continue
        groups[tuple(normalise_header(h) for h in _split_header(line))].append(f)
    empty_schema = ", ".join(f"{c} string" for c in CSV_COLUMNS[:-1])
    parts = []
    for header, paths in groups.items():
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
        df = (
            spark.read.schema(schema)
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .csv(paths)
            .select("*", F.col("_metadata.file_path").alias("_file"))
        )
        named = {h: F.col(f"_c{i}") for i, h in enumerate(header)}
        cols = [F.coalesce(named.get(c, F.lit("")), F.lit("")).alias(c) for c in TEXT_COLUMNS]
        qty = named.get("quantity", F.lit(None).cast("string"))
        parts.append(
            df.select(
                cols[0],
                F.nullif(qty, F.lit("")).cast("decimal(18,4)").alias("quantity"),
                *cols[1:],
                F.to_date(F.regexp_extract(F.col("_file"), FILE_DATE, 1), "yyyy-MM-dd").alias("file_date"),
            )
        )
    if not parts:
        return spark.createDataFrame([], empty_schema + ", file_date date").select(
            "broker", F.col("quantity").cast("decimal(18,4)"), *TEXT_COLUMNS[1:], "file_date"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*CSV_COLUMNS)
