"""The company job: the cleaned company table and the versioned company history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.companies import (
    COMPANY_COLUMNS,
    VERSION_COLUMNS,
    apply_company_fetch,
    company_dimension,
    company_versions,
    fetch_candidates,
)
from tickwise.operators.quality import RULES, rule_report
from tickwise.sinks import replace_table
from tickwise.sources.files import has_data_files, list_subfolders


def refresh_company_versions(spark: SparkSession, company_fetches: DataFrame, warehouse: str) -> DataFrame:
    """Rebuild the type-2 company history from every fetch and store the rejected rows per fetch.

    Rows with a NULL symbol, and all rows of a symbol listed twice in one
    fetch, are rejected with a reason instead of corrupting the history.
    """
    _, rejected = fetch_candidates(company_fetches)
    replace_table(rejected, f"{warehouse}/rejects/company_symbols")
    replace_table(company_versions(company_fetches), f"{warehouse}/company_versions")
    return spark.read.parquet(f"{warehouse}/company_versions").select(*VERSION_COLUMNS)


def company_dimension_run(spark: SparkSession, company_fetches: DataFrame, warehouse: str, run_ts=None) -> DataFrame:
    """Replace the company table from the newest fetch, refresh the versions and check the table."""
    path = f"{warehouse}/companies"
    replace_table(company_dimension(company_fetches, run_ts), path)
    companies = spark.read.parquet(path).select(*COMPANY_COLUMNS)
    refresh_company_versions(spark, company_fetches, warehouse)
    replace_table(rule_report({"company": companies}, {"company": RULES["company"]}), f"{warehouse}/checks/company")
    return companies


def apply_newest_fetch(spark: SparkSession, company_fetches: DataFrame, warehouse: str) -> DataFrame:
    """Merge the newest company fetch into the stored versioned history, as a monthly job does.

    Every merge writes a new folder ``company_history/fetch=<epoch micros>``
    and never rewrites the folder it reads, so a failed merge leaves the last
    good history in place. A fetch not newer than the stored history is not
    applied again. Returns the current history.
    """
    root = f"{warehouse}/company_history"
    newest = company_fetches.agg(F.max("fetched_at").alias("m")).select(F.unix_micros("m")).first()[0]
    stored = [int(name.split("=", 1)[1]) for name in list_subfolders(spark, root) if name.startswith("fetch=")]
    stored = [m for m in stored if has_data_files(spark, f"{root}/fetch={m}")]
    latest = max(stored) if stored else None
    if newest is None or (latest is not None and latest >= newest):
        if latest is None:
            return spark.createDataFrame([], company_versions(company_fetches).schema)
        return spark.read.parquet(f"{root}/fetch={latest}").select(*VERSION_COLUMNS)
    at = F.timestamp_micros(F.lit(newest))
    current = company_fetches.where(F.unix_micros("fetched_at") == newest)
    accepted, rejected = fetch_candidates(current)
    if latest is None:
        previous = spark.createDataFrame([], company_versions(company_fetches).schema)
    else:
        previous = spark.read.parquet(f"{root}/fetch={latest}").select(*VERSION_COLUMNS)
    replace_table(rejected, f"{warehouse}/rejects/company_symbols/fetch={newest}")
    replace_table(apply_company_fetch(previous, accepted, at), f"{root}/fetch={newest}")
    return spark.read.parquet(f"{root}/fetch={newest}").select(*VERSION_COLUMNS)
