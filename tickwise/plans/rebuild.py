"""Rebuild every table of the warehouse from the raw tables, and publish what rests on sound data only."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import brokers, companies, daily, dimensions, historical, quality, quotes
from tickwise.plans.workspace import Steps
from tickwise.sinks import replace_table


class Table(NamedTuple):
    """How one table is built: from raw tables and the tables it builds on, in the order named."""

    build: Callable[..., DataFrame]
    raw: tuple[str, ...] = ()
    builds_on: tuple[str, ...] = ()
    #: Name of the table in the quality rules, if it has any.
    rules: str | None = None
    partition_by: tuple[str, ...] = ()
    #: Whether its rows are dealt out by ``partition_by`` already.
    gathered: bool = False


def _report(build: Callable[[DataFrame], DataFrame], table: str) -> Table:
    return Table(build, builds_on=(table,))


SNAPSHOT, HISTORY, POSITIONS = "daily_transform_run", "quote_history_backfill", "broker_net_positions"
TABLES = {
    "stage_quotes": Table(quotes.stage_quotes, ("quotes",)),
    "stage_broker_holdings": Table(brokers.stage_broker_holdings, ("brokers",)),
    "company_dimension_run": Table(companies.company_dimension, ("companies",), rules="company"),
    "company_scd2_replay": Table(lambda raw, _: companies.company_versions(raw), ("companies",), ("company_dimension_run",)),
    SNAPSHOT: Table(lambda raw, _: quotes.market_snapshot(raw), ("quotes",), ("stage_quotes",), "snapshot"),
    HISTORY: Table(quotes.quote_history_backfill, ("quotes",), rules="history", partition_by=("trade_date",), gathered=True),
    POSITIONS: Table(brokers.net_positions, builds_on=("stage_broker_holdings",), rules="positions"),
    "companies_not_traded": Table(daily.companies_not_traded, builds_on=("company_dimension_run", SNAPSHOT)),
    "companies_outside_ordinary_market": Table(daily.companies_outside_ordinary_market, builds_on=("company_dimension_run", SNAPSHOT)),
    "dim_company": _report(companies.dim_company, "company_scd2_replay"),
    "dim_market": _report(dimensions.dim_market, SNAPSHOT),
    "dim_date": Table(lambda: dimensions.dim_date(SparkSession.active())),
    "dim_price_band": Table(lambda: dimensions.dim_price_band(SparkSession.active())),
    "daily_market_summary": _report(daily.daily_market_summary, SNAPSHOT),
    "daily_top_turnover": _report(daily.daily_top_turnover, SNAPSHOT),
    "daily_top_volume": _report(daily.daily_top_volume, SNAPSHOT),
    "daily_most_volatile": _report(daily.daily_most_volatile, SNAPSHOT),
    "daily_gainers_losers": _report(daily.daily_gainers_losers, SNAPSHOT),
    "history_market_summary": _report(historical.history_market_summary, HISTORY),
    "history_top_turnover": _report(historical.history_top_turnover, HISTORY),
    "history_top_volume": _report(historical.history_top_volume, HISTORY),
    "history_most_volatile": _report(historical.history_most_volatile, HISTORY),
    "history_gainers_losers": _report(historical.history_gainers_losers, HISTORY),
    "weekly_broker_run": _report(brokers.weekly_summary, POSITIONS),
    "broker_history_backfill": Table(
        lambda staged, _: brokers.weekly_summary(brokers.net_positions(staged, newest_only=False)),
        builds_on=("stage_broker_holdings", POSITIONS),
        partition_by=("scraped_date",),
    ),
}


def _withheld(failed: set[str]) -> set[str]:
    """The tables that failed a rule and all that build on them, directly or through others."""
    held = set(failed)
    for name, table in TABLES.items():  # each table stands after those it builds on
        if held.intersection(table.builds_on):
            held.add(name)
    return held


def rebuild_warehouse(
    spark: SparkSession, raw_quotes: DataFrame, company_fetches: DataFrame, raw_brokers: DataFrame, warehouse: str, run_id: str | None = None
) -> DataFrame:
    """Build all tables anew, check them, publish the sound ones; returns one row for each table.

    Every table is written under ``built``, also if it is withheld. A table is
    withheld if it, or any table it builds on, fails a not-null or uniqueness rule;
    readers of ``published`` then keep its earlier copy. Tables that don't build on
    each other are built at the same time.
    """
    raw = {"quotes": raw_quotes, "companies": company_fetches, "brokers": raw_brokers}
    steps = Steps(spark, warehouse, run_id)

    def built(name: str) -> DataFrame:
        return spark.read.parquet(f"{warehouse}/built/{name}")

    def build(name: str) -> None:
        table = TABLES[name]
        rows = table.build(*(raw[r] for r in table.raw), *map(built, table.builds_on))
        replace_table(rows, f"{warehouse}/built/{name}", list(table.partition_by), gathered=table.gathered)

    done: set[str] = set()
    while ready := [name for name, table in TABLES.items() if name not in done and done.issuperset(table.builds_on)]:
        steps.run_all({f"build.{name}": lambda name=name: build(name) for name in ready})
        done.update(ready)

    checked = {table.rules: name for name, table in TABLES.items() if table.rules}
    steps.run("check", lambda: replace_table(quality.rule_report({rules: built(name) for rules, name in checked.items()}), f"{warehouse}/checks/rules"))
    report = spark.read.parquet(f"{warehouse}/checks/rules").where("failures > 0").groupBy("table_name").count().collect()
    failures = {checked[r.table_name]: r["count"] for r in report}
    withheld = _withheld(set(failures))

    def publish(name: str) -> None:
        replace_table(built(name), f"{warehouse}/published/{name}", list(TABLES[name].partition_by), gathered=True)

    sound = [name for name in TABLES if name not in withheld]
    steps.run_all({f"publish.{name}": lambda name=name: publish(name) for name in sound})

    listed = None
    for name in TABLES:
        row = built(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(failures.get(name, 0)).cast("long").alias("failed_rules"), F.lit(name in withheld).alias("withheld")
        )
        listed = row if listed is None else listed.union(row)
    return listed
