"""Plan checks: no Python UDF anywhere, scans read only needed columns, filters reach the scan."""

from __future__ import annotations

import re

import pytest

from tickwise.operators import audit, daily, quotes
from tickwise.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, smoke_dir):
    return {name: read_table(spark, smoke_dir, name) for name in ("quote_feed", "broker_feed", "run_log")}


def test_scan_prunes_columns_and_pushes_filters(tables):
    plan = _plan(audit.expected_trading_date(tables["run_log"]))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "dag_run_id" in schema and "start_date" in schema
    assert "end_date" not in schema and "state" not in schema
    assert "IsNotNull(start_date)" in plan


def test_global_leaderboards_use_take_ordered(tables):
    plan = _plan(daily.daily_top_turnover(quotes.market_snapshot(tables["quote_feed"])))
    assert "TakeOrderedAndProject" in plan


def test_per_day_leaderboards_limit_before_the_shuffle(tables):
    history = quotes.quote_history_backfill(tables["quote_feed"])
    plan = _plan(daily.daily_top_turnover_series(history))
    assert "WindowGroupLimit" in plan


def test_newest_date_filters_reach_the_file_scan(spark, smoke_dir):
    from tickwise.operators.brokers import stage_broker_holdings
    from tickwise.operators.quotes import market_snapshot
    from tickwise.sources.tables import read_table

    for df, pushed in (
        (market_snapshot(read_table(spark, smoke_dir, "quote_feed")), "EqualTo(trade_date,"),
        (stage_broker_holdings(read_table(spark, smoke_dir, "broker_feed"), incremental=True), "StringStartsWith(scraped_at,"),
    ):
        assert pushed in df._jdf.queryExecution().executedPlan().toString()
