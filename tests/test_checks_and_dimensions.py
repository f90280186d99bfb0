"""Dimensions, freshness, audit and data-quality checks against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tickwise.operators import audit, quotes
from tickwise.sources.tables import read_table


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return read_table(spark, small_dir, "quote_feed")


@pytest.fixture(scope="module")
def snapshot(raw):
    return quotes.market_snapshot(raw).cache()


def test_layer_freshness(raw, snapshot, duck):
    assert_same(audit.layer_freshness(quotes.stage_quotes(raw), snapshot), duck, audit.LAYER_FRESHNESS_SQL)


def test_expected_trading_date(spark, duck, small_dir):
    assert_same(audit.expected_trading_date(read_table(spark, small_dir, "run_log")), duck, audit.EXPECTED_TRADING_DATE_SQL)


def test_audit_row(spark, raw, snapshot, duck, small_dir):
    row = audit.audit_row(read_table(spark, small_dir, "run_log"), audit.layer_freshness(quotes.stage_quotes(raw), snapshot))
    assert_same(row, duck, audit.WORKFLOW_AUDIT_SQL)


def test_audit_row_without_finished_runs(spark, raw, snapshot):
    # Made-up run log: every recent run is still running.
    runs = spark.createDataFrame(
        [(f"manual__{i}", None, None, "running") for i in range(3)],
        "dag_run_id string, start_date timestamp, end_date timestamp, state string",
    )
    row = audit.audit_row(runs, audit.layer_freshness(quotes.stage_quotes(raw), snapshot)).collect()
    assert len(row) == 1 and row[0]["status"] == "UNKNOWN" and row[0]["run_id"] is None
