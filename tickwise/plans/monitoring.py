"""Monitoring jobs: the run audit, data-quality rules and raw-feed validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators.audit import AUDIT_COLUMNS, audit_row, layer_freshness
from tickwise.operators.brokers import net_positions, stage_broker_holdings
from tickwise.operators.companies import company_dimension
from tickwise.operators.quality import REPORT_COLUMNS, failed_tables, quote_feed_violations, rule_report
from tickwise.operators.quotes import market_snapshot, quote_history_backfill, stage_quotes
from tickwise.sinks import append_table, publish_partitions, replace_table


def workflow_audit_run(spark: SparkSession, runs: DataFrame, raw_quotes: DataFrame, warehouse: str) -> DataFrame:
    """Append one audit row (latest finished run plus layer freshness) to the audit table.

    The table is created on its first write. Returns the row that was appended.
    """
    freshness = layer_freshness(stage_quotes(raw_quotes), market_snapshot(raw_quotes))
    row = audit_row(runs, freshness).select(*AUDIT_COLUMNS)
    staged_row = f"{warehouse}/audit/_pending"
    replace_table(row, staged_row)
    appended = spark.read.parquet(staged_row)
    append_table(appended, f"{warehouse}/audit/workflow_runs")
    return appended


def data_quality_run(
    spark: SparkSession,
    company_fetches: DataFrame,
    raw_quotes: DataFrame,
    raw_brokers: DataFrame,
    warehouse: str,
) -> DataFrame:
    """Run every not-null and unique rule, store the report and publish only passing tables.

    Checked tables: the company table, the snapshot, the one-pass history and
    the newest broker positions. The report (one row per rule, bounded by the
    rule list) decides which tables may be published to the lake.
    """
    snapshot_path, history_path = f"{warehouse}/snapshot", f"{warehouse}/history"
    replace_table(market_snapshot(raw_quotes), snapshot_path)
    replace_table(quote_history_backfill(raw_quotes), history_path, ["trade_date"], gathered=True)
    tables = {
        "company": company_dimension(company_fetches),
        "snapshot": spark.read.parquet(snapshot_path),
        "history": spark.read.parquet(history_path),
        "positions": net_positions(stage_broker_holdings(raw_brokers, incremental=True), newest_only=False),
    }
    report_path = f"{warehouse}/checks/rules"
    replace_table(rule_report(tables), report_path)
    report = spark.read.parquet(report_path).select(*REPORT_COLUMNS)
    blocked = {r["table_name"] for r in failed_tables(report).collect()}
    for name, path in (("snapshot", snapshot_path), ("history", history_path)):
        if name not in blocked:
            publish_partitions(spark.read.parquet(path), f"{warehouse}/lake/{name}", "trade_date", gathered=name == "history")
    return report


def quote_feed_validation_run(spark: SparkSession, raw_quotes: DataFrame, warehouse: str) -> DataFrame:
    """Write every rule-breaking raw quote row to the quarantine table and return them."""
    path = f"{warehouse}/quarantine/quote_feed"
    replace_table(quote_feed_violations(raw_quotes), path)
    return spark.read.parquet(path)
