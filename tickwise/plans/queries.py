"""Named queries over a folder of landed tables.

Each function takes a Spark session and the folder holding the Parquet
tables (``quote_feed.parquet``, ``broker_feed.parquet`` ...) and returns a
DataFrame. Jobs that must write tables do so under a new warehouse folder
beneath the session's checkpoint directory and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import audit, broker_signals, brokers, daily, quotes, risk, sectors
from tickwise.plans import companies as company_jobs
from tickwise.plans import daily as daily_jobs
from tickwise.plans import forecast, monitoring, rebuild, refresh, scheduled, weekly
from tickwise.plans.workspace import new_warehouse
from tickwise.sinks import append_new_keys, publish_partitions, read_table_or_none, replace_table
from tickwise.sources import pages, warehouse
from tickwise.sources.tables import read_table


def _quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_feed")


def _snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return quotes.market_snapshot(_quotes(spark, folder))


def _history(spark: SparkSession, folder: str, keep_stamp_text: bool = False) -> DataFrame:
    return quotes.quote_history_backfill(_quotes(spark, folder), keep_stamp_text=keep_stamp_text)


def _brokers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "broker_feed")


def _companies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "company_feed")


# Quotes: staging, typing, snapshot and history.

def stage_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of the newest trade date, latest load per symbol, persisted so reruns add nothing."""
    wh = new_warehouse(spark, "stage_quotes")
    staged = quotes.stage_quotes(_quotes(spark, folder))
    publish_partitions(staged, f"{wh}/staging/quotes", "trade_date")
    # The declared schema keeps the text partition column as text.
    return spark.read.schema(staged.schema).parquet(f"{wh}/staging/quotes").select(*staged.columns)


def type_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw quote row typed, with its symbol-and-stamp key."""
    return quotes.type_quotes(_quotes(spark, folder))


def daily_transform_run(spark: SparkSession, folder: str) -> DataFrame:
    """The daily job: stage, snapshot, extend history, rebuild reports, check; returns the snapshot."""
    return daily_jobs.daily_transform(spark, _quotes(spark, folder), new_warehouse(spark, "daily"))


def quote_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily price history in one pass, written partitioned by trade date."""
    return daily_jobs.build_quote_history(spark, _quotes(spark, folder), new_warehouse(spark, "history"))


def daily_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The history as the scheduled job builds it, one high-water-mark append per load."""
    return daily_jobs.replay_daily_runs(spark, _quotes(spark, folder), new_warehouse(spark, "replay"))


# Daily reports over the snapshot.

def daily_market_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols, volume, turnover, mean return, gainers and losers of the newest snapshot."""
    return daily.daily_market_summary(_snapshot(spark, folder))


def daily_top_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """The ten symbols with the highest traded amount in the newest snapshot."""
    return daily.daily_top_turnover(_snapshot(spark, folder))


def daily_top_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The ten symbols with the highest traded volume in the newest snapshot."""
    return daily.daily_top_volume(_snapshot(spark, folder))


def daily_most_volatile(spark: SparkSession, folder: str) -> DataFrame:
    """The ten symbols with the widest intraday range relative to the previous close."""
    return daily.daily_most_volatile(_snapshot(spark, folder))


def daily_gainers_losers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best and ten worst symbols by percent change on the newest trading day."""
    return daily.daily_gainers_losers(_snapshot(spark, folder))


def layer_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Newest trade date and row counts of the staged rows and the snapshot."""
    raw = _quotes(spark, folder)
    return audit.layer_freshness(quotes.stage_quotes(raw), quotes.market_snapshot(raw))


# Reports over the history.


def history_market_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The whole-history summary from totals and symbol sketches of each trade date."""
    return refresh.refresh_history_summary(spark, _quotes(spark, folder), new_warehouse(spark, "summary"))


def daily_market_summary_series(spark: SparkSession, folder: str) -> DataFrame:
    """The daily market summary for every trade date of the history."""
    return daily.daily_market_summary_series(_history(spark, folder))


def daily_top_turnover_series(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-turnover symbols of every trading day."""
    return daily.daily_top_turnover_series(_history(spark, folder))


def daily_gainers_losers_series(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best and worst symbols of every trading day."""
    return daily.daily_gainers_losers_series(_history(spark, folder))


# Brokers.

def stage_broker_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw broker rows renamed, with whole positive quantities and parsed scrape times."""
    return brokers.stage_broker_holdings(_brokers(spark, folder))


def broker_net_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Net weekly quantity per broker and symbol on the newest scrape date."""
    return brokers.net_positions(brokers.stage_broker_holdings(_brokers(spark, folder), incremental=True), newest_only=False)


def broker_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly buy and sell totals per symbol and their shares."""
    return brokers.broker_pressure(broker_net_positions(spark, folder))


def top_brokers(spark: SparkSession, folder: str) -> DataFrame:
    """The three biggest net buyers and sellers per symbol-week as labelled text."""
    return brokers.top_brokers(broker_net_positions(spark, folder))


def weekly_broker_run(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly job: stage, summarise, extend the history and publish the newest week."""
    return weekly.weekly_broker_run(spark, _brokers(spark, folder), new_warehouse(spark, "weekly"))


def broker_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly broker summary of every scrape date, written partitioned by date."""
    return weekly.build_broker_history(spark, _brokers(spark, folder), new_warehouse(spark, "broker_history"))


def broker_flow_vs_return(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol-week's net broker flow next to its price change over that week."""
    return brokers.broker_flow_vs_return(_brokers(spark, folder), _history(spark, folder))


# Companies.

def company_dimension_run(spark: SparkSession, folder: str) -> DataFrame:
    """The company job: replace the company table, refresh versions, check the table."""
    return company_jobs.company_dimension_run(spark, _companies(spark, folder), new_warehouse(spark, "companies"))


def company_scd2_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The type-2 company history over every fetch, with rejected symbols stored."""
    return company_jobs.refresh_company_versions(spark, _companies(spark, folder), new_warehouse(spark, "versions"))


# Monitoring.

def expected_trading_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's UTC date and the trading date it should expect."""
    return audit.expected_trading_date(read_table(spark, folder, "run_log"))


def workflow_audit_run(spark: SparkSession, folder: str) -> DataFrame:
    """Append one audit row: the latest finished run plus layer freshness."""
    return monitoring.workflow_audit_run(
        spark, read_table(spark, folder, "run_log"), _quotes(spark, folder), new_warehouse(spark, "audit")
    )


def data_quality_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every not-null and unique rule with its failure count; failing tables are not published."""
    return monitoring.data_quality_run(
        spark, _companies(spark, folder), _quotes(spark, folder), _brokers(spark, folder), new_warehouse(spark, "quality")
    )


def quote_feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw quote rows breaking a typing or not-null rule, stored in a quarantine table."""
    return monitoring.quote_feed_validation_run(spark, _quotes(spark, folder), new_warehouse(spark, "validation"))


# Landed responses and pages.


def weekly_broker_scrape_load(spark: SparkSession, folder: str) -> DataFrame:
    """Turn landed pages into raw broker rows, rejecting malformed pages."""
    wh = new_warehouse(spark, "scrape_load")
    return weekly.load_broker_pages(spark, read_table(spark, folder, "broker_pages"), wh)


def symbol_menu_list(spark: SparkSession, folder: str) -> DataFrame:
    """The symbols each landed drop-down offers, in document order."""
    return pages.symbol_options(read_table(spark, folder, "symbol_menus"))


def warehouse_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the price history, then scan back the export columns over its date range."""
    wh = new_warehouse(spark, "warehouse_scan")
    history = _history(spark, folder).select(*warehouse.QUOTE_EXPORT_COLUMNS)
    replace_table(history, f"{wh}/quotes", ["trade_date"], gathered=True)
    bounds = spark.read.parquet(f"{wh}/quotes").agg(F.min("trade_date"), F.max("trade_date")).first()
    return warehouse.scan_warehouse_table(
        spark, f"{wh}/quotes", warehouse.QUOTE_EXPORT_COLUMNS, "trade_date", bounds[0], bounds[1]
    )


# Scheduled runs and publishing.



# Reference SQL (DuckDB) for the jobs above, over the raw tables.

PUBLISHED_QUOTES_SQL = f"SELECT {', '.join(quotes.TYPED_QUOTE_COLUMNS)} FROM ({quotes.QUOTE_HISTORY_SQL})"
HISTORY_TABLE_SCAN_SQL = PUBLISHED_QUOTES_SQL


def broker_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of every symbol-week's traded quantity held by its three most active brokers."""
    return brokers.broker_concentration(brokers.net_positions(brokers.stage_broker_holdings(_brokers(spark, folder)), newest_only=False))


def _all_positions(spark: SparkSession, folder: str) -> DataFrame:
    return brokers.net_positions(brokers.stage_broker_holdings(_brokers(spark, folder)), newest_only=False)


def broker_accumulation(spark: SparkSession, folder: str) -> DataFrame:
    """Each broker's net position in each symbol, added up week by week, with its buying or selling streak."""
    return broker_signals.broker_accumulation(_all_positions(spark, folder))


def broker_sentiment_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Price change in the week after each weekly broker sentiment."""
    return broker_signals.broker_sentiment_backtest(brokers.broker_history_backfill(_brokers(spark, folder)), _history(spark, folder))


def weekly_direction_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each symbol's price rises over the coming week, for the newest fifth of the weeks."""
    summaries = brokers.broker_history_backfill(_brokers(spark, folder))
    return forecast.weekly_direction_forecast(spark, _history(spark, folder), summaries, new_warehouse(spark, "forecast"))


def broker_trading_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated gain or loss of each broker's clients on their trades so far."""
    return broker_signals.broker_trading_profit(_all_positions(spark, folder), _history(spark, folder))


def history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history load by load, then repair it; returns the rows that differed."""
    wh = new_warehouse(spark, "repair")
    daily_jobs.replay_daily_runs(spark, _quotes(spark, folder), wh)
    return daily_jobs.repair_history(spark, _quotes(spark, folder), wh)


def fct_stock_history(spark: SparkSession, folder: str) -> DataFrame:
    """The price history as a fact table with keys into four dimensions."""
    return daily_jobs.build_stock_facts(spark, _quotes(spark, folder), _companies(spark, folder), new_warehouse(spark, "star"))


def scheduled_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The daily workflow once for each landed quote fetch, in one warehouse; one row for each run."""
    tables = (read_table(spark, folder, t) for t in ("quote_feed", "company_feed", "quote_payloads", "company_payloads"))
    return scheduled.scheduled_daily_runs(spark, *tables, new_warehouse(spark, "daily_runs"))


def scheduled_weekly_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly workflow once for each landed scrape, in one warehouse; returns the weekly history."""
    return scheduled.scheduled_weekly_runs(spark, _brokers(spark, folder), read_table(spark, folder, "broker_pages"), new_warehouse(spark, "weekly_runs"))


def stock_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's beta, market correlation and worst fall."""
    return risk.stock_risk_profile(_history(spark, folder, keep_stamp_text=True))


def historical_reports_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The history's market summary after every load, from running totals."""
    return refresh.refresh_history_reports(spark, _quotes(spark, folder), new_warehouse(spark, "refresh"))


def warehouse_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Every warehouse table built anew and checked, with what was withheld."""
    return rebuild.rebuild_warehouse(spark, _quotes(spark, folder), _companies(spark, folder), _brokers(spark, folder), new_warehouse(spark, "rebuild"))
