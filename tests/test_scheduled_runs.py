"""Scheduled runs in one warehouse, stopped and started again, and the lake export."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tickwise.operators.brokers import broker_history_backfill, weekly_broker_summary
from tickwise.operators.quotes import HISTORY_COLUMNS, market_snapshot, replay_history
from tickwise.plans import queries, scheduled
from tickwise.schemas import RAW_BROKER_COLUMNS
from tickwise.sources.pages import broker_page_rows
from tickwise.sources.tables import read_table


def rows(table):
    return sorted(map(str, table.collect()))


def stop(*args, **kwargs):
    raise RuntimeError("stopped")


def test_weekly_runs_go_on_after_a_scrape_without_rows(spark, smoke_dir, tmp_path, monkeypatch):
    feed, pages = read_table(spark, smoke_dir, "broker_feed"), read_table(spark, smoke_dir, "broker_pages")
    days = [r[0] for r in pages.select(F.substring("scraped_at", 1, 10)).distinct().orderBy(F.substring("scraped_at", 1, 10)).collect()]
    empty = F.col("scraped_at").startswith(days[0])
    malformed = "<tr><th>Broker</th><td>7</td></tr><tr><th>Quantity</th></tr>"  # made up: a broker without a quantity
    pages = pages.withColumns({c: F.when(empty, malformed).otherwise(F.col(c)) for c in ("buyer_html", "seller_html")})
    wh = str(tmp_path)
    real = scheduled.weekly_broker_run
    monkeypatch.setattr(scheduled, "weekly_broker_run", stop)
    with pytest.raises(RuntimeError):
        scheduled.scheduled_weekly_runs(spark, feed, pages, wh)
    monkeypatch.setattr(scheduled, "weekly_broker_run", real)
    history = scheduled.scheduled_weekly_runs(spark, feed, pages, wh)
    first = rows(history)
    assert rows(scheduled.scheduled_weekly_runs(spark, feed, pages, wh)) == first

    raw = feed.select(*RAW_BROKER_COLUMNS)
    expected = broker_history_backfill(raw)
    for day in days[1:]:
        raw = raw.unionByName(broker_page_rows(pages.where(F.col("scraped_at").startswith(day)))[0].select(*RAW_BROKER_COLUMNS))
        expected = expected.unionByName(weekly_broker_summary(raw))
    assert rows(history.drop("loaded_at")) == rows(expected)
    stamps = history.groupBy("scraped_date").agg(F.count_distinct("loaded_at").alias("n"), F.max("loaded_at").alias("at")).orderBy("scraped_date").collect()
    assert {r.n for r in stamps} == {1} and [r["at"] for r in stamps] == sorted(r["at"] for r in stamps)
    assert len({r["at"] for r in stamps}) == len(days)
    assert not (tmp_path / "archive" / f"broker_holding_{days[0]}.csv").exists()
    assert spark.read.parquet(f"{wh}/rejects/scrapes").where(F.col("run") == days[0]).count() == pages.where(empty).count()


def test_daily_run_reads_only_its_own_dates_of_the_history(spark, smoke_dir, tmp_path, monkeypatch):
    feed, companies, quotes, lists = (read_table(spark, smoke_dir, t) for t in ("quote_feed", "company_feed", "quote_payloads", "company_payloads"))
    wh = str(tmp_path)
    scheduled.start_daily_warehouse(spark, feed, companies, wh)
    before = spark.read.parquet(f"{wh}/history").count()
    dates = sorted(p.name for p in (tmp_path / "history").glob("trade_date=*"))
    for file in (tmp_path / "history" / dates[0]).glob("*.parquet"):
        file.write_bytes(b"made up: not a Parquet file, so reading this date fails")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    fetched = quotes.select(F.min(F.unix_micros("fetched_at"))).first()[0]
    scheduled.scheduled_daily_run(spark, fetched, None, quotes, lists, wh)
    run = scheduled.daily_run_report(spark, wh).first()
    assert run.appended_rows > 0 and run.history_rows == before + run.appended_rows
