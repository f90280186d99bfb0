"""The star schema and the repair of the append-only history."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same
from tickwise.operators.quotes import HISTORY_COLUMNS, quote_history_backfill
from tickwise.operators.repair import HISTORY_DIFFERENCES_SQL
from tickwise.plans import daily, queries
from tickwise.schemas import RAW_QUOTE_SCHEMA


def quote(symbol, trade_day, close, loaded, stamp="15:00:00"):
    """A made-up raw quote; ``loaded`` is the day of its load."""
    values = {"stock_symbol": symbol, "closing_price": close, "as_of_date": stamp and f"2024-09-{trade_day:02d}T{stamp}", "trade_date": f"2024-09-{trade_day:02d}"}
    return tuple(values.get(c) for c in RAW_QUOTE_SCHEMA.fieldNames()[:-1]) + (dt.datetime(2024, 9, loaded, 18),)


def test_repair_brings_in_late_and_corrected_rows_once(spark, tmp_path, monkeypatch):
    loads = [quote("A", 1, "10", 1), quote("B", 1, "20", 1), quote("A", 2, "11", 2), quote("A", 3, "12", 3), quote("Z", 4, "1", 4)]
    late = [quote("A", 1, "10.5", 3), quote("C", 2, "7", 3), quote("Z", 4, "1", 5, None)]  # a correction, a late symbol, a reload without a stamp
    raw = spark.createDataFrame(loads + late, RAW_QUOTE_SCHEMA)
    wh = str(tmp_path)
    daily.replay_daily_runs(spark, raw, wh)
    before = sorted(map(str, spark.read.parquet(f"{wh}/history").collect()))

    real = daily.replace_partitions
    monkeypatch.setattr(daily, "replace_partitions", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        daily.repair_history(spark, raw, wh)
    assert sorted(map(str, spark.read.parquet(f"{wh}/history").collect())) == before
    monkeypatch.setattr(daily, "replace_partitions", real)

    untouched = set((tmp_path / "history" / "trade_date=2024-09-03").iterdir())
    found = {(r.stock_symbol, r.trade_date.day): (r.change, r.changed_columns) for r in daily.repair_history(spark, raw, wh).collect()}
    assert found == {("A", 1): ("changed", "closing_price"), ("C", 2): ("missing", None), ("Z", 4): ("surplus", None)}
    assert set((tmp_path / "history" / "trade_date=2024-09-03").iterdir()) == untouched
    columns = [c for c in HISTORY_COLUMNS if c != "loaded_at"]
    stored, right = spark.read.parquet(f"{wh}/history").select(*columns), quote_history_backfill(raw).select(*columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, right.collect()))
    assert daily.repair_history(spark, raw, wh).count() == 0


def test_repair_matches_sql(spark, duck, small_dir):
    assert_same(queries.history_repair(spark, small_dir), duck, HISTORY_DIFFERENCES_SQL)
