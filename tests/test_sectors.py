from __future__ import annotations

import datetime as dt

from tickwise.operators.sectors import sector_rotation


def day(number: int) -> dt.date:
    return dt.date(2024, 9, number)


def test_shares_follow_a_company_that_changes_sector(spark):
    day = lambda d: dt.date(2024, 9, d)
    history = spark.createDataFrame(
        [("A", day(1), 60), ("B", day(5), 40), ("A", day(8), 50), ("B", day(9), 30), ("X", day(12), 20), ("B", day(22), 0)],
        "stock_symbol string, trade_date date, amount int",
    ).selectExpr("stock_symbol", "trade_date", "cast(amount as decimal(24,4)) amount")
    moved = dt.datetime(2024, 9, 8, 12)  # during the second week's first day
    versions = spark.createDataFrame(
        [("A", " Banks", dt.datetime(2024, 1, 1), moved), ("A", "Hydro", moved, None), ("B", "banks ", dt.datetime(2024, 1, 1), None)],
        "stock_symbol string, sector_name string, valid_from timestamp, valid_to timestamp",
    )
    found = {(r.week_start.day, r.sector): (int(r.turnover), r.share_pct, r.share_change) for r in sector_rotation(history, versions).collect()}
    assert found == {
        (1, "banks"): (100, 100, None), (1, "hydro"): (0, 0, None), (1, None): (0, 0, None),
        (8, "banks"): (30, 30, -70), (8, "hydro"): (50, 50, 50), (8, None): (20, 20, 20),
        (22, "banks"): (0, None, None), (22, "hydro"): (0, None, None), (22, None): (0, None, None),
    }
