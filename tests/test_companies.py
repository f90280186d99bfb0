"""Company table, versioned history and not-traded reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tickwise.sources.tables import read_table


@pytest.fixture(scope="module")
def feed(spark, small_dir):
    return read_table(spark, small_dir, "company_feed")


def _replay_versions(rows):
    """Brute force: apply every fetch in order to a dict of open versions."""
    by_fetch = {}
    for r in rows:
        by_fetch.setdefault(r["fetched_at"], []).append(r)
    open_versions, closed = {}, []
    for fetch in sorted(by_fetch):
        listed = [
            r for r in by_fetch[fetch]
            if r["sector_name"] is not None and r["sector_name"].strip(" ") != ""
            and r["sector_name"].strip(" ").lower() not in ("corporate debenture", "mutual fund")
        ]
        best = {}
        for r in listed:
            key = r["company_id"]
            cur = best.get(key)
            rank = (r["company_name"] is not None, r["company_name"] or "")
            if cur is None:
                best[key] = r
                continue
            cur_rank = (cur["company_name"] is not None, cur["company_name"] or "")
            # NULL name wins, then the greatest name.
            if (not rank[0] and cur_rank[0]) or (rank[0] and cur_rank[0] and rank[1].encode() > cur_rank[1].encode()):
                best[key] = r
        counts = {}
        for r in best.values():
            counts[r["stock_symbol"]] = counts.get(r["stock_symbol"], 0) + 1
        current = {r["stock_symbol"]: r for r in best.values() if r["stock_symbol"] is not None and counts[r["stock_symbol"]] == 1}
        for sym in list(open_versions):
            v = open_versions[sym]
            now = current.get(sym)
            if now is None or (now["company_name"], now["sector_id"], now["sector_name"]) != (v["company_name"], v["sector_id"], v["sector_name"]):
                closed.append({**v, "valid_to": fetch})
                del open_versions[sym]
        for sym, r in current.items():
            if sym not in open_versions:
                open_versions[sym] = {
                    "source_company_id": r["company_id"], "company_name": r["company_name"], "stock_symbol": sym,
                    "sector_id": r["sector_id"], "sector_name": r["sector_name"], "valid_from": fetch,
                }
    result = closed + [{**v, "valid_to": None} for v in open_versions.values()]
    return {
        (v["stock_symbol"], v["valid_from"], v["valid_to"], v["source_company_id"], v["company_name"], v["sector_id"], v["sector_name"])
        for v in result
    }


def test_large_company_tables_are_numbered_without_loss(spark):
    from pyspark.sql import functions as F

    from tickwise.operators.ranking import dense_number

    companies = spark.range(400_000, numPartitions=16).select((F.col("id") * 7).alias("company_id"), F.repeat(F.lit("x"), 200).alias("company_name"))
    numbered = dense_number(companies, [F.col("company_id").asc_nulls_last()], "n")
    found = numbered.agg(F.count("*"), F.countDistinct("n"), F.min("n"), F.max("n"), F.count_if(F.col("n") * 7 != F.col("company_id") + 7)).first()
    assert tuple(found) == (400_000, 400_000, 1, 400_000, 0)
