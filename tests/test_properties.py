"""Properties: input order and partitioning never change a result; odd rows match the SQL too."""

from __future__ import annotations

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_dir
from tickwise.operators import brokers, quotes
from tickwise.sources.tables import read_table


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(partitions=st.integers(min_value=1, max_value=12), seed=st.integers(min_value=0, max_value=10_000))
def test_partitioning_does_not_change_results(spark, smoke_dir, partitions, seed):
    raw = read_table(spark, smoke_dir, "quote_feed")
    shuffled = raw.withColumn("_r", F.rand(seed)).repartition(partitions).orderBy("_r").drop("_r")
    for build in (quotes.market_snapshot, quotes.quote_history_backfill, quotes.replay_history):
        a, b = build(raw), build(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    feed = read_table(spark, smoke_dir, "broker_feed")
    moved = feed.repartition(partitions, "symbol")
    a, b = brokers.broker_history_backfill(feed), brokers.broker_history_backfill(moved)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def odd():
    folder = data_dir("odd")
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in ("quote_feed", "company_feed", "broker_feed"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_odd_rows_snapshot_and_history(spark, odd):
    folder, con = odd
    raw = read_table(spark, folder, "quote_feed")
    assert_same(quotes.market_snapshot(raw), con, quotes.QUOTE_SNAPSHOT_SQL)
    assert_same(quotes.quote_history_backfill(raw), con, quotes.QUOTE_HISTORY_SQL)
    assert_same(quotes.replay_history(raw), con, quotes.QUOTE_REPLAY_SQL)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.integers(min_value=-1000, max_value=1000), min_size=1, max_size=200, unique=True),
       partitions=st.integers(min_value=1, max_value=9))
def test_dense_numbering_matches_sorted_positions(spark, keys, partitions):
    from tickwise.operators.ranking import dense_number

    # Made-up keys spread over several partitions; numbering must follow the sort order exactly.
    df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(partitions)
    got = {r["k"]: r["n"] for r in dense_number(df, [F.col("k").asc()], "n").collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}
