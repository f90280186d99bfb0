"""Refreshed reports against those over the whole history."""

from __future__ import annotations

import pytest
from tickwise.operators.quotes import replay_history
from tickwise.plans import queries, refresh
from tickwise.sources.tables import read_table


def test_summary_of_no_rows(spark, smoke_dir, tmp_path):
    none = read_table(spark, smoke_dir, "quote_feed").limit(0)
    for _ in range(2):
        assert tuple(refresh.refresh_history_summary(spark, none, str(tmp_path)).first()) == (0, 0, None, None, None, None, None)
