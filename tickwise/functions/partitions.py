"""Shuffles whose tasks stay the same size however large the table is."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

#: Rows of one task. Whole quote or broker rows of that number are sorted in a few hundred MB.
ROWS_EACH = 500_000


def deal_out(rows: DataFrame, counted: DataFrame, *keys: str) -> DataFrame:
    """Deal ``rows`` out by ``keys``, to more tasks the more rows the table ``counted`` has.

    The session's number of shuffle partitions is fixed, so with it alone a task's memory
    grows with the table until it spills. It is kept while a few tasks for each core do.
    ``counted`` should be a stored table, whose files tell their number of rows.
    """
    tasks = math.ceil(counted.count() / ROWS_EACH)
    return rows.repartition(tasks, *keys) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows.repartition(*keys)
