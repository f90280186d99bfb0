"""Session settings for running the jobs on a cluster.

The jobs rely on adaptive query execution: it coalesces small shuffle
partitions, splits skewed join partitions, and turns a join into a broadcast
only after measuring the smaller side. The settings below size shuffle and
scan partitions from the input volume so that each task's slice fits in
executor memory and spills gracefully when a key is hot.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024


def cluster_settings(
    input_bytes: int,
    executors: int,
    cores_per_executor: int,
    partition_bytes: int = 256 * MB,
    broadcast_bytes: int = 64 * MB,
) -> dict[str, str]:
    """Spark settings for a run over about ``input_bytes`` of landed data.

    Shuffle partitions start at one per ``partition_bytes`` of input (at least
    three waves of tasks) and adaptive execution merges them down to
    ``partition_bytes`` each after every shuffle; skewed partitions above five
    times the median are split. Joins broadcast a side only when its measured
    size is below ``broadcast_bytes``.
    """
    slots = executors * cores_per_executor
    shuffle_partitions = max(3 * slots, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
    }


def build_session(app_name: str, settings: dict[str, str], checkpoint_dir: str | None = None) -> SparkSession:
    """A session with ``settings``; ``checkpoint_dir`` must be storage every executor reaches."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in settings.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
