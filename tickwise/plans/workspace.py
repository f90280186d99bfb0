"""Where jobs keep their tables, and markers that let a stopped job resume.

Jobs write under a warehouse folder that every executor can reach. By
default it is a fresh folder under the session's checkpoint directory
(``spark.checkpoint.dir``), which a cluster points at shared storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from tickwise.sources.files import path_exists, touch


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; jobs refuse to run without one."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: point it at storage every executor can reach")
    return root.rstrip("/")


def new_warehouse(spark: SparkSession, name: str) -> str:
    """A new, empty warehouse folder for one job run under the shared root."""
    return f"{shared_root(spark)}/tickwise/{name}-{uuid.uuid4().hex[:12]}"


class Steps:
    """Completion markers of one run of a job under ``<warehouse>/_steps/<run_id>``.

    Every step of the jobs is idempotent on its own (replace, dynamic
    partition overwrite, keyed appends); the markers only let a run that is
    restarted under its id skip steps that already finished. Without an id the
    run is a new one, as each scheduled day or week is.
    """

    def __init__(self, spark: SparkSession, warehouse: str, run_id: str | None = None):
        self.spark = spark
        self.run_id = run_id or uuid.uuid4().hex[:12]
        self.root = f"{warehouse}/_steps/{self.run_id}"

    def done(self, step: str) -> bool:
        return path_exists(self.spark, f"{self.root}/{step}")

    def mark(self, step: str) -> None:
        touch(self.spark, f"{self.root}/{step}")

    def run(self, step: str, fn) -> None:
        """Run ``fn()`` unless ``step`` already finished, then mark it finished."""
        if not self.done(step):
            fn()
            self.mark(step)

    def run_all(self, steps: dict[str, Callable[[], object]]) -> None:
        """Run steps that don't build on each other at the same time, so that small ones share the cluster."""
        with ThreadPoolExecutor(len(steps)) as pool:
            list(pool.map(self.run, steps, steps.values()))
