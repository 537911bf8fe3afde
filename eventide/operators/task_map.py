"""Mapping rows with user code that has per-task setup and teardown.

The user code sees the identity of the task it runs in; setup runs once before the
task's first batch and teardown once after its last, even when mapping fails.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from eventide.session import ship_package


class TaskMapper:
    """User code for :func:`map_with_resource`: override the three hooks."""

    def setup(self, task: str) -> None:
        """Called once per task before its first batch (open connections, load models)."""

    def map(self, batch: pd.DataFrame, task: str) -> pd.DataFrame:
        raise NotImplementedError

    def teardown(self, task: str) -> None:
        """Called once per task after its last batch, also after a failure."""


def task_identity() -> str:
    """``stage-<id>/partition-<id>/attempt-<n>`` of the running task."""
    ctx = TaskContext.get()
    if ctx is None:
        return "driver"
    return f"stage-{ctx.stageId()}/partition-{ctx.partitionId()}/attempt-{ctx.attemptNumber()}"


def map_with_resource(df: DataFrame, mapper: TaskMapper, schema: str) -> DataFrame:
    """Apply ``mapper`` to Arrow batches of each partition (``mapInPandas``)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = task_identity()
        mapper.setup(task)
        try:
            for batch in batches:
                yield mapper.map(batch, task)
        finally:
            mapper.teardown(task)

    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)
