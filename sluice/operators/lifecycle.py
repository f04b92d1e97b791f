"""Maps with per-task setup and teardown.

Some maps need a resource per task: a connection, a model, a counter.  A
:class:`TaskMapper` is opened once before a task's first batch and closed
once after its last, even when the map fails; the per-row work is done on
Arrow batches through ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame


class TaskMapper:
    """Subclass and override :meth:`open`, :meth:`map` and :meth:`close`."""

    def open(self, task_index: int) -> None:
        """Called once per task before the first batch."""

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        return batch

    def close(self) -> None:
        """Called once per task after the last batch."""


def map_with_lifecycle(df: DataFrame, mapper: TaskMapper, schema: str) -> DataFrame:
    """Apply ``mapper`` to every Arrow batch, with setup and teardown per task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        mapper.open(ctx.partitionId() if ctx is not None else 0)
        try:
            for batch in batches:
                yield mapper.map(batch)
        finally:
            mapper.close()

    return df.mapInPandas(run, schema)


class AddOne(TaskMapper):
    """Adds one to ``value`` as a 64-bit integer; counts rows per task."""

    def open(self, task_index: int) -> None:
        self.task_index = task_index
        self.rows = 0

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        self.rows += len(batch)
        return batch.assign(value=batch["value"].astype("int64") + 1)

    def close(self) -> None:
        self.rows = 0
