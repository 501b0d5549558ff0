"""Write logs: keeping committed writes and picking the last write of each key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvspark.sources.store import last_write_wins

# The order in which writes of one key happened: client time, a missing time
# counting as earliest, then the write id.
WRITE_ORDER = ("written_at", "write_id")


def committed_writes(log: DataFrame, job: tuple[str, ...] = ("run_id", "task"), attempt: str = "attempt",
                     row_id: str = "write_id") -> DataFrame:
    """Writes of each task's final attempt, each once.

    The final attempt of a task is its greatest attempt number.  Attempts
    are aggregated per task (one small row per task, partially aggregated)
    and semi-joined back, so no task's writes gather in one place; the join
    strategy is left to adaptive execution, which broadcasts the attempts
    only when their measured size allows.  Redelivered batches repeat rows
    exactly, so one row per ``row_id`` remains.
    """
    final = log.groupBy(*job).agg(F.max(attempt).alias(attempt))
    kept = log.join(final, [*job, attempt], "left_semi")
    return kept.dropDuplicates([row_id]).select(*log.columns)


def last_writes(log: DataFrame, order_by: tuple[str | Column, ...] = WRITE_ORDER) -> DataFrame:
    """One row per key: the columns of its last write in ``order_by`` order."""
    return last_write_wins(log, list(order_by))
