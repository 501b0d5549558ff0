"""User map and reduce code over ``key, value`` pairs.

Both operators take column functions first, which Spark compiles into the
stage like any built-in expression.  Python callables run on Arrow batches
through ``mapInPandas`` and ``applyInPandas``; a Python reducer always runs
after a combiner, so the rows of one key that reach a reduce call stay few
however many rows the key holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PairFn = Callable[[Column, Column], Column]

# Partial rows a task holds before it combines them again, and passes them on if that leaves many.
COMBINE_ROWS = 200_000


def flat_map(df: DataFrame, fn: PairFn, keep: Sequence[str] = ()) -> DataFrame:
    """Turn each ``key, value`` row into zero or more pairs, each with the row's columns in ``keep``.

    ``fn(key, value)`` returns an array of structs, each becoming one output
    row with the struct's fields as columns; an empty or null array emits
    nothing.
    """
    return df.select(*keep, F.inline(fn(F.col("key"), F.col("value"))))


def flat_map_pandas(df: DataFrame, fn: Callable[[object, object], Iterable[tuple]], schema: str) -> DataFrame:
    """Like :func:`flat_map` for a Python generator ``fn(key, value)`` of output tuples."""
    names = [f.strip().split()[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [row for k, v in zip(pdf["key"], pdf["value"]) for row in fn(k, v)]
            yield pd.DataFrame.from_records(out, columns=names)

    return df.select("key", "value").mapInPandas(run, schema)


def reduce_by_key(df: DataFrame, aggregates: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Group by ``key`` and reduce each key's values with aggregate functions.

    ``aggregates`` maps each output column to a function of the value column,
    e.g. ``{"value": F.sum, "n": F.count}``.  Spark combines partially before
    the shuffle, so the result does not depend on how rows are split.
    """
    return df.groupBy("key").agg(*[fn(F.col("value")).alias(name) for name, fn in aggregates.items()])


def _combine_some(batches: Iterator[pd.DataFrame], combine: Callable[[pd.DataFrame], pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial rows of a task, which holds at most about ``COMBINE_ROWS`` of them at a time."""
    pending: list[pd.DataFrame] = []
    held = 0
    for pdf in batches:
        if not len(pdf):
            continue
        pending.append(combine(pdf))
        held += len(pending[-1])
        if held > COMBINE_ROWS:
            pending = [combine(pd.concat(pending, ignore_index=True))]
            held = len(pending[0])
            if held > COMBINE_ROWS // 2:
                yield pending.pop()
                held = 0
    if pending:
        yield combine(pd.concat(pending, ignore_index=True))


def _combine_sorted(batches: Iterator[pd.DataFrame], combine: Callable[[pd.DataFrame], pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fully combined rows of rows sorted by key; only the last key of a batch waits for the next one."""
    waiting: list[pd.DataFrame] = []
    for pdf in batches:
        if not len(pdf):
            continue
        combined = combine(pd.concat([*waiting, pdf], ignore_index=True))
        last = combined["key"] == pdf["key"].iloc[-1]
        waiting = [combined[last]]
        if not last.all():
            yield combined[~last].reset_index(drop=True)
    yield from (rows.reset_index(drop=True) for rows in waiting if len(rows))


def reduce_by_key_pandas(
    df: DataFrame,
    reduce: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    combine: Callable[[pd.DataFrame], pd.DataFrame],
    combine_schema: str,
) -> DataFrame:
    """Group by ``key`` and run Python combine and reduce code.

    ``combine(rows)`` gets rows of any keys (``key`` plus the value columns,
    or earlier partial rows) and returns partial rows, one per key, in
    ``combine_schema``; it must give the same result however rows are split
    into calls.  ``reduce(rows)`` gets fully combined rows, exactly one per
    key and many keys per call, and returns output rows in ``schema``.

    Each task combines its rows before the shuffle and passes them on when it
    holds many, so a hot key reaches the shuffle as few rows.  After the
    shuffle Spark sorts each partition by key, spilling to disk if needed, and
    the task combines and reduces one batch after another.  So memory grows
    neither with the number of keys nor with the rows of one key.
    """
    names = [f.strip().split()[0] for f in combine_schema.split(",")]

    def combine_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _combine_some(batches, combine):
            yield rows[names]

    def reduce_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _combine_sorted(batches, combine):
            yield reduce(rows[names])

    partial = df.mapInPandas(combine_task, combine_schema)
    return partial.repartition("key").sortWithinPartitions("key").mapInPandas(reduce_task, schema)
