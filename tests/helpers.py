"""Helpers shared by the tests."""

from __future__ import annotations

import contextlib
import io
from collections import Counter

from pyspark.sql import DataFrame, Row


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """The physical plan of ``df`` as Spark prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def norm(v):
    """Rows, structs and lists as nested tuples, for order-insensitive comparison."""
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def bag(rows) -> Counter:
    """The multiset of normalized rows."""
    return Counter(norm(r) for r in rows)
