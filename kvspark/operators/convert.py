"""Converters, named filters and per-class dispatch over keyed rows.

All three take functions from columns to columns, so they stay inside the
JVM unless the caller passes a pandas UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvspark.functions.text import host_has_suffix

ColumnFn = Callable[[Column], Column]


def convert(df: DataFrame, key: ColumnFn | None = None, value: ColumnFn | None = None) -> DataFrame:
    """Map key and value one to one; neither function sees the other's column.

    Other columns pass through unchanged, so a write converter can run before
    last write wins picks among keys that now collide.
    """
    cols = []
    for c in df.columns:
        if c == "key" and key is not None:
            cols.append(key(F.col("key")).alias("key"))
        elif c == "value" and value is not None:
            cols.append(value(F.col("value")).alias("value"))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


@dataclass(frozen=True)
class NamedFilter:
    """A filter applied where entries are read.

    ``keep(key, value)`` selects entries; ``value(key, value)``, if given,
    replaces the value, and entries it maps to null are dropped too.
    """

    keep: Callable[[Column, Column], Column]
    value: Callable[[Column, Column], Column] | None = None


_FILTERS: dict[str, NamedFilter] = {}


def register_filter(name: str, keep: Callable[[Column, Column], Column],
                    value: Callable[[Column, Column], Column] | None = None) -> None:
    """Register a filter under ``name``, replacing any filter of that name."""
    _FILTERS[name] = NamedFilter(keep, value)


def registered_filters() -> list[str]:
    return sorted(_FILTERS)


def apply_filter(df: DataFrame, name: str) -> DataFrame:
    """Apply the filter registered as ``name`` to ``key, value`` rows.

    Comparisons on value fields become Parquet pushed filters when the rows
    come straight from a scan.
    """
    try:
        f = _FILTERS[name]
    except KeyError:
        raise KeyError(f"no filter named {name!r}; registered: {registered_filters()}") from None
    k, v = F.col("key"), F.col("value")
    out = df.where(F.coalesce(f.keep(k, v), F.lit(False)))
    if f.value is not None:
        out = out.withColumn("value", f.value(k, v)).where(F.col("value").isNotNull())
    return out


def dispatch_by_type(df: DataFrame, cases: Mapping[str, ColumnFn], tag: str = "value.type",
                     out: str = "field") -> DataFrame:
    """Rows of the known classes only, with ``out`` taken by the class's own function.

    ``cases`` maps a class name to a function of the value column; rows of
    any other class give no row, and never a value carried over from another.
    """
    tag_col = F.col(tag)
    field = None
    for name, fn in cases.items():
        branch = fn(F.col("value"))
        field = F.when(tag_col == name, branch) if field is None else field.when(tag_col == name, branch)
    return df.where(tag_col.isin(list(cases))).withColumn(out, field)


# Filters the shipped jobs use.
register_filter("government", lambda k, v: host_has_suffix(v.getField("address")))
register_filter(
    "popular",
    lambda k, v: v.getField("access_count") > 2000,
    lambda k, v: v.getField("category"),
)
