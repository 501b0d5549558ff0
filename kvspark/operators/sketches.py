"""Approximate statistics over whole tables with bounded state per task.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna
summaries behind ``percentile_approx``; both merge partial states across
tasks, so memory per task does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvspark.functions.columns import as_column

# Relative standard deviation asked of distinct counts.  Spark then keeps
# 2^14 registers, whose standard error of 0.8% puts 2% beyond two and a half
# standard deviations, met in about 99% of runs.
DISTINCT_RSD = 0.01
# Rank accuracy of quantiles: the rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, col: Column | str, name: str = "n_distinct", rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: an estimate of the number of distinct non-null values of ``col``."""
    return df.agg(F.approx_count_distinct(as_column(col), rsd).cast("bigint").alias(name))


def approx_distinct_by(df: DataFrame, group: Column | str, col: Column | str, group_name: str,
                       name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per non-null ``group``: an estimate of the distinct non-null values of ``col``, 0 if none."""
    g = as_column(group)
    return (
        df.where(g.isNotNull())
        .groupBy(g.alias(group_name))
        .agg(F.approx_count_distinct(as_column(col), rsd).cast("bigint").alias(name))
    )


def quantiles(df: DataFrame, col: Column | str, qs: Sequence[float], name: str,
              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per ``q``: a value whose rank lies within ``q`` plus or minus ``1/accuracy``."""
    est = df.agg(F.percentile_approx(as_column(col), list(qs), accuracy).alias("_v"))
    return est.select(F.posexplode("_v").alias("_i", name)).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"), F.col(name).cast("bigint").alias(name)
    )


def quantiles_by(df: DataFrame, group: Column | str, col: Column | str, qs: Sequence[float], group_name: str,
                 name: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per non-null ``group`` with a non-null ``col``: one row per ``q`` as in :func:`quantiles`."""
    g = as_column(group)
    c = as_column(col)
    est = df.where(g.isNotNull() & c.isNotNull()).groupBy(g.alias(group_name)).agg(
        F.percentile_approx(c, list(qs), accuracy).alias("_v")
    )
    return est.select(group_name, F.posexplode("_v").alias("_i", name)).select(
        group_name,
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col(name).cast("bigint").alias(name),
    )


def top_k(counts: DataFrame, k: int, count: str = "n", tie: str = "word") -> DataFrame:
    """The ``k`` rows with the greatest ``count``, ties broken by ``tie``.

    Planned as a per-partition top ``k`` merged once, so only ``k`` rows per
    task travel.
    """
    return counts.orderBy(F.col(count).desc(), F.col(tie).asc()).limit(k)
