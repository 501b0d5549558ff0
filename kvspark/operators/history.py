"""How values changed over time, from a log of writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvspark.workspace import stage


def value_periods(log: DataFrame) -> DataFrame:
    """``write_id, key, value, valid_from, valid_to``: one row per change of a key's value.

    ``log`` has ``write_id, key, value, written_at``; equal rows count once
    and rows without a time are left out.  Writes follow each other by time,
    then by id.  A write is a change if it is the first of its key or differs
    from the one before it, and it is valid until the next change.

    The writes are dealt out by ranges of key and time, so that a key with a
    large share of all writes is spread over many tasks.  Each range is
    compared on its own; what its first and last rows need from their
    neighbours comes from one row per range.
    """
    order = ["key", "written_at", "write_id"]
    rows = log.select("write_id", "key", "value", "written_at").where("written_at is not null").distinct()
    ranges = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stage(rows.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()), "writes")
    in_range, all_ranges = Window.partitionBy("_range").orderBy(*order), Window.orderBy("_range")

    lasts = dealt.groupBy("_range").agg(F.max_by(F.struct("key", "value"), F.struct(*order)).alias("_last"))
    lasts = lasts.select("_range", F.lag("_last").over(all_ranges).alias("_earlier"))
    seen = dealt.withColumn("_before", F.lag(F.struct("key", "value")).over(in_range)).join(F.broadcast(lasts), "_range")
    same = F.coalesce("_before", "_earlier").eqNullSafe(F.struct("key", "value"))
    changes = stage(seen.where(~same).select(*order, "value", "_range"), "changes")

    firsts = changes.groupBy("_range").agg(F.min_by(F.struct("key", "written_at"), F.struct(*order)).alias("_first"))
    firsts = firsts.select("_range", F.lead("_first").over(all_ranges).alias("_later"))
    ended = changes.withColumn("_next", F.lead(F.struct("key", "written_at")).over(in_range)).join(F.broadcast(firsts), "_range")
    following = F.coalesce("_next", "_later")
    return ended.select(
        "write_id", "key", "value", F.col("written_at").alias("valid_from"),
        F.when(following.getField("key") == F.col("key"), following.getField("written_at")).alias("valid_to"),
    )
