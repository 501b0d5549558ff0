"""User sessions kept up to date while events arrive in any order.

Each micro-batch appends the events it brings, and reading the sessions joins
them up.  So an event counts however late it comes: it may extend a session or
join two into one, and no earlier state of them is left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kvspark.streaming.jobs import append_stream, appended_rows

#: Without an event for this long, a session ends.
GAP = "30 minutes"
EVENTS = "user_id long, ts timestamp_ntz, event_id long, event_type string"


def stream_sessions(spark: SparkSession, source: str, schema: T.StructType, target: str, checkpoint: str,
                    **options) -> StreamingQuery:
    """Keep the events streamed from ``source`` that have a user and a time; read them with :func:`streamed_sessions`."""
    names = [field.split()[0] for field in EVENTS.split(", ")]
    return append_stream(spark, source, schema, target, checkpoint,
                         lambda events: events.where("user_id is not null and ts is not null").select(*names), **options)


def sessions(events: DataFrame, gap: str = GAP) -> DataFrame:
    """``user_id, session_start, session_end, events, types``: one row per session.

    Events of one user that fall into the same slot of the gap's length always
    share a session.  So sessions are found from one row per user and slot,
    whose number is bounded by the time covered, even for a user with a large
    share of all events.
    """
    slotted = events.withColumn("_slot", F.window("ts", gap)["start"])
    spans = slotted.groupBy("user_id", "_slot").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    by_user = Window.partitionBy("user_id").orderBy("_slot")
    before = F.lag("_last").over(by_user)
    starts = F.when(before.isNull() | (F.col("_first") - before >= F.expr(f"INTERVAL {gap}")), F.col("_first"))
    spans = spans.withColumn("_starts", starts)
    placed = spans.select("user_id", "_slot", F.last("_starts", ignorenulls=True).over(by_user).alias("session_start"))
    return slotted.join(placed, ["user_id", "_slot"]).groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count_distinct("event_id").alias("events"),
        F.sort_array(F.collect_set("event_type")).alias("types"),
    )


def streamed_sessions(spark: SparkSession, target: str, gap: str = GAP) -> DataFrame:
    """The sessions of all events of finished batches."""
    return sessions(appended_rows(spark, target, EVENTS), gap)
