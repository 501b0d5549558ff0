"""Streams enriched with details looked up by key in stores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvspark.sources import store as kv
from kvspark.streaming.jobs import append_stream


@dataclass(frozen=True)
class Lookup:
    """Fields of a store's values, found under the key in ``column``, as ``{new column: field}``."""

    column: str
    store: str
    fields: dict[str, str]


def look_up(rows: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """The rows with every lookup's columns, null where nothing is found, and ``unmatched``, true if any key was not found.

    Every row stays, repeated ones included.  Spark broadcasts a store only
    if its size allows.
    """
    names, missing = rows.columns, F.lit(False)
    for i, lookup in enumerate(lookups):
        stored = kv.scan(rows.sparkSession, lookup.store).select(F.col("key").alias(f"_key{i}"), F.col("value").alias(f"_value{i}"))
        rows = rows.join(stored, F.col(lookup.column) == F.col(f"_key{i}"), "left")
        missing = missing | F.col(f"_key{i}").isNull()
    found = [F.col(f"_value{i}.{field}").alias(name) for i, lookup in enumerate(lookups) for name, field in lookup.fields.items()]
    return rows.select(*names, *found, missing.alias("unmatched"))


def stream_lookups(spark: SparkSession, source: str, schema: T.StructType, columns: Sequence[str], lookups: Sequence[Lookup],
                   target: str, unmatched: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Enrich ``columns`` of the rows that have arrived in ``source`` and append them to ``target``.

    Rows with a key that is not stored are set aside in ``unmatched`` too.  A
    second stream takes them from the finished batches of the first, so both
    tables get each row once, whenever a run stops.  The stores are read
    as they are when the run starts.
    """
    enrich = lambda rows: look_up(rows.select(*columns), lookups)
    append_stream(spark, source, schema, target, f"{checkpoint}/enriched", enrich, max_files_per_trigger=max_files_per_trigger)
    enriched = enrich(spark.createDataFrame([], schema)).schema
    append_stream(spark, target, enriched, unmatched, f"{checkpoint}/unmatched", lambda rows: rows.where("unmatched").drop("unmatched"))
