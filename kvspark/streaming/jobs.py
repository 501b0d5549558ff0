"""Streaming jobs that keep results up to date as new entries arrive.

Entries arrive as Parquet files in a source folder and are read with
Structured Streaming.  Each micro-batch appends only its own rows, counts or
writes, to a folder of Parquet files, so its cost follows its own size and not
that of the result.  Spark's file sink records which files belong to a
finished batch, so a batch that is replayed after a crash or a restart counts
once.  Reading combines the rows per key: counts are added up, and of several
writes the last one stands, whatever order they came in.

Progress is saved in ``checkpoint``; the next start resumes after the last
committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kvspark.functions.text import tokenize
from kvspark.operators.writes import WRITE_ORDER, last_writes

COUNTS = "key string, n long"


def append_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    convert: Callable[[DataFrame], DataFrame],
    *,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append ``convert`` of the Parquet files that arrive in ``source`` to ``target``.

    Without ``processing_time`` the stream takes everything available, in
    batches of at most ``max_files_per_trigger`` files, and stops; with it,
    the stream keeps running and the returned query must be stopped.  One
    target belongs to one checkpoint.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = convert(reader.load(source)).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start(target)
    if not processing_time:
        query.awaitTermination()
    return query


def appended_rows(spark: SparkSession, target: str, schema: str | T.StructType) -> DataFrame:
    """All rows of finished batches; none before the first."""
    try:
        return spark.read.schema(schema).parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _ones(entries: DataFrame, key: Column) -> DataFrame:
    return entries.select(key.alias("key"), F.lit(1).cast("long").alias("n")).where("key is not null")


def stream_word_counts(spark: SparkSession, source: str, schema: T.StructType, target: str, checkpoint: str,
                       **options) -> StreamingQuery:
    """Keep counting the tokens of phrase entries streamed from ``source``; read them with :func:`streamed_counts`."""
    return append_stream(spark, source, schema, target, checkpoint, lambda entries: _ones(entries, F.explode(tokenize("value"))), **options)


def stream_category_counts(spark: SparkSession, source: str, schema: T.StructType, target: str, checkpoint: str,
                           **options) -> StreamingQuery:
    """Keep counting web page entries per category; read the counts with :func:`streamed_counts`."""
    return append_stream(spark, source, schema, target, checkpoint, lambda entries: _ones(entries, F.col("value.category")), **options)


def streamed_counts(spark: SparkSession, target: str) -> DataFrame:
    """``key, value``: the counts of all finished batches."""
    return appended_rows(spark, target, COUNTS).groupBy("key").agg(F.sum("n").alias("value"))


def stream_writes(spark: SparkSession, source: str, schema: T.StructType, target: str, checkpoint: str,
                  **options) -> StreamingQuery:
    """Keep the write log streamed from ``source``; read its outcome with :func:`streamed_store`."""
    return append_stream(spark, source, schema, target, checkpoint, lambda log: log.select("key", "value", *WRITE_ORDER), **options)


def streamed_store(spark: SparkSession, base: DataFrame, target: str) -> DataFrame:
    """``key, value``: the entries of ``base`` with the last of each key's streamed writes applied."""
    written = appended_rows(spark, target, T.StructType([base.schema["key"], base.schema["value"], *_ORDER_FIELDS]))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in _ORDER_FIELDS]
    return last_writes(base.select("key", "value", *missing).unionByName(written)).select("key", "value")


_ORDER_FIELDS = [T.StructField("written_at", T.TimestampNTZType()), T.StructField("write_id", T.LongType())]
