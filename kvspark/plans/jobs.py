"""One job shape for every analysis: source, filter, convert, map, reduce, convert, sink.

A job is a chain of DataFrame transformations; Spark plans it as one scan,
a partial aggregate, one exchange and a final aggregate before the sink, so
the same mapper and reducer run unchanged from a store or from text files,
into a store or into text files.  A job may leave out the reducer, or both; it
then has no exchange before its sink.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvspark.functions.text import delimited_field, tokenize
from kvspark.operators.convert import apply_filter, convert
from kvspark.operators.userfn import PairFn, flat_map, reduce_by_key
from kvspark.sources import store as kv
from kvspark.sources.textio import read_lines, write_tsv

ColumnFn = Callable[[Column], Column]


@dataclass(frozen=True)
class Converter:
    """Key and value functions applied one to one; either may be left out."""

    key: ColumnFn | None = None
    value: ColumnFn | None = None


@dataclass(frozen=True)
class TextSource:
    """The lines of text files under ``path``, however they are split for reading.

    A line is the ``value`` of a row; its ``key`` is its place: file, block
    and position, which order the lines by file path and then as the file
    holds them.
    """

    path: str | Sequence[str]

    def rows(self, spark: SparkSession) -> DataFrame:
        # Spark gives paths as URIs; places compare the paths themselves.
        path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
        place = F.struct(path.alias("file"), "block", "pos")
        return read_lines(spark, self.path).select(place.alias("key"), F.col("line").alias("value"))


@dataclass(frozen=True)
class StoreSink:
    """Upsert into the store at ``path``, created with the job's output schema if missing.

    ``order_by`` decides which row wins when keys collide: columns of the
    reduced rows before the write converter, or of the rows as read by a job
    without a reducer.
    """

    path: str
    order_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class TextSink:
    """Write ``key<TAB>value`` part files into ``path``, which must not exist; nested values become JSON."""

    path: str


def run_job(
    rows: DataFrame | TextSource,
    mapper: PairFn | None,
    reducer: Mapping[str, ColumnFn] | None,
    sink: StoreSink | TextSink,
    *,
    filter: str | None = None,
    read_converter: Converter | None = None,
    write_converter: Converter | None = None,
) -> DataFrame:
    """Run a job over ``key, value`` rows and write its result.

    Stages run in this order: the named filter, the read converter, the
    mapper (``key, value`` to an array of ``key, value`` structs), the
    reducer (aggregates of the mapped values per key), the write converter
    and the sink.  Mapper and reducer may be None.  Returns the pairs as
    written, before any write converter.  A write converter with a text sink
    is rejected, since text files take the pairs as they are.
    """
    if isinstance(sink, TextSink) and write_converter is not None:
        raise ValueError("a write converter only applies to a store sink")
    if isinstance(rows, TextSource):
        rows = rows.rows(SparkSession.active())
    order = dict(zip((f"_written{i}" for i in range(9)), sink.order_by)) if isinstance(sink, StoreSink) else {}
    kept = list(order) if reducer is None else []
    pairs = rows.withColumns({name: F.col(c) for name, c in order.items()}) if kept else rows
    pairs = pairs.select("key", "value", *kept)
    if filter is not None:
        pairs = apply_filter(pairs, filter)
    if read_converter is not None:
        pairs = convert(pairs, read_converter.key, read_converter.value)
    if mapper is not None:
        pairs = flat_map(pairs, mapper, kept)
    if reducer is not None:
        pairs = reduce_by_key(pairs, reducer)
    if isinstance(sink, TextSink):
        nested = isinstance(pairs.schema["value"].dataType, (T.StructType, T.ArrayType, T.MapType))
        write_tsv(convert(pairs, value=F.to_json) if nested else pairs, sink.path)
        return pairs
    out = pairs if kept else pairs.withColumns({name: F.col(c) for name, c in order.items()})
    if write_converter is not None:
        out = convert(out, write_converter.key, write_converter.value)
    # Reduced keys are unique; only a write converter can make them collide.
    kv.load(out, sink.path, order_by=list(order) or None, unique=reducer is not None and write_converter is None)
    return pairs.select("key", "value") if kept else pairs


def word_mapper(key: Column, value: Column) -> Column:
    """``(token, 1)`` for every whitespace token of the value."""
    return F.transform(tokenize(value), lambda w: F.struct(w.alias("key"), F.lit(1).cast("bigint").alias("value")))


def category_mapper(category: Callable[[Column], Column]) -> PairFn:
    """``(category, 1)`` for a row whose ``category(value)`` is not null."""

    def mapper(key: Column, value: Column) -> Column:
        c = category(value)
        return F.when(c.isNotNull(), F.array(F.struct(c.alias("key"), F.lit(1).cast("bigint").alias("value")))).otherwise(
            F.array().cast("array<struct<key:string,value:bigint>>")
        )

    return mapper


def page_line_mapper(key: Column, line: Column) -> Column:
    """``(address, category)`` of an ``address|category`` line; nothing for a line without a category."""
    address, category = delimited_field(line, 0, "|"), line_category(line)
    pair = F.array(F.struct(address.alias("key"), category.alias("value")))
    return F.when(category.isNotNull(), pair)


def line_category(line: Column) -> Column:
    """Field 1 of an ``address|category`` line, or null where it is absent."""
    return delimited_field(line, 1, "|")


def record_category(value: Column) -> Column:
    """The category of a web page record."""
    return value.getField("category")


SUM = {"value": lambda v: F.sum(v).cast("bigint")}

# Wraps a count as a category-statistics record.
COUNT_RECORD = Converter(value=lambda v: F.struct(v.cast("bigint").alias("count")))
