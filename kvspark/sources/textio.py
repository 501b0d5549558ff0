"""Text sources and sinks: line files, ``key<TAB>value`` part files and numbered lines.

Lines are read with Spark's text source, which splits large files across
tasks.  Numbering never funnels rows through one task: lines of text files
are numbered from per-split counts without a shuffle, and rows of a table are
range-partitioned on their order, staged, and numbered from a prefix sum over
the (at most ``spark.sql.shuffle.partitions``) partition counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvspark.functions.text import is_decimal_long, split_fields, tsv_line
from kvspark.sources.store import scan
from kvspark.workspace import stage


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Lines of text files as ``file, block, pos, line``, blank lines included.

    ``block`` is the byte offset of the input split holding the line and
    ``pos`` increases with the line's place in its split, so
    ``(file, block, pos)`` orders lines as the files hold them.  A missing
    path is an error.  Line terminators (LF or CRLF) are not part of ``line``.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )


def number_rows(df: DataFrame, order_by: Sequence[str | Column], name: str = "n") -> DataFrame:
    """``df`` with ``name`` numbering its rows from 1 in ``order_by`` order.

    Ties are numbered in an arbitrary but fixed order.  Two jobs: one stages
    the range-partitioned rows, one numbers them.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    tagged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    staged = stage(tagged, "numbering")
    counts = staged.groupBy("_part").agg(F.count("*").alias("_cnt"), F.min("_rid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_start"))
    # At most one row per shuffle partition, so the broadcast side is bounded.
    numbered = staged.join(F.broadcast(starts), "_part")
    return numbered.withColumn(name, (F.col("_start") + F.col("_rid") - F.col("_first") + 1).cast("bigint")).drop(
        "_part", "_rid", "_first", "_start"
    )


def write_lines(df: DataFrame, path: str, col: str = "line") -> str:
    """Write one text line per row into part files; fails if ``path`` exists."""
    df.select(F.col(col).alias("value")).write.mode("errorifexists").text(path)
    return path


def read_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Every line of every part file under ``path`` as ``line``."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).select(F.col("value").alias("line"))


def tsv_lines(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``key<TAB>value`` lines, unquoted; fails at run time on keys with a tab,
    LF or CR and on null keys or values."""
    return df.select(tsv_line(key, value).alias("line"))


def write_tsv(df: DataFrame, path: str, key: str = "key", value: str = "value") -> str:
    """Write ``key<TAB>value`` part files; fails if ``path`` exists."""
    return write_lines(tsv_lines(df, key, value), path)


def tsv_fields(line: Column | str) -> Column:
    """Fields of a ``key<TAB>value`` line, split at every tab, trailing empty fields dropped."""
    return split_fields(line, "\t")


def tsv_problem(line: Column | str) -> Column:
    """Why a line can't be read back as a pair: ``no_value``, ``bad_number``, or null if it can."""
    fields = tsv_fields(line)
    value = F.get(fields, 1)
    return F.when(F.size(fields) < 2, F.lit("no_value")).when(~is_decimal_long(value), F.lit("bad_number"))


def parse_tsv(lines: DataFrame, col: str = "line") -> DataFrame:
    """``key, value`` of every valid line; other lines give no row.

    Field 0 is the key, unchanged; field 1 must be an optional sign and
    ASCII digits within 64 bits; further fields are ignored.
    """
    fields = tsv_fields(col)
    return lines.where(tsv_problem(col).isNull()).select(
        F.get(fields, 0).alias("key"), F.get(fields, 1).try_cast("bigint").alias("value")
    )


def read_tsv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read ``key<TAB>integer`` lines of all part files under ``path`` as pairs."""
    return parse_tsv(read_text(spark, path))


def value_text(value: Column | str, dtype: T.DataType) -> Column:
    """A value as one line of text: nested values, and strings that hold line breaks, as compact JSON."""
    value = F.col(value) if isinstance(value, str) else value
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(value)
    text = value.cast("string")
    quoted = F.to_json(F.array(text))
    return F.when(text.rlike("[\n\r]"), F.substring(quoted, F.lit(2), F.length(quoted) - 2)).otherwise(text)


def dump_lines(df: DataFrame) -> DataFrame:
    """``key<TAB>value`` lines for a keyed DataFrame, nested values as JSON."""
    text = value_text("value", df.schema["value"].dataType)
    return df.select(tsv_line(F.col("key").cast("string"), text).alias("line"))


def dump(spark: SparkSession, store: str, path: str) -> str:
    """Export every entry of a store as ``key<TAB>value`` part files; nothing passes the driver."""
    return write_lines(dump_lines(scan(spark, store)), path)


def write_sorted(df: DataFrame, path: str, num_files: int = 1, key: str = "key", value: str = "value") -> str:
    """Write ``key<TAB>value`` lines into at most ``num_files`` files, each sorted by key, then value.

    Keys are range-partitioned over the files, so each key is in exactly one
    file, every file is sorted, and the files in name order hold ascending
    key ranges: together they are one total order.  Strings sort by their
    UTF-8 bytes.  Range bounds come from a sample, so files get similar
    shares of the keys.
    """
    lines = df.repartitionByRange(num_files, key).sortWithinPartitions(key, value).select(tsv_line(key, value).alias("value"))
    lines.write.mode("errorifexists").text(path)
    return path


def read_numbered_lines(spark: SparkSession, path: str | Sequence[str], name: str = "pos") -> DataFrame:
    """Lines of the files under ``path`` with their number from 1, in file-name then file order.

    The lines are staged once, with their input split and their place in it.
    Counts and numbers both come from the staged rows, so they agree whatever
    splits a later scan of the files would get.  A prefix sum over one row per
    split gives each split its first number.
    """
    lines = stage(read_lines(spark, path), "lines")
    per_split = lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("_cnt"), F.min("pos").alias("_first"))
    in_order = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage(
        per_split.select("file", "block", "_first", F.coalesce(F.sum("_cnt").over(in_order), F.lit(0)).alias("_start")),
        "split-starts",
    )
    numbered = lines.join(starts, ["file", "block"])
    return numbered.select(
        "file",
        (F.col("_start") + F.col("pos") - F.col("_first") + 1).cast("bigint").alias(name),
        "line",
    )
