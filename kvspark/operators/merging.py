"""Adding the counts of text part files to a store, each file only once."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvspark.sources import store as kv
from kvspark.sources.textio import parse_tsv
from kvspark.workspace import stage

_MERGED = "file string, folder string"


def _long(total: Column) -> Column:
    """A decimal total as a 64-bit number; fails at run time if it does not fit."""
    return F.coalesce(total.try_cast("bigint"), F.raise_error(F.concat(F.lit("count beyond 64 bits: "), total.cast("string"))))


def merged_files(spark: SparkSession, store: str) -> DataFrame:
    """``file``: the files whose counts are in the store.

    A merge notes its files with the name of the store folder it writes, just
    before that folder comes into use.  Notes of folders that never did, as
    the merge was stopped, do not count.
    """
    try:
        notes = spark.read.schema(_MERGED).parquet(f"{store.rstrip('/')}/merged")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        notes = spark.createDataFrame([], _MERGED)
    return notes.join(kv.committed_folders(spark, store), "folder", "left_semi").select("file").distinct()


def merge_part_counts(lines: DataFrame, store: str, steps: int = 1) -> None:
    """Add the counts of ``key<TAB>count`` lines to a store, leaving out files merged before.

    ``lines`` has ``file`` and ``line``.  Every valid line counts, repeated
    ones too; others add nothing.  The files are merged in ``steps`` groups:
    a stop loses no more than the work of one, and the next run takes up the
    files that are left.
    """
    spark = lines.sparkSession
    for step in range(steps):
        group = lines.where(F.pmod(F.crc32(F.col("file").cast("binary")), F.lit(steps)) == step)
        left = stage(group.join(merged_files(spark, store), "file", "left_anti").select("file", "line"), "merge")
        if left.isEmpty():
            continue
        total = F.sum(F.col("value").cast("decimal(19,0)"))
        counts = parse_tsv(left).groupBy("key").agg(_long(total).alias("value"))

        def note(folder: str, left: DataFrame = left) -> None:
            files = left.select("file").distinct().withColumn("folder", F.lit(folder))
            files.write.mode("append").parquet(f"{store.rstrip('/')}/merged")

        def add(old, new):
            both = F.coalesce(old("value"), F.lit(0)).cast("decimal(19,0)") + new("value").cast("decimal(19,0)")
            return {"value": _long(both)}

        kv.upsert(counts, store, merge=add, unique=True, before_commit=note)
