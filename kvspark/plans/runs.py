"""Jobs over the writes, part files and results that earlier job runs left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvspark.functions.text import TOKEN_PATTERN
from kvspark.operators.aggregate import word_count
from kvspark.operators.history import value_periods
from kvspark.operators.merging import merge_part_counts
from kvspark.operators.search import read_index, write_index
from kvspark.operators.validate import tsv_line_quarantine
from kvspark.operators.writes import WRITE_ORDER, committed_writes
from kvspark.plans.jobs import SUM, Converter, StoreSink, run_job
from kvspark.sources import store as kv
from kvspark.sources.textio import read_numbered_lines, tsv_fields, write_sorted
from kvspark.workspace import new_dir, read_table

# Files of the sorted output.
SORTED_FILES = 8
# Commits in which the part files are merged.
MERGE_STEPS = 2

# The result store once each run's totals were published; the latest run of a key wins.
LATEST_RUN_TOTALS_SQL = """
WITH final AS (SELECT DISTINCT c.* FROM cache_writes c
               JOIN (SELECT run_id, task, max(attempt) AS attempt FROM cache_writes GROUP BY 1, 2) f
               USING (run_id, task, attempt)),
     totals AS (SELECT run_id, key, CAST(sum(value) AS BIGINT) AS value FROM final GROUP BY 1, 2),
     latest AS (SELECT key, value FROM totals QUALIFY row_number() OVER (PARTITION BY key ORDER BY run_id DESC) = 1)
SELECT key, value FROM latest
UNION ALL
SELECT key, value FROM tally_entries WHERE key NOT IN (SELECT key FROM latest)
"""

# The result store with the counts of all part files added.
MERGED_COUNTS_SQL = r"""
WITH fields AS (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM tsv_lines),
     counts AS (SELECT f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS value FROM fields
                WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)
SELECT key, CAST(sum(value) AS BIGINT) AS value
FROM (SELECT key, value FROM tally_entries UNION ALL SELECT key, value FROM counts) GROUP BY key
"""

# Every change of a result key's value and how long it was valid.
VALUE_HISTORY_SQL = """
WITH log AS (SELECT DISTINCT write_id, key, value, written_at FROM cache_writes WHERE written_at IS NOT NULL),
     changes AS (SELECT * FROM log
                 WINDOW w AS (PARTITION BY key ORDER BY written_at, write_id)
                 QUALIFY lag(value) OVER w IS DISTINCT FROM value OR row_number() OVER w = 1)
SELECT write_id, key, value, written_at AS valid_from,
       lead(written_at) OVER (PARTITION BY key ORDER BY written_at, write_id) AS valid_to
FROM changes
"""

# Words whose stored count differs from a fresh one.
STORE_AUDIT_SQL = rf"""
WITH counted AS (SELECT word, count(*) AS n
                 FROM (SELECT unnest(regexp_extract_all(value, '{TOKEN_PATTERN}')) AS word FROM phrase_entries) GROUP BY 1)
SELECT coalesce(word, key) AS word, value AS stored, n AS counted,
       CASE WHEN key IS NULL THEN 'new' WHEN word IS NULL THEN 'retired' ELSE 'changed' END AS status
FROM counted FULL JOIN tally_entries ON word = key WHERE value IS DISTINCT FROM n
"""

# For every word the phrases that hold it, with a weight.
SEARCH_INDEX_SQL = rf"""
WITH postings AS (SELECT word, key, count(*) AS n
                  FROM (SELECT unnest(regexp_extract_all(value, '{TOKEN_PATTERN}')) AS word, key FROM phrase_entries)
                  GROUP BY 1, 2)
SELECT word, key, n, count(*) OVER (PARTITION BY word) AS phrases,
       n * ln((SELECT count(*) FROM phrase_entries) / count(*) OVER (PARTITION BY word)) AS weight
FROM postings
"""

# The result store as if the latest run had never written.
ROLLED_BACK_SQL = """
WITH log AS (SELECT * FROM cache_writes WHERE run_id < (SELECT max(run_id) FROM cache_writes)),
     last AS (SELECT key, value FROM log
              QUALIFY row_number() OVER (PARTITION BY key ORDER BY written_at DESC NULLS LAST, write_id DESC) = 1)
SELECT key, value FROM last
UNION ALL
SELECT key, value FROM tally_entries WHERE key NOT IN (SELECT key FROM last)
"""

# The sorted lines of the write log; where files end is open.
SORTED_LINES_SQL = """
SELECT row_number() OVER (ORDER BY encode(key), value) AS pos, key, value FROM cache_writes
"""


def _result_store(spark: SparkSession, data_dir: str) -> str:
    """A new store that holds the results of an earlier run."""
    store = new_dir(spark, "result-store")
    kv.copy_store(spark, f"{data_dir.rstrip('/')}/tally_entries.parquet", store)
    return store


def publish_latest_totals(writes: DataFrame, store: str) -> None:
    """Total each run's committed writes per key and upsert them; of several runs, the latest wins.

    The job counts under two-part keys of run and word.  Only the write
    converter reduces them to the word, so totals of different runs collide
    there and are never added.
    """
    pairs = committed_writes(writes).select(F.struct("run_id", F.col("key").alias("word")).alias("key"), "value")
    run_job(pairs, None, SUM, StoreSink(store, order_by=("key.run_id",)), write_converter=Converter(key=lambda k: k.getField("word")))


def latest_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result store after every run's totals were published."""
    store = _result_store(spark, data_dir)
    publish_latest_totals(read_table(spark, data_dir, "cache_writes"), store)
    return kv.scan(spark, store).select("key", "value")


def merge_part_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result store with the counts of all part files added, after a second run that finds nothing left."""
    store = _result_store(spark, data_dir)
    lines = read_table(spark, data_dir, "tsv_lines")
    tsv_line_quarantine(lines).write.parquet(new_dir(spark, "quarantine"))
    for _ in range(2):
        merge_part_counts(lines, store, MERGE_STEPS)
    return kv.scan(spark, store).select("key", "value")


def value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a result key's value with the period it was valid."""
    return value_periods(read_table(spark, data_dir, "cache_writes"))


def audit_counts(phrases: DataFrame, stored: DataFrame) -> DataFrame:
    """``word, stored, counted, status`` of every word whose stored count differs from a fresh one."""
    fresh = word_count(phrases, count="counted")
    both = fresh.join(stored.select(F.col("key").alias("word"), F.col("value").alias("stored")), "word", "full_outer")
    status = F.when(F.col("stored").isNull(), "new").when(F.col("counted").isNull(), "retired").otherwise("changed")
    return both.where(~F.col("stored").eqNullSafe(F.col("counted"))).select("word", "stored", "counted", status.alias("status"))


def result_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, changed and retired words of the result store against the phrase store."""
    return audit_counts(read_table(spark, data_dir, "phrase_entries"), read_table(spark, data_dir, "tally_entries"))


def phrase_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the search index of the phrase store and read it back."""
    path = new_dir(spark, "search-index")
    write_index(read_table(spark, data_dir, "phrase_entries"), path)
    return read_index(spark, path)


def sorted_output_files(spark: SparkSession, data_dir: str, num_files: int = SORTED_FILES) -> DataFrame:
    """``pos, file, key, value``: the write log as sorted text files, read back in the order of their names."""
    path = new_dir(spark, "sorted-output")
    write_sorted(read_table(spark, data_dir, "cache_writes"), path, num_files)
    lines = read_numbered_lines(spark, path, "pos")
    # One row per file.
    numbers = lines.groupBy("file").agg(F.min("pos").alias("first"))
    numbers = numbers.select(F.col("file").alias("name"), (F.row_number().over(Window.orderBy("first")) - 1).alias("file"))
    fields = tsv_fields("line")
    return lines.withColumnRenamed("file", "name").join(F.broadcast(numbers), "name").select(
        "pos", "file", F.get(fields, 0).alias("key"), F.get(fields, 1).cast("bigint").alias("value")
    )


def roll_back_run(log: DataFrame, run_id: int, before: DataFrame, store: str) -> None:
    """Undo a run's writes in a store that had the entries ``before`` and then took all writes of ``log``.

    A key last written by the run gets the value of its last write of another
    run, else its value in ``before``, and goes if it has neither.  Both
    writes of a key come from one aggregation of the log.
    """
    order = F.struct(*(x for c in WRITE_ORDER for x in (F.col(c).isNotNull(), F.col(c))))
    last = log.groupBy("key").agg(
        F.max_by("run_id", order).alias("_run"), F.max_by("value", F.when(F.col("run_id") != run_id, order)).alias("_other")
    )
    undone = last.where(F.col("_run") == run_id).join(before.select("key", F.col("value").alias("_first")), "key", "left")
    undone = undone.select("key", "_run", F.coalesce("_other", "_first").alias("_restored"))

    def undo(entries: DataFrame) -> DataFrame:
        found = entries.join(undone, "key", "left").where("_run is null or _restored is not null")
        return found.withColumn("value", F.coalesce("_restored", "value")).select(*entries.columns)

    kv.rewrite(log.sparkSession, store, undo)


def failed_run_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result store after it took the whole write log and its latest run was undone."""
    store, log = _result_store(spark, data_dir), read_table(spark, data_dir, "cache_writes")
    kv.upsert(log.select("key", "value", *WRITE_ORDER), store, order_by=WRITE_ORDER)
    latest = log.agg(F.max("run_id")).first()[0]
    if latest is not None:
        roll_back_run(log, latest, read_table(spark, data_dir, "tally_entries"), store)
    return kv.scan(spark, store).select("key", "value")
