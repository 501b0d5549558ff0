"""Store jobs: scans, upserts, clears, copies, exports and line loads.

Each job that writes takes a fresh folder under the session's shared folder,
really writes there and returns a scan of what it wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvspark.operators.userfn import reduce_by_key
from kvspark.operators.writes import WRITE_ORDER, committed_writes, last_writes
from kvspark.sources import store as kv
from kvspark.sources.textio import (
    dump,
    number_rows,
    read_numbered_lines,
    read_text,
    read_tsv,
    parse_tsv,
    tsv_fields,
    write_sorted,
    write_tsv,
)
from kvspark.workspace import new_dir, read_table

# Segments of the segment scan: ids whose remainder modulo 16 is 0, 5 or 10.
CHOSEN_SEGMENTS = tuple(s for s in range(kv.SEGMENTS) if s % 16 in (0, 5, 10))

# Stores reported by the segment census.
CENSUS_STORES = ("phrase_entries", "web_page_entries", "mixed_entries", "tally_entries")

# Last write of each key: greatest written_at (null earliest), then write_id.
_LAST_WRITE = """
SELECT key, value, write_id, written_at FROM cache_writes
QUALIFY row_number() OVER (PARTITION BY key ORDER BY written_at DESC NULLS LAST, write_id DESC) = 1
"""

# Every web page entry as flat columns.
KV_SCAN_SQL = """
SELECT key, value.address AS address, value.category AS category, value.access_count AS access_count
FROM web_page_entries
"""

# Web page entries of the chosen segments.
KV_SCAN_SEGMENTS_SQL = """
SELECT key, segment, value.address AS address FROM web_page_entries WHERE segment % 16 IN (0, 5, 10)
"""

# The last write of each key of the write log.
LAST_WRITE_WINS_SQL = _LAST_WRITE

# The result store after upserting the write log.
KV_UPSERT_SQL = f"""
WITH last AS ({_LAST_WRITE})
SELECT key, value FROM last
UNION ALL
SELECT key, value FROM tally_entries WHERE key NOT IN (SELECT key FROM last)
"""

# Writes of each task's final attempt, each once.
COMMITTED_WRITES_SQL = """
SELECT DISTINCT c.* FROM cache_writes c
JOIN (SELECT run_id, task, max(attempt) AS attempt FROM cache_writes GROUP BY 1, 2) f USING (run_id, task, attempt)
"""

# Sum and count of values per key of the write log.
REDUCE_BY_KEY_SQL = """
SELECT key, CAST(sum(value) AS BIGINT) AS value, count(*) AS n FROM cache_writes GROUP BY key
"""

# The result store as key<TAB>value lines.
TSV_PAIRS_SQL = "SELECT key || chr(9) || CAST(value AS VARCHAR) AS line FROM tally_entries"

# The result store read back from its text form.
TSV_ROUND_TRIP_SQL = "SELECT key, value FROM tally_entries"

# Valid key<TAB>integer lines as pairs.
READ_TSV_PAIRS_SQL = r"""
SELECT f[1] AS key, CAST(f[2] AS BIGINT) AS value
FROM (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM tsv_lines)
WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""

# The cleared page store: no entries, with the page columns.
KV_CLEAR_SQL = """
SELECT key, value FROM web_page_entries WHERE false
"""

# Web page entries as key<TAB>JSON lines.
KV_DUMP_SQL = r"""
SELECT CAST(key AS VARCHAR) || chr(9) || '{' || concat_ws(',',
         CASE WHEN value.address IS NOT NULL THEN '"address":' || CAST(to_json(value.address) AS VARCHAR) END,
         CASE WHEN value.category IS NOT NULL THEN '"category":' || CAST(to_json(value.category) AS VARCHAR) END,
         CASE WHEN value.access_count IS NOT NULL THEN '"access_count":' || CAST(value.access_count AS VARCHAR) END)
       || '}' AS line
FROM web_page_entries
"""

# The result store sorted by key into one file, with line positions.
SORT_BY_KEY_SQL = """
SELECT row_number() OVER (ORDER BY encode(key)) AS pos, key, value FROM tally_entries
"""

# Entries per store and segment, zero for empty segments.
ENTRIES_PER_SEGMENT_SQL = """
WITH grid AS (SELECT s.store, CAST(g.segment AS INTEGER) AS segment
              FROM (VALUES ('phrase_entries'), ('web_page_entries'), ('mixed_entries'), ('tally_entries')) s(store),
                   range(256) g(segment)),
     counts AS (SELECT 'phrase_entries' AS store, segment, count(*) AS n FROM phrase_entries GROUP BY 2
                UNION ALL SELECT 'web_page_entries', segment, count(*) FROM web_page_entries GROUP BY 2
                UNION ALL SELECT 'mixed_entries', segment, count(*) FROM mixed_entries GROUP BY 2
                UNION ALL SELECT 'tally_entries', segment, count(*) FROM tally_entries GROUP BY 2)
SELECT grid.store, grid.segment, coalesce(counts.n, 0) AS n
FROM grid LEFT JOIN counts ON grid.store = counts.store AND grid.segment = counts.segment
"""

# The page store copied into a new store.
TABLE_COPY_SQL = "SELECT key, value, segment FROM web_page_entries"

# The page entries of the chosen segments, with their segments.
SEGMENT_COPY_SQL = "SELECT key, value, segment FROM web_page_entries WHERE segment % 16 IN (0, 5, 10)"

# Numbered phrase lines upserted over the phrase store.
LOAD_NUMBERED_LINES_SQL = """
WITH lines AS (SELECT row_number() OVER (ORDER BY encode(file), "offset") AS key, line AS value FROM phrase_lines)
SELECT key, value FROM lines
UNION ALL
SELECT key, value FROM phrase_entries WHERE key < 1 OR key > (SELECT count(*) FROM lines)
"""

# Numbered phrase lines loaded into the cleared phrase store.
RELOAD_AFTER_CLEAR_SQL = """
SELECT row_number() OVER (ORDER BY encode(file), "offset") AS key, line AS value FROM phrase_lines
"""


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def page_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, address, category, access_count``: every entry of the page store once."""
    return kv.scan(spark, _table_path(data_dir, "web_page_entries")).select(
        "key", "value.address", "value.category", "value.access_count"
    )


def page_entries_in_segments(spark: SparkSession, data_dir: str, segments: Sequence[int] = CHOSEN_SEGMENTS) -> DataFrame:
    """``key, segment, address`` of the page entries in ``segments`` only."""
    return kv.scan(spark, _table_path(data_dir, "web_page_entries"), segments).select(
        "key", "segment", F.col("value.address").alias("address")
    )


def _writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cache_writes")


def key_last_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, value, write_id, written_at`` of each key's last write."""
    return last_writes(_writes(spark, data_dir).select("key", "value", "write_id", "written_at"))


def upsert_write_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each written key's last value into a result store holding ``tally_entries``."""
    store = new_dir(spark, "result-store")
    kv.copy_store(spark, _table_path(data_dir, "tally_entries"), store)
    writes = _writes(spark, data_dir).select("key", "value", *WRITE_ORDER)
    kv.upsert(writes, store, order_by=list(WRITE_ORDER))
    return kv.scan(spark, store).select("key", "value")


def final_attempt_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the write log from each task's final attempt, each once."""
    return committed_writes(_writes(spark, data_dir))


def key_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, value, n``: a reducer summing and counting each key's values of the write log."""
    pairs = _writes(spark, data_dir).select("key", "value")
    return reduce_by_key(pairs, {"value": lambda v: F.sum(v).cast("bigint"), "n": lambda v: F.count(F.lit(1))})


def clear_page_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the page store into a new store, clear it and scan it: no rows, same schema."""
    store = new_dir(spark, "page-store")
    kv.copy_store(spark, _table_path(data_dir, "web_page_entries"), store)
    kv.clear(spark, store)
    return kv.scan(spark, store).select("key", "value")


def copy_page_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the page store into a new store twice; the second copy changes nothing."""
    store = new_dir(spark, "page-copy")
    kv.copy_store(spark, _table_path(data_dir, "web_page_entries"), store)
    kv.copy_store(spark, _table_path(data_dir, "web_page_entries"), store)
    return kv.scan(spark, store).select("key", "value", "segment")


def copy_page_segments(spark: SparkSession, data_dir: str, segments: Sequence[int] = CHOSEN_SEGMENTS) -> DataFrame:
    """Load the page store, then copy only the chosen segments into a new store, keeping their segments.

    The second copy reads only the folders holding those segments and writes
    rows as it reads them, with no shuffle.
    """
    work = new_dir(spark, "segment-copy")
    kv.copy_store(spark, _table_path(data_dir, "web_page_entries"), f"{work}/pages")
    kv.copy_store(spark, f"{work}/pages", f"{work}/chosen", segments)
    return kv.scan(spark, f"{work}/chosen").select("key", "value", "segment")


def dump_page_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every page entry as ``key<TAB>JSON`` part files and read the lines back."""
    out = new_dir(spark, "page-dump")
    dump(spark, _table_path(data_dir, "web_page_entries"), out)
    return read_text(spark, out)


def _tally(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tally_entries")


def tally_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the result store as ``key<TAB>value`` part files and read the lines back."""
    out = new_dir(spark, "tally-lines")
    write_tsv(_tally(spark, data_dir), out)
    return read_text(spark, out)


def tally_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the result store as text part files and read them back as pairs."""
    out = new_dir(spark, "tally-lines")
    write_tsv(_tally(spark, data_dir), out)
    return read_tsv(spark, out)


def tsv_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, value`` of every valid ``key<TAB>integer`` line of earlier jobs' part files."""
    return parse_tsv(read_table(spark, data_dir, "tsv_lines"))


def sorted_tally(spark: SparkSession, data_dir: str, num_files: int = 1) -> DataFrame:
    """Write the result store sorted by key into ``num_files`` files and number the lines read back."""
    out = new_dir(spark, "sorted-tally")
    write_sorted(_tally(spark, data_dir), out, num_files)
    lines = read_numbered_lines(spark, out, "pos")
    fields = tsv_fields("line")
    return lines.select("pos", F.get(fields, 0).alias("key"), F.get(fields, 1).cast("bigint").alias("value"))


def segment_census(spark: SparkSession, data_dir: str, stores: Sequence[str] = CENSUS_STORES) -> DataFrame:
    """``store, segment, n``: entries of each store in each segment, 0 for an empty one."""
    counts = None
    for name in stores:
        c = (
            read_table(spark, data_dir, name)
            .groupBy("segment")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(name).alias("store"), F.col("segment").cast("int").alias("segment"), "n")
        )
        counts = c if counts is None else counts.unionByName(c)
    grid = spark.createDataFrame([(s,) for s in stores], "store string").select(
        "store", F.explode(F.sequence(F.lit(0), F.lit(kv.SEGMENTS - 1))).alias("segment")
    )
    return grid.join(counts, ["store", "segment"], "left").select(
        "store", "segment", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def load_line_files(spark: SparkSession, paths: str | Sequence[str], store: str) -> int:
    """Load text files into a store as line number to line, numbered across all files.

    Lines are numbered from 1 in file-name order, then file order; blank and
    repeated lines get numbers too.  Existing keys beyond the new lines keep
    their values.  A missing path fails before the store is touched.
    """
    numbered = read_numbered_lines(spark, paths, "key").select("key", F.col("line").alias("value"))
    return kv.load(numbered, store, unique=True)


def _numbered_phrase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "phrase_lines")
    return number_rows(lines, ["file", "offset"], "key").select("key", F.col("line").alias("value"))


def load_numbered_phrase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the phrase lines, numbered across files, into a store holding ``phrase_entries``."""
    numbered = _numbered_phrase_lines(spark, data_dir)
    store = new_dir(spark, "phrase-store")
    kv.copy_store(spark, _table_path(data_dir, "phrase_entries"), store)
    kv.upsert(numbered, store, unique=True)
    return kv.scan(spark, store).select("key", "value")


def reload_cleared_phrase_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear a store holding ``phrase_entries``, then load the numbered phrase lines into it."""
    numbered = _numbered_phrase_lines(spark, data_dir)
    store = new_dir(spark, "phrase-store")
    kv.copy_store(spark, _table_path(data_dir, "phrase_entries"), store)
    kv.clear(spark, store)
    kv.upsert(numbered, store, unique=True)
    return kv.scan(spark, store).select("key", "value")

