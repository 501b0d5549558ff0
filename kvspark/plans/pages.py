"""Per-entry jobs over the page store, the mixed store and page and result text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvspark.functions.text import delimited_field, normalized_url, to_delimited_line, url_host
from kvspark.operators.convert import apply_filter, convert, dispatch_by_type
from kvspark.operators.validate import page_line_quarantine, tsv_line_quarantine
from kvspark.plans.categories import MIXED_CLASSES
from kvspark.plans.jobs import StoreSink, TextSink, TextSource, page_line_mapper, run_job
from kvspark.sources import store as kv
from kvspark.sources.store import last_write_wins
from kvspark.sources.textio import read_text
from kvspark.workspace import new_dir, read_table

# Host of an address, as SQL.
_HOST = r"regexp_extract(value.address, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1)"

# Pages flattened into address|category lines by converters.
CONVERT_ON_READ_SQL = "SELECT key, value.address || '|' || value.category AS value FROM web_page_entries"

# The 'popular' filter: access counts above 2000, value replaced by the category.
NAMED_FILTER_SQL = """
SELECT key, value.category AS value FROM web_page_entries
WHERE value.access_count > 2000 AND value.category IS NOT NULL
"""

# Pages whose host ends in gov or gov.uk.
FILTER_HOST_SUFFIX_SQL = rf"""
SELECT key, value.address AS address FROM web_page_entries
WHERE value.address IS NOT NULL AND ({_HOST} LIKE '%gov' OR {_HOST} LIKE '%gov.uk')
"""

# The category of every page.
PROJECT_VALUE_SQL = "SELECT value.category AS category FROM web_page_entries"

# The field each known class of the mixed store gives.
DISPATCH_BY_TYPE_SQL = """
SELECT key, value.type AS type,
       CASE value.type WHEN 'web_page' THEN value.web_page.category ELSE value.simple_domain.value END AS field
FROM mixed_entries WHERE value.type IN ('web_page', 'simple_domain')
"""

# The host of every page.
URL_HOST_SQL = rf"SELECT key, CASE WHEN value.address IS NOT NULL THEN {_HOST} END AS host FROM web_page_entries"

# address|category lines of every page.
TO_DELIMITED_LINE_SQL = "SELECT key, value.address || '|' || value.category AS line FROM web_page_entries"

# Field 1 of every page text line.
DELIMITED_FIELD_SQL = r"""
SELECT file, "offset", string_split(regexp_replace(line, '\|+$', ''), '|')[2] AS field FROM page_lines
"""

# Every page text line.
TEXT_SCAN_SQL = "SELECT line FROM page_lines"

# Page text lines without field 1.
PAGE_LINES_QUARANTINE_SQL = r"""
SELECT file, "offset", line, CASE WHEN line = '' THEN 'blank' ELSE 'missing_field' END AS reason
FROM page_lines WHERE string_split(regexp_replace(line, '\|+$', ''), '|')[2] IS NULL
"""

# key<TAB>count lines that can't be read back as pairs.
TSV_LINES_QUARANTINE_SQL = r"""
SELECT file, "offset", line, reason FROM (
  SELECT file, "offset", line,
         CASE WHEN len(f) < 2 THEN 'no_value'
              WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'bad_number'
         END AS reason
  FROM (SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM tsv_lines))
WHERE reason IS NOT NULL
"""

# The page store with one entry per URL.
MERGED_PAGES_SQL = r"""
WITH parts AS (SELECT key, value, regexp_extract(value.address, '^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^#]*)',
                                                 ['scheme', 'authority', 'rest']) AS p FROM web_page_entries),
     hosts AS (SELECT *, translate(p.scheme, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS scheme,
                      regexp_extract(p.authority, '^[^@]*@') AS who,
                      translate(regexp_replace(p.authority, '^[^@]*@', ''),
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host FROM parts),
     named AS (SELECT key, value, CASE WHEN p.scheme = '' OR value.address IS NULL THEN value.address ELSE
                 scheme || '://' || who || CASE
                   WHEN ends_with(host, ':') THEN left(host, -1)
                   WHEN scheme = 'http' AND ends_with(host, ':80') THEN left(host, -3)
                   WHEN scheme = 'https' AND ends_with(host, ':443') THEN left(host, -4)
                   WHEN scheme = 'ftp' AND ends_with(host, ':21') THEN left(host, -3) ELSE host END
                 || CASE WHEN starts_with(p.rest, '/') THEN '' ELSE '/' END || p.rest END AS address FROM hosts)
SELECT min(key) AS key, {'address': address, 'category': arg_min(value.category, key) FILTER (value.category IS NOT NULL),
                         'access_count': CAST(sum(value.access_count) AS BIGINT)} AS value
FROM named GROUP BY address, CASE WHEN address IS NULL THEN key END
"""

# The page store with the latest category of each address.
PAGE_REFRESH_SQL = r"""
WITH fields AS (SELECT file, "offset", string_split(regexp_replace(line, '\|+$', ''), '|') AS f FROM page_lines),
     latest AS (SELECT f[1] AS address, f[2] AS category FROM fields WHERE len(f) >= 2
                QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY encode(file) DESC, "offset" DESC) = 1)
SELECT key, CASE WHEN l.address IS NULL THEN value
                 ELSE struct_pack(address := value.address, category := l.category, access_count := value.access_count)
            END AS value
FROM web_page_entries LEFT JOIN latest l ON value.address = l.address
"""

# Government pages as key<TAB>JSON lines.
FILTERED_SCAN_SQL = rf"""
SELECT CAST(key AS VARCHAR) || chr(9) || '{{' || concat_ws(',',
         '"address":' || CAST(to_json(value.address) AS VARCHAR),
         CASE WHEN value.category IS NOT NULL THEN '"category":' || CAST(to_json(value.category) AS VARCHAR) END,
         CASE WHEN value.access_count IS NOT NULL THEN '"access_count":' || CAST(value.access_count AS VARCHAR) END)
       || '}}' AS line
FROM web_page_entries WHERE value.address IS NOT NULL AND ({_HOST} LIKE '%gov' OR {_HOST} LIKE '%gov.uk')
"""


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_page_entries").select("key", "value")


def pages_as_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, value``: pages read through converters into ``address|category`` lines."""
    return convert(
        _pages(spark, data_dir),
        key=lambda k: k.cast("bigint"),
        value=lambda v: to_delimited_line(v.getField("address"), v.getField("category")),
    )


def popular_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, value``: the registered ``popular`` filter applied at the source."""
    return apply_filter(_pages(spark, data_dir), "popular")


def government_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, address`` of pages whose host ends in ``gov`` or ``gov.uk``."""
    return apply_filter(_pages(spark, data_dir), "government").select("key", F.col("value.address").alias("address"))


def page_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """``category`` of every page, null when null, one row per entry."""
    return _pages(spark, data_dir).select(F.col("value.category").alias("category"))


def mixed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, type, field``: the field each known class gives; unknown classes give no row."""
    mixed = read_table(spark, data_dir, "mixed_entries")
    return dispatch_by_type(mixed, MIXED_CLASSES).select("key", F.col("value.type").alias("type"), "field")


def page_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, host`` of every page; null for a null address."""
    return _pages(spark, data_dir).select("key", url_host("value.address").alias("host"))


def page_lines_of_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, line``: address and category joined by a pipe; null if either is null."""
    return _pages(spark, data_dir).select(
        "key", to_delimited_line("value.address", "value.category").alias("line")
    )


def page_line_fields(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """``file, offset, field``: field 1 of every page text line, null where absent."""
    lines = read_table(spark, data_dir, "page_lines")
    return lines.select("file", "offset", delimited_field("line", 1, "|", strict).alias("field"))


def page_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line``: every page text line as read, blank and repeated lines kept."""
    return read_table(spark, data_dir, "page_lines").select("line")


def _write_quarantine(spark: SparkSession, bad: DataFrame, name: str) -> DataFrame:
    out = new_dir(spark, name)
    bad.write.parquet(out)
    return spark.read.parquet(out)


def quarantined_page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file, offset, line, reason`` of page lines without field 1, written to a quarantine folder."""
    bad = page_line_quarantine(read_table(spark, data_dir, "page_lines")).select("file", "offset", "line", "reason")
    return _write_quarantine(spark, bad, "page-quarantine")


def quarantined_tsv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file, offset, line, reason`` of result lines that can't be read as pairs, written aside."""
    bad = tsv_line_quarantine(read_table(spark, data_dir, "tsv_lines")).select("file", "offset", "line", "reason")
    return _write_quarantine(spark, bad, "tsv-quarantine")


def load_page_files(spark: SparkSession, path: str, store: str, quarantine: str) -> None:
    """Load ``address|category`` text files into a store keyed by address; the last line of an address wins.

    Last is the line in the greatest file path, then furthest in its file.
    Lines without a category are written to ``quarantine`` with a reason.
    """
    source = TextSource(path)
    page_line_quarantine(source.rows(spark).select("key.*", F.col("value").alias("line"))).write.parquet(quarantine)
    run_job(source, page_line_mapper, None, StoreSink(store, order_by=("key.file", "key.block", "key.pos")))


def refresh_categories(spark: SparkSession, lines: DataFrame, store: str) -> None:
    """Give every page the category of its address's last line in ``file, offset, line``; all else stays."""
    pairs = lines.select("file", "offset", F.inline(page_line_mapper(F.lit(None), F.col("line"))))
    latest = last_write_wins(pairs, ["file", "offset"]).select(F.col("key").alias("_address"), F.col("value").alias("_category"))

    def update(pages: DataFrame) -> DataFrame:
        found = pages.join(latest, F.col("value.address") == F.col("_address"), "left")
        value = F.when(F.col("_address").isNotNull(), F.col("value").withField("category", F.col("_category"))).otherwise(F.col("value"))
        return found.withColumn("value", value).select(*pages.columns)

    kv.rewrite(spark, store, update)


def refreshed_page_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page store after its categories were brought up to date from the page text files."""
    store = new_dir(spark, "page-store")
    kv.copy_store(spark, f"{data_dir.rstrip('/')}/web_page_entries.parquet", store)
    refresh_categories(spark, read_table(spark, data_dir, "page_lines"), store)
    return kv.scan(spark, store).select("key", "value")


def merge_duplicate_pages(pages: DataFrame) -> DataFrame:
    """One entry per normalized address, under the smallest key of its spellings.

    It has the category of the smallest key that has one and the sum of the
    access counts.  Pages without an address stay as they are.
    """
    address, category = normalized_url("value.address"), F.col("value.category")
    merged = pages.groupBy(address.alias("_address"), F.when(address.isNull(), F.col("key")).alias("_own")).agg(
        F.min_by("segment", "key").alias("segment"),
        F.min_by(category, F.when(category.isNotNull(), F.col("key"))).alias("_category"),
        F.sum("value.access_count").alias("_count"),
        F.min("key").alias("key"),
    )
    value = F.struct(F.col("_address").alias("address"), F.col("_category").alias("category"), F.col("_count").alias("access_count"))
    return merged.select("key", value.alias("value"), "segment")


def merged_page_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page store after entries for the same URL were merged into one."""
    store = new_dir(spark, "page-store")
    kv.copy_store(spark, f"{data_dir.rstrip('/')}/web_page_entries.parquet", store)
    kv.rewrite(spark, store, merge_duplicate_pages)
    return kv.scan(spark, store).select("key", "value")


def government_pages_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages that the government filter keeps as ``key<TAB>JSON`` lines and read them back."""
    out = new_dir(spark, "government-lines")
    run_job(kv.scan(spark, f"{data_dir.rstrip('/')}/web_page_entries.parquet"), None, None, TextSink(out), filter="government")
    return read_text(spark, out)
