"""Category and host jobs over the web page store, its text form and a mixed store.

Categories and hosts are compared byte for byte: case, blanks and accents
make different values and '' is a value.  Each count is one partial
aggregate, one exchange and one final aggregate; a host or category holding
a third of the pages is one row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvspark.functions.text import to_delimited_line, url_host
from kvspark.operators.aggregate import count_by, sum_by_key
from kvspark.operators.convert import dispatch_by_type
from kvspark.operators.sketches import approx_distinct_by, quantiles_by
from kvspark.operators.validate import page_line_quarantine
from kvspark.plans.jobs import (
    COUNT_RECORD,
    Converter,
    StoreSink,
    TextSink,
    category_mapper,
    line_category,
    record_category,
    run_job,
)
from kvspark.plans.jobs import SUM as COUNT_SUM
from kvspark.sources import store as kv
from kvspark.sources.textio import dump_lines, read_text, write_lines, write_tsv
from kvspark.workspace import new_dir, read_table

ACCESS_QUANTILES = (0.5, 0.9, 0.99)

# Classes of the mixed store and the field each contributes.
MIXED_CLASSES = {
    "web_page": lambda v: v.getField("web_page").getField("category"),
    "simple_domain": lambda v: v.getField("simple_domain").getField("value"),
}

# Host of an address, as SQL.
_HOST = r"regexp_extract(value.address, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1)"

# Pages per category.
CATEGORY_COUNT_SQL = r"""
SELECT value.category AS category, count(*) AS n FROM web_page_entries
WHERE value.category IS NOT NULL GROUP BY 1
"""

# The category store: key = category, value.count = pages.
CATEGORY_STORE_SQL = r"""
SELECT value.category AS key, {'count': count(*)} AS value FROM web_page_entries
WHERE value.category IS NOT NULL GROUP BY 1
"""

# category<TAB>count lines of the page store.
CATEGORY_LINES_SQL = r"""
SELECT value.category || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM web_page_entries
WHERE value.category IS NOT NULL GROUP BY value.category
"""

# Field 1 of each page text line, trailing empty fields dropped.
_LINE_CATEGORY = r"string_split(regexp_replace(line, '\|+$', ''), '|')[2]"

# category<TAB>count lines of the page text lines.
FILE_CATEGORY_LINES_SQL = rf"""
SELECT c || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM (SELECT {_LINE_CATEGORY} AS c FROM page_lines) WHERE c IS NOT NULL GROUP BY c
"""

# The category store counted from page text lines.
FILE_CATEGORY_STORE_SQL = rf"""
SELECT c AS key, {{'count': count(*)}} AS value
FROM (SELECT {_LINE_CATEGORY} AS c FROM page_lines) WHERE c IS NOT NULL GROUP BY c
"""

# The category store counted through address|category lines made from records.
CONVERTED_CATEGORY_STORE_SQL = r"""
SELECT c AS key, {'count': count(*)} AS value
FROM (SELECT string_split(regexp_replace(value.address || '|' || value.category, '\|+$', ''), '|')[2] AS c
      FROM web_page_entries)
WHERE c IS NOT NULL GROUP BY c
"""

# The category store of the mixed store.
MIXED_CATEGORY_STORE_SQL = r"""
SELECT c AS key, {'count': count(*)} AS value
FROM (SELECT CASE value.type WHEN 'web_page' THEN value.web_page.category
                             WHEN 'simple_domain' THEN value.simple_domain.value END AS c
      FROM mixed_entries)
WHERE c IS NOT NULL GROUP BY c
"""

# The category store of government pages.
GOVERNMENT_CATEGORY_STORE_SQL = rf"""
SELECT value.category AS key, {{'count': count(*)}} AS value FROM web_page_entries
WHERE value.address IS NOT NULL AND value.category IS NOT NULL
  AND ({_HOST} LIKE '%gov' OR {_HOST} LIKE '%gov.uk')
GROUP BY 1
"""

# The category store dumped as key<TAB>JSON lines.
CATEGORY_DUMP_SQL = r"""
SELECT value.category || chr(9) || '{"count":' || CAST(count(*) AS VARCHAR) || '}' AS line
FROM web_page_entries WHERE value.category IS NOT NULL GROUP BY value.category
"""

# Pages per segment and category.
SEGMENT_CATEGORY_COUNT_SQL = r"""
SELECT segment, value.category AS category, count(*) AS n FROM web_page_entries
WHERE value.category IS NOT NULL GROUP BY 1, 2
"""

# Upper-cased categories holding the count of the greatest original category.
UPPER_CATEGORY_STORE_SQL = r"""
SELECT upper(c) AS key, {'count': arg_max(n, c)} AS value
FROM (SELECT value.category AS c, count(*) AS n FROM web_page_entries
      WHERE value.category IS NOT NULL GROUP BY 1)
GROUP BY upper(c)
"""

# Access counts summed per category.
ACCESS_SUM_SQL = r"""
SELECT value.category AS key, CAST(sum(value.access_count) AS BIGINT) AS value FROM web_page_entries
WHERE value.category IS NOT NULL GROUP BY 1
"""

# Pages per host.
PAGES_PER_HOST_SQL = rf"""
SELECT {_HOST} AS host, count(*) AS n FROM web_page_entries
WHERE value.address IS NOT NULL GROUP BY 1
"""

# Pages and summed access counts per host.
ACCESS_SUM_BY_HOST_SQL = rf"""
SELECT {_HOST} AS host, count(*) AS pages, CAST(sum(value.access_count) AS BIGINT) AS accesses
FROM web_page_entries WHERE value.address IS NOT NULL GROUP BY 1
"""

# Exact distinct hosts per category, which the estimates must approach.
DISTINCT_HOSTS_SQL = rf"""
SELECT value.category AS category, count(DISTINCT CASE WHEN value.address IS NOT NULL THEN {_HOST} END) AS hosts
FROM web_page_entries WHERE value.category IS NOT NULL GROUP BY 1
"""


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_page_entries")


def _page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_lines")


def _lines_as_pairs(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("offset").alias("key"), F.col("line").alias("value"))


def _category_store(spark: SparkSession, store: str) -> DataFrame:
    return kv.scan(spark, store).select("key", "value")


def page_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``category, n``: entries per non-null category; access counts play no part."""
    return count_by(_pages(spark, data_dir), "value.category")


def page_categories_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages per category into ``category<TAB>count`` part files and read them back."""
    out = new_dir(spark, "category-lines")
    run_job(_pages(spark, data_dir), category_mapper(record_category), COUNT_SUM, TextSink(out))
    return read_text(spark, out)


def line_categories_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``address|category`` lines per category into part files; unusable lines go to quarantine."""
    work = new_dir(spark, "category-lines")
    lines = _page_lines(spark, data_dir)
    page_line_quarantine(lines).write.parquet(f"{work}/quarantine")
    run_job(_lines_as_pairs(lines), category_mapper(line_category), COUNT_SUM, TextSink(f"{work}/counts"))
    return read_text(spark, f"{work}/counts")


def line_categories_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``address|category`` lines per category into a new store of count records."""
    work = new_dir(spark, "category-store")
    lines = _page_lines(spark, data_dir)
    page_line_quarantine(lines).write.parquet(f"{work}/quarantine")
    run_job(_lines_as_pairs(lines), category_mapper(line_category), COUNT_SUM, StoreSink(f"{work}/store"),
            write_converter=COUNT_RECORD)
    return _category_store(spark, f"{work}/store")


def page_categories_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages per category into a new store of count records."""
    store = new_dir(spark, "category-store")
    run_job(_pages(spark, data_dir), category_mapper(record_category), COUNT_SUM, StoreSink(store),
            write_converter=COUNT_RECORD)
    return _category_store(spark, store)


# Flattens a page record into an address|category line, null if either is null.
PAGE_AS_LINE = Converter(key=lambda k: k.cast("bigint"),
                         value=lambda v: to_delimited_line(v.getField("address"), v.getField("category")))


def categories_via_converters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the text-line category counter on the page store through converters.

    The read converter turns each page into an ``address|category`` line and
    the write converter wraps each count as a record.
    """
    store = new_dir(spark, "category-store")
    run_job(_pages(spark, data_dir), category_mapper(line_category), COUNT_SUM, StoreSink(store),
            read_converter=PAGE_AS_LINE, write_converter=COUNT_RECORD)
    return _category_store(spark, store)


def _store_and_text(spark: SparkSession, rows: DataFrame, mapper, name: str, *, filter: str | None = None) -> DataFrame:
    """Count into a category store, then write the same counts as text lines from the store."""
    work = new_dir(spark, name)
    run_job(rows, mapper, COUNT_SUM, StoreSink(f"{work}/store"), filter=filter, write_converter=COUNT_RECORD)
    stored = _category_store(spark, f"{work}/store")
    write_tsv(stored.select("key", F.col("value.count").alias("value")), f"{work}/text")
    return stored


def mixed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the field each known class gives in the mixed store; unknown classes are skipped."""
    rows = dispatch_by_type(read_table(spark, data_dir, "mixed_entries"), MIXED_CLASSES)
    rows = rows.select("key", F.col("field").alias("value"))
    return _store_and_text(spark, rows, category_mapper(lambda v: v), "mixed-categories")


def government_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per category the pages whose host ends in ``gov`` or ``gov.uk``, filtered at the source."""
    return _store_and_text(spark, _pages(spark, data_dir), category_mapper(record_category),
                           "government-categories", filter="government")


def category_stats_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages per category into the category store and dump it as ``key<TAB>JSON`` lines."""
    work = new_dir(spark, "category-dump")
    run_job(_pages(spark, data_dir), category_mapper(record_category), COUNT_SUM, StoreSink(f"{work}/store"),
            write_converter=COUNT_RECORD)
    write_lines(dump_lines(kv.scan(spark, f"{work}/store")), f"{work}/dump")
    return read_text(spark, f"{work}/dump")


def segment_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``segment, category, n``: pages per segment and non-null category."""
    pages = _pages(spark, data_dir)
    c = F.col("value.category")
    return pages.where(c.isNotNull()).groupBy("segment", c.alias("category")).agg(F.count(F.lit(1)).alias("n"))


def upper_category_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages per category, then write through a converter that upper-cases keys.

    Pairs are written in ascending binary order of the original category, so
    among categories that collide once upper-cased the greatest one wins.
    """
    store = new_dir(spark, "upper-categories")
    counts = count_by(_pages(spark, data_dir), "value.category", name="key", count="value")
    ordered = counts.withColumn("written", F.col("key"))
    converted = ordered.select(
        F.upper("key").alias("key"), F.struct(F.col("value").cast("bigint").alias("count")).alias("value"), "written"
    )
    kv.load(converted, store, order_by=["written"])
    return _category_store(spark, store)


def access_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, value``: summed access counts per non-null category, null if all are null."""
    return sum_by_key(_pages(spark, data_dir), "value.category", "value.access_count")


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("value.address").isNotNull()).withColumn("host", url_host("value.address"))


def pages_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """``host, n``: entries per host of the non-null addresses."""
    return _with_host(_pages(spark, data_dir)).groupBy("host").agg(F.count(F.lit(1)).alias("n"))


def access_sum_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """``host, pages, accesses``: entries and summed access counts per host."""
    return (
        _with_host(_pages(spark, data_dir))
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("value.access_count").cast("bigint").alias("accesses"))
    )


def access_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``category, q, access_count``: estimated quantiles of access counts per category."""
    return quantiles_by(_pages(spark, data_dir), "value.category", "value.access_count", ACCESS_QUANTILES,
                        "category", "access_count")


def distinct_hosts_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """``category, hosts``: estimated distinct hosts per non-null category, 0 if none."""
    pages = _pages(spark, data_dir).withColumn("host", url_host("value.address"))
    return approx_distinct_by(pages, "value.category", "host", "category", "hosts")
