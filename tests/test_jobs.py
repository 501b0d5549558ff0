"""The category counter over a few made-up pages, for every pairing of store or text source and sink,
through converters, filters and failed task attempts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kvspark.operators.convert import dispatch_by_type
from kvspark.plans.categories import MIXED_CLASSES, PAGE_AS_LINE
from kvspark.plans.jobs import (
    COUNT_RECORD,
    SUM,
    StoreSink,
    TextSink,
    category_mapper,
    line_category,
    record_category,
    run_job,
    word_mapper,
)
from kvspark.sources import store as kv
from kvspark.sources.textio import read_tsv, write_lines

# Made-up pages: a category twice in its plain form and once each with a capital and a trailing blank,
# one page without a category, one without an address, and two addresses under a gov suffix.
PAGES = [
    (11, "https://trails.example/map?id=4", "travel", 12),
    (12, "http://harbour.example:8080/", "travel", None),
    (17, "https://harbour.example/ferries", "Travel", 3),
    (20, "ftp://tides.example/a b.txt", "travel ", 0),
    (23, None, "weather", 7),
    (31, "https://forecast.region.gov/today", "weather", 44),
    (32, "https://maps.coast.gov.uk/", "charts", 9),
    (40, "https://empty.example/", None, 2),
]
COUNTS = {"travel": 2, "Travel": 1, "travel ": 1, "weather": 2, "charts": 1}
PAGE_SCHEMA = "key bigint, value struct<address:string,category:string,access_count:bigint>"


@pytest.fixture()
def page_store(spark, tmp_root):
    path = os.path.join(tmp_root, "pages")
    rows = spark.createDataFrame([(k, (a, c, n)) for k, a, c, n in PAGES], PAGE_SCHEMA)
    kv.load(rows, path)
    return path


@pytest.fixture()
def page_files(spark, tmp_root):
    path = os.path.join(tmp_root, "page-lines")
    lines = spark.createDataFrame([(f"{a or ''}|{c or ''}",) for _, a, c, _ in PAGES], "line string").repartition(3)
    write_lines(lines, path)
    return path


def _lines_as_pairs(spark, path):
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("key"), F.col("value"))


def _store_counts(spark, path):
    return {r.key: r.value["count"] for r in kv.scan(spark, path).collect()}


def _text_counts(spark, path):
    return {r.key: r.value for r in read_tsv(spark, path).collect()}


def test_file_to_file(spark, tmp_root, page_files):
    out = os.path.join(tmp_root, "out")
    run_job(_lines_as_pairs(spark, page_files), category_mapper(line_category), SUM, TextSink(out))
    assert _text_counts(spark, out) == COUNTS
    with pytest.raises(Exception, match="already exists"):
        run_job(_lines_as_pairs(spark, page_files), category_mapper(line_category), SUM, TextSink(out))


def test_file_to_table(spark, tmp_root, page_files):
    out = os.path.join(tmp_root, "store")
    run_job(_lines_as_pairs(spark, page_files), category_mapper(line_category), SUM, StoreSink(out),
            write_converter=COUNT_RECORD)
    assert _store_counts(spark, out) == COUNTS


def test_table_to_file(spark, tmp_root, page_store):
    out = os.path.join(tmp_root, "out")
    run_job(kv.scan(spark, page_store), category_mapper(record_category), SUM, TextSink(out))
    assert _text_counts(spark, out) == COUNTS


def test_table_to_table(spark, tmp_root, page_store):
    out = os.path.join(tmp_root, "store")
    run_job(kv.scan(spark, page_store), category_mapper(record_category), SUM, StoreSink(out),
            write_converter=COUNT_RECORD)
    assert _store_counts(spark, out) == COUNTS
    run_job(kv.scan(spark, page_store), category_mapper(record_category), SUM, StoreSink(out),
            write_converter=COUNT_RECORD)
    assert _store_counts(spark, out) == COUNTS


def test_file_job_reused_through_converters(spark, tmp_root, page_store):
    out = os.path.join(tmp_root, "store")
    run_job(kv.scan(spark, page_store), category_mapper(line_category), SUM, StoreSink(out),
            read_converter=PAGE_AS_LINE, write_converter=COUNT_RECORD)
    # A page without an address makes no line.
    assert _store_counts(spark, out) == COUNTS | {"weather": 1}


def test_write_converter_with_text_sink_is_rejected(spark, tmp_root, page_store):
    with pytest.raises(ValueError, match="store sink"):
        run_job(kv.scan(spark, page_store), category_mapper(record_category), SUM,
                TextSink(os.path.join(tmp_root, "out")), write_converter=COUNT_RECORD)


def test_government_filter(spark, tmp_root, page_store):
    out = os.path.join(tmp_root, "store")
    run_job(kv.scan(spark, page_store), category_mapper(record_category), SUM, StoreSink(out),
            filter="government", write_converter=COUNT_RECORD)
    assert _store_counts(spark, out) == {"weather": 1, "charts": 1}
    with pytest.raises(KeyError, match="no filter"):
        run_job(kv.scan(spark, page_store), category_mapper(record_category), SUM, StoreSink(out), filter="nope")


def test_mixed_classes_skip_unknown(spark, tmp_root):
    schema = ("key bigint, value struct<type:string, web_page:struct<address:string,category:string,"
              "access_count:bigint>, simple_domain:struct<value:string>>")
    rows = [(k, ("web_page", (a, c, n), None)) for k, a, c, n in PAGES]
    rows += [(50, ("simple_domain", None, ("charts",))), (51, ("simple_domain", None, ("fishing",))),
             (52, ("legacy_record", None, None)), (53, ("web_page", None, None)), (54, ("simple_domain", None, (None,)))]
    mixed = spark.createDataFrame(rows, schema)
    fields = dispatch_by_type(mixed, MIXED_CLASSES).select("key", F.col("field").alias("value"))
    out = os.path.join(tmp_root, "store")
    run_job(fields, category_mapper(lambda v: v), SUM, StoreSink(out), write_converter=COUNT_RECORD)
    assert _store_counts(spark, out) == COUNTS | {"charts": 2, "fishing": 1}


def test_bulk_pages_counts_do_not_depend_on_splitting(spark, tmp_root):
    cats = ["travel", "weather", "charts"]
    rows = spark.range(100_000).select(
        (F.col("id") + 1).alias("key"),
        F.struct(F.lit("http://www.example.org").alias("address"),
                 F.element_at(F.array(*[F.lit(c) for c in cats]), (F.col("id") % 3 + 1).cast("int")).alias("category"),
                 (F.col("id") + 1000).alias("access_count")).alias("value"),
    )
    expected = {c: sum(1 for i in range(100_000) if cats[i % 3] == c) for c in cats}
    for parts in (1, 7):
        out = os.path.join(tmp_root, f"store{parts}")
        run_job(rows.repartition(parts), category_mapper(record_category), SUM, StoreSink(out),
                write_converter=COUNT_RECORD)
        assert _store_counts(spark, out) == expected


def test_word_count_job_matches_python(spark, tmp_root):
    phrases = ["a b  a", "b\tc\nc", "", " ", "A a"]
    rows = spark.createDataFrame(list(enumerate(phrases)), "key bigint, value string")
    out = os.path.join(tmp_root, "words")
    run_job(rows, word_mapper, SUM, StoreSink(out))
    want = {}
    for p in phrases:
        for w in p.split():
            want[w] = want.get(w, 0) + 1
    assert {r.key: r.value for r in kv.scan(spark, out).collect()} == want


def test_failed_task_attempt_is_retried_and_counts_stay_exact(spark, tmp_root):
    """The first attempt of one task fails after emitting rows; its retry must not count them twice."""
    from pyspark import TaskContext

    marker = os.path.join(tmp_root, "failed-once")
    cats = ["travel", "weather", "charts"]
    rows = spark.range(3_000).select(
        F.col("id").alias("key"),
        F.struct(F.element_at(F.array(*[F.lit(c) for c in cats]), (F.col("id") % 3 + 1).cast("int")).alias("category"))
        .alias("value"),
    ).repartition(4)

    def fail_first_attempt(batches):
        ctx = TaskContext.get()
        for pdf in batches:
            yield pdf
            if ctx.partitionId() == 0 and not os.path.exists(marker):
                open(marker, "w").close()
                raise RuntimeError("failure made up for the test")

    flaky = rows.mapInPandas(fail_first_attempt, rows.schema)
    out = os.path.join(tmp_root, "store")
    run_job(flaky, category_mapper(record_category), SUM, StoreSink(out), write_converter=COUNT_RECORD)
    assert os.path.exists(marker)
    assert _store_counts(spark, out) == {c: 1_000 for c in cats}
