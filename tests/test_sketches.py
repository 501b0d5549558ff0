"""Estimates against exact answers computed by brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from kvspark.functions.text import url_host
from kvspark.operators.aggregate import word_count
from kvspark.operators.sketches import approx_distinct, approx_distinct_by, quantiles, quantiles_by, top_k
from kvspark.plans import categories, phrases, words
from kvspark.workspace import read_table


def test_distinct_words_within_two_percent(spark, mid_dir):
    exact = word_count(read_table(spark, mid_dir, "phrase_entries")).count()
    est = words.distinct_word_estimate(spark, mid_dir).collect()[0].n_distinct
    assert abs(est - exact) <= 0.02 * exact


def test_distinct_over_many_values(spark):
    df = spark.range(200_000).select((F.col("id") * 7919 % 150_001).alias("v"))
    exact = df.distinct().count()
    est = approx_distinct(df, "v").collect()[0].n_distinct
    assert abs(est - exact) <= 0.02 * exact


def test_distinct_hosts_per_category(spark, mid_dir):
    got = {r.category: r.hosts for r in categories.distinct_hosts_per_category(spark, mid_dir).collect()}
    pages = read_table(spark, mid_dir, "web_page_entries")
    rows = pages.where(F.col("value.category").isNotNull()).select(
        F.col("value.category").alias("c"), url_host("value.address").alias("h")).collect()
    true: dict[str, set] = {}
    for r in rows:
        hosts = true.setdefault(r.c, set())
        if r.h is not None:
            hosts.add(r.h)
    assert set(got) == set(true)
    for c, hosts in true.items():
        n = len(hosts)
        assert abs(got[c] - n) <= (1 if n < 50 else 0.02 * n), c


def test_distinct_by_group_counts_zero_for_all_null(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", None)], "g string, v string")
    got = {r.g: r.n for r in approx_distinct_by(df, "g", "v", "g", "n").collect()}
    assert got == {"a": 2, "b": 0}


def test_top_words_are_the_exact_top(spark, mid_dir):
    counts = {r.word: r.n for r in word_count(read_table(spark, mid_dir, "phrase_entries")).collect()}
    total = sum(counts.values())
    got = {r.word: r.n for r in words.top_words(spark, mid_dir).collect()}
    c100 = sorted(counts.values(), reverse=True)[99]
    assert len(got) == 100
    for w, n in got.items():
        assert abs(n - counts[w]) <= 0.001 * total
        assert counts[w] >= c100 - 0.002 * total
    for w, c in counts.items():
        if c >= c100 + 0.002 * total:
            assert w in got


def test_top_k_breaks_ties_by_word(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, n bigint")
    assert [r.word for r in top_k(df, 3).collect()] == ["c", "a", "b"]


def _rank_ok(values, q, v, slack=0.01):
    xs = sorted(values)
    m = len(xs)
    lo = sum(1 for x in xs if x < v)
    hi = sum(1 for x in xs if x <= v)
    return lo <= (q + slack) * m and hi >= (q - slack) * m


def test_phrase_length_quantiles(spark, mid_dir):
    lengths = [r.n_words for r in phrases.phrase_lengths(spark, mid_dir).collect()]
    got = sorted((r.q, r.n_words) for r in phrases.phrase_length_quantiles(spark, mid_dir).collect())
    assert [q for q, _ in got] == list(phrases.LENGTH_QUANTILES)
    assert all(a[1] <= b[1] for a, b in zip(got, got[1:]))
    for q, v in got:
        assert _rank_ok(lengths, q, v)


def test_access_count_quantiles(spark, mid_dir):
    pages = read_table(spark, mid_dir, "web_page_entries").select("value.category", "value.access_count").collect()
    by_cat = {}
    for r in pages:
        if r.category is not None and r.access_count is not None:
            by_cat.setdefault(r.category, []).append(r.access_count)
    got = categories.access_count_quantiles(spark, mid_dir).collect()
    assert {r.category for r in got} == set(by_cat)
    assert len(got) == 3 * len(by_cat)
    for r in got:
        assert _rank_ok(by_cat[r.category], r.q, r.access_count), (r.category, r.q)


def test_quantile_helpers_on_a_known_column(spark):
    df = spark.range(1, 10_001).select(F.col("id").alias("v"), (F.col("id") % 2).alias("g"))
    got = {r.q: r.v for r in quantiles(df, "v", (0.5, 0.9), "v").collect()}
    assert math.isclose(got[0.5], 5000, abs_tol=100) and math.isclose(got[0.9], 9000, abs_tol=100)
    per = quantiles_by(df, "g", "v", (0.5,), "g", "v").collect()
    assert len(per) == 2
