"""Segmented stores: upsert, last write wins, clear, copy, segment scans and schema checks."""

from __future__ import annotations

import os
import re
import uuid

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kvspark.sources import store as kv
from tests.helpers import bag, plan_text


def _table(store_rows):
    return {r.key: r.value for r in store_rows}


@pytest.fixture(params=["broadcast", "shuffle"])
def join_path(request, spark):
    """Run a test once with small batches sent to every task and once with all joins shuffled."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, before if request.param == "broadcast" else "-1")
    yield request.param
    spark.conf.set(name, before)


def test_upsert_sequence(spark, tmp_root, join_path):
    path = os.path.join(tmp_root, "s")
    kv.load(spark.createDataFrame([("a", 1), ("b", 2)], "key string, value bigint"), path)
    assert _table(kv.scan(spark, path).collect()) == {"a": 1, "b": 2}
    update = spark.createDataFrame([("b", 9, 1), ("b", 5, 2), ("c", 3, 1)], "key string, value bigint, seq int")
    kv.upsert(update, path, order_by=["seq"])
    assert _table(kv.scan(spark, path).collect()) == {"a": 1, "b": 5, "c": 3}
    kv.upsert(update, path, order_by=["seq"])
    assert _table(kv.scan(spark, path).collect()) == {"a": 1, "b": 5, "c": 3}
    kv.upsert(update.limit(0), path, order_by=["seq"])
    assert _table(kv.scan(spark, path).collect()) == {"a": 1, "b": 5, "c": 3}
    kv.clear(spark, path)
    empty = kv.scan(spark, path)
    assert empty.count() == 0
    assert empty.schema["value"].dataType.simpleString() == "bigint"
    kv.upsert(spark.createDataFrame([("z", 7)], "key string, value bigint"), path)
    assert _table(kv.scan(spark, path).collect()) == {"z": 7}


def test_each_key_once_and_in_its_segment(spark, tmp_root, join_path):
    path = os.path.join(tmp_root, "s")
    rows = spark.range(500).select(F.col("id").cast("string").alias("key"), F.col("id").alias("value"))
    kv.load(rows, path)
    kv.upsert(rows.withColumn("value", F.col("value") + 1), path)
    got = kv.scan(spark, path)
    assert got.count() == 500
    assert got.select("key").distinct().count() == 500
    assert got.where(F.col("segment") != kv.segment_of("key")).count() == 0
    assert got.where(F.col("value") != F.col("key").cast("bigint") + 1).count() == 0


def test_repeated_keys_without_order_fail_and_equal_repeats_collapse(spark, tmp_root):
    path = os.path.join(tmp_root, "s")
    kv.load(spark.createDataFrame([("a", 1)], "key string, value bigint"), path)
    same = spark.createDataFrame([("b", 2), ("b", 2)], "key string, value bigint")
    kv.upsert(same, path)
    assert _table(kv.scan(spark, path).collect()) == {"a": 1, "b": 2}
    clash = spark.createDataFrame([("c", 2), ("c", 3)], "key string, value bigint")
    with pytest.raises(Exception, match="different rows"):
        kv.upsert(clash, path)
    assert _table(kv.scan(spark, path).collect()) == {"a": 1, "b": 2}


def test_load_of_repeated_equal_rows(spark, tmp_root):
    path = os.path.join(tmp_root, "s")
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "key string, value bigint")
    kv.load(rows, path)
    assert sorted((r.key, r.value) for r in kv.scan(spark, path).collect()) == [("a", 1), ("b", 2)]


def test_schema_mismatch_and_nulls_leave_store_unchanged(spark, tmp_root):
    path = os.path.join(tmp_root, "s")
    kv.load(spark.createDataFrame([("a", 1), ("b", 2)], "key string, value bigint"), path)
    with pytest.raises(kv.SchemaMismatch, match="value is string"):
        kv.upsert(spark.createDataFrame([("a", "9")], "key string, value string"), path)
    with pytest.raises(kv.SchemaMismatch, match="missing"):
        kv.upsert(spark.createDataFrame([("a",)], "key string"), path)
    with pytest.raises(kv.SchemaMismatch, match="not in the store"):
        kv.upsert(spark.createDataFrame([("a", 1, 2)], "key string, value bigint, other int"), path)
    with pytest.raises(Exception, match="null key"):
        kv.upsert(spark.createDataFrame([("c", 3), (None, 4)], "key string, value bigint"), path)
    with pytest.raises(Exception, match="null value"):
        kv.upsert(spark.createDataFrame([("c", 3), ("d", None)], "key string, value bigint"), path)
    assert _table(kv.scan(spark, path).collect()) == {"a": 1, "b": 2}


def test_integer_keys_widen(spark, tmp_root):
    path = os.path.join(tmp_root, "s")
    kv.create_store(spark, path, "key bigint, value string")
    kv.upsert(spark.createDataFrame([(1, "x")], "key int, value string"), path)
    assert kv.scan(spark, path).collect()[0].key == 1


@pytest.mark.parametrize("num_segments", [1, 3, 7, 256])
def test_disjoint_segment_scans_add_up(spark, tmp_root, num_segments):
    path = os.path.join(tmp_root, "s")
    rows = spark.range(300).select(F.col("id").alias("key"), (F.col("id") * 7).alias("value"))
    kv.load(rows, path, num_segments=num_segments, folders=min(num_segments, 4))
    whole = bag(kv.scan(spark, path).collect())
    parts = [set(range(num_segments)[i::3]) for i in range(3)]
    pieces = [bag(kv.scan(spark, path, p).collect()) for p in parts]
    total = pieces[0] + pieces[1] + pieces[2]
    assert total == whole
    assert sum(whole.values()) == 300
    with pytest.raises(ValueError, match="outside"):
        kv.scan(spark, path, [num_segments])


def test_segment_scan_prunes_folders(spark, tmp_root):
    path = os.path.join(tmp_root, "s")
    rows = spark.range(200).select(F.col("id").alias("key"), F.col("id").alias("value"))
    kv.load(rows, path)
    plan = plan_text(kv.scan(spark, path, [0, 5, 10]))
    assert re.search(r"PartitionFilters: \[.*part#\d+ IN \(0,5,10\)", plan)
    assert "PushedFilters: [In(segment" in plan


def test_given_segments_are_kept_and_existing_keys_stay(spark, tmp_root, join_path):
    path = os.path.join(tmp_root, "s")
    rows = spark.createDataFrame([(1, "a", 200), (2, "b", 7)], "key bigint, value string, segment int")
    kv.load(rows, path)
    assert sorted((r.key, r.segment) for r in kv.scan(spark, path).collect()) == [(1, 200), (2, 7)]
    kv.upsert(spark.createDataFrame([(1, "z"), (3, "c")], "key bigint, value string"), path)
    got = sorted((r.key, r.value, r.segment) for r in kv.scan(spark, path).collect())
    assert got[0] == (1, "z", 200)
    assert [g[0] for g in got] == [1, 2, 3]


def test_copy_twice_changes_nothing(spark, tmp_root):
    src = os.path.join(tmp_root, "a")
    dst = os.path.join(tmp_root, "b")
    rows = spark.createDataFrame([(k, {"x": str(k), "y": None}) for k in range(50)], "key bigint, value struct<x:string,y:bigint>")
    kv.load(rows, src)
    kv.copy_store(spark, src, dst)
    first = bag(kv.scan(spark, dst).collect())
    kv.copy_store(spark, src, dst)
    assert bag(kv.scan(spark, dst).collect()) == first == bag(kv.scan(spark, src).collect())


def test_keep_newer_ignores_late_and_repeated_writes(spark, tmp_root, join_path):
    path = os.path.join(tmp_root, "s")
    kv.create_store(spark, path, "key string, value bigint, t bigint")
    kv.upsert(spark.createDataFrame([("a", 1, 10), ("b", 2, None)], "key string, value bigint, t bigint"), path)
    late = spark.createDataFrame([("a", 9, 5), ("b", 3, 1), ("a", 7, 10)], "key string, value bigint, t bigint")
    kv.upsert(late, path, order_by=["t"], keep_newer=["t"])
    assert _table(kv.scan(spark, path).collect()) == {"a": 1, "b": 3}


def test_merge_adds_counts(spark, tmp_root, join_path):
    path = os.path.join(tmp_root, "s")
    kv.create_store(spark, path, "key string, value bigint")

    def add(o, n):
        return {"value": F.coalesce(o("value"), F.lit(0)) + n("value")}

    kv.upsert(spark.createDataFrame([("a", 1), ("b", 2)], "key string, value bigint"), path, merge=add, unique=True)
    kv.upsert(spark.createDataFrame([("a", 5), ("c", 1)], "key string, value bigint"), path, merge=add, unique=True)
    assert _table(kv.scan(spark, path).collect()) == {"a": 6, "b": 2, "c": 1}


def test_missing_store_is_an_error(spark, tmp_root):
    with pytest.raises(FileNotFoundError):
        kv.upsert(spark.createDataFrame([("a", 1)], "key string, value bigint"), os.path.join(tmp_root, "none"))
    with pytest.raises(FileNotFoundError):
        kv.clear(spark, os.path.join(tmp_root, "none"))


def _spy_on_writes(monkeypatch):
    plans = []
    write = kv._write

    def spy(df, *args, **kwargs):
        plans.append(plan_text(df))
        return write(df, *args, **kwargs)

    monkeypatch.setattr(kv, "_write", spy)
    return plans


def _files(path):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(path) for name in names)


def test_upserts_join_once_and_keep_the_file_count(spark, tmp_root, monkeypatch):
    path = os.path.join(tmp_root, "s")
    kv.load(spark.range(300).select(F.col("id").alias("key"), F.col("id").alias("value")), path)
    loaded = _files(path)
    plans = _spy_on_writes(monkeypatch)
    for i in range(6):
        kv.upsert(spark.createDataFrame([(5, 50 + i), (1000, i)], "key bigint, value bigint"), path)
    tree = plans[-1].split("\n\n")[0]
    assert tree.count("Join") == 1 and tree.count("Scan parquet") == 1
    earlier = kv.earlier_folders(spark, path)
    assert len(earlier) == 6
    assert _files(path) - sum(_files(folder) for folder in earlier) <= 2 * loaded
    assert _table(kv.scan(spark, path).collect()) == {**{i: i for i in range(300)}, 5: 55, 1000: 5}


def test_a_write_that_dies_before_its_commit_changes_nothing(spark, tmp_root, monkeypatch):
    path = os.path.join(tmp_root, "s")
    rows = spark.range(100).select(F.col("id").alias("key"), F.col("id").alias("value"))
    kv.load(rows, path)
    kv.upsert(rows.withColumn("value", F.col("value") + 1), path)
    expected = {i: i + 1 for i in range(100)}

    def die(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(kv, "_commit", die)
        with pytest.raises(KeyboardInterrupt):
            kv.upsert(spark.createDataFrame([(i, 0) for i in range(50, 150)], "key bigint, value bigint"), path)
        with pytest.raises(KeyboardInterrupt):
            kv.load(rows, os.path.join(tmp_root, "new"))
    assert _table(kv.scan(spark, path).collect()) == expected
    assert kv.current_version(spark, os.path.join(tmp_root, "new")) is None
    kv.upsert(spark.createDataFrame([(3, 0)], "key bigint, value bigint"), path)
    assert _table(kv.scan(spark, path).collect()) == expected | {3: 0}


def test_rewrite_changes_values_in_place(spark, tmp_root):
    path = os.path.join(tmp_root, "s")
    kv.load(spark.createDataFrame([(1, "a", 200), (2, "b", 7)], "key bigint, value string, segment int"), path)
    kv.rewrite(spark, path, lambda rows: rows.withColumn("value", F.upper("value")))
    assert {tuple(r) for r in kv.scan(spark, path).collect()} == {(1, "A", 200), (2, "B", 7)}


def test_failed_first_load_leaves_no_store(spark, tmp_root):
    path = os.path.join(tmp_root, "s")
    with pytest.raises(Exception, match="different rows"):
        kv.load(spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "key string, value bigint"), path)
    assert kv.current_version(spark, path) is None
    kv.load(spark.createDataFrame([("c", 1)], "key string, value bigint"), path)
    assert _table(kv.scan(spark, path).collect()) == {"c": 1}


def test_store_copy_is_map_only_and_keeps_given_segments(spark, tmp_root, monkeypatch):
    src = os.path.join(tmp_root, "a")
    dst = os.path.join(tmp_root, "b")
    rows = spark.range(120).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value"),
                                   (F.col("id") % 7).cast("int").alias("segment"))
    kv.load(rows, src)
    plans = _spy_on_writes(monkeypatch)
    kv.copy_store(spark, src, dst)
    assert "Exchange" not in plans[0]
    assert bag(kv.scan(spark, dst).collect()) == bag(kv.scan(spark, src).collect())
    kv.upsert(spark.createDataFrame([(3, 0)], "key bigint, value bigint"), dst)
    assert kv.scan(spark, dst).where("key = 3").select("segment").first()[0] == 3


def test_upserted_keys_stay_in_the_segments_they_were_given(spark, tmp_root):
    path = os.path.join(tmp_root, "s")
    rows = spark.range(200).select(F.col("id").alias("key"), F.col("id").alias("value"),
                                   (F.col("id") % 5).cast("int").alias("segment"))
    kv.load(rows, path)
    kv.upsert(spark.createDataFrame([(7, 70), (900, 9)], "key bigint, value bigint"), path)
    got = {r.key: (r.value, r.segment) for r in kv.scan(spark, path).collect()}
    assert got[7] == (70, 2)
    assert got[900][0] == 9 and len(got) == 201


# Keys that differ only in case, trailing blanks or Unicode composition stay distinct.
_KEYS = ["", "a", "a ", "A", "\u00e9", "e\u0301", "\u4e2d", "b"]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    batches=st.lists(
        st.lists(st.tuples(st.sampled_from(_KEYS), st.integers(-5, 5)), min_size=0, max_size=12),
        min_size=1, max_size=3,
    ),
)
def test_upserts_match_a_dictionary(spark, tmp_root, batches):
    path = os.path.join(tmp_root, f"s-{uuid.uuid4().hex}")
    kv.create_store(spark, path, "key string, value bigint")
    model: dict[str, int] = {}
    for batch in batches:
        rows = [(k, v, seq) for seq, (k, v) in enumerate(batch)]
        kv.upsert(spark.createDataFrame(rows, "key string, value bigint, seq int"), path, order_by=["seq"])
        for k, v, _ in rows:
            model[k] = v
    got = kv.scan(spark, path).collect()
    assert len(got) == len({r.key for r in got})
    assert _table(got) == model
