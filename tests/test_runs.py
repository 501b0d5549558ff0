"""Jobs over write logs, part files and result stores, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from kvspark.functions.text import tokenize
from kvspark.operators import history
from kvspark.operators.history import value_periods
from kvspark.operators.merging import merge_part_counts, merged_files
from kvspark.operators.search import look_up, read_index, write_index
from kvspark.plans.jobs import TextSink, run_job
from kvspark.plans.pages import load_page_files
from kvspark.plans.runs import publish_latest_totals, roll_back_run, sorted_output_files
from kvspark.sources import store as kv
from kvspark.sources.textio import write_sorted
from kvspark.workspace import stage
from tests.helpers import bag, plan_text


def _table(spark, store):
    return {r.key: r.value for r in kv.scan(spark, store).collect()}


def _write_bytes(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(data)


@pytest.fixture()
def small_splits(spark):
    """Text files are read in splits of about a kilobyte."""
    names = {"spark.sql.files.maxPartitionBytes": "1024", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_last_line_of_an_address_wins_whatever_the_splits(spark, tmp_root, small_splits):
    lines = [f"u{i % 90}|c{i}" for i in range(900)]
    _write_bytes(f"{tmp_root}/files/a/1.txt", "\r\n".join([*lines, ""]).encode())
    _write_bytes(f"{tmp_root}/files/a/2 b+.txt", "u1|last\nu2|\nu2||\n\nu3||x\n|no address\n u4 | c\nu5|one|two".encode())
    _write_bytes(f"{tmp_root}/files/a/2 a.txt", b"u1|earlier\nu6|six")
    for run in range(2):
        load_page_files(spark, f"{tmp_root}/files/a", f"{tmp_root}/store", f"{tmp_root}/quarantine{run}")
    assert spark.read.text(f"{tmp_root}/files/a").rdd.getNumPartitions() > 5
    want = {f"u{i % 90}": f"c{i}" for i in range(900)} | {"u1": "last", "u3": "", "": "no address", " u4 ": " c", "u5": "one", "u6": "six"}
    assert _table(spark, f"{tmp_root}/store") == want
    assert sorted(r.line for r in spark.read.parquet(f"{tmp_root}/quarantine1").collect()) == ["", "u2|", "u2||"]


def test_filter_straight_to_text(spark, tmp_root):
    rows = spark.createDataFrame([(1, ("http://a.gov/\t", "x\"", None)), (2, ("http://b.example/", "y", 3))],
                                 "key long, value struct<address:string,category:string,access_count:long>")
    run_job(rows, None, None, TextSink(f"{tmp_root}/out"), filter="government")
    assert [r.value for r in spark.read.text(f"{tmp_root}/out").collect()] == ['1\t{"address":"http://a.gov/\\t","category":"x\\""}']
    with pytest.raises(Exception, match="already exists"):
        run_job(rows, None, None, TextSink(f"{tmp_root}/out"), filter="government")
    with pytest.raises(KeyError, match="no filter"):
        run_job(rows, None, None, TextSink(f"{tmp_root}/other"), filter="unheard of")


def test_files_count_once_through_stops_and_reruns(spark, tmp_root, monkeypatch):
    store = f"{tmp_root}/store"
    kv.load(spark.createDataFrame([("a", 1), ("z", 5)], "key string, value long"), store)
    rows = [(f"part-{i}", line) for i in range(12) for line in ("a\t1", "a\t1", "b\t-3", "c\tx", "", "\t2")]
    lines = spark.createDataFrame(rows, "file string, line string")
    commit, calls = kv._commit, []

    def die_at_the_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        commit(*args)

    with monkeypatch.context() as patched:
        patched.setattr(kv, "_commit", die_at_the_second)
        with pytest.raises(KeyboardInterrupt):
            merge_part_counts(lines, store, steps=3)
    done = merged_files(spark, store).count()
    assert 0 < done < 12 and _table(spark, store)["a"] == 1 + 2 * done
    for _ in range(2):
        merge_part_counts(lines, store, steps=3)
        assert _table(spark, store) == {"a": 25, "b": -36, "": 24, "z": 5}
    with pytest.raises(Exception, match="beyond 64 bits"):
        merge_part_counts(spark.createDataFrame([("big", f"a\t{2**63 - 2}")], "file string, line string"), store)
    assert _table(spark, store)["a"] == 25


def test_latest_run_wins_and_totals_are_not_added(spark, tmp_root):
    store = f"{tmp_root}/store"
    kv.load(spark.createDataFrame([("a", 100), ("z", 5)], "key string, value long"), store)
    schema = "write_id long, run_id long, task int, attempt int, key string, value long"
    rows = [(1, 1, 0, 0, "a", 50), (2, 2, 0, 0, "a", 9), (3, 2, 0, 1, "a", 1), (4, 2, 1, 0, "a", 2), (4, 2, 1, 0, "a", 2), (5, 1, 0, 0, "a ", 7)]
    for _ in range(2):
        publish_latest_totals(spark.createDataFrame(rows, schema), store)
        assert _table(spark, store) == {"a": 3, "a ": 7, "z": 5}


def test_periods_of_a_key_that_holds_a_third_of_all_writes(spark, monkeypatch):
    staged = []
    monkeypatch.setattr(history, "stage", lambda df, name: staged.append(stage(df, name)) or staged[-1])
    start = dt.datetime(2026, 3, 2)
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 500}", i // 40 % 3, start + dt.timedelta(minutes=i * 7919 % 9000)) for i in range(6000)]
    rows += [(9000, "", 1, None), (9001, "", 2, start), rows[0], rows[0]]
    log = spark.createDataFrame(rows, "write_id long, key string, value long, written_at timestamp_ntz")
    want, by_key = set(), {}
    for write_id, key, value, at in sorted({r for r in rows if r[3]}, key=lambda r: (r[1], r[3], r[0])):
        changes = by_key.setdefault(key, [])
        if not changes or changes[-1][2] != value:
            changes.append((write_id, key, value, at))
    for changes in by_key.values():
        want |= {(*c, following[3] if following else None) for c, following in zip(changes, [*changes[1:], None])}
    found = value_periods(log)
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)
    assert staged[0].where("key = 'hot'").select("_range").distinct().count() > 2
    assert value_periods(log.limit(0)).collect() == []


def test_one_word_is_found_without_reading_the_whole_index(spark, tmp_root):
    entries = spark.createDataFrame([(1, "sea  sea wind"), (2, "wind"), (3, ""), (4, "wind Sea")], "key long, value string")
    write_index(entries, f"{tmp_root}/index")
    found = look_up(spark, f"{tmp_root}/index", "sea")
    assert [tuple(r) for r in found.collect()] == [("sea", 1, 2, 1, pytest.approx(2 * math.log(4)))]
    plan = plan_text(found)
    assert re.search(r"PartitionFilters: \[.*folder#\d+ = \d+", plan) and "EqualTo(word,sea)" in plan
    assert read_index(spark, f"{tmp_root}/index").agg(F.sum("n")).first()[0] == entries.select(F.explode(tokenize("value"))).count()


def test_sorted_files_hold_one_order(spark, tmp_root, small_dir):
    rows = sorted_output_files(spark, small_dir).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    assert all((a.key.encode(), a.value) <= (b.key.encode(), b.value) and a.file <= b.file <= a.file + 1 for a, b in zip(rows, rows[1:]))
    assert rows[0].file == 0 and rows[-1].file > 3
    assert len({(r.key, r.file) for r in rows}) == len({r.key for r in rows})
    log = spark.read.parquet(f"{small_dir}/cache_writes.parquet").select("key", "value")
    assert bag((r.key, r.value) for r in rows) == bag(log.collect())
    pairs = spark.createDataFrame([("a\tb", 1)], "key string, value long")
    with pytest.raises(Exception, match="tab or line break"):
        write_sorted(pairs, f"{tmp_root}/bad", 8)
    write_sorted(pairs.limit(0), f"{tmp_root}/empty", 8)
    with pytest.raises(Exception, match="already exists"):
        write_sorted(pairs.limit(0), f"{tmp_root}/empty", 8)


def test_undone_run_leaves_the_store_as_if_it_had_never_written(spark, tmp_root):
    before = spark.createDataFrame([("kept", 1), ("stored", 2), ("x ", 3)], "key string, value bigint")
    day = lambda d: dt.datetime(2026, 3, d)
    log = [(1, 1, "other", 10, day(1)), (2, 9, "other", 90, day(2)), (3, 9, "stored", 91, None), (4, 9, "new", 92, day(2)),
           (5, 9, "early", 93, None), (6, 1, "early", 12, day(1)), (7, 1, "", 13, None), (8, 9, "", 94, None)]
    log = spark.createDataFrame([*log, log[1]], "write_id bigint, run_id bigint, key string, value bigint, written_at timestamp_ntz")
    kv.load(before, f"{tmp_root}/store")
    kv.upsert(log.select("key", "value", "written_at", "write_id"), f"{tmp_root}/store", order_by=["written_at", "write_id"])
    assert _table(spark, f"{tmp_root}/store") == {"kept": 1, "x ": 3, "other": 90, "stored": 91, "new": 92, "early": 12, "": 94}
    for _ in range(2):
        roll_back_run(log, 9, before, f"{tmp_root}/store")
        assert _table(spark, f"{tmp_root}/store") == {"kept": 1, "x ": 3, "other": 10, "stored": 2, "early": 12, "": 13}
