"""Streamed results reach the batch result across a stop and restart, and each batch writes only its own rows."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from kvspark.operators.aggregate import word_count
from kvspark.sources import store as kv
from kvspark.streaming.jobs import stream_category_counts, stream_word_counts, stream_writes, streamed_counts, streamed_store
from kvspark.streaming.lookups import Lookup, stream_lookups
from kvspark.streaming.sessions import EVENTS, sessions, stream_sessions, streamed_sessions
from tests.helpers import bag


def _rows(path):
    return sum(os.path.getsize(os.path.join(d, n)) for d, _, names in os.walk(path) for n in names if n.endswith(".parquet"))


def test_word_counts_survive_restart(spark, tmp_root):
    phrases = spark.createDataFrame([(i, f"w{i % 13} w{i % 7}  x x\t") for i in range(400)] + [(900, ""), (901, " ")], "key bigint, value string")
    src, counts, ckpt = (os.path.join(tmp_root, name) for name in ("src", "counts", "ckpt"))
    assert streamed_counts(spark, counts).collect() == []
    first = phrases.where(F.col("key") < 250)
    first.repartition(3).write.parquet(src)
    stream_word_counts(spark, src, phrases.schema, counts, ckpt, max_files_per_trigger=1)
    stream_word_counts(spark, src, phrases.schema, counts, ckpt, max_files_per_trigger=1)
    phrases.where(F.col("key") >= 250).repartition(2).write.mode("append").parquet(src)
    stream_word_counts(spark, src, phrases.schema, counts, ckpt, max_files_per_trigger=1)
    got = {r.key: r.value for r in streamed_counts(spark, counts).collect()}
    assert got == {r.word: r.n for r in word_count(phrases).collect()}


def test_small_batches_write_little(spark, tmp_root):
    schema = "key bigint, value struct<category:string>"
    src, counts, ckpt = (os.path.join(tmp_root, name) for name in ("src", "counts", "ckpt"))
    many = spark.range(200_000).select(F.col("id").alias("key"), F.struct(F.sha2(F.col("id").cast("string"), 256).alias("category")).alias("value"))
    many.coalesce(1).write.parquet(src)
    stream_category_counts(spark, src, many.schema, counts, ckpt)
    before = _rows(counts)
    spark.createDataFrame([(1, ("a",)), (2, ("a",)), (3, (None,))], schema).coalesce(1).write.mode("append").parquet(src)
    stream_category_counts(spark, src, many.schema, counts, ckpt)
    assert _rows(counts) - before < before / 1000
    assert streamed_counts(spark, counts).where("key = 'a'").first().value == 2


def test_late_writes_never_win(spark, tmp_root):
    base = spark.createDataFrame([("a", 1), ("z", 9)], "key string, value bigint")
    schema = "write_id bigint, key string, value bigint, written_at timestamp_ntz"
    src, log, ckpt = (os.path.join(tmp_root, name) for name in ("src", "log", "ckpt"))
    newer = spark.sql("SELECT 2L AS write_id, 'a' AS key, 20L AS value, TIMESTAMP_NTZ '2026-03-05 00:00:00' AS written_at")
    older = spark.sql("SELECT 1L AS write_id, 'a' AS key, 10L AS value, TIMESTAMP_NTZ '2026-03-04 00:00:00' AS written_at")
    untimed = spark.sql("SELECT 3L AS write_id, 'b' AS key, 5L AS value, CAST(NULL AS TIMESTAMP_NTZ) AS written_at")
    newer.unionByName(untimed).write.parquet(src)
    stream_writes(spark, src, spark.createDataFrame([], schema).schema, log, ckpt)
    older.unionByName(newer).write.mode("append").parquet(src)
    stream_writes(spark, src, spark.createDataFrame([], schema).schema, log, ckpt)
    assert {r.key: r.value for r in streamed_store(spark, base, log).collect()} == {"a": 20, "b": 5, "z": 9}


def _at(minutes):
    return dt.datetime(2026, 3, 29, 0, 10) + dt.timedelta(minutes=minutes)


def test_late_event_joins_two_sessions(spark, tmp_root):
    src, target, ckpt = (os.path.join(tmp_root, name) for name in ("src", "target", "ckpt"))
    early = [(1, _at(0), 1, "b"), (1, _at(50), 2, None), (1, _at(80), 3, "a"), (None, _at(0), 4, "a"), (1, None, 5, "a")]
    rows = spark.createDataFrame(early, EVENTS)
    rows.write.parquet(src)
    stream_sessions(spark, src, rows.schema, target, ckpt)
    got = streamed_sessions(spark, target)
    assert bag(got.collect()) == bag([(1, _at(0), _at(0), 1, ["b"]), (1, _at(50), _at(50), 1, []), (1, _at(80), _at(80), 1, ["a"])])
    late = spark.createDataFrame([(1, _at(25), 6, "b"), early[0]], EVENTS)
    late.write.mode("append").parquet(src)
    stream_sessions(spark, src, rows.schema, target, ckpt)
    got = streamed_sessions(spark, target)
    assert bag(got.collect()) == bag([(1, _at(0), _at(50), 3, ["b"]), (1, _at(80), _at(80), 1, ["a"])])


def test_sessions_match_a_walk_over_all_events(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(3), _at(rng.randrange(0, 9000, 5)), rng.randrange(500), rng.choice(["a", "b", None])) for _ in range(600)]
    want = []
    for user in range(3):
        group = []
        for row in sorted((r for r in rows if r[0] == user), key=lambda r: r[1]) + [None]:
            if group and (row is None or row[1] - group[-1][1] >= dt.timedelta(minutes=30)):
                types = sorted({r[3] for r in group} - {None})
                want.append((user, group[0][1], group[-1][1], len({r[2] for r in group}), types))
                group = []
            group.append(row)
    assert bag(sessions(spark.createDataFrame(rows, EVENTS)).collect()) == bag(want)


def test_lookups_keep_every_row_and_set_unmatched_ones_aside(spark, tmp_root):
    src, store, target, unmatched, ckpt = (os.path.join(tmp_root, name) for name in ("src", "store", "target", "unmatched", "ckpt"))
    kv.load(spark.createDataFrame([(1, ("one",)), (2, (None,))], "key bigint, value struct<name:string>"), store)
    rows = spark.createDataFrame([(10, 1), (10, 1), (11, 2), (12, 3)], "id bigint, item bigint")
    more = spark.createDataFrame([(13, None), (14, 1)], rows.schema)
    for part in (rows, more, None):
        if part is not None:
            part.write.mode("append").parquet(src)
        stream_lookups(spark, src, rows.schema, ["id", "item"], [Lookup("item", store, {"item_name": "name"})], target, unmatched, ckpt)
    want = [(10, 1, "one"), (10, 1, "one"), (11, 2, None), (12, 3, None), (13, None, None), (14, 1, "one")]
    assert bag(spark.read.parquet(target).drop("unmatched").collect()) == bag(want)
    assert bag(spark.read.parquet(unmatched).collect()) == bag([want[3], want[4]])
