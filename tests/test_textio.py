"""Text part files: key<TAB>value round trips, numbered lines and sorted output."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kvspark.sources import store as kv
from kvspark.sources.textio import (
    dump,
    dump_lines,
    number_rows,
    read_numbered_lines,
    read_text,
    read_tsv,
    write_lines,
    write_sorted,
    write_tsv,
)
from kvspark.plans.stores import load_line_files
from tests.helpers import bag

ODD_KEYS = [("", 1), ("a b", 2), ("x ", 3), ("X", 4), ("é", 5), ("中", 6), ("\x0b", 7), ("a\xa0", 8)]


def test_tsv_round_trip_keeps_odd_keys(spark, tmp_root):
    df = spark.createDataFrame(ODD_KEYS, "key string, value bigint").repartition(3)
    out = os.path.join(tmp_root, "t")
    write_tsv(df, out)
    assert bag(read_tsv(spark, out).collect()) == bag(ODD_KEYS)
    with pytest.raises(Exception, match="already exists"):
        write_tsv(df, out)


def test_read_tsv_skips_invalid_lines(spark, tmp_root):
    lines = ["a\t1", "b 2", "c\t12a", "d\t", "e\t-5", "f\t+7\tx", "\t3", "g\t 5", "h\t99999999999999999999", "",
             "i\t\t4", "j\t8\t\t"]
    out = os.path.join(tmp_root, "t")
    write_lines(spark.createDataFrame([(x,) for x in lines], "line string"), out)
    got = sorted((r.key, r.value) for r in read_tsv(spark, out).collect())
    assert got == sorted([("a", 1), ("e", -5), ("f", 7), ("", 3), ("j", 8)])


def test_numbering_across_many_splits(spark, tmp_root):
    rows = spark.range(20_000).select(
        F.concat(F.lit("f"), (F.col("id") % 7).cast("string")).alias("file"), (F.col("id") * 3).alias("offset")
    ).repartition(13)
    numbered = number_rows(rows, ["file", "offset"], "n").collect()
    ordered = sorted(numbered, key=lambda r: (r.file, r.offset))
    assert [r.n for r in ordered] == list(range(1, 20_001))


def test_lines_numbered_in_file_order(spark, tmp_root):
    src = os.path.join(tmp_root, "src")
    os.makedirs(src)
    want = []
    for name in ("b.txt", "a.txt"):
        lines = [f"{name} line {i}" for i in range(3000)] + [""]
        with open(os.path.join(src, name), "w", newline="") as f:
            f.write("\r\n".join(lines) + "\r\n")
    for name in ("a.txt", "b.txt"):
        want += [f"{name} line {i}" for i in range(3000)] + [""]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_numbered_lines(spark, src, "pos").orderBy("pos").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.pos for r in got] == list(range(1, len(want) + 1))
    assert [r.line for r in got] == want


def test_load_line_files_keeps_old_tail_and_fails_on_missing_path(spark, tmp_root):
    store = os.path.join(tmp_root, "store")
    kv.load(spark.createDataFrame([(k, f"old {k}") for k in range(1, 11)], "key bigint, value string"), store)
    src = os.path.join(tmp_root, "src")
    write_lines(spark.createDataFrame([("x",), ("y",)], "line string").coalesce(1), src)
    load_line_files(spark, src, store)
    got = {r.key: r.value for r in kv.scan(spark, store).collect()}
    assert got[1] == "x" and got[2] == "y" and got[3] == "old 3" and len(got) == 10
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        load_line_files(spark, os.path.join(tmp_root, "missing"), store)
    assert {r.key: r.value for r in kv.scan(spark, store).collect()} == got


@pytest.mark.parametrize("num_files", [1, 4])
def test_sorted_output(spark, tmp_root, num_files):
    df = spark.createDataFrame(ODD_KEYS + [("b", 9), ("B", 10), ("aa", 11)], "key string, value bigint")
    out = os.path.join(tmp_root, "sorted")
    write_sorted(df, out, num_files)
    files = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    assert len(files) <= num_files
    seen = []
    for f in files:
        with open(os.path.join(out, f), encoding="utf-8", newline="\n") as fh:
            seen += [line.rstrip("\n").split("\t")[0] for line in fh if line != ""]
    want = sorted((k for k, _ in ODD_KEYS + [("b", 9), ("B", 10), ("aa", 11)]), key=lambda k: k.encode("utf-8"))
    assert seen == want


def test_dump_writes_json_without_null_fields(spark, tmp_root):
    store = os.path.join(tmp_root, "store")
    schema = "key bigint, value struct<address:string,category:string,access_count:bigint>"
    rows = [(1, ("http://a/x?q=\"1\"", None, 5)), (2, (None, None, None)), (3, ("t\tb\\é/", "c", None))]
    kv.load(spark.createDataFrame(rows, schema), store)
    out = os.path.join(tmp_root, "dump")
    dump(spark, store, out)
    got = sorted(r.line for r in read_text(spark, out).collect())
    assert got == sorted([
        '1\t{"address":"http://a/x?q=\\"1\\"","access_count":5}',
        "2\t{}",
        '3\t{"address":"t\\tb\\\\é/","category":"c"}',
    ])


def test_every_line_keeps_its_number_when_the_core_count_changes(spark, tmp_root):
    src = os.path.join(tmp_root, "src")
    os.makedirs(src)
    want = []
    for name in ("b.txt", "a.txt", "c.txt"):
        lines = [f"{name} {i}" for i in range(700)] + ["", "tail"]
        with open(os.path.join(src, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    for name in ("a.txt", "b.txt", "c.txt"):
        want += [f"{name} {i}" for i in range(700)] + ["", "tail"]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        numbered = read_numbered_lines(spark, src, "n")
        # A later scan of the files would now get other splits, as if executors had joined.
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "7")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
        got = [(r.n, r.line) for r in numbered.collect()]
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(got) == list(enumerate(want, start=1))


def test_line_breaks_in_values_are_rejected_by_pairs_and_encoded_by_dumps(spark, tmp_root):
    rows = spark.createDataFrame([("a", "one\ntwo"), ("b", "three")], "key string, value string")
    with pytest.raises(Exception, match="line break"):
        write_tsv(rows, os.path.join(tmp_root, "pairs"))
    assert sorted(r.line for r in dump_lines(rows).collect()) == ['a\t"one\\ntwo"', "b\tthree"]
