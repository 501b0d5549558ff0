"""User map and reduce code: column functions and Python callables agree."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from kvspark.functions.text import tokenize
from kvspark.operators import userfn
from kvspark.operators.userfn import flat_map, flat_map_pandas, reduce_by_key, reduce_by_key_pandas
from tests.helpers import bag


def _pairs(spark):
    hot = [("hot", i % 5 + 1) for i in range(3000)]
    rest = [(f"k{i % 37}", i % 11 + 1) for i in range(2000)]
    return spark.createDataFrame(hot + rest, "key string, value bigint").repartition(6)


def test_pandas_reducer_with_combiner_matches_column_reducer(spark):
    pairs = _pairs(spark)
    by_columns = reduce_by_key(pairs, {"value": lambda v: F.sum(v).cast("bigint"), "n": lambda v: F.count(F.lit(1))})

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        n = rows["n"] if "n" in rows else pd.Series(1, index=rows.index)
        part = rows.assign(n=n).groupby("key", as_index=False, sort=False)
        return part.agg(value=("value", "sum"), n=("n", "sum"))

    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        return rows

    schema = "key string, value bigint, n bigint"
    by_python = reduce_by_key_pandas(pairs, reduce, schema, combine, schema)
    assert bag(by_python.collect()) == bag(by_columns.collect())
    hot = [r for r in by_columns.collect() if r.key == "hot"][0]
    assert hot.n == 3000 and hot.value == sum(i % 5 + 1 for i in range(3000))


def test_flat_map_pandas_matches_flat_map(spark):
    rows = spark.createDataFrame([(1, "a b a"), (2, ""), (3, "c\td")], "key bigint, value string")
    by_columns = flat_map(rows, lambda k, v: F.transform(tokenize(v), lambda w: F.struct(w.alias("key"), k.alias("value"))))

    def split(key, value):
        for w in value.split():
            yield (w, key)

    by_python = flat_map_pandas(rows, split, "key string, value bigint")
    assert bag(by_python.collect()) == bag(by_columns.collect())
    assert sorted(r.key for r in by_columns.collect()) == ["a", "a", "b", "c", "d"]


def test_reduce_sees_each_key_once(spark):
    pairs = spark.createDataFrame([("hot", 1)] * 5000 + [("cold", 1)] * 7, "key string, value bigint").repartition(12)

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.groupby("key", as_index=False, sort=False)["value"].sum()

    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.assign(keys_in_call=rows["key"].nunique(), rows_in_call=len(rows))

    got = reduce_by_key_pandas(pairs, reduce, "key string, value bigint, keys_in_call bigint, rows_in_call bigint",
                               combine, "key string, value bigint").collect()
    assert {r.key: r.value for r in got} == {"hot": 5000, "cold": 7}
    assert all(r.keys_in_call == r.rows_in_call for r in got)


def test_tasks_never_hold_all_keys(monkeypatch):
    monkeypatch.setattr(userfn, "COMBINE_ROWS", 100)
    held = []

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        held.append(len(rows))
        return rows.groupby("key", as_index=False, sort=False)["value"].sum()

    keys = [f"k{i:05}" for i in range(5000)] + ["k02500"] * 3000
    batches = [pd.DataFrame({"key": keys[i:i + 50], "value": 1}) for i in range(0, len(keys), 50)]
    partial = pd.concat(userfn._combine_some(iter(batches), combine), ignore_index=True)
    assert partial["value"].sum() == len(keys) and max(held) <= 200
    ordered = partial.sort_values("key")
    done = list(userfn._combine_sorted((ordered.iloc[i:i + 50] for i in range(0, len(ordered), 50)), combine))
    assert max(map(len, done)) <= 100 and max(held) <= 200
    totals = pd.concat(done)
    assert totals["key"].is_unique and len(totals) == 5000
    assert totals.set_index("key")["value"].loc["k02500"] == 3001
