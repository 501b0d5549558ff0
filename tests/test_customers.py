"""Customer profiles against SQL, and on made-up rows."""

from __future__ import annotations

import os

import duckdb
import pytest

from kvspark.plans.customers import CUSTOMER_PROFILES_SQL, customer_profile_store, customer_profiles
from kvspark.sources import store as kv


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profiles_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in ("customer", "nation", "orders", "lineitem"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    want = {r[0]: r[1:] for r in con.execute(CUSTOMER_PROFILES_SQL).fetchall()}
    got = {r[0]: tuple(r[1:]) for r in customer_profile_store(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for key, (name, nation, orders, spent, *rest) in want.items():
        # Sums of prices depend on their order in the last digits.
        assert got[key] == (name, nation, orders, pytest.approx(spent), *rest)


def test_missing_details_leave_a_profile(spark, tmp_root):
    customers = spark.createDataFrame([(1, "a", 7), (2, None, None), (3, "c", 8)], "c_custkey bigint, c_name string, c_nationkey int")
    nations = spark.createDataFrame([(7, "N")], "n_nationkey int, n_name string")
    orders = [(10, 1, 2.5, None), (11, 1, None, None), (12, None, 9.0, None), (13, 99, 9.0, None), (14, 3, None, None)]
    orders = spark.createDataFrame(orders, "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz")
    lines = spark.createDataFrame([(10, 5), (10, 5), (11, 4), (11, None), (12, 6), (77, 8)], "l_orderkey bigint, l_partkey bigint")
    for _ in range(2):
        kv.load(customer_profiles(customers, nations, orders, lines), f"{tmp_root}/store", unique=True)
        got = {r.key: tuple(r.value) for r in kv.scan(spark, f"{tmp_root}/store").collect()}
        assert got == {1: ("a", "N", 2, 2.5, None, [4, 5]), 2: (None, None, 0, 0.0, None, []), 3: ("c", None, 1, 0.0, None, [])}
