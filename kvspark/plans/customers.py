"""A store with one ready-to-serve profile per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvspark.sources import store as kv
from kvspark.workspace import new_dir, read_table

# Each customer with nation, orders and bought parts.
CUSTOMER_PROFILES_SQL = """
WITH totals AS (SELECT o_custkey, count(*) AS orders, sum(o_totalprice) AS spent, max(o_orderdate) AS last_order
                FROM orders GROUP BY 1),
     bought AS (SELECT o_custkey, list_sort(list(DISTINCT l_partkey)) AS parts
                FROM orders JOIN lineitem ON l_orderkey = o_orderkey WHERE l_partkey IS NOT NULL GROUP BY 1)
SELECT c_custkey AS key, c_name AS name, n_name AS nation, coalesce(orders, 0) AS orders, coalesce(spent, 0) AS spent,
       last_order, coalesce(parts, []) AS parts
FROM customer LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN totals t ON t.o_custkey = c_custkey LEFT JOIN bought b ON b.o_custkey = c_custkey
"""


def customer_profiles(customers: DataFrame, nations: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``key, value``: one entry per customer with name, nation, order totals and the distinct parts bought.

    Orders and parts are aggregated per customer before they meet the
    customers, so a customer with a large share of all orders adds one row per
    task to the shuffle.  Order lines are reduced to distinct parts per order
    and then per customer.
    """
    totals = orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("spent"), F.max("o_orderdate").alias("last_order")
    )
    parts = lines.where("l_partkey is not null").select(F.col("l_orderkey").alias("o_orderkey"), "l_partkey").distinct()
    bought = orders.where("o_custkey is not null").select("o_orderkey", F.col("o_custkey").alias("c_custkey")).join(parts, "o_orderkey")
    bought = bought.groupBy("c_custkey").agg(F.sort_array(F.collect_set("l_partkey")).alias("parts"))
    named = customers.join(nations.select(F.col("n_nationkey").alias("c_nationkey"), "n_name"), "c_nationkey", "left")
    found = named.join(totals, "c_custkey", "left").join(bought, "c_custkey", "left")
    value = F.struct(
        F.col("c_name").alias("name"),
        F.col("n_name").alias("nation"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("spent", F.lit(0.0)).alias("spent"),
        "last_order",
        F.coalesce("parts", F.array().cast("array<bigint>")).alias("parts"),
    )
    return found.select(F.col("c_custkey").alias("key"), value.alias("value"))


def customer_profile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer profiles into a new store and scan it."""
    store = new_dir(spark, "customer-profiles")
    tables = (read_table(spark, data_dir, name) for name in ("customer", "nation", "orders", "lineitem"))
    kv.load(customer_profiles(*tables), store, unique=True)
    return kv.scan(spark, store).select("key", "value.*")
