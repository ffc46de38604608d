"""Customers and their orders: table migration, deletes along references, and value reports.

Stored tables are never changed in place. A migrated table is published as a new version, and a
delete writes the remaining rows beside the deleted ones (see ``quarry.sources.storage``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cascade import Child, delete_cascade
from quarry.operators.tables import delete_rows, migrate_columns, update_from
from quarry.session import job_dir, run_dir
from quarry.sources.storage import publish_version, read_latest_version, write_split
from quarry.sources.tables import read_table

# Customers whose last order is older than this are inactive.
ACTIVE_SINCE = dt.datetime(2001, 1, 1)


def migrated_customers(customers: DataFrame, nations: DataFrame, orders: DataFrame,
                       active_since: dt.datetime = ACTIVE_SINCE) -> DataFrame:
    """The customer table in its new layout, without customers inactive since ``active_since``.

    Keys, names and balances get plain names, the segment is in lower case, and the nation's name
    and the time of the last order are filled in from their tables. Customers who never ordered stay.
    """
    table = migrate_columns(customers, rename={"c_custkey": "customer_id", "c_name": "name", "c_acctbal": "balance"},
                            add={"segment": F.lower("c_mktsegment"), "nation": F.lit(None).cast("string"),
                                 "last_order": F.lit(None).cast("timestamp_ntz")})
    names = nations.select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("nation"))
    latest = orders.groupBy(F.col("o_custkey").alias("customer_id")).agg(F.max("o_orderdate").alias("last_order"))
    table = update_from(table, names, "c_nationkey", ["nation"])
    table = update_from(table, latest, "customer_id", ["last_order"], unique=True)
    return (delete_rows(table, F.col("last_order") < F.lit(active_since))
            .select("customer_id", "name", "segment", "balance", "nation", "last_order"))


def customer_table_migration(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored customer table by its new layout; readers switch once it is complete."""
    base = f"{job_dir(spark, 'customer_table_migration', root)}/customer"
    publish_version(migrated_customers(*(read_table(spark, root, t) for t in ("customer", "nation", "orders"))), base)
    return read_latest_version(spark, base)


CUSTOMER_TABLE_MIGRATION_SQL = """
SELECT c_custkey AS customer_id, c_name AS name, lower(c_mktsegment) AS segment, c_acctbal AS balance, n_name AS nation, last_order
FROM customer LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN (SELECT o_custkey, MAX(o_orderdate) AS last_order FROM orders GROUP BY 1) ON o_custkey = c_custkey
WHERE last_order IS NULL OR last_order >= TIMESTAMP '2001-01-01'
"""


def customer_delete_cascade(spark: SparkSession, root: str, segment: str = "FURNITURE") -> DataFrame:
    """Delete a market segment's customers with their orders and order lines; returns how much went with each."""
    chain = [Child("orders", read_table(spark, root, "orders"), "o_custkey", "o_orderkey"),
             Child("lines", read_table(spark, root, "lineitem"), "l_orderkey")]
    return delete_cascade(read_table(spark, root, "customer"), "c_custkey", F.col("c_mktsegment") == segment, chain,
                          run_dir(spark, "customer_delete_cascade", root))


CUSTOMER_DELETE_CASCADE_SQL = """
SELECT c_custkey, COUNT(DISTINCT o_orderkey) AS orders_deleted, COUNT(l_orderkey) AS lines_deleted
FROM customer LEFT JOIN orders ON o_custkey = c_custkey LEFT JOIN lineitem ON l_orderkey = o_orderkey
WHERE c_mktsegment = 'FURNITURE' GROUP BY c_custkey
"""


def order_delete_restrict(spark: SparkSession, root: str, status: str = "F") -> DataFrame:
    """Delete the orders of one status unless order lines refer to them.

    Returns each order asked for, its number of lines and whether it went. Orders are joined to
    the line counts and written once.
    """
    lines = read_table(spark, root, "lineitem").groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.count(F.lit(1)).alias("lines"))
    orders = read_table(spark, root, "orders").join(lines, "o_orderkey", "left").withColumn("lines", F.coalesce("lines", F.lit(0).cast("long")))
    asked = F.coalesce(F.col("o_orderstatus") == status, F.lit(False))
    kept, gone = write_split(orders, f"{run_dir(spark, 'order_delete_restrict', root)}/orders", ~asked | (F.col("lines") > 0))
    refused = kept.where(asked)
    return (refused.select("o_orderkey", "lines", F.lit(False).alias("deleted"))
            .union(gone.select("o_orderkey", "lines", F.lit(True).alias("deleted"))))


ORDER_DELETE_RESTRICT_SQL = """
SELECT o_orderkey, COUNT(l_orderkey) AS lines, COUNT(l_orderkey) = 0 AS deleted
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey WHERE o_orderstatus = 'F' GROUP BY o_orderkey
"""


def order_value_by_nation_and_segment(spark: SparkSession, root: str) -> DataFrame:
    """Orders, customers and value by nation, by market segment and in total, told apart by ``level``.

    Orders are summed per customer before any join. Each customer then stands in one row, so
    customers are counted without a distinct count, and only one row for each nation and segment
    is multiplied by the groupings.
    """
    placed = (read_table(spark, root, "orders").groupBy(F.col("o_custkey").alias("c_custkey"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("value")))
    sums = [F.sum("orders").alias("orders"), F.sum("customers").alias("customers"), F.sum("value").alias("value")]
    finest = (placed.withColumn("customers", F.lit(1)).join(read_table(spark, root, "customer"), "c_custkey")
              .join(read_table(spark, root, "nation"), F.col("n_nationkey") == F.col("c_nationkey"))
              .join(read_table(spark, root, "region"), F.col("r_regionkey") == F.col("n_regionkey"))
              .groupBy(F.col("r_name").alias("region"), F.col("n_name").alias("nation"), F.col("c_mktsegment").alias("segment")).agg(*sums))
    sets = [["region", "nation"], ["segment"], []]
    level = F.when(F.grouping("nation") == 0, "nation").when(F.grouping("segment") == 0, "segment").otherwise("total")
    return (finest.groupingSets([[F.col(c) for c in columns] for columns in sets], "region", "nation", "segment").agg(level.alias("level"), *sums)
            .select("level", "region", "nation", "segment", "orders", "customers", "value"))


ORDER_VALUE_BY_NATION_AND_SEGMENT_SQL = """
SELECT CASE WHEN GROUPING(n_name) = 0 THEN 'nation' WHEN GROUPING(c_mktsegment) = 0 THEN 'segment' ELSE 'total' END AS level,
       r_name AS region, n_name AS nation, c_mktsegment AS segment, COUNT(*) AS orders, COUNT(DISTINCT c_custkey) AS customers,
       SUM(o_totalprice) AS value
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON n_nationkey = c_nationkey JOIN region ON r_regionkey = n_regionkey
GROUP BY GROUPING SETS ((r_name, n_name), (c_mktsegment), ())
"""
