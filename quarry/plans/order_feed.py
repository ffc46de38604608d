"""Quality, keys, layout and cohorts of the meal order feed.

These jobs look at the raw feed (profiles, key checks, quarantine), store it in useful layouts
(partitioned by month, a dense user dimension, validated daily batches) and answer cohort
questions about users and meals. Jobs that store tables write below the session's work root
(see ``quarry.session``), in a folder fixed by the job and its input root, so reruns replace
their own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import day_of, month_start
from quarry.operators.checks import key_violations, orphans
from quarry.operators.dimensions import extend_dimension
from quarry.operators.numbering import number_rows
from quarry.operators.pairs import co_occurring_pairs
from quarry.operators.profiling import candidate_keys, null_profile, numeric_summary
from quarry.operators.relational import symmetric_difference
from quarry.operators.tables import write_clustered
from quarry.plans.delivery import EFFECTIVE_ORDERS_CTE, current_orders, effective_orders
from quarry.session import job_dir, run_dir
from quarry.sources.storage import publish_version, read_latest_version
from quarry.sources.tables import read_table


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "meal_orders")


# --------------------------------------------------------------------------------------------
# Profiles and key checks


def meal_orders_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of nulls in every column of the raw order feed."""
    return null_profile(_orders(spark, root))


MEAL_ORDERS_NULL_PROFILE_SQL = """
WITH t AS (SELECT COUNT(*) AS n,
    COUNT(*) - COUNT(order_id) AS c1, COUNT(*) - COUNT(user_id) AS c2, COUNT(*) - COUNT(meal_id) AS c3,
    COUNT(*) - COUNT(order_date) AS c4, COUNT(*) - COUNT(order_quantity) AS c5,
    COUNT(*) - COUNT(channel) AS c6, COUNT(*) - COUNT(ingested_at) AS c7 FROM meal_orders)
SELECT "column", CAST(position AS INTEGER) AS position, n AS rows, nulls,
       CASE WHEN n > 0 THEN CAST(nulls AS DOUBLE) / n ELSE 0.0 END AS null_share
FROM (SELECT 'order_id' AS "column", 1 AS position, n, c1 AS nulls FROM t UNION ALL
      SELECT 'user_id', 2, n, c2 FROM t UNION ALL SELECT 'meal_id', 3, n, c3 FROM t UNION ALL
      SELECT 'order_date', 4, n, c4 FROM t UNION ALL SELECT 'order_quantity', 5, n, c5 FROM t UNION ALL
      SELECT 'channel', 6, n, c6 FROM t UNION ALL SELECT 'ingested_at', 7, n, c7 FROM t)
"""


def meal_orders_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the numeric order columns."""
    return numeric_summary(_orders(spark, root), ["order_id", "user_id", "meal_id", "order_quantity"])


MEAL_ORDERS_NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", COUNT({c}) AS count, AVG(CAST({c} AS DOUBLE)) AS mean,
       CASE WHEN COUNT({c}) >= 2 THEN STDDEV_SAMP(CAST({c} AS DOUBLE)) END AS stddev,
       CAST(MIN({c}) AS DOUBLE) AS min, CAST(MAX({c}) AS DOUBLE) AS max FROM meal_orders"""
    for c in ["order_id", "user_id", "meal_id", "order_quantity"])

# The column sets tested as candidate keys of the order feed.
ORDER_KEY_CANDIDATES = [["order_id"], ["order_id", "ingested_at"], ["order_id", "user_id"],
                        ["user_id", "order_date"]]


def meal_orders_candidate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Which column sets identify order rows."""
    return candidate_keys(_orders(spark, root), ORDER_KEY_CANDIDATES)


MEAL_ORDERS_CANDIDATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{",".join(cols)}' AS columns, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT {", ".join(cols)} FROM meal_orders)) AS "distinct",
       COUNT(*) = (SELECT COUNT(*) FROM (SELECT DISTINCT {", ".join(cols)} FROM meal_orders)) AS is_key
       FROM meal_orders""" for cols in ORDER_KEY_CANDIDATES)


def meal_orders_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Order ids held by several rows (with versions and exact repeats), and null ids."""
    return key_violations(_orders(spark, root), "order_id", "ingested_at")


MEAL_ORDERS_KEY_VIOLATIONS_SQL = """
SELECT order_id, COUNT(*) AS rows, COUNT(DISTINCT ingested_at) AS versions,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM meal_orders d
                   WHERE d.order_id IS NOT DISTINCT FROM o.order_id)) AS exact_repeats
FROM meal_orders o GROUP BY order_id HAVING COUNT(*) > 1 OR order_id IS NULL
"""


def meal_orders_orphan_meals(spark: SparkSession, root: str) -> DataFrame:
    """Order rows whose meal is not in the meal table, per meal id."""
    lost = orphans(_orders(spark, root), read_table(spark, root, "meals"), "meal_id")
    return lost.groupBy("meal_id").agg(F.count(F.lit(1)).alias("rows"),
                                       F.count_distinct("order_id").alias("orders"))


MEAL_ORDERS_ORPHAN_MEALS_SQL = """
SELECT meal_id, COUNT(*) AS rows, COUNT(DISTINCT order_id) AS orders FROM meal_orders o
WHERE meal_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM meals m WHERE m.meal_id = o.meal_id)
GROUP BY meal_id
"""

# --------------------------------------------------------------------------------------------
# Quarantine, layout and samples

# Validation rules of arriving order rows, tried in order; the first failing one is the reason.
QUALITY_RULES = ["null_meal", "unknown_meal", "null_quantity", "negative_quantity"]


def quality_gate(orders: DataFrame, meals: DataFrame) -> DataFrame:
    """Distinct order rows with ``reason`` = the first rule they break, or null when clean."""
    known = meals.select("meal_id").distinct().withColumn("_known", F.lit(True))
    checked = orders.distinct().join(known, "meal_id", "left")
    reason = (F.when(F.col("meal_id").isNull(), F.lit("null_meal"))
              .when(F.col("_known").isNull(), F.lit("unknown_meal"))
              .when(F.col("order_quantity").isNull(), F.lit("null_quantity"))
              .when(F.col("order_quantity") < 0, F.lit("negative_quantity")))
    return checked.withColumn("reason", reason).select(*orders.columns, "reason")


def meal_orders_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Load valid order rows and quarantine the rest; returns the quarantine (id, arrival, reason).

    The checked rows are written once to a staging folder and both outputs are cut from that
    stored copy, so every distinct input row lands in exactly one of them.
    """
    base = run_dir(spark, "meal_orders_quality_gate", root)
    orders = _orders(spark, root)
    quality_gate(orders, read_table(spark, root, "meals")).write.parquet(f"{base}/staging")
    staged = spark.read.parquet(f"{base}/staging")
    staged.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{base}/clean")
    staged.where(F.col("reason").isNotNull()).write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine").select("order_id", "ingested_at", "reason")


MEAL_ORDERS_QUALITY_GATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM meal_orders)
SELECT order_id, ingested_at, reason FROM (
  SELECT d.order_id, d.ingested_at,
         CASE WHEN d.meal_id IS NULL THEN 'null_meal'
              WHEN NOT EXISTS (SELECT 1 FROM meals m WHERE m.meal_id = d.meal_id) THEN 'unknown_meal'
              WHEN d.order_quantity IS NULL THEN 'null_quantity'
              WHEN d.order_quantity < 0 THEN 'negative_quantity' END AS reason
  FROM d) WHERE reason IS NOT NULL
"""


def meal_orders_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """Store current orders partitioned by order month; report rows and quantity per partition.

    Each run publishes a complete new version of the table (``quarry.sources.storage``), so a
    rerun replaces the partitions for readers without duplicating rows or deleting the old
    files, and readers filtering on ``order_month`` touch only that partition.
    """
    base = f"{job_dir(spark, 'meal_orders_partitioned_write', root)}/orders_by_month"
    current = current_orders(spark, root).withColumn("order_month", month_start("order_date"))
    # ``rebalance`` groups rows by month for few files per partition while adaptive execution
    # splits a month too large for one task.
    publish_version(current.hint("rebalance", "order_month"), base, partition_by=["order_month"])
    stored = read_latest_version(spark, base)
    return stored.groupBy("order_month").agg(F.count(F.lit(1)).alias("rows"),
                                             F.coalesce(F.sum("order_quantity"), F.lit(0)).cast("bigint")
                                             .alias("quantity"))


MEAL_ORDERS_PARTITIONED_WRITE_SQL = EFFECTIVE_ORDERS_CTE + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, COUNT(*) AS rows,
       CAST(COALESCE(SUM(order_quantity), 0) AS BIGINT) AS quantity
FROM latest GROUP BY 1
"""


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Rows kept with probability ``fraction`` by a seeded hash of ``key``.

    Unlike ``DataFrame.sample`` the choice does not depend on partitioning or task order, so
    the same rows and seed always give the same sample, on any cluster layout.
    """
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(unit < fraction)


def meal_orders_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable sample of current orders, each kept with probability ``fraction``."""
    return hash_sample(current_orders(spark, root), "order_id", fraction, seed)

# --------------------------------------------------------------------------------------------
# Users and meals


def users_active_both_years(spark: SparkSession, root: str, first: int = 2023, second: int = 2024) -> DataFrame:
    """Users with effective orders in both years (one aggregate, no self-join)."""
    year = F.year("order_date")
    flags = effective_orders(spark, root, ["user_id", "order_date"]).groupBy("user_id").agg(
        F.max(year == first).alias("_a"), F.max(year == second).alias("_b"))
    return flags.where(F.col("_a") & F.col("_b")).select("user_id")


USERS_ACTIVE_BOTH_YEARS_SQL = EFFECTIVE_ORDERS_CTE + """
SELECT user_id FROM eff WHERE year(order_date) = 2023
INTERSECT
SELECT user_id FROM eff WHERE year(order_date) = 2024
"""


def users_lapsed_after_2023(spark: SparkSession, root: str, year_from: int = 2023,
                            year_lapsed: int = 2024) -> DataFrame:
    """Users with effective orders in ``year_from`` and none in ``year_lapsed``."""
    year = F.year("order_date")
    flags = effective_orders(spark, root, ["user_id", "order_date"]).groupBy("user_id").agg(
        F.max(year == year_from).alias("_a"), F.max(year == year_lapsed).alias("_b"),
        F.max("order_date").alias("last_order_date"))
    return flags.where(F.col("_a") & ~F.col("_b")).select("user_id", "last_order_date")


USERS_LAPSED_AFTER_2023_SQL = EFFECTIVE_ORDERS_CTE + """
SELECT user_id, MAX(order_date) AS last_order_date FROM eff
WHERE user_id IN (SELECT user_id FROM eff WHERE year(order_date) = 2023)
  AND user_id NOT IN (SELECT user_id FROM eff WHERE year(order_date) = 2024)
GROUP BY user_id
"""


def users_with_few_orders(spark: SparkSession, root: str, limit: int = 5) -> DataFrame:
    """Users (all users of the feed) with fewer than ``limit`` effective orders."""
    users = _orders(spark, root).select("user_id").distinct()
    counts = effective_orders(spark, root, ["user_id"]).groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"))
    return (users.join(counts, "user_id", "left")
            .select("user_id", F.coalesce("orders", F.lit(0)).alias("orders"))
            .where(F.col("orders") < limit))


USERS_WITH_FEW_ORDERS_SQL = EFFECTIVE_ORDERS_CTE + """
SELECT u.user_id, COUNT(eff.order_id) AS orders
FROM (SELECT DISTINCT user_id FROM meal_orders) u LEFT JOIN eff ON eff.user_id = u.user_id
GROUP BY u.user_id HAVING COUNT(eff.order_id) < 5
"""


def meals_never_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Meals no order row refers to; null meal ids refer to nothing and are ignored."""
    ordered = _orders(spark, root).select("meal_id").where(F.col("meal_id").isNotNull()).distinct()
    meals = read_table(spark, root, "meals").select("meal_id", "eatery", "meal_name")
    return meals.join(ordered, "meal_id", "left_anti")


MEALS_NEVER_ORDERED_SQL = """
SELECT meal_id, eatery, meal_name FROM meals m
WHERE NOT EXISTS (SELECT 1 FROM meal_orders o WHERE o.meal_id = m.meal_id)
"""


def meal_pairs_same_user(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of different meals ordered by one user, with the number of such users."""
    meals = read_table(spark, root, "meals").select("meal_id")
    known = effective_orders(spark, root, ["user_id", "meal_id"]).join(meals, "meal_id", "left_semi")
    pairs = co_occurring_pairs(known, "user_id", "meal_id")
    return pairs.select(F.col("item_a").alias("meal_a"), F.col("item_b").alias("meal_b"),
                        F.col("groups").alias("users"))


MEAL_PAIRS_SAME_USER_SQL = EFFECTIVE_ORDERS_CTE + """,
um AS (SELECT DISTINCT user_id, meal_id FROM priced)
SELECT a.meal_id AS meal_a, b.meal_id AS meal_b, COUNT(*) AS users
FROM um a JOIN um b ON a.user_id = b.user_id AND a.meal_id < b.meal_id
GROUP BY 1, 2
"""


def first_last_order_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's first and last effective order (date ties: smaller id first, larger id last)."""
    firsts = F.min(F.struct("order_date", "order_id", "meal_id")).alias("_first")
    lasts = F.max(F.struct("order_date", "order_id", "meal_id")).alias("_last")
    per_user = effective_orders(spark, root, ["user_id", "order_date", "meal_id"]).groupBy("user_id").agg(firsts, lasts)
    return per_user.select("user_id", F.col("_first.order_date").alias("first_order_date"),
                           F.col("_first.meal_id").alias("first_meal_id"),
                           F.col("_last.order_date").alias("last_order_date"),
                           F.col("_last.meal_id").alias("last_meal_id"))


FIRST_LAST_ORDER_PER_USER_SQL = EFFECTIVE_ORDERS_CTE + """,
r AS (SELECT user_id, order_date, meal_id,
             row_number() OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS f,
             row_number() OVER (PARTITION BY user_id ORDER BY order_date DESC, order_id DESC) AS l FROM eff)
SELECT a.user_id, a.order_date AS first_order_date, a.meal_id AS first_meal_id,
       b.order_date AS last_order_date, b.meal_id AS last_meal_id
FROM r a JOIN r b ON a.user_id = b.user_id AND a.f = 1 AND b.l = 1
"""


def user_dense_ids(spark: SparkSession, root: str) -> DataFrame:
    """Number users 1, 2, ... by first order (ties by id); store the dimension and the orders.

    The numbering is a distributed sort (see ``quarry.operators.numbering``). The orders are
    stored with ``user_no`` in place of ``user_id``. A later batch of new users continues with
    ``quarry.operators.numbering.continue_numbering`` from the stored maximum.
    """
    base = run_dir(spark, "user_dense_ids", root)
    orders = _orders(spark, root)
    firsts = orders.groupBy("user_id").agg(F.min("order_date").alias("first_order"))
    users = number_rows(firsts, [F.col("first_order").asc(), F.col("user_id").asc()], name="user_no")
    users.write.parquet(f"{base}/users")
    stored = spark.read.parquet(f"{base}/users")
    (orders.join(stored.select("user_id", "user_no"), "user_id")
     .select("order_id", "user_no", *[c for c in orders.columns if c not in ("order_id", "user_id")])
     .write.parquet(f"{base}/orders"))
    return stored.select("user_id", "first_order", "user_no")


USER_DENSE_IDS_SQL = """
SELECT user_id, first_order, row_number() OVER (ORDER BY first_order, user_id) AS user_no
FROM (SELECT user_id, MIN(order_date) AS first_order FROM meal_orders GROUP BY user_id)
"""


def load_star_schema(orders: DataFrame, meals: DataFrame, base: str) -> DataFrame:
    """Store effective ``orders`` as facts with numbered keys to a user, a meal and a date dimension.

    Keys are kept from load to load, and new members are numbered after the highest key. The meal
    dimension describes each meal by its current row of ``meals``; meals no longer there keep
    their key. Orders of unknown meals have neither meal key nor revenue.
    """
    spark = orders.sparkSession
    dated = orders.withColumn("day", day_of("order_date"))
    users = extend_dimension(dated, ["user_id"], "user_key", f"{base}/users")
    days = extend_dimension(dated, ["day"], "date_key", f"{base}/dates")
    numbers = extend_dimension(meals, ["meal_id"], "meal_key", f"{base}/meal_keys")
    publish_version(numbers.join(meals, "meal_id", "left"), f"{base}/meals")
    priced = read_latest_version(spark, f"{base}/meals").select("meal_id", "meal_key", "meal_price")
    facts = (dated.join(users, "user_id").join(days, "day").join(priced, "meal_id", "left")
             .select("order_id", "user_key", "meal_key", "date_key", F.col("order_quantity").alias("quantity"),
                     (F.col("order_quantity") * F.col("meal_price")).cast("decimal(38,2)").alias("revenue")))
    publish_version(facts, f"{base}/orders")
    return read_latest_version(spark, f"{base}/orders")


def order_star_schema_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the effective orders into the stored star schema; returns the fact table."""
    orders = effective_orders(spark, root, ["user_id", "meal_id", "order_date"])
    return load_star_schema(orders, read_table(spark, root, "meals"), job_dir(spark, "order_star_schema_load", root))


def order_batch_stock_validation(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject each arrival day's batch as a whole against meal stock.

    A batch is rejected when any row orders more of a stocked meal than its total stock.
    Stock is aggregated to one row per meal before it meets the orders, and the verdicts are
    one row per day; accepted batches are appended to the order table in one write (days
    are the partitions), rejected ones are logged with their counts. Each run writes to its
    own folder.
    """
    base = run_dir(spark, "order_batch_stock_validation", root)
    stock = (read_table(spark, root, "stock").groupBy("meal_id")
             .agg(F.coalesce(F.sum("stocked_quantity"), F.lit(0)).alias("_stock")))
    rows = _orders(spark, root).withColumn("batch_day", day_of("ingested_at"))
    checked = rows.join(stock, "meal_id", "left").withColumn(
        "_bad", F.coalesce(F.col("order_quantity") > F.col("_stock"), F.lit(False)))
    verdict = checked.groupBy("batch_day").agg(F.count(F.lit(1)).alias("rows"),
                                                F.count_if("_bad").alias("offending_rows"))
    verdict = verdict.select("batch_day", "rows", (F.col("offending_rows") == 0).alias("accepted"),
                             "offending_rows")
    verdict.write.parquet(f"{base}/batch_log")
    log = spark.read.parquet(f"{base}/batch_log")
    accepted_days = log.where("accepted").select("batch_day")
    (rows.join(accepted_days, "batch_day", "left_semi").hint("rebalance", "batch_day").write
     .partitionBy("batch_day").parquet(f"{base}/orders"))
    return log


ORDER_BATCH_STOCK_VALIDATION_SQL = """
WITH s AS (SELECT meal_id, COALESCE(SUM(stocked_quantity), 0) AS stock FROM stock GROUP BY meal_id),
c AS (SELECT CAST(o.ingested_at AS DATE) AS batch_day,
             COALESCE(o.order_quantity > s.stock, FALSE) AS bad
      FROM meal_orders o LEFT JOIN s ON o.meal_id = s.meal_id)
SELECT batch_day, COUNT(*) AS rows, COUNT(*) FILTER (WHERE bad) = 0 AS accepted,
       COUNT(*) FILTER (WHERE bad) AS offending_rows
FROM c GROUP BY batch_day
"""


# --------------------------------------------------------------------------------------------
# Arrival delays, year cohorts and layout


def order_arrival_delays(spark: SparkSession, root: str, late_after_days: int = 1) -> DataFrame:
    """Per arrival month: records, records arriving ``late_after_days`` or more after ordering,
    their share, and the longest delay in whole days."""
    orders = _orders(spark, root)
    delay = F.datediff(F.to_date("ingested_at"), F.to_date("order_date"))
    late = delay >= late_after_days
    out = orders.groupBy(month_start("ingested_at").alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records"),
        F.max(delay).alias("max_delay_days"))
    return out.select("arrival_month", "records", "late_records",
                      (F.col("late_records") / F.col("records")).alias("late_share"), "max_delay_days")


ORDER_ARRIVAL_DELAYS_SQL = """
SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS arrival_month, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE CAST(ingested_at AS DATE) - CAST(order_date AS DATE) >= 1) AS late_records,
       CAST(COUNT(*) FILTER (WHERE CAST(ingested_at AS DATE) - CAST(order_date AS DATE) >= 1) AS DOUBLE) / COUNT(*)
           AS late_share,
       CAST(MAX(CAST(ingested_at AS DATE) - CAST(order_date AS DATE)) AS INTEGER) AS max_delay_days
FROM meal_orders GROUP BY 1
"""


def users_single_year(spark: SparkSession, root: str, first: int = 2023, second: int = 2024) -> DataFrame:
    """Users with effective orders in exactly one of two years, and that year."""
    eff = effective_orders(spark, root, ["user_id", "order_date"])
    a = eff.where(F.year("order_date") == first).select("user_id").distinct()
    b = eff.where(F.year("order_date") == second).select("user_id").distinct()
    diff = symmetric_difference(a, b)
    return diff.select("user_id", F.when(F.col("side") == "left", first).otherwise(second).alias("active_year"))


USERS_SINGLE_YEAR_SQL = EFFECTIVE_ORDERS_CTE + """,
a AS (SELECT DISTINCT user_id FROM eff WHERE year(order_date) = 2023),
b AS (SELECT DISTINCT user_id FROM eff WHERE year(order_date) = 2024)
SELECT user_id, 2023 AS active_year FROM (SELECT user_id FROM a EXCEPT SELECT user_id FROM b)
UNION ALL
SELECT user_id, 2024 FROM (SELECT user_id FROM b EXCEPT SELECT user_id FROM a)
"""


def meal_orders_clustered_layout(spark: SparkSession, root: str, rows_per_file: int = 5_000_000) -> DataFrame:
    """Store current orders clustered by user, about ``rows_per_file`` rows to a file; report each file's
    rows and user range (ranges do not overlap, so a lookup by user reads one file)."""
    target = f"{run_dir(spark, 'meal_orders_clustered_layout', root)}/orders"
    orders = current_orders(spark, root)
    write_clustered(orders, target, ["user_id"], -(-orders.count() // rows_per_file) or 1)
    stored = spark.read.parquet(target).withColumn("file", F.regexp_extract(F.col("_metadata.file_name"),
                                                                            r"^(part-[0-9]+)", 1))
    return stored.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.min("user_id").alias("min_user"),
                                      F.max("user_id").alias("max_user"))
