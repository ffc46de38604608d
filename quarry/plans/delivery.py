"""Food-delivery business reports: revenue, cost, active users, retention and rankings.

Every report starts from the *effective orders*: the order feed delivers some orders more than
once (exact repeats, and corrected versions with a later ``ingested_at``), so for each
``order_id`` only the latest version counts, and it counts only while its quantity is positive
(0 marks a cancellation). Revenue is ``order_quantity * meal_price`` in exact decimals for
orders whose meal is in the meal table.

Each public job takes ``(spark, root)``, ``root`` being the folder of the input tables, and
returns a DataFrame. The ``*_SQL`` constants state the same results as plain SQL over the
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import day_of, month_start, quarter_label, quarter_labels, week_start
from quarry.functions.numbers import MONEY, money, ratio_half_up
from quarry.operators.numbering import running_counts, top_fraction
from quarry.operators.timeseries import day_spine, missing_periods
from quarry.operators.versions import latest_version
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import read_table

# --------------------------------------------------------------------------------------------
# Shared inputs


def current_orders(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest version of every order, whatever its values.

    ``columns`` limits the order columns carried (besides ``order_id`` and ``ingested_at``): the
    aggregate that picks versions then reads and shuffles only those. Rows of one order with the
    same ``ingested_at`` are copies by the feed's guarantee, so dropping columns cannot change
    which values win, and each column can be picked on its own (a hash aggregate).
    """
    orders = read_table(spark, root, "meal_orders")
    if columns is not None:
        orders = orders.select(*dict.fromkeys(["order_id", "ingested_at", *columns]))
    return latest_version(orders, "order_id", "ingested_at", ties_are_copies=True)


def effective_orders(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current orders that are not cancelled (quantity above zero)."""
    wanted = None if columns is None else [*columns, "order_quantity"]
    return current_orders(spark, root, wanted).where(F.col("order_quantity") > 0)


def priced_orders(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Effective orders of known meals with their eatery, price and exact revenue.

    The meal table is a small fixed reference table; the planner broadcasts it from its
    file statistics (and adaptive execution re-checks the real size), so no hint is forced.
    """
    meals = read_table(spark, root, "meals").select("meal_id", "eatery", "meal_name", "meal_price")
    wanted = None if columns is None else [*columns, "meal_id"]
    return (effective_orders(spark, root, wanted)
            .join(meals, "meal_id")
            .withColumn("revenue", F.col("order_quantity") * F.col("meal_price")))


def user_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue and effective order count per user."""
    return (priced_orders(spark, root, ["user_id"]).groupBy("user_id")
            .agg(money(F.sum("revenue")).alias("revenue"), F.count(F.lit(1)).alias("orders")))


EFFECTIVE_ORDERS_CTE = """
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
        FROM meal_orders) WHERE rn = 1),
eff AS (SELECT * FROM latest WHERE order_quantity > 0),
priced AS (
    SELECT eff.*, m.eatery, m.meal_name, m.meal_price, eff.order_quantity * m.meal_price AS revenue
    FROM eff JOIN meals m ON eff.meal_id = m.meal_id),
user_rev AS (
    SELECT user_id, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, COUNT(*) AS orders
    FROM priced GROUP BY user_id)
"""

# --------------------------------------------------------------------------------------------
# Profit


def _stock_cost(spark: SparkSession, root: str) -> DataFrame:
    """Every stock row with its cost; rows of meals missing from the meal table cost nothing
    but still count as stocking (their eatery is unknown)."""
    meals = read_table(spark, root, "meals").select("meal_id", "eatery", "meal_cost")
    return (read_table(spark, root, "stock").join(meals, "meal_id", "left")
            .withColumn("cost", F.col("stocked_quantity") * F.col("meal_cost")))


def delivery_profit_by_eatery(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, stock cost and profit per eatery having both orders and stock.

    Each fact is aggregated on its own before the join, so the join meets one row per eatery
    on each side and cannot multiply orders by stock rows.
    """
    revenue = priced_orders(spark, root, []).groupBy("eatery").agg(F.sum("revenue").alias("revenue"))
    cost = (_stock_cost(spark, root).where(F.col("eatery").isNotNull()).groupBy("eatery")
            .agg(F.sum("cost").alias("cost"), F.count(F.lit(1)).alias("_rows")))
    out = revenue.join(cost, "eatery")
    return out.select("eatery", money(F.col("revenue")).alias("revenue"),
                      money(F.coalesce(F.col("cost"), F.lit(0))).alias("cost"),
                      money(F.col("revenue") - F.coalesce(F.col("cost"), F.lit(0))).alias("profit"))


DELIVERY_PROFIT_BY_EATERY_SQL = EFFECTIVE_ORDERS_CTE + """,
rev AS (SELECT eatery, SUM(revenue) AS revenue FROM priced GROUP BY eatery),
cost AS (SELECT m.eatery, COALESCE(SUM(s.stocked_quantity * m.meal_cost), 0) AS cost
         FROM stock s JOIN meals m ON s.meal_id = m.meal_id GROUP BY m.eatery)
SELECT rev.eatery, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(cost AS DECIMAL(38,2)) AS cost,
       CAST(revenue - cost AS DECIMAL(38,2)) AS profit
FROM rev JOIN cost ON rev.eatery = cost.eatery
"""


def delivery_profit_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, stock cost and profit per calendar month having both orders and stocking."""
    revenue = (priced_orders(spark, root, ["order_date"]).groupBy(month_start("order_date").alias("delivr_month"))
               .agg(F.sum("revenue").alias("revenue")))
    cost = (_stock_cost(spark, root).groupBy(month_start("stocking_date").alias("delivr_month"))
            .agg(F.sum("cost").alias("cost")))
    out = revenue.join(cost, "delivr_month")
    return out.select("delivr_month", money(F.col("revenue")).alias("revenue"),
                      money(F.coalesce(F.col("cost"), F.lit(0))).alias("cost"),
                      money(F.col("revenue") - F.coalesce(F.col("cost"), F.lit(0))).alias("profit"))


DELIVERY_PROFIT_BY_MONTH_SQL = EFFECTIVE_ORDERS_CTE + """,
rev AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS delivr_month, SUM(revenue) AS revenue
        FROM priced GROUP BY 1),
cost AS (SELECT CAST(date_trunc('month', s.stocking_date) AS DATE) AS delivr_month,
                COALESCE(SUM(s.stocked_quantity * m.meal_cost), 0) AS cost
         FROM stock s LEFT JOIN meals m ON s.meal_id = m.meal_id GROUP BY 1)
SELECT rev.delivr_month, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(cost AS DECIMAL(38,2)) AS cost,
       CAST(revenue - cost AS DECIMAL(38,2)) AS profit
FROM rev JOIN cost ON rev.delivr_month = cost.delivr_month
"""

# --------------------------------------------------------------------------------------------
# Users over time


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ordering users per month with the previous output month's count (1 at first)."""
    monthly = (effective_orders(spark, root, ["user_id", "order_date"])
               .groupBy(month_start("order_date").alias("delivr_month"))
               .agg(F.count_distinct("user_id").alias("mau")))
    # One row per month: a bounded table, so an unpartitioned window is cheap here.
    by_month = Window.orderBy("delivr_month")
    return monthly.select("delivr_month", "mau",
                          F.coalesce(F.lag("mau").over(by_month), F.lit(1)).cast("bigint").alias("last_mau"))


MONTHLY_ACTIVE_USERS_SQL = EFFECTIVE_ORDERS_CTE + """,
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS delivr_month,
             COUNT(DISTINCT user_id) AS mau FROM eff GROUP BY 1)
SELECT delivr_month, mau, CAST(COALESCE(LAG(mau) OVER (ORDER BY delivr_month), 1) AS BIGINT) AS last_mau
FROM m
"""


def approx_monthly_active_users(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per month (HyperLogLog++ sketches, relative error ``rsd``).

    The sketches merge across partitions, so no user list is shuffled per month.
    """
    return (effective_orders(spark, root, ["user_id", "order_date"])
            .groupBy(month_start("order_date").alias("delivr_month"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users")))


def monthly_registrations(spark: SparkSession, root: str) -> DataFrame:
    """New users per month of their first effective order, with a running total."""
    firsts = effective_orders(spark, root, ["user_id", "order_date"]).groupBy("user_id").agg(F.min("order_date").alias("first_order"))
    regs = firsts.groupBy(month_start("first_order").alias("delivr_month")).agg(F.count(F.lit(1)).alias("regs"))
    running = Window.orderBy("delivr_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return regs.select("delivr_month", "regs", F.sum("regs").over(running).cast("bigint").alias("regs_rt"))


MONTHLY_REGISTRATIONS_SQL = EFFECTIVE_ORDERS_CTE + """,
firsts AS (SELECT user_id, MIN(order_date) AS first_order FROM eff GROUP BY user_id),
regs AS (SELECT CAST(date_trunc('month', first_order) AS DATE) AS delivr_month, COUNT(*) AS regs
         FROM firsts GROUP BY 1)
SELECT delivr_month, regs,
       CAST(SUM(regs) OVER (ORDER BY delivr_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS regs_rt
FROM regs
"""


def monthly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of a month's active users who are active again in the next calendar month."""
    activity = (effective_orders(spark, root, ["user_id", "order_date"])
                .select(month_start("order_date").alias("delivr_month"), "user_id").distinct())
    came_back = activity.select(F.add_months("delivr_month", -1).alias("delivr_month"), "user_id",
                                F.lit(1).alias("_again"))
    joined = activity.join(came_back, ["delivr_month", "user_id"], "left")
    counts = joined.groupBy("delivr_month").agg(F.count(F.lit(1)).alias("users"),
                                                 F.count("_again").alias("retained"))
    return counts.select("delivr_month",
                         ratio_half_up(F.col("retained"), F.greatest(F.col("users"), F.lit(1)), 2, 10)
                         .alias("retention"))


MONTHLY_RETENTION_SQL = EFFECTIVE_ORDERS_CTE + """,
act AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS m, user_id FROM eff),
counts AS (
    SELECT a.m, COUNT(*) AS users, COUNT(b.user_id) AS retained
    FROM act a LEFT JOIN act b ON b.user_id = a.user_id AND b.m = CAST(a.m + INTERVAL 1 MONTH AS DATE)
    GROUP BY a.m)
SELECT m AS delivr_month,
       CAST(CAST((200 * retained + GREATEST(users, 1)) // (2 * GREATEST(users, 1)) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(10,2)) AS retention
FROM counts
"""

# --------------------------------------------------------------------------------------------
# Revenue per user


def arpu_overall(spark: SparkSession, root: str) -> DataFrame:
    """Average revenue per user over the whole history, rounded half up to cents."""
    per_user = user_revenue(spark, root)
    return per_user.agg(ratio_half_up(F.sum("revenue"), F.count(F.lit(1)), 2).alias("arpu"))


ARPU_OVERALL_SQL = EFFECTIVE_ORDERS_CTE + """
SELECT CAST(CAST((2 * CAST(SUM(revenue) * 100 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS arpu
FROM user_rev
"""


def weekly_arpu(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, distinct users and revenue per user for each Monday-starting week."""
    weekly = (priced_orders(spark, root, ["user_id", "order_date"]).groupBy(week_start("order_date").alias("delivr_week"))
              .agg(F.sum("revenue").alias("revenue"), F.count_distinct("user_id").alias("users")))
    return weekly.select("delivr_week", money(F.col("revenue")).alias("revenue"), "users",
                         ratio_half_up(F.col("revenue"), F.col("users"), 2).alias("arpu"))


WEEKLY_ARPU_SQL = EFFECTIVE_ORDERS_CTE + """,
w AS (SELECT CAST(date_trunc('week', order_date) AS DATE) AS delivr_week, SUM(revenue) AS revenue,
             COUNT(DISTINCT user_id) AS users FROM priced GROUP BY 1)
SELECT delivr_week, CAST(revenue AS DECIMAL(38,2)) AS revenue, users,
       CAST(CAST((2 * CAST(revenue * 100 AS HUGEINT) + users) // (2 * users) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS arpu
FROM w
"""


def user_revenue_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Users per total revenue rounded (half away from zero) to the nearest 100."""
    return (user_revenue(spark, root)
            .groupBy(F.round("revenue", -2).cast("decimal(38,0)").alias("revenue_100"))
            .agg(F.count(F.lit(1)).alias("users")))


USER_REVENUE_HISTOGRAM_SQL = EFFECTIVE_ORDERS_CTE + """
SELECT CAST(ROUND(revenue, -2) AS DECIMAL(38,0)) AS revenue_100, COUNT(*) AS users
FROM user_rev GROUP BY 1
"""


def user_revenue_segments(spark: SparkSession, root: str, low: float = 150, high: float = 300) -> DataFrame:
    """Users in low (< low), mid (low..high inclusive) and high (> high) revenue segments."""
    rev = F.col("revenue")
    segment = (F.when(rev < F.lit(low), "Low-revenue users")
               .when(rev <= F.lit(high), "Mid-revenue users")
               .otherwise("High-revenue users"))
    return (user_revenue(spark, root).groupBy(segment.alias("revenue_group"))
            .agg(F.count_distinct("user_id").alias("users")))


USER_REVENUE_SEGMENTS_SQL = EFFECTIVE_ORDERS_CTE + """
SELECT CASE WHEN revenue < 150 THEN 'Low-revenue users'
            WHEN revenue <= 300 THEN 'Mid-revenue users'
            ELSE 'High-revenue users' END AS revenue_group,
       COUNT(DISTINCT user_id) AS users
FROM user_rev GROUP BY 1
"""


def exact_quantiles(values: DataFrame, column: str, fractions: list[float]) -> list:
    """Interpolated (``percentile_cont``) quantiles of ``column``, exactly.

    The value at a rank follows from the running counts of the distinct values. Returns one float
    (or None when there are no values) per fraction.
    """
    data = values.select(F.col(column).cast("double").alias("value")).where("value is not null")
    counts = running_counts(data, "value").checkpoint()
    n = counts.agg(F.max("through")).first()[0]
    if not n:
        return [None for _ in fractions]
    ranks = sorted({r for p in fractions for r in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))})
    at = dict(zip(ranks, counts.agg(*[F.min(F.when(F.col("through") > r, F.col("value"))) for r in ranks]).first()))

    def quantile(p: float) -> float:
        low, high = at[math.floor(p * (n - 1))], at[math.ceil(p * (n - 1))]
        return low + (p * (n - 1) - math.floor(p * (n - 1))) * (high - low)

    return [quantile(p) for p in fractions]


def user_revenue_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """25th, 50th and 75th interpolated percentiles and the mean of revenue per user.

    Per-user revenues are computed once and pinned; the exact quartiles come from
    :func:`exact_quantiles`, the mean from one aggregate.
    """
    ensure_checkpoint_dir(spark)
    per_user = user_revenue(spark, root).select("revenue").checkpoint(eager=True)
    p25, p50, p75 = exact_quantiles(per_user, "revenue", [0.25, 0.5, 0.75])
    mean = per_user.agg(F.sum("revenue").cast("double") / F.count(F.lit(1))).scalar()
    return spark.range(1).select(F.lit(p25).cast("double").alias("revenue_p25"),
                                 F.lit(p50).cast("double").alias("revenue_p50"),
                                 F.lit(p75).cast("double").alias("revenue_p75"), mean.alias("revenue_avg"))


USER_REVENUE_QUARTILES_SQL = EFFECTIVE_ORDERS_CTE + """,
r AS (SELECT CAST(revenue AS DOUBLE) AS x, row_number() OVER (ORDER BY revenue) - 1 AS k FROM user_rev),
n AS (SELECT COUNT(*) AS n FROM r),
q AS (SELECT p, p * (n - 1) AS pos FROM n, (VALUES (0.25), (0.5), (0.75)) v(p)),
v AS (SELECT q.p, lo.x + (q.pos - FLOOR(q.pos)) * (hi.x - lo.x) AS val
      FROM q JOIN r lo ON lo.k = FLOOR(q.pos) JOIN r hi ON hi.k = CEIL(q.pos))
SELECT MAX(CASE WHEN p = 0.25 THEN val END) AS revenue_p25,
       MAX(CASE WHEN p = 0.5 THEN val END) AS revenue_p50,
       MAX(CASE WHEN p = 0.75 THEN val END) AS revenue_p75,
       (SELECT CAST(SUM(revenue) AS DOUBLE) / COUNT(*) FROM user_rev) AS revenue_avg
FROM v
"""


def approx_user_revenue_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of user revenue; each is an actual value within rank error 1/accuracy."""
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (user_revenue(spark, root).agg(q.alias("q"))
            .select(F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")))


def top_users_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the highest revenue (ties to the smaller id), with their orders."""
    top = user_revenue(spark, root).orderBy(F.col("revenue").desc(), F.col("user_id").asc()).limit(k)
    # At most k rows remain, so numbering them in one window is cheap.
    order = Window.orderBy(F.col("revenue").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(order).alias("position"), "user_id", "revenue", "orders")


TOP_USERS_BY_REVENUE_SQL = EFFECTIVE_ORDERS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, user_id) AS INTEGER) AS position, user_id, revenue, orders
FROM user_rev ORDER BY revenue DESC, user_id LIMIT 10
"""

# --------------------------------------------------------------------------------------------
# Eateries and meals


def eatery_meal_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of each meal with its share of its eatery's and of all revenue."""
    meals = (priced_orders(spark, root, []).groupBy("eatery", "meal_id")
             .agg(money(F.sum("revenue")).alias("revenue")))
    # One row per meal of a fixed-size meal table: bounded windows.
    eatery_total = F.sum("revenue").over(Window.partitionBy("eatery"))
    grand_total = F.sum("revenue").over(Window.partitionBy())
    return meals.select("eatery", "meal_id", "revenue",
                        (F.col("revenue").cast("double") / eatery_total.cast("double")).alias("eatery_share"),
                        (F.col("revenue").cast("double") / grand_total.cast("double")).alias("total_share"))


EATERY_MEAL_REVENUE_SHARE_SQL = EFFECTIVE_ORDERS_CTE + """,
m AS (SELECT eatery, meal_id, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue FROM priced GROUP BY 1, 2)
SELECT eatery, meal_id, revenue,
       CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY eatery) AS DOUBLE) AS eatery_share,
       CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) AS total_share
FROM m
"""


def eatery_rank_by_quarter(spark: SparkSession, root: str, first_year: int = 2023,
                           last_year: int = 2024) -> DataFrame:
    """Rank of each eatery by distinct users within each quarter, one column per quarter."""
    labels = quarter_labels(first_year, last_year)
    users = (priced_orders(spark, root, ["user_id", "order_date"])
             .groupBy(quarter_label("order_date").alias("quarter"), "eatery")
             .agg(F.count_distinct("user_id").alias("users")))
    ranked = users.withColumn("rank", F.rank().over(Window.partitionBy("quarter").orderBy(F.col("users").desc())))
    wide = ranked.groupBy("eatery").pivot("quarter", labels).agg(F.first("rank"))
    return wide.select("eatery", *[F.col(q).cast("int").alias(q) for q in labels])


EATERY_RANK_BY_QUARTER_SQL = EFFECTIVE_ORDERS_CTE + """,
u AS (SELECT 'q' || CAST(quarter(order_date) AS VARCHAR) || '_' || CAST(year(order_date) AS VARCHAR) AS quarter,
             eatery, COUNT(DISTINCT user_id) AS users FROM priced GROUP BY 1, 2),
r AS (SELECT quarter, eatery, RANK() OVER (PARTITION BY quarter ORDER BY users DESC) AS rnk FROM u)
SELECT eatery,
  CAST(MAX(CASE WHEN quarter = 'q1_2023' THEN rnk END) AS INTEGER) AS q1_2023,
  CAST(MAX(CASE WHEN quarter = 'q2_2023' THEN rnk END) AS INTEGER) AS q2_2023,
  CAST(MAX(CASE WHEN quarter = 'q3_2023' THEN rnk END) AS INTEGER) AS q3_2023,
  CAST(MAX(CASE WHEN quarter = 'q4_2023' THEN rnk END) AS INTEGER) AS q4_2023,
  CAST(MAX(CASE WHEN quarter = 'q1_2024' THEN rnk END) AS INTEGER) AS q1_2024,
  CAST(MAX(CASE WHEN quarter = 'q2_2024' THEN rnk END) AS INTEGER) AS q2_2024,
  CAST(MAX(CASE WHEN quarter = 'q3_2024' THEN rnk END) AS INTEGER) AS q3_2024,
  CAST(MAX(CASE WHEN quarter = 'q4_2024' THEN rnk END) AS INTEGER) AS q4_2024
FROM r GROUP BY eatery
"""


def revenue_rollup_eatery_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by eatery and month, with eatery subtotals (level 1) and a grand total (level 2)."""
    # Summed per eatery and month first, so few rows are multiplied by the levels.
    finest = (priced_orders(spark, root, ["order_date"]).groupBy("eatery", month_start("order_date").alias("delivr_month"))
              .agg(F.sum("revenue").alias("revenue")))
    rolled = (finest.rollup("eatery", "delivr_month")
              .agg(money(F.sum("revenue")).alias("revenue"), F.grouping_id().alias("_gid")))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select("eatery", "delivr_month", level.alias("level"), "revenue")


REVENUE_ROLLUP_EATERY_MONTH_SQL = EFFECTIVE_ORDERS_CTE + """
SELECT eatery, CAST(date_trunc('month', order_date) AS DATE) AS delivr_month,
       CAST(GROUPING(eatery) + GROUPING(CAST(date_trunc('month', order_date) AS DATE)) AS INTEGER) AS level,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM priced GROUP BY ROLLUP (eatery, CAST(date_trunc('month', order_date) AS DATE))
"""


def order_cube_eatery_channel(spark: SparkSession, root: str) -> DataFrame:
    """Order and quantity totals for every combination of eatery and channel, with subtotals."""
    finest = (priced_orders(spark, root, ["channel"]).groupBy("eatery", "channel")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_quantity").alias("quantity")))
    cubed = (finest.cube("eatery", "channel")
             .agg(F.grouping_id().cast("int").alias("grouping"), F.sum("orders").alias("orders"),
                  F.sum("quantity").cast("bigint").alias("quantity")))
    return cubed.select("eatery", "channel", "grouping", "orders", "quantity")


ORDER_CUBE_EATERY_CHANNEL_SQL = EFFECTIVE_ORDERS_CTE + """
SELECT eatery, channel, CAST(2 * GROUPING(eatery) + GROUPING(channel) AS INTEGER) AS grouping,
       COUNT(*) AS orders, CAST(SUM(order_quantity) AS BIGINT) AS quantity
FROM priced GROUP BY CUBE (eatery, channel)
"""


def top_meal_per_eatery(spark: SparkSession, root: str) -> DataFrame:
    """Best-selling meal of each eatery by quantity (ties to the smaller meal id)."""
    per_meal = (priced_orders(spark, root, []).groupBy("eatery", "meal_id", "meal_name")
                .agg(F.sum("order_quantity").cast("bigint").alias("quantity")))
    best = Window.partitionBy("eatery").orderBy(F.col("quantity").desc(), F.col("meal_id").asc())
    return (per_meal.withColumn("_rn", F.row_number().over(best)).where(F.col("_rn") == 1)
            .select("eatery", "meal_id", "meal_name", "quantity"))


TOP_MEAL_PER_EATERY_SQL = EFFECTIVE_ORDERS_CTE + """,
q AS (SELECT eatery, meal_id, meal_name, CAST(SUM(order_quantity) AS BIGINT) AS quantity FROM priced GROUP BY 1, 2, 3)
SELECT eatery, meal_id, meal_name, quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY eatery ORDER BY quantity DESC, meal_id) AS rn FROM q) WHERE rn = 1
"""


def meals_above_eatery_p80(spark: SparkSession, root: str, fraction: float = 0.8) -> DataFrame:
    """Meals whose revenue exceeds their eatery's discrete 80th percentile meal revenue."""
    meals = (priced_orders(spark, root, []).groupBy("eatery", "meal_id")
             .agg(money(F.sum("revenue")).alias("revenue")))
    # Groups are the meals of one eatery, bounded by the fixed meal table.
    by_eatery = Window.partitionBy("eatery").orderBy("revenue")
    with_share = meals.withColumn("_cume", F.cume_dist().over(by_eatery))
    pct = (with_share.where(F.col("_cume") >= fraction).groupBy("eatery")
           .agg(F.min("revenue").alias("pct80")))
    return (meals.join(pct, "eatery").where(F.col("revenue") > F.col("pct80"))
            .select("eatery", "meal_id", "revenue", "pct80",
                    (F.col("revenue").cast("double") / F.col("pct80").cast("double")).alias("ratio")))


MEALS_ABOVE_EATERY_P80_SQL = EFFECTIVE_ORDERS_CTE + """,
m AS (SELECT eatery, meal_id, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue FROM priced GROUP BY 1, 2),
p AS (SELECT eatery, CAST(quantile_disc(revenue, 0.8) AS DECIMAL(38,2)) AS pct80 FROM m GROUP BY eatery)
SELECT m.eatery, m.meal_id, m.revenue, p.pct80, CAST(m.revenue AS DOUBLE) / CAST(p.pct80 AS DOUBLE) AS ratio
FROM m JOIN p ON m.eatery = p.eatery WHERE m.revenue > p.pct80
"""

# --------------------------------------------------------------------------------------------
# Days and months


def daily_orders_gap_filled(spark: SparkSession, root: str) -> DataFrame:
    """Orders and users per day over the whole span, with zeros for days without orders."""
    daily = (effective_orders(spark, root, ["user_id", "order_date"]).groupBy(day_of("order_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("users")))
    spine = day_spine(daily, "day")
    return spine.join(daily, "day", "left").select(
        "day", F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("users", F.lit(0)).alias("users"))


DAILY_ORDERS_GAP_FILLED_SQL = EFFECTIVE_ORDERS_CTE + """,
d AS (SELECT CAST(order_date AS DATE) AS day, COUNT(*) AS orders, COUNT(DISTINCT user_id) AS users FROM eff GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT spine.day, COALESCE(orders, 0) AS orders, COALESCE(users, 0) AS users
FROM spine LEFT JOIN d ON spine.day = d.day
"""


def days_without_orders(spark: SparkSession, root: str) -> DataFrame:
    """Days strictly between the first and last order day on which nobody ordered."""
    days = effective_orders(spark, root, ["order_date"]).select(day_of("order_date").alias("day")).distinct()
    return missing_periods(day_spine(days, "day", inclusive=False), days, "day")


DAYS_WITHOUT_ORDERS_SQL = EFFECTIVE_ORDERS_CTE + """,
d AS (SELECT DISTINCT CAST(order_date AS DATE) AS day FROM eff),
spine AS (SELECT CAST(unnest(generate_series(MIN(day) + 1, MAX(day) - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT day FROM spine WHERE day NOT IN (SELECT day FROM d)
"""


def monthly_revenue_change(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per month and its relative change against the previous calendar month."""
    monthly = (priced_orders(spark, root, ["order_date"]).groupBy(month_start("order_date").alias("delivr_month"))
               .agg(money(F.sum("revenue")).alias("revenue")))
    previous = monthly.select(F.add_months("delivr_month", 1).alias("delivr_month"),
                              F.col("revenue").alias("_prev"))
    return (monthly.join(previous, "delivr_month", "left")
            .select("delivr_month", "revenue",
                    (F.col("revenue").cast("double") / F.col("_prev").cast("double") - 1).alias("change")))


MONTHLY_REVENUE_CHANGE_SQL = EFFECTIVE_ORDERS_CTE + """,
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS delivr_month,
             CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue FROM priced GROUP BY 1)
SELECT a.delivr_month, a.revenue, CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 AS change
FROM m a LEFT JOIN m b ON b.delivr_month = CAST(a.delivr_month - INTERVAL 1 MONTH AS DATE)
"""


def rolling_weekly_revenue_change(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day average daily revenue against the same average seven days earlier."""
    daily = (priced_orders(spark, root, ["order_date"]).groupBy(day_of("order_date").alias("day"))
             .agg(F.sum("revenue").alias("revenue")))
    spine = day_spine(daily, "day")
    filled = spine.join(daily, "day", "left").select(
        "day", money(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue"))
    # Rows are days of a gap-filled calendar: one row per day, a bounded table.
    trailing = Window.orderBy("day").rowsBetween(-6, 0)
    weekly = filled.withColumn(
        "weekly_avg", F.sum("revenue").over(trailing).cast("double") / F.count(F.lit(1)).over(trailing))
    earlier = F.lag("weekly_avg", 7).over(Window.orderBy("day"))
    return weekly.select("day", "revenue", "weekly_avg",
                         F.when(earlier != 0, F.col("weekly_avg") / earlier - 1).alias("weekly_change"))


ROLLING_WEEKLY_REVENUE_CHANGE_SQL = EFFECTIVE_ORDERS_CTE + """,
d AS (SELECT CAST(order_date AS DATE) AS day, SUM(revenue) AS revenue FROM priced GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT spine.day, CAST(COALESCE(d.revenue, 0) AS DECIMAL(38,2)) AS revenue FROM spine LEFT JOIN d ON spine.day = d.day),
w AS (SELECT day, revenue,
             CAST(SUM(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE)
               / COUNT(*) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS weekly_avg FROM f)
SELECT day, revenue, weekly_avg,
       CASE WHEN LAG(weekly_avg, 7) OVER (ORDER BY day) <> 0
            THEN weekly_avg / LAG(weekly_avg, 7) OVER (ORDER BY day) - 1 END AS weekly_change
FROM w
"""

# --------------------------------------------------------------------------------------------
# Orders


def top_percent_orders(spark: SparkSession, root: str, percent: float = 1.0) -> DataFrame:
    """The first ceil(n * percent / 100) effective orders by revenue (ties to smaller ids).

    The cut grows with the data, so it is not a driver-side ``limit``: an approximate quantile
    narrows the orders to a checked superset of the cut, and only that is sorted and numbered
    across the cluster (see ``quarry.operators.numbering.top_fraction``).
    """
    orders = priced_orders(spark, root, []).select("order_id", money(F.col("revenue")).alias("revenue"))
    top = top_fraction(orders, "revenue", "order_id", Fraction(str(percent)) / 100, name="position")
    return top.select("position", "order_id", "revenue")


TOP_PERCENT_ORDERS_SQL = EFFECTIVE_ORDERS_CTE + """,
r AS (SELECT row_number() OVER (ORDER BY revenue DESC, order_id) AS position, order_id,
             CAST(revenue AS DECIMAL(38,2)) AS revenue FROM priced)
SELECT position, order_id, revenue FROM r WHERE position <= (SELECT CEIL(COUNT(*) * 1 / 100) FROM priced)
"""


def order_quantity_histogram(spark: SparkSession, root: str, first: int = 1, last: int = 11) -> DataFrame:
    """Effective orders per unit-wide quantity bin [q, q+1) for q = first..last, empty bins kept."""
    q = F.col("order_quantity")
    binned = (effective_orders(spark, root, []).where((q >= first) & (q < last + 1))
              .groupBy(F.floor(q).cast("int").alias("lower")).agg(F.count(F.lit(1)).alias("orders")))
    bins = spark.range(first, last + 1).select(F.col("id").cast("int").alias("lower"))
    return (bins.join(binned, "lower", "left")
            .select("lower", (F.col("lower") + 1).alias("upper"), F.coalesce("orders", F.lit(0)).alias("orders")))


ORDER_QUANTITY_HISTOGRAM_SQL = EFFECTIVE_ORDERS_CTE + """,
bins AS (SELECT CAST(b AS INTEGER) AS lower, CAST(b + 1 AS INTEGER) AS upper FROM range(1, 12) t(b))
SELECT lower, upper, COUNT(eff.order_id) AS orders
FROM bins LEFT JOIN eff ON eff.order_quantity >= bins.lower AND eff.order_quantity < bins.upper
GROUP BY lower, upper
"""

# Named quantity bands: (band, lower bound inclusive, upper bound exclusive or None).
QUANTITY_BANDS = [("single", 1, 2), ("small", 2, 4), ("medium", 4, 8), ("large", 8, None)]


def order_quantity_bands(spark: SparkSession, root: str, bands=tuple(QUANTITY_BANDS)) -> DataFrame:
    """Effective orders per named quantity band, empty bands included.

    The band lookup is a chain of range tests evaluated per row, not a range join, so it
    needs no nested-loop join and no shuffle beyond the final aggregate.
    """
    q = F.col("order_quantity")
    band = None
    for name, lower, upper in bands:
        test = (q >= lower) if upper is None else ((q >= lower) & (q < upper))
        band = F.when(test, F.lit(name)) if band is None else band.when(test, F.lit(name))
    counted = (current_orders(spark, root, ["order_quantity"]).withColumn("band", band).where(F.col("band").isNotNull())
               .groupBy("band").agg(F.count(F.lit(1)).alias("orders"),
                                    F.sum("order_quantity").cast("bigint").alias("quantity")))
    table = spark.createDataFrame([(n, lo) for n, lo, _ in bands], "band string, lower int")
    return (table.join(counted, "band", "left")
            .select("band", "lower", F.coalesce("orders", F.lit(0)).alias("orders"),
                    F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity")))


ORDER_QUANTITY_BANDS_SQL = EFFECTIVE_ORDERS_CTE + """,
bands AS (SELECT * FROM (VALUES ('single', 1, 2), ('small', 2, 4), ('medium', 4, 8), ('large', 8, NULL))
          t(band, lower, upper))
SELECT band, CAST(lower AS INTEGER) AS lower, COUNT(latest.order_id) AS orders,
       CAST(COALESCE(SUM(latest.order_quantity), 0) AS BIGINT) AS quantity
FROM bands LEFT JOIN latest ON latest.order_quantity >= bands.lower
     AND (bands.upper IS NULL OR latest.order_quantity < bands.upper)
GROUP BY band, lower
"""


def eatery_revenue_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per distinct ordering user of each eatery, beside the same figure for all eateries."""
    priced = priced_orders(spark, root, ["user_id"])
    overall = priced.agg(F.sum("revenue").cast("double") / F.count_distinct("user_id")).scalar()
    per = priced.groupBy("eatery").agg(money(F.sum("revenue")).alias("revenue"),
                                       F.count_distinct("user_id").alias("users"))
    return per.select("eatery", "revenue", "users",
                      (F.col("revenue").cast("double") / F.col("users")).alias("revenue_per_user"),
                      overall.alias("overall_revenue_per_user"))


EATERY_REVENUE_PER_USER_SQL = EFFECTIVE_ORDERS_CTE + """
SELECT eatery, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, COUNT(DISTINCT user_id) AS users,
       CAST(CAST(SUM(revenue) AS DECIMAL(38,2)) AS DOUBLE) / COUNT(DISTINCT user_id) AS revenue_per_user,
       (SELECT CAST(SUM(revenue) AS DOUBLE) / COUNT(DISTINCT user_id) FROM priced) AS overall_revenue_per_user
FROM priced GROUP BY eatery
"""
