"""Order-feed jobs equal their reference SQL on regular and deliberately odd tables."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import order_feed as o
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (o.meal_orders_null_profile, o.MEAL_ORDERS_NULL_PROFILE_SQL),
    (o.meal_orders_numeric_summary, o.MEAL_ORDERS_NUMERIC_SUMMARY_SQL),
    (o.meal_orders_candidate_keys, o.MEAL_ORDERS_CANDIDATE_KEYS_SQL),
    (o.meal_orders_key_violations, o.MEAL_ORDERS_KEY_VIOLATIONS_SQL),
    (o.meal_orders_orphan_meals, o.MEAL_ORDERS_ORPHAN_MEALS_SQL),
    (o.meal_orders_quality_gate, o.MEAL_ORDERS_QUALITY_GATE_SQL),
    (o.meal_orders_partitioned_write, o.MEAL_ORDERS_PARTITIONED_WRITE_SQL),
    (o.users_active_both_years, o.USERS_ACTIVE_BOTH_YEARS_SQL),
    (o.users_lapsed_after_2023, o.USERS_LAPSED_AFTER_2023_SQL),
    (o.users_with_few_orders, o.USERS_WITH_FEW_ORDERS_SQL),
    (o.meals_never_ordered, o.MEALS_NEVER_ORDERED_SQL),
    (o.meal_pairs_same_user, o.MEAL_PAIRS_SAME_USER_SQL),
    (o.first_last_order_per_user, o.FIRST_LAST_ORDER_PER_USER_SQL),
    (o.user_dense_ids, o.USER_DENSE_IDS_SQL),
    (o.order_batch_stock_validation, o.ORDER_BATCH_STOCK_VALIDATION_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same(job(spark, root), root, sql)


def test_sample_is_repeatable_and_near_its_fraction(spark):
    root = data_root("sf0.01")
    first = o.meal_orders_sample(spark, root)
    again = o.meal_orders_sample(spark, root).repartition(7)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    current = o.current_orders(spark, root)
    n = current.count()
    k = first.count()
    assert abs(k - 0.1 * n) <= 0.1 * 0.1 * n
    # Every sampled row is a current order, unchanged, at most once.
    assert first.exceptAll(current).count() == 0
    assert first.select("order_id").distinct().count() == k


def test_partitioned_write_rerun_does_not_duplicate(spark):
    root = data_root("odd")
    a = sorted(o.meal_orders_partitioned_write(spark, root).collect())
    b = sorted(o.meal_orders_partitioned_write(spark, root).collect())
    assert a == b


def test_quality_gate_splits_every_distinct_row_once(spark):
    root = data_root("odd")
    orders = spark.read.parquet(f"{root}/meal_orders.parquet")
    meals = spark.read.parquet(f"{root}/meals.parquet")
    checked = o.quality_gate(orders, meals)
    clean = checked.where("reason IS NULL").drop("reason")
    quarantine = checked.where("reason IS NOT NULL")
    both = clean.unionByName(quarantine.drop("reason"))
    assert both.count() == orders.distinct().count()
    assert both.exceptAll(orders.distinct()).count() == 0
    assert clean.where(F.col("order_quantity") < 0).count() == 0
