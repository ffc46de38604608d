"""Queries added beyond the core reports, against reference SQL or layout checks."""

import pytest

from quarry.plans import courses, delivery, discounts, order_feed, requests
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (order_feed.order_arrival_delays, order_feed.ORDER_ARRIVAL_DELAYS_SQL),
    (order_feed.users_single_year, order_feed.USERS_SINGLE_YEAR_SQL),
    (delivery.eatery_revenue_per_user, delivery.EATERY_REVENUE_PER_USER_SQL),
    (courses.course_rating_drift, courses.COURSE_RATING_DRIFT_SQL),
    (requests.request_category_dimension, requests.REQUEST_CATEGORY_DIMENSION_SQL),
    (discounts.discount_change_guard, discounts.DISCOUNT_CHANGE_GUARD_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same(job(spark, root), root, sql)


def test_clustered_layout_ranges_do_not_overlap(spark):
    root = data_root("sf0.01")
    files = sorted((r.min_user, r.max_user, r.rows) for r in order_feed.meal_orders_clustered_layout(spark, root, rows_per_file=5000).collect())
    assert len(files) > 3
    assert sum(f[2] for f in files) == order_feed.current_orders(spark, root).count()
    for (lo1, hi1, _), (lo2, hi2, _) in zip(files, files[1:]):
        assert hi1 < lo2
