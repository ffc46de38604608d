"""Each delivery report equals its reference SQL, on regular and on deliberately odd tables."""

import pytest

from quarry.plans import delivery as d
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (d.delivery_profit_by_eatery, d.DELIVERY_PROFIT_BY_EATERY_SQL),
    (d.delivery_profit_by_month, d.DELIVERY_PROFIT_BY_MONTH_SQL),
    (d.monthly_active_users, d.MONTHLY_ACTIVE_USERS_SQL),
    (d.monthly_registrations, d.MONTHLY_REGISTRATIONS_SQL),
    (d.monthly_retention, d.MONTHLY_RETENTION_SQL),
    (d.arpu_overall, d.ARPU_OVERALL_SQL),
    (d.weekly_arpu, d.WEEKLY_ARPU_SQL),
    (d.user_revenue_histogram, d.USER_REVENUE_HISTOGRAM_SQL),
    (d.user_revenue_segments, d.USER_REVENUE_SEGMENTS_SQL),
    (d.user_revenue_quartiles, d.USER_REVENUE_QUARTILES_SQL),
    (d.top_users_by_revenue, d.TOP_USERS_BY_REVENUE_SQL),
    (d.eatery_meal_revenue_share, d.EATERY_MEAL_REVENUE_SHARE_SQL),
    (d.eatery_rank_by_quarter, d.EATERY_RANK_BY_QUARTER_SQL),
    (d.revenue_rollup_eatery_month, d.REVENUE_ROLLUP_EATERY_MONTH_SQL),
    (d.order_cube_eatery_channel, d.ORDER_CUBE_EATERY_CHANNEL_SQL),
    (d.top_meal_per_eatery, d.TOP_MEAL_PER_EATERY_SQL),
    (d.meals_above_eatery_p80, d.MEALS_ABOVE_EATERY_P80_SQL),
    (d.daily_orders_gap_filled, d.DAILY_ORDERS_GAP_FILLED_SQL),
    (d.days_without_orders, d.DAYS_WITHOUT_ORDERS_SQL),
    (d.monthly_revenue_change, d.MONTHLY_REVENUE_CHANGE_SQL),
    (d.rolling_weekly_revenue_change, d.ROLLING_WEEKLY_REVENUE_CHANGE_SQL),
    (d.top_percent_orders, d.TOP_PERCENT_ORDERS_SQL),
    (d.order_quantity_histogram, d.ORDER_QUANTITY_HISTOGRAM_SQL),
    (d.order_quantity_bands, d.ORDER_QUANTITY_BANDS_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same(job(spark, root), root, sql)
