"""Plan shapes of the reports: no Cartesian products or nested-loop joins, no Python in native
reports, and data reaches a single partition only after it has been aggregated."""

import re

import pytest

from quarry.plans import delivery, flights, laureates, messages, order_feed, requests
from tests.conftest import data_root

REPORTS = [
    delivery.delivery_profit_by_eatery, delivery.delivery_profit_by_month, delivery.monthly_active_users,
    delivery.monthly_registrations, delivery.monthly_retention, delivery.weekly_arpu, delivery.arpu_overall,
    delivery.user_revenue_segments, delivery.eatery_meal_revenue_share, delivery.eatery_rank_by_quarter,
    delivery.revenue_rollup_eatery_month, delivery.order_cube_eatery_channel, delivery.top_meal_per_eatery,
    delivery.meals_above_eatery_p80, delivery.daily_orders_gap_filled, delivery.days_without_orders,
    delivery.monthly_revenue_change, delivery.rolling_weekly_revenue_change, delivery.order_quantity_bands,
    delivery.order_quantity_histogram, delivery.top_users_by_revenue,
    order_feed.meal_orders_null_profile, order_feed.meal_orders_key_violations, order_feed.users_with_few_orders,
    order_feed.first_last_order_per_user, order_feed.meals_never_ordered,
    requests.request_completion_hours, requests.request_text_stats, requests.request_major_category,
    laureates.laureate_category_presence, laureates.shared_physics_before_1945, laureates.person_laureate_countries,
    flights.flight_delay_correlations, flights.route_speed, flights.distance_equal_width_histogram,
    messages.message_word_counts, messages.message_top_trigrams,
]


def physical_plan(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def nodes(plan: str) -> dict[int, tuple[str, str]]:
    found = {}
    for m in re.finditer(r"^\((\d+)\) (.+?)\n(.*?)(?=^\(\d+\) |\Z)", plan, re.S | re.M):
        found[int(m.group(1))] = (m.group(2).strip(), m.group(3))
    return found


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_report_plan_shape(spark, job):
    plan = physical_plan(spark, job(spark, data_root("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad
    parsed = nodes(plan)
    passthrough = ("Project", "Filter", "Sort", "Window", "WindowGroupLimit")
    for n, (name, body) in parsed.items():
        if name.startswith("Exchange") and "SinglePartition" in body:
            k = n - 1
            while k in parsed and parsed[k][0].startswith(passthrough):
                k -= 1
            feeder = parsed.get(k, ("", ""))[0]
            assert any(t in feeder for t in ("Aggregate", "Exchange", "Join", "Generate", "Range")), feeder


@pytest.mark.parametrize("job", [requests.request_text_stats, requests.request_contact_indicators, requests.request_description_preview,
                                 requests.service_request_duplicate_ids], ids=lambda j: j.__name__)
def test_descriptions_are_not_shuffled(spark, job):
    for name, body in nodes(physical_plan(spark, job(spark, data_root("sf0.001")))).values():
        if name.startswith("Exchange"):
            assert "description" not in body


@pytest.mark.parametrize("job", [delivery.order_cube_eatery_channel, delivery.revenue_rollup_eatery_month], ids=lambda j: j.__name__)
def test_rows_are_summed_before_they_are_multiplied(spark, job):
    parsed = nodes(physical_plan(spark, job(spark, data_root("sf0.001"))))
    expand = next(n for n, (name, _) in parsed.items() if name.startswith("Expand"))
    assert "HashAggregate" in parsed[expand - 1][0]
