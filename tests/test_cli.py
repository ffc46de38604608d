"""The command-line runner finds every job and describes it."""

import inspect

from quarry.__main__ import jobs


def test_jobs_are_discovered_with_descriptions():
    found = jobs()
    for name in ("monthly_active_users", "laureate_prize_rows", "discount_current_state", "tax_bad_lines",
                 "meal_orders_stream_upsert", "data_dictionary"):
        assert name in found
    assert all(inspect.getdoc(fn) for fn in found.values())
    assert all(list(inspect.signature(fn).parameters)[:2] == ["spark", "root"] for fn in found.values())
