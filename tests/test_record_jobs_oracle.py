"""Customer, event, intake, timetable and search jobs equal their reference SQL on regular and odd tables."""

import pytest

from quarry.plans import arrivals, courses, customers, documents, events, flights, messages
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (customers.customer_table_migration, customers.CUSTOMER_TABLE_MIGRATION_SQL),
    (customers.customer_delete_cascade, customers.CUSTOMER_DELETE_CASCADE_SQL),
    (customers.order_delete_restrict, customers.ORDER_DELETE_RESTRICT_SQL),
    (customers.order_value_by_nation_and_segment, customers.ORDER_VALUE_BY_NATION_AND_SEGMENT_SQL),
    (events.event_sessions, events.EVENT_SESSIONS_SQL),
    (arrivals.request_arrivals_typed_load, arrivals.REQUEST_ARRIVALS_TYPED_LOAD_SQL),
    (arrivals.request_adjacent_repeats, arrivals.REQUEST_ADJACENT_REPEATS_SQL),
    (messages.message_next_word, messages.MESSAGE_NEXT_WORD_SQL),
    (documents.document_line_search, documents.DOCUMENT_LINE_SEARCH_SQL),
    (courses.user_course_titles, courses.USER_COURSE_TITLES_SQL),
    (flights.plane_next_departures, flights.PLANE_NEXT_DEPARTURES_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same(job(spark, root), root, sql)
