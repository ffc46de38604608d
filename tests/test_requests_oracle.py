"""Service-request jobs equal their reference SQL on regular and deliberately odd tables."""

import pytest

from quarry.plans import requests as r
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (r.request_zip_counts, r.REQUEST_ZIP_COUNTS_SQL),
    (r.request_contact_indicators, r.REQUEST_CONTACT_INDICATORS_SQL),
    (r.request_description_preview, r.REQUEST_DESCRIPTION_PREVIEW_SQL),
    (r.request_major_category, r.REQUEST_MAJOR_CATEGORY_SQL),
    (r.request_category_recode, r.REQUEST_CATEGORY_RECODE_SQL),
    (r.request_completion_hours, r.REQUEST_COMPLETION_HOURS_SQL),
    (r.request_text_stats, r.REQUEST_TEXT_STATS_SQL),
    (r.request_keyword_routing, r.REQUEST_KEYWORD_ROUTING_SQL),
    (r.request_zip_domain_check, r.REQUEST_ZIP_DOMAIN_CHECK_SQL),
    (r.service_request_duplicate_ids, r.SERVICE_REQUEST_DUPLICATE_IDS_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same(job(spark, root), root, sql)


def test_contact_flags_on_hand_made_rows(spark):
    from pyspark.sql import functions as F
    # Made-up descriptions for the test, including an empty and a null one.
    rows = [(1, "mail me at someone@example.org"), (2, "call 555-123-4567 now"), (3, ""), (4, None),
            (5, "abc-def-ghij"), (6, "12-345-6789")]
    df = spark.createDataFrame(rows, "id long, description string")
    email, phone = r.contact_flags(F.col("description"))
    got = {row.id: (row.e, row.p) for row in df.select("id", email.alias("e"), phone.alias("p")).collect()}
    assert got == {1: (1, 0), 2: (0, 1), 3: (0, 0), 4: (None, None), 5: (0, 1), 6: (0, 0)}
