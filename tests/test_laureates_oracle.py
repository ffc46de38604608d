"""Laureate document queries equal their reference SQL; predicates behave on hand-made documents."""

import pytest
from pyspark.sql import functions as F

from quarry.functions.documents import any_element, any_nested, no_element
from quarry.plans import laureates as lq
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (lq.laureate_prize_rows, lq.LAUREATE_PRIZE_ROWS_SQL),
    (lq.laureates_affiliated_abroad, lq.LAUREATES_AFFILIATED_ABROAD_SQL),
    (lq.laureates_without_birth_date, lq.LAUREATES_WITHOUT_BIRTH_DATE_SQL),
    (lq.laureates_with_three_prizes, lq.LAUREATES_WITH_THREE_PRIZES_SQL),
    (lq.laureate_category_presence, lq.LAUREATE_CATEGORY_PRESENCE_SQL),
    (lq.shared_physics_before_1945, lq.SHARED_PHYSICS_BEFORE_1945_SQL),
    (lq.org_prize_ratio, lq.ORG_PRIZE_RATIO_SQL),
    (lq.prize_categories_of_share4_laureates, lq.PRIZE_CATEGORIES_OF_SHARE4_LAUREATES_SQL),
    (lq.prize_missing_categories, lq.PRIZE_MISSING_CATEGORIES_SQL),
    (lq.born_country_pattern_matches, lq.BORN_COUNTRY_PATTERN_MATCHES_SQL),
    (lq.laureate_array_totals, lq.LAUREATE_ARRAY_TOTALS_SQL),
    (lq.earliest_physics_prizes, lq.EARLIEST_PHYSICS_PRIZES_SQL),
    (lq.died_country_range, lq.DIED_COUNTRY_RANGE_SQL),
    (lq.person_laureate_countries, lq.PERSON_LAUREATE_COUNTRIES_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same(job(spark, root), root, sql)


def test_negated_and_same_element_predicates(spark):
    schema = ("id long, prizes array<struct<category string, share string, "
              "affiliations array<struct<country string>>>>")
    docs = [
        (1, [("physics", "2", [("A",)]), ("peace", "1", None)]),
        (2, [("physics", "1", []), ("peace", "2", [(None,)])]),
        (3, []),
        (4, None),
        (5, [(None, None, [("B",), (None,)])]),
    ]
    df = spark.createDataFrame(docs, schema)
    prizes = F.col("prizes")
    out = {r.id: tuple(r)[1:] for r in df.select(
        "id",
        any_element(prizes, lambda p: (p["category"] == "physics") & (p["share"] != "1")).alias("same"),
        (any_element(prizes, lambda p: p["category"] == "physics")
         & any_element(prizes, lambda p: p["share"] != "1")).alias("apart"),
        no_element(prizes, lambda p: p["category"] == "peace").alias("no_peace"),
        any_nested(prizes, "affiliations", lambda a: a["country"] == "B").alias("in_b"),
    ).collect()}
    assert out[1] == (True, True, False, False)
    assert out[2] == (False, True, False, False)
    assert out[3] == (False, False, True, False)
    assert out[4] == (False, False, True, False)
    assert out[5] == (False, False, True, True)
