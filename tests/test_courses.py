"""Course rating jobs: reference SQL, the rank-gap formula against brute force, and the model law."""

import random

import pytest

from quarry.plans import courses as c
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (c.course_ratings_current, c.COURSE_RATINGS_CURRENT_SQL),
    (c.course_ratings_profile, c.COURSE_RATINGS_PROFILE_SQL),
    (c.recommendations_refresh, c.RECOMMENDATIONS_REFRESH_SQL),
    (c.recommendations_lookup, c.RECOMMENDATIONS_LOOKUP_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same(job(spark, root), root, sql)


def test_best_unrated_equals_brute_force(spark):
    rng = random.Random(7)
    n_items = 30
    ranked_rows = [(i, float(100 - i), i) for i in range(1, n_items + 1)]
    rated_rows = []
    for user in range(50):
        for item in rng.sample(range(1, n_items + 5), rng.randint(0, 33)):
            rated_rows.append((user, item))
    ranked = spark.createDataFrame(ranked_rows, "item long, score double, rank long")
    rated = spark.createDataFrame(rated_rows, "user_id long, item long")
    got = {}
    for r in c.best_unrated(rated, ranked, 3).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.item))
    expect = {}
    by_user = {}
    for u, i in rated_rows:
        by_user.setdefault(u, set()).add(i)
    for u, items in by_user.items():
        picks = [(rank, item) for item, _, rank in ranked_rows if item not in items][:3]
        if picks:
            expect[u] = picks
    assert {u: sorted(v) for u, v in got.items()} == expect


def test_factorization_beats_the_mean(spark):
    row = c.course_rating_factorization(spark, data_root("sf0.1")).first()
    assert row.test_pairs >= 1000
    assert row.mse < row.baseline_mse


def test_factorization_of_ids_beyond_32_bits(spark, scratch_dir):
    ratings = spark.read.parquet(f"{data_root('sf0.01')}/course_ratings.parquet")
    ratings.withColumns({k: ratings[k] + 10 ** 12 for k in ("user_id", "course_id")}).write.parquet(f"{scratch_dir}/course_ratings.parquet")
    row = c.course_rating_factorization(spark, scratch_dir).first()
    assert row.test_pairs > 0 and row.mse > 0
