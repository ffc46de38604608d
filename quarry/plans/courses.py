"""Course ratings: current ratings, per-course profiles, recommendations and a rating model.

A user may rate a course several times; the latest rating (by ``rated_at``, highest on ties)
is the current one, and it counts only when it lies between 1.0 and 5.0; an invalid latest
rating hides older valid ones.
"""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import month_start
from quarry.operators.ml import short_ids
from quarry.operators.relational import change_since_start
from quarry.operators.versions import latest_version
from quarry.plans.order_feed import hash_sample
from quarry.session import job_dir
from quarry.sources.storage import publish_version, read_latest_version
from quarry.sources.tables import read_table

LOW, HIGH = 1.0, 5.0


def current_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid rating per (user, course); ties on time go to the highest rating."""
    ratings = read_table(spark, root, "course_ratings").select("user_id", "course_id", "rated_at", "rating")
    latest = latest_version(ratings, ["user_id", "course_id"], "rated_at")
    return (latest.where(F.col("rating").between(LOW, HIGH))
            .select("user_id", "course_id", "rating", "rated_at"))


def course_ratings_current(spark: SparkSession, root: str) -> DataFrame:
    """The latest valid rating of every user for every course (an invalid latest rating hides older ones)."""
    return current_ratings(spark, root)


CURRENT_RATINGS_CTE = """
WITH cur AS (SELECT user_id, course_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, course_id ORDER BY rated_at DESC, rating DESC NULLS LAST) AS rn
    FROM course_ratings) WHERE rn = 1 AND rating BETWEEN 1.0 AND 5.0)
"""

COURSE_RATINGS_CURRENT_SQL = CURRENT_RATINGS_CTE + "SELECT * FROM cur"


def course_ratings_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per course: rating rows, missing and out-of-range counts, mean and deviation of valid ones."""
    r = F.col("rating")
    valid = F.when(r.between(LOW, HIGH), r)
    stats = read_table(spark, root, "course_ratings").groupBy("course_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(r.isNull()).alias("missing"),
        F.count_if(r.isNotNull() & ~r.between(LOW, HIGH)).alias("out_of_range"),
        F.avg(valid).alias("mean_rating"), F.stddev_samp(valid).alias("_sd"), F.count(valid).alias("_n"))
    titles = read_table(spark, root, "courses").select("course_id", "title")
    return stats.join(titles, "course_id", "left").select(
        "course_id", "title", "rows", "missing", "out_of_range", "mean_rating",
        F.when(F.col("_n") >= 2, F.col("_sd")).alias("stddev_rating"))


COURSE_RATINGS_PROFILE_SQL = """
SELECT r.course_id, c.title, COUNT(*) AS rows, COUNT(*) - COUNT(r.rating) AS missing,
       COUNT(*) FILTER (WHERE r.rating IS NOT NULL AND NOT (r.rating BETWEEN 1.0 AND 5.0)) AS out_of_range,
       AVG(r.rating) FILTER (WHERE r.rating BETWEEN 1.0 AND 5.0) AS mean_rating,
       CASE WHEN COUNT(*) FILTER (WHERE r.rating BETWEEN 1.0 AND 5.0) >= 2
            THEN STDDEV_SAMP(r.rating) FILTER (WHERE r.rating BETWEEN 1.0 AND 5.0) END AS stddev_rating
FROM course_ratings r LEFT JOIN courses c ON r.course_id = c.course_id GROUP BY r.course_id, c.title
"""


def best_unrated(rated: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """For each user, the ``k`` best items of a global ranking that the user has not rated.

    ``ranked`` holds (rank 1.., item, score) once per item; ``rated`` holds (user_id, item).
    Rather than pairing every user with every item, each user's rated ranks r_1 < r_2 < ...
    give the j-th unrated rank directly: j plus the number of i with r_i - i < j (r_i - i
    counts the unrated ranks below r_i). Only (user, rank) rows are then joined to the items.
    """
    n_items = ranked.agg(F.count(F.lit(1))).scalar()
    ranks = rated.join(ranked.select("item", "rank"), "item", "left")
    per_user = ranks.groupBy("user_id").agg(F.array_sort(F.collect_set("rank")).alias("_r"))
    gaps = F.transform(F.col("_r"), lambda r, i: r - (i + 1))
    picks = F.array(*[F.lit(j) + F.size(F.filter(gaps, lambda g: g < j)) for j in range(1, k + 1)])
    wanted = per_user.select("user_id", F.posexplode(picks).alias("_pos", "rank")).where(F.col("rank") <= n_items)
    return wanted.join(ranked, "rank").select("user_id", "item", "score", "rank")


def recommendations(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Each user's ``k`` best unrated courses by mean current rating (ties to smaller ids)."""
    current = current_ratings(spark, root)
    scores = current.groupBy("course_id").agg(F.avg("rating").alias("score"))
    known = read_table(spark, root, "courses").select("course_id")
    # One row per course of the course table: a bounded ranking.
    ranked = (scores.join(known, "course_id", "left_semi")
              .withColumn("rank", F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("course_id"))))
              .select(F.col("course_id").alias("item"), "score", "rank"))
    rated = current.select("user_id", F.col("course_id").alias("item"))
    best = best_unrated(rated, ranked, k)
    return best.select("user_id", F.col("item").alias("course_id"), F.col("score").cast("double").alias("rating"))


def recommendations_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the recommendations table as a new complete version and return it."""
    base = f"{job_dir(spark, 'recommendations', root)}/table"
    publish_version(recommendations(spark, root), base)
    return read_latest_version(spark, base)


RECOMMENDATIONS_REFRESH_SQL = CURRENT_RATINGS_CTE + """,
score AS (SELECT course_id, AVG(rating) AS score FROM cur GROUP BY course_id),
cand AS (SELECT u.user_id, s.course_id, s.score FROM (SELECT DISTINCT user_id FROM cur) u
         CROSS JOIN score s
         WHERE s.course_id IN (SELECT course_id FROM courses)
           AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.user_id = u.user_id AND c.course_id = s.course_id))
SELECT user_id, course_id, CAST(score AS DOUBLE) AS rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, course_id) AS rn FROM cand)
WHERE rn <= 3
"""


def recommendations_lookup(spark: SparkSession, root: str, threshold: float = 4.5) -> DataFrame:
    """Titles of each user's recommended courses rated strictly above ``threshold``, best first."""
    base = f"{job_dir(spark, 'recommendations', root)}/table"
    try:
        recs = read_latest_version(spark, base)
    except FileNotFoundError:
        recs = recommendations_refresh(spark, root)
    titles = read_table(spark, root, "courses").select("course_id", "title")
    order = Window.partitionBy("user_id").orderBy(F.col("rating").desc(), F.col("course_id"))
    above = recs.where(F.col("rating") > threshold).withColumn("position", F.row_number().over(order))
    return above.join(titles, "course_id").select("user_id", F.col("position").cast("int"), "title", "rating")


RECOMMENDATIONS_LOOKUP_SQL = RECOMMENDATIONS_REFRESH_SQL.replace(
    "SELECT user_id, course_id, CAST(score AS DOUBLE) AS rating FROM (", ", recs AS (SELECT user_id, course_id, "
    "CAST(score AS DOUBLE) AS rating FROM (", 1) + """)
SELECT r.user_id, CAST(row_number() OVER (PARTITION BY r.user_id ORDER BY r.rating DESC, r.course_id) AS INTEGER)
       AS position, c.title, r.rating
FROM recs r JOIN courses c ON r.course_id = c.course_id WHERE r.rating > 4.5
"""


def course_rating_factorization(spark: SparkSession, root: str, rank: int = 10, iterations: int = 10,
                                reg: float = 0.1, seed: int = 42) -> DataFrame:
    """Train ALS on ~80% of current ratings; mean squared error on the held-out rest.

    The split hashes (user, course) so it does not depend on partitioning. Held-out pairs
    whose user or course is unknown to training are dropped (cold start). The baseline
    predicts the training mean for every scored pair.
    """
    current = current_ratings(spark, root).select(F.col("user_id").alias("user"), F.col("course_id").alias("item"), "rating")
    current = short_ids(short_ids(current, "user"), "item")
    keyed = current.withColumn("_pair", F.concat_ws(":", "user", "item"))
    train = hash_sample(keyed, "_pair", 0.8, seed).drop("_pair")
    test = keyed.join(train.select("user", "item"), ["user", "item"], "left_anti").drop("_pair")
    model = ALS(rank=rank, maxIter=iterations, regParam=reg, userCol="user", itemCol="item",
                ratingCol="rating", coldStartStrategy="drop", seed=seed).fit(train)
    scored = model.transform(test)
    mse = RegressionEvaluator(metricName="mse", labelCol="rating", predictionCol="prediction").evaluate(scored)
    mean = train.agg(F.avg("rating")).first()[0]
    base = scored.agg(F.count(F.lit(1)).alias("test_pairs"),
                      F.avg(F.pow(F.col("rating") - F.lit(mean), 2)).alias("baseline_mse"))
    return base.select("test_pairs", F.lit(mse).cast("double").alias("mse"), "baseline_mse")


def course_rating_drift(spark: SparkSession, root: str, end_month: str = "2024-12-01") -> DataFrame:
    """Per course: monthly mean of current ratings in ``end_month`` minus that of its first month.

    Courses without current ratings in ``end_month`` are left out.
    """
    monthly = (current_ratings(spark, root).groupBy("course_id", month_start("rated_at").alias("month"))
               .agg(F.avg("rating").alias("mean_rating")))
    drift = change_since_start(monthly, "course_id", "month", "mean_rating", F.to_date(F.lit(end_month)))
    return drift.select("course_id", F.col("change").alias("rating_change"))


COURSE_RATING_DRIFT_SQL = CURRENT_RATINGS_CTE + """,
m AS (SELECT course_id, CAST(date_trunc('month', rated_at) AS DATE) AS month, AVG(rating) AS mean_rating
      FROM cur GROUP BY 1, 2)
SELECT e.course_id, e.mean_rating - f.mean_rating AS rating_change
FROM m e JOIN m f ON e.course_id = f.course_id
WHERE e.month = DATE '2024-12-01' AND f.month = (SELECT MIN(month) FROM m x WHERE x.course_id = e.course_id)
"""


def user_course_titles(spark: SparkSession, root: str) -> DataFrame:
    """Each user's learning path: titles of the courses rated, joined in order of their first rating.

    Ratings are reduced to one row per user and course first, so a user's list is no longer than
    the course table.
    """
    first = read_table(spark, root, "course_ratings").groupBy("user_id", "course_id").agg(F.min("rated_at").alias("first"))
    taken = first.join(read_table(spark, root, "courses").select("course_id", "title"), "course_id")
    path = F.array_sort(F.collect_list(F.struct("first", "course_id", "title")))
    return (taken.groupBy("user_id").agg(F.count(F.lit(1)).alias("courses"), path.alias("path"))
            .select("user_id", "courses", F.array_join("path.title", ", ").alias("titles")))


USER_COURSE_TITLES_SQL = """
WITH f AS (SELECT user_id, course_id, MIN(rated_at) AS first FROM course_ratings GROUP BY ALL)
SELECT user_id, COUNT(*) AS courses, string_agg(title, ', ' ORDER BY first, course_id) AS titles
FROM f JOIN courses USING (course_id) GROUP BY user_id
"""
