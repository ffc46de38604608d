"""City service requests: cleaning messy labels, text indicators, routing and completion times.

The request feed repeats some rows exactly (a repeated id is always an identical copy), so
each job first reduces the feed to distinct rows. Labels are spelled many ways (case, padding,
separators); the jobs either keep them as stored or standardize them explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import hours_between
from quarry.functions.text import ellipsis, major_category, standardize_label
from quarry.operators.checks import fixed_digits_violations, row_digest
from quarry.operators.tables import normalize
from quarry.session import run_dir
from quarry.sources.tables import read_table


def distinct_requests(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct request rows, or distinct (id, columns) when only some columns are needed.

    A repeated id is always an exact copy of its row, so projecting first removes the same
    repeats while the scan and the shuffle carry only the needed columns (descriptions can
    be thousands of words long).
    """
    requests = read_table(spark, root, "service_requests")
    if columns is not None:
        requests = requests.select(*dict.fromkeys(["id", *columns]))
    return requests.distinct()


def request_zip_counts(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Zip codes (as stored text) with strictly more than ``threshold`` requests."""
    return (distinct_requests(spark, root, ["zip"]).where(F.col("zip").isNotNull())
            .groupBy("zip").agg(F.count(F.lit(1)).alias("requests"))
            .where(F.col("requests") > threshold))


REQUEST_ZIP_COUNTS_SQL = """
SELECT zip, COUNT(*) AS requests FROM (SELECT DISTINCT * FROM service_requests)
WHERE zip IS NOT NULL GROUP BY zip HAVING COUNT(*) > 100
"""


def contact_flags(description: Column) -> tuple[Column, Column]:
    """(has e-mail sign, has ``___-___-____`` phone shape) as 0/1, null for a null description."""
    email = description.contains("@").cast("int")
    # (?s): any character, line breaks included, like the single-character wildcard of LIKE.
    phone = description.rlike("(?s).{3}-.{3}-.{4}").cast("int")
    return email, phone


def request_contact_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Per request: whether the description holds an e-mail address or a phone-number pattern."""
    email, phone = contact_flags(F.col("description"))
    # Copies of a request give equal flags, so the text itself is never moved.
    return read_table(spark, root, "service_requests").select("id", email.alias("email"), phone.alias("phone")).distinct()


REQUEST_CONTACT_INDICATORS_SQL = """
SELECT id, CAST(description LIKE '%@%' AS INTEGER) AS email,
       CAST(description LIKE '%___-___-____%' AS INTEGER) AS phone
FROM (SELECT DISTINCT * FROM service_requests)
"""


def request_description_preview(spark: SparkSession, root: str, width: int = 50) -> DataFrame:
    """First-person descriptions (starting ``'I '``) cut to ``width`` characters plus '...'."""
    d = F.col("description")
    return (read_table(spark, root, "service_requests").where(d.startswith("I "))
            .select("id", ellipsis(d, width).alias("preview")).distinct())


REQUEST_DESCRIPTION_PREVIEW_SQL = """
SELECT id, CASE WHEN length(description) > 50 THEN left(description, 50) || '...' ELSE description END AS preview
FROM (SELECT DISTINCT * FROM service_requests) WHERE starts_with(description, 'I ')
"""


def request_major_category(spark: SparkSession, root: str) -> DataFrame:
    """Requests per major category: the category text before its first separator."""
    return (distinct_requests(spark, root, ["category"]).groupBy(major_category(F.col("category")).alias("major_category"))
            .agg(F.count(F.lit(1)).alias("requests")))


REQUEST_MAJOR_CATEGORY_SQL = """
SELECT CASE WHEN contains(category, ': ') THEN split_part(category, ': ', 1)
            WHEN contains(category, ' - ') THEN split_part(category, ' - ', 1)
            WHEN contains(category, ' | ') THEN split_part(category, ' | ', 1)
            ELSE category END AS major_category, COUNT(*) AS requests
FROM (SELECT DISTINCT * FROM service_requests) GROUP BY 1
"""


def recode_table(labels: DataFrame, column: str) -> DataFrame:
    """The distinct spellings of a label with their standardized form."""
    return (labels.select(F.col(column).alias("original")).where(F.col("original").isNotNull()).distinct()
            .withColumn("standardized", standardize_label(F.col("original"))))


def request_category_recode(spark: SparkSession, root: str) -> DataFrame:
    """Requests per standardized category, with how many spellings map to each.

    The recode table (one row per distinct spelling) is stored next to the result; it has
    one row per label spelling, so the join back to the requests broadcasts it.
    """
    requests = distinct_requests(spark, root, ["category"])
    recode = recode_table(requests, "category")
    target = run_dir(spark, "request_category_recode", root)
    recode.write.parquet(f"{target}/recode")
    stored = spark.read.parquet(f"{target}/recode")
    joined = requests.join(stored, requests["category"] == stored["original"])
    return joined.groupBy("standardized").agg(F.count_distinct("original").alias("originals"),
                                              F.count(F.lit(1)).alias("requests"))


REQUEST_CATEGORY_RECODE_SQL = """
WITH d AS (SELECT DISTINCT * FROM service_requests),
r AS (SELECT DISTINCT category AS original,
             trim(regexp_replace(lower(category), '\\s+', ' ', 'g')) AS standardized FROM d)
SELECT standardized, COUNT(DISTINCT original) AS originals, COUNT(*) AS requests
FROM d JOIN r ON d.category = r.original GROUP BY standardized
"""


def request_completion_hours(spark: SparkSession, root: str) -> DataFrame:
    """Requests, completed, open and mean hours to completion per category and priority."""
    done = F.col("date_completed").isNotNull()
    hours = F.when(done, hours_between("date_created", "date_completed"))
    out = distinct_requests(spark, root, ["category", "priority", "date_created", "date_completed"]).groupBy(
        "category", "priority").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(done).alias("completed"), F.avg(hours).alias("avg_hours"))
    return out.select("category", "priority", "requests", "completed", "avg_hours",
                      (F.col("requests") - F.col("completed")).alias("open"))


REQUEST_COMPLETION_HOURS_SQL = """
SELECT category, priority, COUNT(*) AS requests, COUNT(date_completed) AS completed,
       AVG(CAST(epoch_us(date_completed) - epoch_us(date_created) AS DOUBLE) / 3600000000.0) AS avg_hours,
       COUNT(*) - COUNT(date_completed) AS open
FROM (SELECT DISTINCT * FROM service_requests) GROUP BY category, priority
"""


def request_text_stats(spark: SparkSession, root: str) -> DataFrame:
    """Characters and words of each description, flagging the shortest non-empty ones.

    The shortest length is a scalar subquery, so no window gathers all requests in one task.
    """
    d = F.col("description")
    stats = read_table(spark, root, "service_requests").select(
        "id", F.length(d).alias("chars"), F.regexp_count(d, F.lit(r"\S+")).alias("words")).distinct()
    shortest = stats.where(F.col("chars") > 0).agg(F.min("chars")).scalar()
    return stats.select("id", "chars", F.col("words").cast("int").alias("words"),
                        F.coalesce((F.col("chars") > 0) & (F.col("chars") == shortest), F.lit(False))
                        .alias("shortest"))


REQUEST_TEXT_STATS_SQL = """
WITH s AS (SELECT id, CAST(length(description) AS INTEGER) AS chars,
                  CAST(len(regexp_extract_all(description, '\\S+')) AS INTEGER) AS words
           FROM (SELECT DISTINCT * FROM service_requests))
SELECT id, chars, words,
       COALESCE(chars > 0 AND chars = (SELECT MIN(chars) FROM s WHERE chars > 0), FALSE) AS shortest
FROM s
"""

# Routing rules, tried in order on the lower-cased description: (keywords, route).
ROUTING_RULES = [(("leak", "water"), "water"), (("trash", "bin"), "sanitation"),
                 (("light", "lamp"), "lighting"), (("tree", "branch"), "forestry")]
DEFAULT_ROUTE = "general"


def route_by_keywords(text: Column, rules=tuple(ROUTING_RULES), default: str = DEFAULT_ROUTE) -> Column:
    """The route of the first rule whose keywords occur in ``text`` (case ignored)."""
    lowered = F.lower(text)
    route = None
    for words, name in rules:
        test = None
        for w in words:
            t = F.coalesce(lowered.contains(w), F.lit(False))
            test = t if test is None else (test | t)
        route = F.when(test, F.lit(name)) if route is None else route.when(test, F.lit(name))
    return route.otherwise(F.lit(default))


def request_keyword_routing(spark: SparkSession, root: str) -> DataFrame:
    """Route each request to a team; requests are written to one folder per route."""
    routed = distinct_requests(spark, root).withColumn("route", route_by_keywords(F.col("description")))
    target = f"{run_dir(spark, 'request_keyword_routing', root)}/routed"
    routed.write.partitionBy("route").parquet(target)
    return spark.read.parquet(target).select("id", "route")


REQUEST_KEYWORD_ROUTING_SQL = """
SELECT id, CASE WHEN lower(description) LIKE '%leak%' OR lower(description) LIKE '%water%' THEN 'water'
                WHEN lower(description) LIKE '%trash%' OR lower(description) LIKE '%bin%' THEN 'sanitation'
                WHEN lower(description) LIKE '%light%' OR lower(description) LIKE '%lamp%' THEN 'lighting'
                WHEN lower(description) LIKE '%tree%' OR lower(description) LIKE '%branch%' THEN 'forestry'
                ELSE 'general' END AS route
FROM (SELECT DISTINCT * FROM service_requests)
"""


def request_zip_domain_check(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose zip code is not exactly five ASCII digits (null passes)."""
    return fixed_digits_violations(distinct_requests(spark, root, ["zip"]), "zip", 5).select("id", "zip", "reason")


REQUEST_ZIP_DOMAIN_CHECK_SQL = """
SELECT id, zip, CASE WHEN length(zip) <> 5 THEN 'length' ELSE 'not_digits' END AS reason
FROM (SELECT DISTINCT * FROM service_requests)
WHERE zip IS NOT NULL AND NOT regexp_full_match(zip, '[0-9]{5}')
"""


def service_request_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids held by several rows, and whether all copies agree in every column.

    Rows are compared by digests: an id's copies agree when the smallest and the largest of theirs
    are the same, which one aggregate finds.
    """
    raw = read_table(spark, root, "service_requests")
    rows = raw.select("id", row_digest(raw.columns).alias("_row"))
    return (rows.groupBy("id").agg(F.count(F.lit(1)).alias("rows"), (F.min("_row") == F.max("_row")).alias("identical"))
            .where(F.col("rows") > 1))


SERVICE_REQUEST_DUPLICATE_IDS_SQL = """
SELECT id, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM service_requests d WHERE d.id = s.id)) = 1 AS identical
FROM service_requests s GROUP BY id HAVING COUNT(*) > 1
"""


def request_category_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Category labels as a dimension with dense ids (ascending label order) and request counts.

    The dimension and the keyed requests are stored; the result lists each id with its label
    and the number of requests pointing to it.
    """
    requests = distinct_requests(spark, root, ["category"])
    dim, fact = normalize(requests, ["category"], "category_id")
    base = run_dir(spark, "request_category_dimension", root)
    dim.write.parquet(f"{base}/categories")
    fact.write.parquet(f"{base}/requests")
    counts = spark.read.parquet(f"{base}/requests").groupBy("category_id").agg(F.count(F.lit(1)).alias("requests"))
    return spark.read.parquet(f"{base}/categories").join(counts, "category_id", "left") \
        .select("category_id", "category", F.coalesce("requests", F.lit(0)).alias("requests"))


REQUEST_CATEGORY_DIMENSION_SQL = """
WITH d AS (SELECT DISTINCT * FROM service_requests),
c AS (SELECT category, row_number() OVER (ORDER BY category) AS category_id FROM (SELECT DISTINCT category FROM d))
SELECT c.category_id, c.category, COUNT(*) AS requests FROM d JOIN c ON d.category = c.category
GROUP BY c.category_id, c.category
"""
