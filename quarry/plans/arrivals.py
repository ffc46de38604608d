"""The raw intake log of service requests: typed load and repeated sending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import month_day_year
from quarry.operators.sequences import equal_runs
from quarry.session import run_dir
from quarry.sources.storage import write_split
from quarry.sources.tables import read_table


def request_arrivals_typed_load(spark: SparkSession, root: str) -> DataFrame:
    """Store the log with its report dates as dates, and quarantine rows without a valid one.

    Both outputs come from one write; quarantined rows keep the date's original text.
    """
    log = read_table(spark, root, "request_arrivals")
    dated = log.withColumnRenamed("reported_on", "reported_text").withColumn("reported_on", month_day_year(F.col("reported_text")))
    valid, _ = write_split(dated.withColumn("reported_text", F.when(F.col("reported_on").isNull(), F.col("reported_text"))),
                           f"{run_dir(spark, 'request_arrivals_typed_load', root)}/requests", F.col("reported_on").isNotNull())
    return valid.select(*log.columns)


REQUEST_ARRIVALS_TYPED_LOAD_SQL = """
SELECT * EXCLUDE (day) REPLACE (day AS reported_on) FROM (
  SELECT *, CASE WHEN regexp_full_match(reported_on, '[0-9]{6}') THEN TRY_CAST(
      CASE WHEN reported_on[5:6] <= '68' THEN '20' ELSE '19' END || reported_on[5:6] || '-' || reported_on[1:2] || '-' || reported_on[3:4] AS DATE) END AS day
  FROM request_arrivals) WHERE day IS NOT NULL
"""


def request_adjacent_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Requests sent several times in a row: each run of equal consecutive arrivals with its length."""
    log = read_table(spark, root, "request_arrivals")
    runs = equal_runs(log, "arrival_no", [c for c in log.columns if c != "arrival_no"], ["request_id"])
    return runs.select(F.col("first").alias("first_arrival_no"), F.col("last").alias("last_arrival_no"), "request_id", "length")


REQUEST_ADJACENT_REPEATS_SQL = """
WITH r AS (SELECT arrival_no, request_id, ROW(request_id, priority, source, category, reported_on, zip, description) AS content FROM request_arrivals),
s AS (SELECT *, CAST(row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w AS INTEGER) AS opens FROM r WINDOW w AS (ORDER BY arrival_no)),
n AS (SELECT *, SUM(opens) OVER (ORDER BY arrival_no) AS run FROM s)
SELECT MIN(arrival_no) AS first_arrival_no, MAX(arrival_no) AS last_arrival_no, MIN(request_id) AS request_id, COUNT(*) AS length FROM n GROUP BY run
"""
