"""The event stream: typed properties and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.documents import is_json_object, json_integer
from quarry.session import run_dir
from quarry.sources.tables import read_table


def event_props_load(spark: SparkSession, root: str) -> DataFrame:
    """Store the events with the whole number ``k`` of their JSON properties as a column.

    Events whose properties are no JSON object are stored too, without ``k``; their rows are also
    written to a quarantine, the text unchanged.
    """
    base = run_dir(spark, "event_props_load", root)
    events = read_table(spark, root, "events")
    broken = F.when(~is_json_object(F.col("props")), F.col("props"))
    (events.withColumn("broken_props", broken).withColumn("k", F.when(F.col("broken_props").isNull(), json_integer(F.col("props"), "k")))
     .drop("props").write.parquet(f"{base}/events"))
    stored = spark.read.parquet(f"{base}/events")
    (stored.where(F.col("broken_props").isNotNull()).withColumnRenamed("broken_props", "props").select(*events.columns)
     .write.parquet(f"{base}/quarantine"))
    return stored.select("event_id", "ts", "user_id", "event_type", "value", "k")


def event_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's sessions: events at most ``gap_minutes`` apart, with their counts of events and purchases.

    Rows are first reduced to one per event and moment, so a repeated event moves once.
    """
    events = read_table(spark, root, "events").where("user_id is not null and ts is not null")
    once = events.groupBy("user_id", "ts", "event_id").agg(F.max(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("purchase"))
    by_time = Window.partitionBy("user_id").orderBy("ts")
    before = F.lag("ts").over(by_time)
    opens = before.isNull() | (F.timestamp_diff("MICROSECOND", before, F.col("ts")) > gap_minutes * 60_000_000)
    numbered = (once.withColumn("_opens", opens.cast("int"))
                .withColumn("_session", F.sum("_opens").over(by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow))))
    seen = (numbered.groupBy("user_id", "_session", "event_id")
            .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.max("purchase").alias("purchase")))
    return (seen.groupBy("user_id", "_session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.count("event_id").alias("events"),
                 F.count_if("purchase").alias("purchases")).drop("_session"))


EVENT_SESSIONS_SQL = """
WITH e AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, COUNT(*) FILTER (WHERE gap > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM e)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(DISTINCT event_id) AS events,
       COUNT(DISTINCT event_id) FILTER (WHERE event_type = 'purchase') AS purchases
FROM s GROUP BY user_id, session
"""
