"""Recurring incremental jobs over arriving records, run as Structured Streaming queries.

Each job reads its input table as a file stream (new files only on each run), runs until all
available input is processed (``availableNow``) and returns the stored result. Progress lives
in a checkpoint beside the output, so a rerun with no new input changes nothing and a stopped
run resumes after its last completed micro-batch.

All files waiting at the start of a run form one micro-batch, so their order does not matter. Of
the notifications and the change history, files landing later must hold later records; the
current orders take records in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.discounts import CHANGES_CTE
from quarry.session import job_dir
from quarry.sources.tables import table_path
from quarry.streaming.change_feed import read_log, start_change_history
from quarry.streaming.outbox import order_message, read_outbox, start_outbox
from quarry.streaming.upsert import read_current, start_upsert


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A file stream over ``<name>.parquet`` and ``<name>-*.parquet`` in ``folder``, files or folders of part files."""
    schema = spark.read.parquet(table_path(folder, name)).schema
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}")


def upsert_orders(spark: SparkSession, stream: DataFrame, base: str, buckets: int = 64) -> DataFrame:
    """Upsert an order stream into the current-orders table under ``base`` and return the table."""
    # Rows of one order with the same arrival time are copies, so versions are picked per column.
    start_upsert(stream, f"{base}/current", "order_id", "ingested_at", buckets,
                 checkpoint=f"{base}/current/_checkpoint", ties_are_copies=True).awaitTermination()
    current = read_current(spark, f"{base}/current", "order_id", "ingested_at", ties_are_copies=True)
    return spark.createDataFrame([], stream.schema) if current is None else current


def meal_orders_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every order, maintained incrementally from the arriving order feed."""
    base = job_dir(spark, "meal_orders_stream_upsert", root)
    current = upsert_orders(spark, table_stream(spark, root, "meal_orders"), base)
    return current.select("order_id", "user_id", "meal_id", "order_date", "order_quantity", "channel",
                          "ingested_at")


def _render_notification(firsts: DataFrame) -> DataFrame:
    return firsts.select("order_id", "user_id", "meal_id", F.col("ingested_at").alias("received_at"),
                         order_message(F.col("order_id"), F.col("user_id")).alias("message"))


def notify_orders(spark: SparkSession, stream: DataFrame, base: str) -> DataFrame:
    """Run the new-order outbox stream over ``stream`` into ``base``; returns the outbox."""
    start_outbox(stream, base, "order_id", "ingested_at", _render_notification,
                 checkpoint=f"{base}/_checkpoint").awaitTermination()
    outbox = read_outbox(spark, base)
    return _render_notification(spark.createDataFrame([], stream.schema)) if outbox is None else outbox.drop("epoch")


def order_notifications(spark: SparkSession, root: str) -> DataFrame:
    """One outbox record per new order id, from the earliest arriving row of that order."""
    base = job_dir(spark, "order_notifications", root)
    return notify_orders(spark, table_stream(spark, root, "meal_orders"), base)


def discount_history(spark: SparkSession, stream: DataFrame, base: str) -> DataFrame:
    """Run the discount change-history stream over ``stream`` into ``base``; returns the history."""
    changes = stream.select("change_id", "batch_id", F.col("customer").alias("key"), "op",
                            F.col("discount").alias("value"), "changed_at", "changed_by")
    start_change_history(changes, base, checkpoint=f"{base}/_checkpoint").awaitTermination()
    return read_log(spark, spark.createDataFrame([], changes.schema), base, "epoch", "history").select(
        "change_id", "batch_id", F.col("key").alias("customer"), F.col("value").alias("discount"),
        "changed_at", "changed_by")


def discount_change_stream_history(spark: SparkSession, root: str) -> DataFrame:
    """Timestamped copies of every inserted or updated discount row, appended per micro-batch."""
    base = job_dir(spark, "discount_change_stream_history", root)
    return discount_history(spark, table_stream(spark, root, "discount_changes"), base)


MEAL_ORDERS_STREAM_UPSERT_SQL = """
SELECT order_id, user_id, meal_id, order_date, order_quantity, channel, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM meal_orders)
WHERE rn = 1
"""

ORDER_NOTIFICATIONS_SQL = """
SELECT order_id, user_id, meal_id, ingested_at AS received_at,
       'New order ' || CAST(order_id AS VARCHAR) || ' from user ' || CAST(user_id AS VARCHAR) AS message
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at) AS rn FROM meal_orders)
WHERE rn = 1
"""

DISCOUNT_CHANGE_STREAM_HISTORY_SQL = CHANGES_CTE + """
SELECT change_id, batch_id, customer, discount, changed_at, changed_by FROM l WHERE applied AND op IN ('I', 'U')
"""
