"""Customer discounts maintained from a change feed, with history, audit and rejections.

The feed holds batches of I/U/D changes per customer (see ``quarry.operators.changes`` for
the rules). ``run_discount_feed`` merges the waiting batches in order, many in one pass over the
data, and keeps the table's state after each of them. A pass reads and writes only the
customers it names, and appends to the change log and the history of values before its batches are
committed (``quarry.streaming.change_feed``). A stopped run restarts after the last committed batch, a committed batch is never applied again, and
batches interrupted before their commit are simply redone in a new attempt. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.tables import guard_changes
from quarry.session import job_dir, run_dir
from quarry.sources.storage import committed
from quarry.sources.tables import read_table
from quarry.streaming.change_feed import apply_changes, read_log, read_state


def discount_changes(spark: SparkSession, root: str) -> DataFrame:
    """The feed in the generic change layout (key = customer, value = discount)."""
    return read_table(spark, root, "discount_changes").select(
        "change_id", "batch_id", F.col("customer").alias("key"), "op", F.col("discount").alias("value"),
        "changed_at", "changed_by")


# Changes merged in one pass. It takes whole batches, at least one.
PASS_CHANGES = 5_000_000


def run_discount_feed(spark: SparkSession, root: str, pass_changes: int = PASS_CHANGES) -> str:
    """Apply every batch after the last committed one, in batch order; returns the job folder."""
    base = job_dir(spark, "discount_feed", root)
    changes = discount_changes(spark, root)
    done = committed(spark, base, "through")  # the last batch of every pass
    if done:
        changes = changes.where(F.col("batch_id") > done[-1][0])
    # One row per batch: a short list that orders the merges.
    waiting = changes.groupBy("batch_id").count().orderBy("batch_id").collect()
    passes, held = [], 0
    for batch, size in waiting:
        if passes and held + size <= pass_changes:
            passes[-1][1], held = batch, held + size
        else:
            passes.append([batch, batch])
            held = size
    for first, last in passes:
        apply_changes(spark, changes.where(F.col("batch_id").between(first, last)), base, "through", last, history_ops=["U"])
    return base


def _log(spark: SparkSession, root: str, name: str = "log") -> DataFrame:
    return read_log(spark, discount_changes(spark, root), run_discount_feed(spark, root), "through", name)


def discount_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Each customer in the table after the last change, with its discount and last change."""
    state = read_state(spark, run_discount_feed(spark, root), "through")
    if state is None:
        state = discount_changes(spark, root).limit(0).select("key", "value", F.col("changed_at").alias("updated_at"), F.col("changed_by").alias("updated_by"))
    return state.select(F.col("key").alias("customer"), F.col("value").alias("discount"), "updated_at", "updated_by")


def discount_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Old and new discount of every applied update (unchanged values and nulls included)."""
    return _log(spark, root, "history").select(
        "change_id", F.col("key").alias("customer"), F.col("old_value").alias("old_discount"),
        F.col("value").alias("new_discount"), F.col("changed_at").alias("change_date"))


def discount_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: applied inserts, updates and deletes, ignored changes, actors and time span."""
    log = _log(spark, root)
    applied = F.col("applied")
    return log.groupBy("batch_id").agg(
        F.count_if(applied & (F.col("op") == "I")).alias("inserts"),
        F.count_if(applied & (F.col("op") == "U")).alias("updates"),
        F.count_if(applied & (F.col("op") == "D")).alias("deletes"),
        F.count_if(~applied).alias("ignored"),
        F.count_distinct("changed_by").alias("actors"),
        F.min("changed_at").alias("first_at"), F.max("changed_at").alias("last_at"))


def discount_rejected_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes without effect, with the reason; stored as the rejection table of this run."""
    rejected = _log(spark, root).where(~F.col("applied")).select(
        "change_id", "batch_id", F.col("key").alias("customer"), "op", "reason")
    target = f"{run_dir(spark, 'discount_rejected_changes', root)}/rejected"
    rejected.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


CHANGES_CTE = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM discount_changes ORDER BY change_id),
w AS (SELECT *,
        COALESCE(last_value(CASE WHEN op IN ('I', 'D') THEN op END IGNORE NULLS) OVER (
            PARTITION BY customer ORDER BY batch_id, changed_at, change_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 'I', FALSE) AS present_before,
        COALESCE(last_value(CASE WHEN op IN ('I', 'D') THEN op END IGNORE NULLS) OVER (
            PARTITION BY customer ORDER BY batch_id, changed_at, change_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) = 'I', FALSE) AS present_after,
        LAG(discount) OVER (PARTITION BY customer ORDER BY batch_id, changed_at, change_id) AS prev_value,
        row_number() OVER (PARTITION BY customer ORDER BY batch_id DESC, changed_at DESC, change_id DESC) AS rn_desc
      FROM c),
l AS (SELECT *, op = 'I' OR (op IN ('U', 'D') AND present_before) AS applied FROM w)
"""

DISCOUNT_CURRENT_STATE_SQL = CHANGES_CTE + """
SELECT customer, discount, changed_at AS updated_at, changed_by AS updated_by FROM l
WHERE rn_desc = 1 AND present_after
"""

DISCOUNT_VALUE_HISTORY_SQL = CHANGES_CTE + """
SELECT change_id, customer, prev_value AS old_discount, discount AS new_discount, changed_at AS change_date
FROM l WHERE op = 'U' AND applied
"""

DISCOUNT_CHANGE_AUDIT_SQL = CHANGES_CTE + """
SELECT batch_id, COUNT(*) FILTER (WHERE applied AND op = 'I') AS inserts,
       COUNT(*) FILTER (WHERE applied AND op = 'U') AS updates,
       COUNT(*) FILTER (WHERE applied AND op = 'D') AS deletes,
       COUNT(*) FILTER (WHERE NOT applied) AS ignored, COUNT(DISTINCT changed_by) AS actors,
       MIN(changed_at) AS first_at, MAX(changed_at) AS last_at
FROM l GROUP BY batch_id
"""

DISCOUNT_REJECTED_CHANGES_SQL = CHANGES_CTE + """
SELECT change_id, batch_id, customer, op,
       CASE WHEN op = 'U' THEN 'update_missing' ELSE 'delete_missing' END AS reason
FROM l WHERE NOT applied
"""


# Who may delete a customer's discount; other actors' deletes are refused.
DELETE_ACTORS = ["pricing_app"]


def discount_change_guard(spark: SparkSession, root: str, delete_actors=tuple(DELETE_ACTORS)) -> DataFrame:
    """Refused discount changes: deletes by actors not allowed to delete, logged with a reason.

    Accepted changes are stored for the merge; refused ones go to a log table.
    """
    changes = read_table(spark, root, "discount_changes").dropDuplicates(["change_id"])
    forbidden = (F.col("op") == "D") & ~F.col("changed_by").isin(*delete_actors)
    accepted, refused = guard_changes(changes, forbidden, reason="delete_not_allowed")
    base = run_dir(spark, "discount_change_guard", root)
    accepted.write.mode("errorifexists").parquet(f"{base}/accepted")
    refused.write.mode("errorifexists").parquet(f"{base}/refused")
    return spark.read.parquet(f"{base}/refused").select("change_id", "batch_id", "customer", "changed_by", "reason")


DISCOUNT_CHANGE_GUARD_SQL = """
SELECT change_id, batch_id, customer, changed_by, 'delete_not_allowed' AS reason
FROM (SELECT DISTINCT ON (change_id) * FROM discount_changes ORDER BY change_id)
WHERE op = 'D' AND changed_by NOT IN ('pricing_app')
"""
