"""Applying a change feed unit by unit, with a log, row history and the current table.

A unit (consecutive batches of the feed or a micro-batch of a stream) reads the stored rows of the keys it
names and merges its changes into them, batch after batch in one pass. It appends the state of each key
after every batch that names it, beside its change log and its history rows (see ``quarry.sources.keyed``). Changes whose id was applied by an
earlier unit are replays and dropped. Units must come in the order of their changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.changes import CHANGE_COLUMNS, STATE_COLUMNS, merge_changes
from quarry.sources.keyed import WHOLE_EVERY, read_units, touched_buckets, units_since_whole, write_keyed
from quarry.sources.storage import attempt_path, commit, committed, new_attempt, read_committed


def _current(rows: DataFrame, unit: str) -> DataFrame:
    """The last state row of every key, of keys in the table or removed from it."""
    last = F.max_by(F.struct(*STATE_COLUMNS[1:], "present", "batch_id"), F.struct(unit, "batch_id"))
    return rows.groupBy("key").agg(last.alias("s")).select("key", "s.*")


def _after_batches(log: DataFrame) -> DataFrame:
    """The state of every key after each batch that names it, from the log of its changes."""
    present = F.when(F.col("op") == "I", True).when(F.col("op") == "D", False).otherwise(F.col("present_before"))
    state = F.struct("value", F.col("changed_at").alias("updated_at"), F.col("changed_by").alias("updated_by"), present.alias("present"))
    return (log.groupBy("key", "batch_id").agg(F.max_by(state, F.struct("changed_at", "change_id")).alias("s"))
            .select("key", "batch_id", "s.*"))


def read_state(spark: SparkSession, base: str, unit: str) -> DataFrame | None:
    """The current table (``key``, ``value``, ``updated_at``, ``updated_by``), or None before the first unit."""
    rows = read_units(spark, base, "state", unit, units_since_whole(spark, base, unit))
    return None if rows is None else _current(rows, unit).where("present").select(*STATE_COLUMNS)


def apply_changes(spark: SparkSession, changes: DataFrame, base: str, unit: str, number: int, history_ops: Sequence[str] = ("I", "U")) -> None:
    """Apply one unit of changes and commit its state rows, log and history."""
    units = units_since_whole(spark, base, unit, below=number)
    state = None
    if units:
        buckets = touched_buckets(changes, "key")
        log = read_units(spark, base, "log", unit, committed(spark, base, unit, below=number), buckets)
        changes = changes.join(log.select("change_id"), "change_id", "left_anti")
        rows = read_units(spark, base, "state", unit, units, buckets).join(changes.select("key").distinct(), "key", "left_semi")
        state = _current(rows, unit).where("present").select(*STATE_COLUMNS)
    _, log = merge_changes(state, changes)
    attempt = new_attempt()
    write_keyed(log, base, "log", "key", unit, number, attempt)
    stored = spark.read.parquet(attempt_path(base, "log", unit, number, attempt))
    write_keyed(stored.where(F.col("applied") & F.col("op").isin(*history_ops)).drop("_bucket"), base, "history", "key", unit, number, attempt)

    named = _after_batches(stored)
    whole = len(units) >= WHOLE_EVERY
    if whole:
        rest = _current(read_units(spark, base, "state", unit, units), unit).join(named.select("key"), "key", "left_anti")
        named = rest.where("present").unionByName(named)
    write_keyed(named, base, "state", "key", unit, number, attempt)
    commit(spark, base, unit, number, attempt, whole=whole)


def start_change_history(stream: DataFrame, base: str, checkpoint: str) -> StreamingQuery:
    """Start the change-history stream over every available input (``availableNow``)."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        apply_changes(spark, batch, base, "epoch", epoch)

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_log(spark: SparkSession, changes: DataFrame, base: str, unit: str, name: str = "log") -> DataFrame:
    """The committed log of all ``changes``, or the ``history``: empty before the first unit."""
    none = changes.limit(0).select(*CHANGE_COLUMNS, F.lit(True).alias("applied"), F.lit(True).alias("present_before"),
                                   F.col("value").alias("old_value"), F.lit("").alias("reason"))
    rows = read_committed(spark, base, unit, name, schema=none.withColumn(unit, F.lit(0).cast("long")).schema)
    return none if rows is None else rows.select(*none.columns)
