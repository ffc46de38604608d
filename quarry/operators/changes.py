"""Applying a change feed (insert, update, delete per natural key) to a keyed state table.

Rules: changes apply in order of (batch, change time, change id); ``I`` puts the key in the
table with its value, replacing an existing row; ``U`` sets the value of a key that is in the
table and is ignored otherwise; ``D`` removes a key that is in the table and is ignored
otherwise. A change id seen twice is a replay and applies once.

The whole ordered set of changes is applied in one pass with windows partitioned by key:

* a key is *present* just before a change exactly when the latest earlier ``I`` or ``D`` of
  that key is an ``I`` (an ignored ``D`` on an absent key leaves it absent, and ``U`` never
  changes presence), so presence is ``last(op if op in (I, D))`` over the preceding rows;
* when present, every row after that ``I`` is an applied ``U``, so the value just before a
  change is simply the previous row's value.

The current state is fed in as seed ``I`` rows ordered before every change, so the same
function merges one batch into yesterday's table or replays a whole feed from nothing.
The ordered rows are cut into range partitions, so that a key may reach over several of them. Each
such segment is scanned by itself and receives the presence and value carried out of the segments
before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

CHANGE_COLUMNS = ["change_id", "batch_id", "key", "op", "value", "changed_at", "changed_by"]
STATE_COLUMNS = ["key", "value", "updated_at", "updated_by"]


def _change_rows(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    spark = changes.sparkSession
    # Of a replayed change, the copy in the earliest batch counts.
    rest = F.struct("batch_id", "changed_at", *[c for c in CHANGE_COLUMNS if c not in ("change_id", "batch_id", "changed_at")])
    distinct = (changes.groupBy("change_id").agg(F.min(rest).alias("c")).select("change_id", "c.*").select(*CHANGE_COLUMNS)
                .withColumn("_seed", F.lit(False)))
    if state is None:
        state = spark.createDataFrame([], changes.select(
            F.col("key"), F.col("value"), F.col("changed_at").alias("updated_at"),
            F.col("changed_by").alias("updated_by")).schema)
    seeds = state.select(F.lit(None).cast("long").alias("change_id"), F.lit(None).cast("long").alias("batch_id"),
                         "key", F.lit("I").alias("op"), "value", F.col("updated_at").alias("changed_at"),
                         F.col("updated_by").alias("changed_by"), F.lit(True).alias("_seed"))
    # _first orders the seed of a key before its changes.
    return seeds.unionByName(distinct).withColumn("_first", F.when(F.col("_seed"), 0).otherwise(1))


ORDER = ["_first", "batch_id", "changed_at", "change_id"]


def _presence_op() -> Column:
    return F.when(F.col("op").isin("I", "D"), F.col("op"))


def _scan_in_segments(rows: DataFrame, partitions: int | None) -> DataFrame:
    """Presence and value before each change.

    Rows are range-partitioned on (key, order), so a large key is cut into consecutive
    segments in several partitions. Each segment is scanned locally; a summary per
    (segment, key) - its last I/D and last value - is carried forward with a window over
    the key's segments (at most one row per partition) and joined back.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    cols = [F.col("key")] + [F.col(c) for c in ORDER]
    pinned = ((rows.repartitionByRange(partitions, *cols) if partitions else rows.repartitionByRange(*cols)).sortWithinPartitions(*cols)
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    local = Window.partitionBy("_part", "key").orderBy(*ORDER)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    through = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = (pinned
               .withColumn("_io_before", F.last(_presence_op(), ignorenulls=True).over(before))
               .withColumn("_io_through", F.last(_presence_op(), ignorenulls=True).over(through))
               .withColumn("_prev_value", F.lag("value").over(local))
               .withColumn("_seg_first", F.row_number().over(local) == 1))
    seq = [F.col(c) for c in ORDER]
    segments = pinned.groupBy("_part", "key").agg(
        F.max(F.when(_presence_op().isNotNull(), F.struct(*seq, _presence_op().alias("io")))).alias("_io"),
        F.max(F.struct(*seq, F.col("value").alias("value"))).alias("_last"))
    by_segment = Window.partitionBy("key").orderBy("_part")
    carries = segments.select(
        "_part", "key",
        F.last(F.col("_io.io"), ignorenulls=True).over(by_segment.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry_io"),
        F.lag(F.col("_last.value")).over(by_segment).alias("_carry_value"))
    joined = scanned.join(carries, ["_part", "key"])
    return (joined
            .withColumn("present_before",
                        F.coalesce(F.coalesce("_io_before", "_carry_io") == "I", F.lit(False)))
            .withColumn("present_after",
                        F.coalesce(F.coalesce("_io_through", "_carry_io") == "I", F.lit(False)))
            .withColumn("_prev_value", F.when(F.col("_seg_first"), F.col("_carry_value"))
                        .otherwise(F.col("_prev_value"))))


def merge_changes(state: DataFrame | None, changes: DataFrame, partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply ``changes`` (columns of CHANGE_COLUMNS) to ``state`` (STATE_COLUMNS, or None).

    Returns ``(new_state, log)``. ``log`` has one row per distinct change with ``applied``,
    ``present_before``, ``old_value`` (the key's value just before the change when present) and
    ``reason`` ('update_missing' / 'delete_missing' for ignored changes).
    """
    rows = _scan_in_segments(_change_rows(state, changes), partitions)
    op = F.col("op")
    rows = (rows
            .withColumn("old_value", F.when(F.col("present_before"), F.col("_prev_value")))
            .withColumn("applied", (op == "I") | (op.isin("U", "D") & F.col("present_before")))
            .withColumn("reason", F.when(~F.col("applied") & (op == "U"), F.lit("update_missing"))
                        .when(~F.col("applied") & (op == "D"), F.lit("delete_missing"))))
    last = F.max(F.struct(*[F.col(c) for c in ORDER], "present_after", "value",
                          F.col("changed_at").alias("at"), F.col("changed_by").alias("by"))).alias("_last")
    final = rows.groupBy("key").agg(last)
    new_state = final.where(F.col("_last.present_after")).select(
        "key", F.col("_last.value").alias("value"), F.col("_last.at").alias("updated_at"),
        F.col("_last.by").alias("updated_by"))
    log = rows.where(~F.col("_seed")).select(*CHANGE_COLUMNS, "applied", "present_before", "old_value", "reason")
    return new_state, log
