"""Incremental upsert of arriving records into a current-version table.

A micro-batch appends the latest version of each key that it holds; nothing stored is read or
rewritten for it. Reading picks the latest version among what was appended, and now and then a
micro-batch writes the whole table anew (see ``quarry.sources.keyed``). Keeping the latest version
is idempotent, so a replayed micro-batch leaves the table as it was, and records may arrive in
any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.versions import latest_version
from quarry.sources.keyed import BUCKETS, WHOLE_EVERY, read_units, units_since_whole, write_keyed
from quarry.sources.storage import commit, new_attempt


def upsert_batch(spark: SparkSession, batch: DataFrame, target: str, key: str, version: str,
                 buckets: int, epoch: int, ties_are_copies: bool = False) -> None:
    """Append one micro-batch's latest versions, or the whole table when its turn has come."""
    units = units_since_whole(spark, target, "epoch", below=epoch)
    whole = len(units) >= WHOLE_EVERY
    if whole:
        batch = read_units(spark, target, "table", "epoch", units).select(*batch.columns).unionByName(batch)
    attempt = new_attempt()
    write_keyed(latest_version(batch, key, version, ties_are_copies), target, "table", key, "epoch", epoch, attempt, buckets)
    commit(spark, target, "epoch", epoch, attempt, whole=whole)


def start_upsert(stream: DataFrame, target: str, key: str, version: str, buckets: int = BUCKETS,
                 checkpoint: str | None = None, ties_are_copies: bool = False) -> StreamingQuery:
    """Run the upsert over every available input, then stop (``availableNow``).

    ``ties_are_copies`` is passed to ``latest_version``: set it when rows equal in key and
    version are always identical.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        upsert_batch(spark, batch, target, key, version, buckets, epoch, ties_are_copies)

    return (stream.writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint or f"{target}/_checkpoint")
            .trigger(availableNow=True).start())


def read_current(spark: SparkSession, target: str, key: str, version: str, ties_are_copies: bool = False) -> DataFrame | None:
    """The current version of every key, or None before the first record."""
    rows = read_units(spark, target, "table", "epoch", units_since_whole(spark, target, "epoch"))
    return None if rows is None else latest_version(rows.drop("epoch"), key, version, ties_are_copies)
