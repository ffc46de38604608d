"""Notification records for keys seen for the first time, appended to an outbox table.

Each micro-batch keeps the earliest arriving row of every key, drops keys already in the
committed outbox of earlier epochs, and writes the rest as one attempt of its epoch. The outbox
lies in hash buckets of the key, of which a micro-batch reads those its own keys fall in. Every key
gets exactly one committed record across restarts. Nothing is sent anywhere: delivery reads
the outbox.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.versions import first_version
from quarry.sources.keyed import read_units, touched_buckets, write_keyed
from quarry.sources.storage import commit, committed, new_attempt


def outbox_batch(spark: SparkSession, batch: DataFrame, base: str, key: str, arrival: str,
                 render: Callable[[DataFrame], DataFrame], epoch: int) -> None:
    """Append one micro-batch's first-seen keys to the outbox and commit them."""
    firsts = first_version(batch, key, arrival)
    units = committed(spark, base, "epoch", below=epoch)
    earlier = read_units(spark, base, "outbox", "epoch", units, touched_buckets(firsts, key)) if units else None
    if earlier is not None:
        firsts = firsts.join(earlier.select(key), key, "left_anti")
    attempt = new_attempt()
    write_keyed(render(firsts), base, "outbox", key, "epoch", epoch, attempt)
    commit(spark, base, "epoch", epoch, attempt)


def start_outbox(stream: DataFrame, base: str, key: str, arrival: str,
                 render: Callable[[DataFrame], DataFrame], checkpoint: str) -> StreamingQuery:
    """Start the outbox stream over every available input (``availableNow``)."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        outbox_batch(spark, batch, base, key, arrival, render, epoch)

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_outbox(spark: SparkSession, base: str) -> DataFrame | None:
    """The committed outbox records."""
    return read_units(spark, base, "outbox", "epoch", committed(spark, base, "epoch"))


def order_message(order_id: Column, user_id: Column) -> Column:
    """'New order <id> from user <id>' with the ids in plain digits."""
    return F.concat(F.lit("New order "), order_id.cast("string"), F.lit(" from user "), user_id.cast("string"))
