"""Runs of equal rows in one order over a whole table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import quarry
from quarry.session import ensure_checkpoint_dir, ship_package


def _collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with equal ``low`` and ``high`` in one sorted partition: position and length."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        low, high = (batch.column(c).to_numpy() for c in ("low", "high"))
        starts = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (high[1:] != high[:-1])]))
        ends = np.concatenate([starts[1:], [len(low)]]) - 1
        merged = {"last": batch.column("last").take(pa.array(ends)),
                  "length": pa.array(np.add.reduceat(batch.column("length").to_numpy(), starts))}
        # The schema stays that of the input, so that the held run and the next batch fit together.
        runs = pa.RecordBatch.from_arrays([merged.get(c, batch.column(c).take(pa.array(starts))) for c in batch.schema.names], schema=batch.schema)
        # The last run may go on in the next batch.
        yield runs.slice(0, runs.num_rows - 1)
        held = runs.slice(runs.num_rows - 1)
    if held is not None:
        yield held


def equal_runs(df: DataFrame, order: str, same: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """The longest stretches of consecutive rows that agree in all columns of ``same``.

    Rows are taken by ``order``, whose values are unique; two nulls agree. Returns one row per run:
    ``first`` and ``last`` value of ``order``, ``length`` and the columns ``carry`` (of ``same``).

    Only a 128-bit digest of the compared columns is moved, once, into sorted ranges. Runs are
    collapsed within each range. A run can go on in the next range, so the outermost runs of all
    ranges, two at most for each, are put together in the end.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark, quarry)
    compared = [F.col(c) for c in same] + [F.col(c).isNull() for c in same]
    rows = df.select(F.col(order).alias("first"), F.col(order).alias("last"), F.lit(1).cast("long").alias("length"), *carry,
                     F.xxhash64(F.lit(1), *compared).alias("low"), F.xxhash64(F.lit(2), *compared).alias("high"))
    ranged = rows.repartitionByRange("first").sortWithinPartitions("first")
    runs = ranged.mapInArrow(_collapse, ranged.schema).withColumn("_part", F.spark_partition_id()).checkpoint()

    ends = runs.groupBy("_part").agg(F.min("first").alias("_low"), F.max("first").alias("_high"))
    outer = F.col("first").isin(F.col("_low"), F.col("_high"))
    marked = runs.join(F.broadcast(ends), "_part")  # one row per range
    across = Window.orderBy("first")
    goes_on = ((F.lag("low").over(across) == F.col("low")) & (F.lag("high").over(across) == F.col("high"))
               & (F.lag("_part").over(across) != F.col("_part")))
    edges = (marked.where(outer).withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
             .withColumn("_run", F.sum("_new").over(across)))
    joined = edges.groupBy("_run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("length").alias("length"),
                                       *[F.first(c).alias(c) for c in carry])
    columns = ["first", "last", "length", *carry]
    return marked.where(~outer).select(*columns).union(joined.select(*columns))
