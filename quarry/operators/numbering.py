"""Consecutive row numbers over a whole data set, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the data is
range-partitioned on the sort key (ties broken by the remaining key columns, so one hot value
can still spread over several partitions), sorted inside each partition, pinned with a reliable
checkpoint so both passes see the same partitions, and numbered as
``offset of its partition + position inside the partition``. The only data brought together
is one row per partition, whose count is set by configuration.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def _as_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "row_no",
                start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... in the order given by ``order``.

    The order should be total (end it with a unique column); otherwise tied rows are numbered
    in an arbitrary but gapless way.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = _as_columns(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *cols)
              .sortWithinPartitions(*cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    pinned = ranged.checkpoint(eager=True)
    sizes = pinned.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_mono").alias("_first"))
    # One row per partition: a bounded table, so the unpartitioned running sum is cheap.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    numbered = pinned.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    return (numbered
            .withColumn(name, F.lit(start) + F.col("_offset") + (F.col("_mono") - F.col("_first")))
            .drop("_part", "_mono", "_first", "_offset"))


def continue_numbering(new_rows: DataFrame, order: Sequence[Column | str], previous_max: Column | int,
                       name: str = "row_no") -> DataFrame:
    """Number a new batch after an earlier one: the first new row gets ``previous_max + 1``."""
    numbered = number_rows(new_rows, order, name=name, start=0)
    base = previous_max if isinstance(previous_max, Column) else F.lit(previous_max)
    return numbered.withColumn(name, F.col(name) + base + F.lit(1))


def running_counts(df: DataFrame, value: Column | str) -> DataFrame:
    """``value``, ``n`` and ``through`` (rows up to and including it, in its order) for each distinct value.

    ``value`` is a column name or an ordered column such as ``F.desc("x")``. Counts are summed
    within range partitions, and the partitions' totals carried over them.
    """
    name = value if isinstance(value, str) else "value"
    order = F.col(value) if isinstance(value, str) else value
    ensure_checkpoint_dir(df.sparkSession)
    counts = (df.groupBy(name).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(order)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    before = counts.groupBy("_part").agg(F.sum("n").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_before"))
    inside = F.sum("n").over(Window.partitionBy("_part").orderBy(order))
    return (counts.withColumn("_inside", inside).join(F.broadcast(before), "_part")
            .select(name, "n", (F.col("_before") + F.col("_inside")).alias("through")))


def top_fraction(df: DataFrame, value: str, tiebreak: str, fraction: Fraction | float, name: str = "position") -> DataFrame:
    """The first ceil(n * fraction) rows by ``value`` descending, then ``tiebreak`` ascending,
    numbered 1, 2, ... in that order (n = rows of ``df``; nulls come last).

    The lowest value of the cut follows from the counts of the distinct values; only the rows from
    there up are sorted and numbered.
    """
    ensure_checkpoint_dir(df.sparkSession)
    pinned = df.checkpoint(eager=True)
    share = Fraction(str(fraction)) if isinstance(fraction, float) else Fraction(fraction)
    need = math.ceil(pinned.count() * share)
    counts = running_counts(pinned.select(F.col(value).alias("value")), F.desc("value"))
    lowest = counts.where(F.col("through") >= need).orderBy("through").select("value").first()
    kept = pinned if lowest is None or lowest.value is None else pinned.where(F.col(value) >= F.lit(lowest.value))
    return number_rows(kept, [F.col(value).desc(), F.col(tiebreak).asc()], name=name).where(F.col(name) <= need)
