"""Tables with one current row per key, kept as appended changes.

Each unit of work (a batch, a micro-batch) writes only the rows of the keys it names, sorted by
hash bucket of the key, and commits them (``quarry.sources.storage``). The current row of a key
is found among the units' rows on reading, and a unit that needs the rows of some keys asks for
their buckets, so Parquet's statistics skip most of the rest. Every ``WHOLE_EVERY`` units one writes the whole table instead, and readers start
from there, so neither the cost of a unit nor the number of files to read grows with the history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.storage import attempt_path, commits, write_attempt

BUCKETS, WHOLE_EVERY = 64, 16


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    """Hash bucket (0 .. buckets - 1) of a key column."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def touched_buckets(rows: DataFrame, key: str, buckets: int = BUCKETS) -> list[int]:
    """The buckets that the keys of ``rows`` fall in: at most ``buckets`` numbers."""
    return [r[0] for r in rows.select(bucket_of(key, buckets)).distinct().collect()]


def units_since_whole(spark: SparkSession, base: str, unit: str, below: int | None = None) -> list[tuple[int, str]]:
    """(unit, attempt) of the last unit that wrote the whole table, and of those committed after it."""
    table = commits(spark, base)
    if table is None:
        return []
    if below is not None:
        table = table.where(F.col(unit) < below)
    last = table.groupBy(unit).agg(F.max_by(F.struct("attempt", "whole"), "_order").alias("w")).select(unit, "w.*")
    start = last.where("whole").agg(F.max(unit)).first()[0]
    return sorted((r[0], r[1]) for r in (last if start is None else last.where(F.col(unit) >= start)).collect())


def read_units(spark: SparkSession, base: str, name: str, unit: str, units: Sequence[tuple[int, str]],
               wanted: Sequence[int] | None = None) -> DataFrame | None:
    """Rows of output ``name`` that the given units wrote, in the ``wanted`` buckets only; None without units."""
    if not units:
        return None
    rows = spark.read.option("basePath", f"{base}/{name}").parquet(*(attempt_path(base, name, unit, *u) for u in units))
    if wanted is not None:
        rows = rows.where(F.col("_bucket").isin(*wanted))
    return rows.drop("attempt", "_bucket").withColumn(unit, F.col(unit).cast("long"))


def write_keyed(rows: DataFrame, base: str, name: str, key: str, unit: str, value: int, attempt: str, buckets: int = BUCKETS) -> None:
    """Write the rows of one unit, sorted by bucket."""
    placed = rows.withColumn("_bucket", bucket_of(key, buckets)).hint("rebalance", "_bucket").sortWithinPartitions("_bucket")
    write_attempt(placed, base, name, unit, value, attempt)
