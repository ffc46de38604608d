"""Constraint checks that return the violating rows instead of refusing writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(columns: Sequence[str]) -> Column:
    """128 bits that stand for the values of ``columns``: equal for equal rows, nulls included."""
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return F.struct(*[F.xxhash64(F.lit(seed), *values).alias(f"d{seed}") for seed in (1, 2)])


def key_violations(df: DataFrame, key: str, version: str | None = None) -> DataFrame:
    """Key values held by more than one row, plus one row for null keys if there are any.

    ``rows`` counts the rows holding the value, ``versions`` the distinct ``version`` values
    among them and ``exact_repeats`` the rows that repeat another row entirely. Nulls never pair
    with each other: they are reported together only because a key may not be null.

    Exact repeats are collapsed first, with their counts, in an aggregate that combines on the
    map side, so a row replayed many times moves once; the per-key aggregate then needs at
    most one distinct count. Rows are compared, and moved, as digests.
    """
    kept = list(dict.fromkeys([key, *([version] if version else [])]))
    full = df.select(*kept, row_digest(df.columns).alias("_row")).groupBy(*kept, "_row").agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").alias("rows")]
    if version:
        aggs.append(F.count_distinct(version).alias("versions"))
    aggs.append((F.sum("_n") - F.count(F.lit(1))).alias("exact_repeats"))
    grouped = full.groupBy(key).agg(*aggs)
    return grouped.where(F.col(key).isNull() | (F.col("rows") > 1))


def unique_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Value tuples appearing more than once among rows whose key columns are all non-null."""
    present = df.dropna(subset=list(columns))
    return present.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-null key has no parent row (a null key passes)."""
    parent_keys = parent.select(F.col(parent_key or key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return child.where(F.col(key).isNotNull()).join(parent_keys, key, "left_anti")


def fixed_digits_violations(df: DataFrame, column: str, length: int) -> DataFrame:
    """Rows whose non-null text breaks a domain of exactly ``length`` ASCII digits, with a reason."""
    c = F.col(column)
    reason = (F.when(F.length(c) != length, F.lit("length"))
              .when(~c.rlike(f"^[0-9]{{{length}}}$"), F.lit("not_digits")))
    return df.where(c.isNotNull()).withColumn("reason", reason).where(F.col("reason").isNotNull())
