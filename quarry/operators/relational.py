"""Relational building blocks Spark has no single call for."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.numbering import number_rows


def zip_by_position(left: DataFrame, right: DataFrame, left_order: Sequence[Column | str],
                    right_order: Sequence[Column | str]) -> DataFrame:
    """Pair the n-th row of ``left`` with the n-th row of ``right`` (orders must be total)."""
    a = number_rows(left, left_order, name="_pos")
    b = number_rows(right, right_order, name="_pos")
    return a.join(b, "_pos").drop("_pos")


def anti_join_null_aware(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.key NOT IN (SELECT key FROM right)`` with SQL's null rules.

    One null key on the right empties the result. A null left key qualifies only against an empty
    right side, where every row does.
    """
    found = right.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col(key).isNull()).alias("nulls"))
    kept = left.join(right.select(key), key, "left_anti")
    return kept.where((found.select("nulls").scalar() == 0)
                      & (F.col(key).isNotNull() | (found.select("all").scalar() == 0)))


def slice_rows(df: DataFrame, order: Sequence[Column | str], first: int, last: int | None = None) -> DataFrame:
    """Rows ``first`` to ``last`` (1-based, inclusive) in the given total order."""
    numbered = number_rows(df, order, name="_pos")
    cond = F.col("_pos") >= first
    if last is not None:
        cond = cond & (F.col("_pos") <= last)
    return numbered.where(cond).drop("_pos")


def stack_tagged(frames: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Union of frames by column name, missing columns as null, each row tagged by its frame."""
    tagged = [df.withColumn(tag, F.lit(name)) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def symmetric_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows found in exactly one input, with ``side`` = 'left' or 'right'.

    One union and one aggregate; equal inputs give an empty result.
    """
    cols = a.columns
    both = a.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        b.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r")))
    flags = both.groupBy(*cols).agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    return (flags.where(F.col("_l") != F.col("_r"))
            .select(*cols, F.when(F.col("_l") == 1, "left").otherwise("right").alias("side")))


def fixed_bins(df: DataFrame, value: str, lower: int, width: int, count: int, name: str = "rows") -> DataFrame:
    """Rows per half-open bin [lower + i*width, lower + (i+1)*width), empty bins kept."""
    spark = df.sparkSession
    v = F.col(value)
    upper = lower + width * count
    idx = F.floor((v - lower) / width).cast("int")
    counted = df.where((v >= lower) & (v < upper)).groupBy(idx.alias("_i")).agg(F.count(F.lit(1)).alias(name))
    bins = spark.range(count).select(F.col("id").cast("int").alias("_i"))
    return (bins.join(counted, "_i", "left")
            .select((F.lit(lower) + F.col("_i") * width).alias("lower"),
                    (F.lit(lower) + (F.col("_i") + 1) * width).alias("upper"),
                    F.coalesce(name, F.lit(0)).alias(name)))


def change_since_start(df: DataFrame, key: str, date: str, value: str, end) -> DataFrame:
    """Per key: value at ``end`` minus value at the key's first date (keys without ``end`` drop)."""
    end_col = F.lit(end) if not isinstance(end, Column) else end
    per_key = df.groupBy(key).agg(F.min_by(value, date).alias("_first"),
                                  F.max(F.when(F.col(date) == end_col, F.col(value))).alias("_last"),
                                  F.max((F.col(date) == end_col).cast("int")).alias("_has_end"))
    return per_key.where(F.col("_has_end") == 1).select(key, (F.col("_last") - F.col("_first")).alias("change"))


def ratio_of_sums(df: DataFrame, group: Sequence[str], numerator: str, denominator: str) -> DataFrame:
    """Per group: sum(numerator) / sum(denominator) beside the overall ratio (null on zero)."""
    per_group = df.groupBy(*group).agg(F.sum(numerator).alias("_n"), F.sum(denominator).alias("_d"))
    overall = df.agg(F.try_divide(F.sum(numerator), F.sum(denominator))).scalar()
    return per_group.select(*group, F.try_divide(F.col("_n"), F.col("_d")).alias("ratio"),
                            overall.alias("overall_ratio"))
