"""Column profiles of a table: nulls, numeric summaries, key tests."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: name, 1-based position, table rows, null rows and their share.

    One aggregate computes every count, so the table is scanned once whatever its width.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"), F.col("_rows").alias("rows"),
                     F.col(f"_n{i}").alias("nulls"),
                     F.when(F.col("_rows") > 0, F.col(f"_n{i}") / F.col("_rows")).otherwise(F.lit(0.0))
                     .alias("null_share"))
            for i, c in enumerate(df.columns)]
    return wide.select(F.inline(F.array(*rows)))


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column: non-null count, mean, sample standard deviation, min and max (doubles)."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"_c{i}"), F.avg(x).alias(f"_m{i}"), F.stddev_samp(x).alias(f"_s{i}"),
                 F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"_c{i}").alias("count"), F.col(f"_m{i}").alias("mean"),
                     F.when(F.col(f"_c{i}") >= 2, F.col(f"_s{i}")).alias("stddev"),
                     F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"))
            for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*rows)))


def candidate_keys(df: DataFrame, column_sets: Sequence[Sequence[str]]) -> DataFrame:
    """Whether each column set identifies the rows: distinct tuples against all rows.

    A tuple holding a null counts as one value. Each set is counted by itself: several distinct
    counts in one aggregate would copy every row for each set and hold all copies together.
    """
    rows = df.agg(F.count(F.lit(1)))
    counts = [df.select(*cols).distinct().agg(F.count(F.lit(1)).alias("distinct")).select(F.lit(",".join(cols)).alias("columns"), "distinct")
              for cols in column_sets]
    return (reduce(DataFrame.unionAll, counts).select("columns", rows.scalar().alias("rows"), "distinct")
            .withColumn("is_key", F.col("distinct") == F.col("rows")))


def equal_width_histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max; the last bin also holds the max.

    The two bounds come from one aggregate (two numbers fetched once), so the bin number is a
    row-level expression in exact integer arithmetic and only counts per bin are shuffled.
    When min equals max every row is in bin 1 and only that bin is returned. Empty bins are
    kept. Bins are numbered from integer values; non-integer columns are binned the same way
    in double arithmetic.
    """
    spark = df.sparkSession
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    schema = "bin int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    x = F.col(column)
    if hi == lo:
        bin_no = F.lit(1)
    else:
        bin_no = F.least(F.floor((x - F.lit(lo)) * F.lit(bins) / F.lit(hi - lo)).cast("int") + 1, F.lit(bins))
    counts = df.where(x.isNotNull()).groupBy(bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    width = float(hi - lo) / bins
    last = 1 if hi == lo else bins
    spine = spark.range(1, last + 1).select(F.col("id").cast("int").alias("bin"))
    return (spine.join(counts, "bin", "left")
            .select("bin", (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(float(lo)) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce("count", F.lit(0)).alias("count")))


def correlation_matrix(df: DataFrame, measures: Sequence[str], scale: int = 2) -> DataFrame:
    """Pearson correlations of every pair of measures, one row per measure, rounded half up.

    Each pair uses the rows where both values are present; a constant measure or fewer than
    two rows gives null instead of a division error. All pairs come from one aggregate.
    """
    aggs = []
    n = len(measures)
    for i in range(n):
        for j in range(i, n):
            a, b = F.col(measures[i]).cast("double"), F.col(measures[j]).cast("double")
            both = a.isNotNull() & b.isNotNull()
            xa, xb = F.when(both, a), F.when(both, b)
            aggs += [F.covar_samp(xa, xb).alias(f"_cov{i}_{j}"), F.stddev_samp(xa).alias(f"_sa{i}_{j}"),
                     F.stddev_samp(xb).alias(f"_sb{i}_{j}"), F.count(xa).alias(f"_n{i}_{j}")]
    wide = df.agg(*aggs)

    def corr(i: int, j: int):
        i, j = min(i, j), max(i, j)
        den = F.col(f"_sa{i}_{j}") * F.col(f"_sb{i}_{j}")
        # Clamp tiny rounding excursions past +-1; the clamp sits inside the guard because
        # least/greatest skip nulls and would turn an undefined correlation into a bound.
        value = F.when((F.col(f"_n{i}_{j}") >= 2) & (den > 0),
                       F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"_cov{i}_{j}") / den)))
        return F.round(value.cast("decimal(38,18)"), scale).cast("double")

    rows = [F.struct(F.lit(m).alias("measure"), *[corr(i, j).alias(measures[j]) for j in range(n)])
            for i, m in enumerate(measures)]
    return wide.select(F.inline(F.array(*rows)))
