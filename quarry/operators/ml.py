"""Machine-learning helpers on ``pyspark.ml``: repeatable splits, class balance and metrics."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.numbering import number_rows


def hash_split(df: DataFrame, key: str, train_fraction: float, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete (train, test) split by a seeded hash of ``key``.

    ``randomSplit`` depends on partitioning and row order; a key hash gives the same split on
    any cluster layout and reruns.
    """
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    marked = df.withColumn("_u", unit)
    return (marked.where(F.col("_u") < train_fraction).drop("_u"),
            marked.where(F.col("_u") >= train_fraction).drop("_u"))


def short_ids(df: DataFrame, column: str) -> DataFrame:
    """``column`` as 32-bit ids, which is all that ALS takes.

    Ids that fit stay as they are. If any does not, all are replaced by consecutive numbers in their order.
    """
    if not df.where(~F.col(column).between(-2 ** 31, 2 ** 31 - 1)).isEmpty():
        numbers = number_rows(df.select(column).distinct(), [column], name="_short")
        df = df.join(numbers, column).withColumn(column, F.col("_short")).drop("_short")
    return df.withColumn(column, F.col(column).cast("int"))


def balance_classes(df: DataFrame, label: str, key: str, seed: int = 42) -> DataFrame:
    """All positive rows and exactly min(positives, negatives) negatives, chosen repeatably.

    Negatives are numbered in a seeded hash order by a distributed sort and cut at the
    positive count, so the choice does not depend on partitioning.
    """
    positives = df.where(F.col(label) == 1)
    negatives = df.where(F.col(label) != 1)
    n_pos = positives.agg(F.count(F.lit(1))).scalar()
    ordered = number_rows(negatives.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key))),
                          [F.col("_h"), F.col(key)], name="_n")
    chosen = ordered.where(F.col("_n") <= n_pos).drop("_h", "_n")
    return positives.unionByName(chosen)


def area_under_roc(scored: DataFrame, label: str = "label", raw: str = "rawPrediction") -> float:
    """Area under the ROC curve of scored rows (label and raw prediction columns)."""
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=raw, metricName="areaUnderROC") \
        .evaluate(scored)


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One-row frame with the share of rows whose prediction equals the label."""
    return scored.agg(F.avg((F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double"))
                      .alias("accuracy"))
