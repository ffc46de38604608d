"""Whitening of embeddings with a covariance weighted by multiplicity.

Vectors are put on an integer grid first, so that sums are exact and equal vectors can be told.
Identical grid vectors are then grouped, and everything costly happens once per distinct vector:
the covariance is one weighted matrix product over centred distinct vectors, with the number of
copies (or one) as the weight, and each distinct vector is projected once. The rows take their
projections back by a join.

What reaches Spark's driver is bounded by the square of the vectors' length: the sums, the
covariance and its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.workers import map_batches

GRID, SHIFT = 64, 1_000_000
COMPONENTS = 32
# Larger entries have no exact place on the grid.
LARGEST = 2.0 ** 40


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``x`` (floor(64 c) + 1,000,000 for each entry c) and ``key`` (128 bits of ``x``).

    Vectors that are null or empty, or hold entries that are null, not finite or beyond 2 ** 40,
    are left out.
    """
    entries = F.transform("embedding", lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))) & (F.size("embedding") > 0)
    x = F.transform(entries, lambda c: F.floor(c * GRID) + SHIFT)
    return (vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"))
            .withColumn("key", F.struct(F.xxhash64("x"), F.xxhash64(F.lit(1), "x"))))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _weighted_products(distinct: DataFrame, total: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Mean over the fit list of the products of the centred vectors' coordinates in ``basis``."""
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((basis.shape[1], basis.shape[1]))
        for batch in batches:
            if batch.num_rows:
                at = (total * _matrix(batch.column("x")) - sums) / total @ basis
                products += (at * batch.column("weight").to_numpy()[:, None]).T @ at
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(products.size)), pa.array(products.ravel())], names=["cell", "part"])

    parts = map_batches(distinct.select("x", "weight"), step, "cell long, part double")
    cells = parts.groupBy("cell").agg(F.sum("part").alias("part")).toPandas().sort_values("cell")["part"].to_numpy()
    return cells.reshape(basis.shape[1], basis.shape[1]) / total


def whiten(vectors: DataFrame, folder: str, components: int = COMPONENTS, count_copies: bool = True) -> DataFrame:
    """Each usable row of ``vectors`` (``vec_id``, ``embedding``) with its whitened coordinates.

    The fit list holds every usable vector, or with ``count_copies=False`` every distinct one
    once. Returns ``vec_id``, ``n`` (length of the fit list), ``deviation`` (squared distance of
    n times the grid vector from the sum of the list, exact), ``whitened`` and ``explained``
    (arrays over the components, strongest first) and ``identity_error`` (largest difference
    between the covariance of the whitened fit list and the identity).

    Only vectors of the commonest length take part (of equally common ones, the longest).
    Directions in which the fit list does not vary give no component, so a single distinct
    vector has none. Repeated ids keep one row each, and without usable vectors the result is
    empty. ``folder`` is a new shared folder for the distinct vectors.
    """
    spark = vectors.sparkSession
    rows = grid_vectors(vectors)
    weight = F.count(F.lit(1)) if count_copies else F.lit(1).cast("long")
    rows.groupBy("key", "x").agg(weight.alias("weight")).write.parquet(folder)
    distinct = spark.read.parquet(folder)
    schema = ("vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, "
              "identity_error double")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("weight").alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if common is None:
        return spark.createDataFrame([], schema)
    length, total = common.length, common.n
    distinct = distinct.where(F.size("x") == length)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = np.zeros(length, np.int64)
        for batch in batches:
            part += batch.column("weight").to_numpy() @ _matrix(batch.column("x"))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), pa.array(part)], names=["place", "part"])

    parts = map_batches(distinct.select("x", "weight"), add, "place long, part long")
    sums = parts.groupBy("place").agg(F.sum("part").alias("part")).toPandas().sort_values("place")["part"].to_numpy()

    covariance = _weighted_products(distinct, total, sums, np.eye(length))
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    values, directions = values[::-1], directions[:, ::-1]
    kept = (values > max(values[0], 0) * length * 1e-13)[:components].nonzero()[0]
    basis = directions[:, kept] / np.sqrt(values[kept])
    explained = (values[kept] / np.trace(covariance)).tolist()
    error = float(np.abs(_weighted_products(distinct, total, sums, basis) - np.eye(len(kept))).max(initial=0.0))

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = total * _matrix(batch.column("x")) - sums
            fits = length * float(np.abs(apart).max(initial=0)) ** 2 < 2.0 ** 62
            exact = apart if fits else apart.astype(object)
            deviation = [Decimal(int(d)) for d in (exact * exact).sum(axis=1)]
            at = apart / total @ basis
            offsets = np.arange(0, at.size + 1, len(kept), dtype=np.int32) if len(kept) else np.zeros(len(apart) + 1, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(deviation, pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(at.ravel()))], names=["key", "deviation", "whitened"])

    key = distinct.schema["key"].dataType.simpleString()
    placed = map_batches(distinct.select("key", "x"), project, f"key {key}, deviation decimal(38,0), whitened array<double>")
    return (rows.select("vec_id", "key").join(placed, "key")
            .select("vec_id", F.lit(total).cast("long").alias("n"), "deviation", "whitened",
                    F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error")))
