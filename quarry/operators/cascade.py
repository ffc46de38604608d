"""Deletes that follow references from table to table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.storage import write_split


@dataclass(frozen=True)
class Child:
    """A table whose column ``refers`` holds the key of the table before it in the chain.

    ``key`` is its own key, to which the next table refers; the last table needs none.
    """

    name: str
    rows: DataFrame
    refers: str
    key: str | None = None


def delete_cascade(parent: DataFrame, key: str, where: Column, children: Sequence[Child], folder: str) -> DataFrame:
    """Delete the rows of ``parent`` that pass ``where``, and all that refers to them, level by level.

    Returns one row per deleted parent row: its key and, for each child, ``<name>_deleted``, the
    number of its rows deleted with it. References that are null or lead nowhere are kept. A child
    row that refers to a key held by several deleted rows goes once, with the smallest parent key.

    Every table is joined and written once. The remaining rows are stored in
    ``<folder>/<table>/passed=true``, the deleted ones beside them in ``passed=false`` with
    ``deleted_with``, the parent key that they went with; the parent's folder is ``parent``.
    """
    _, gone = write_split(parent, f"{folder}/parent", ~F.coalesce(where, F.lit(False)))
    deleted = gone.select(key)
    keys = deleted.select(F.col(key).alias("_key"), F.col(key).alias("deleted_with"))
    for child in children:
        keys = keys.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.min("deleted_with").alias("deleted_with"))
        marked = child.rows.join(keys, child.rows[child.refers] == keys["_key"], "left").drop("_key")
        _, gone = write_split(marked, f"{folder}/{child.name}", F.col("deleted_with").isNull())
        counts = gone.groupBy("deleted_with").agg(F.count(F.lit(1)).alias("_n"))
        deleted = (deleted.join(counts, deleted[key] == counts["deleted_with"], "left")
                   .withColumn(f"{child.name}_deleted", F.coalesce("_n", F.lit(0).cast("long"))).drop("deleted_with", "_n"))
        if child.key:
            keys = gone.select(F.col(child.key).alias("_key"), "deleted_with")
    return deleted
