"""Pairs of items that occur together in a group (for example meals ordered by one user).

Emitting every pair inside every group would blow up on a group holding many items. Instead
each group's distinct items are gathered into one array (a group's items are bounded by the
item table), and each Arrow batch of groups is turned into a co-occurrence matrix X^T X with
NumPy, where X is the batch's group-by-item incidence matrix. Only the non-zero upper-triangle
cells leave the batch, and Spark adds them up across batches with a partial aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import quarry
from quarry.session import ship_package


def _pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        items_per_group = batch["items"]
        lengths = items_per_group.map(len).to_numpy()
        if len(lengths) == 0 or lengths.sum() == 0:
            continue
        flat = np.concatenate([np.asarray(x, dtype=np.int64) for x in items_per_group if len(x)])
        groups = np.repeat(np.arange(len(lengths)), lengths)
        ids, cols = np.unique(flat, return_inverse=True)
        incidence = np.zeros((len(lengths), len(ids)), dtype=np.float32)
        incidence[groups, cols] = 1.0
        gram = incidence.T @ incidence
        a, b = np.triu_indices(len(ids), k=1)
        counts = gram[a, b]
        keep = counts > 0
        yield pd.DataFrame({"item_a": ids[a[keep]], "item_b": ids[b[keep]],
                            "groups": counts[keep].astype(np.int64)})


def co_occurring_pairs(df: DataFrame, group: str, item: str) -> DataFrame:
    """Unordered pairs (item_a < item_b) held by at least one group, with the number of groups."""
    ship_package(df.sparkSession, quarry)
    sets = (df.where(F.col(item).isNotNull()).groupBy(group)
            .agg(F.collect_set(F.col(item).cast("long")).alias("items"))
            .where(F.size("items") >= 2).select("items"))
    partial = sets.mapInPandas(_pair_counts, "item_a long, item_b long, groups long")
    return partial.groupBy("item_a", "item_b").agg(F.sum("groups").alias("groups"))
