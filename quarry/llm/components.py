"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.workers import map_batches
from quarry.session import ensure_checkpoint_dir


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The components of the links (a, b) as one link from each node to the smallest of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(left):
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        open_links = low < high
        if not open_links.any():
            break
        left, right, low, high = left[open_links], right[open_links], low[open_links], high[open_links]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    own = root != np.arange(len(nodes))
    return nodes[own], nodes[root[own]]


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a task by stars, a million at a time."""
    def emit(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        node, root = stars(*(np.concatenate([p.column(k).to_numpy(zero_copy_only=False) for p in parts]) for k in (0, 1)))
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(root)], names=["a", "b"])

    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= 1_000_000:
            yield emit(held)
            held, rows = [], 0
    if held:
        yield emit(held)


def _state(edges: DataFrame) -> tuple:
    """Count and checksum of a set of links."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node that has a link.

    ``links`` has two long columns ``a`` and ``b``, in any order, repeats and self-links allowed;
    isolated nodes do not appear in the result. Each round hangs every node's larger neighbours,
    then its smaller ones, onto its smallest neighbour, until nothing changes. Neighbours are
    never gathered: a round takes minima and joins them back, so hubs may be of any size. Rounds
    are cut by checkpoints.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = map_batches(links.select("a", "b").where("a is not null and b is not null and a <> b"), _contract, "a long, b long")
    edges = edges.distinct().checkpoint()
    before = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        # every link now points from a node to a smaller one
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = (small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct().checkpoint())
        state = _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
