"""Links between texts that share nearly all word shingles, by vertical partitioning.

A text is the set of its distinct word shingles; two texts are linked when the shared shingles make
up at least ``percent`` of all shingles of both. Shingles are ordered by their hash, and that
global order is cut into fragments, so each set falls into one segment per fragment.

*Candidates.* A set of n shingles and its partner differ in at most ``n * (100 - percent) / percent``
shingles. With more fragments than that, the two sets have some segment in common entirely. Equal
segments therefore lead to every partner, while a passage that many texts share hardly ever fills
a segment alone. Sets of similar size share a *level*, which fixes the number of fragments.

*Counting.* Sets joined by equal segments form a group. Within a group the overlap of two sets is
counted fragment by fragment and summed per pair. Large groups are dealt out as pairs of blocks.
Only a spanning forest of the links leaves a task.

Equal sets are merged before the search, so a group of copies costs one entry. Sets and shingles are
told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, stars
from quarry.llm.hashing import LOWER, WordHashes, mix, run_hashes
from quarry.llm.workers import map_batches
from quarry.session import ensure_checkpoint_dir

SHINGLE, PERCENT = 3, 90
# Shingles of a block of sets, and shared shingles counted at once.
BLOCK, COUNTED = 250_000, 4_000_000


def shingle_set(text: str | None, memory: WordHashes, shingle: int = SHINGLE) -> np.ndarray:
    """Ascending hashes of the distinct shingles; a shorter text is one shingle, no words are none."""
    words = memory.array((text or "").encode("utf-8", "replace").translate(LOWER).split())
    return np.unique(run_hashes(words, min(shingle, len(words)))) if len(words) else words


def levels(percent: int, largest: int) -> list[int]:
    """First sizes of the levels up to ``largest``."""
    found = [1]
    while found[-1] <= largest:
        found.append(max(found[-1] + 1, found[-1] * 5 // 4))
    return found


def _cuts(hashes: np.ndarray, fragments: int) -> np.ndarray:
    """Where each fragment of the global order starts in ascending ``hashes``, and their end."""
    width = 2 ** 64 // fragments
    inner = np.arange(1, fragments, dtype=np.uint64) * np.uint64(width)
    return np.concatenate([[0], np.searchsorted(hashes, inner), [len(hashes)]])


def segment_hashes(hashes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Numbers of which two linked sets that differ have at least one in common."""
    size, bounds = len(hashes), levels(percent, len(hashes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
    found = []
    for first, following in zip(bounds, bounds[1:]):
        # The smaller of two partners lies in this level.
        if first > size or 100 * (following - 1) < percent * size:
            continue
        most = (following - 1) * (100 - percent) // percent
        if not most:
            continue
        fragments = most + 1 + most // 8
        cuts = _cuts(hashes, fragments)
        filled = np.diff(cuts) > 0
        if (~filled).sum() < fragments - most:
            # One of the segments in common has shingles, so empty ones need no entry.
            chosen = filled.nonzero()[0]
        else:
            chosen = np.arange(fragments)
        place = chosen.astype(np.uint64) + np.uint64(first << 32)
        found.append(mix(sums[cuts[chosen + 1]] - sums[cuts[chosen]] + mix(place)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def document_sets(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``set_id`` (null for the empty set) and ``segments`` of every row."""
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordHashes()
        for batch in batches:
            sizes, names, parts = [], [], []
            for text in batch.column("text"):
                hashes = shingle_set(text.as_py(), memory, shingle)
                sizes.append(len(hashes))
                names.append(int(mix(mix(hashes).sum(keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0]) if len(hashes) else None)
                parts.append(segment_hashes(hashes, percent).view(np.int64))
            ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
            values = np.concatenate(parts) if parts else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                names=["doc_id", "text_key", "n_shingles", "set_id", "segments"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.md5("text").alias("text_key"), "text")
    return map_batches(texts, step, "doc_id long, text_key string, n_shingles long, set_id long, segments array<long>")


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between sets with an equal segment; the rows come sorted by it."""
    last = np.empty((2, 0), np.int64)
    for batch in batches:
        segment, name = (np.concatenate([last[k], batch.column(k).to_numpy()]) for k in (0, 1))
        same = (segment[1:] == segment[:-1]).nonzero()[0]
        a, b = stars(name[same], name[same + 1])
        last = np.stack([segment[-1:], name[-1:]])
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start`` to ``start + length - 1``, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def linked_sets(sets: list[np.ndarray], split: int = 0, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Places of the linked pairs among ``sets``, or between the first ``split`` and the others.

    The hash order is cut into fragments with a bounded number of shared shingles each; the overlaps
    counted in every fragment are added up per pair.
    """
    size = np.array([len(s) for s in sets])
    hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    end = np.repeat(np.concatenate([first[1:], [len(hashes)]]), np.diff(np.concatenate([first, [len(hashes)]])))
    # Each entry meets the holders of its shingle from ``begin`` on: every pair once.
    begin = np.arange(1, len(hashes) + 1)
    if split:
        ahead = np.add.reduceat(owner < split, first)
        begin = np.where(owner < split, np.repeat(first + ahead, np.diff(np.concatenate([first, [len(hashes)]]))), end)
    meets = end - begin
    entries = meets.nonzero()[0]
    entries = entries[np.argsort(owner[entries], kind="stable")]
    rows = max(1, COUNTED // len(sets))
    found = []
    for row in range(0, len(sets), rows):
        part = np.sort(entries[slice(*np.searchsorted(owner[entries], [row, row + rows]))])
        overlap = np.zeros(rows * len(sets), np.int64)
        through = np.cumsum(meets[part])
        fragments = np.searchsorted(through, np.arange(COUNTED, through[-1], COUNTED)) if len(part) else []
        for piece in np.split(part, fragments):
            others = owner[_ranges(begin[piece], meets[piece])]
            overlap += np.bincount(np.repeat((owner[piece] - row) * len(sets), meets[piece]) + others, minlength=len(overlap))
        cell = overlap.nonzero()[0]
        a, b, both = cell // len(sets) + row, cell % len(sets), overlap[cell]
        near = 100 * both >= percent * (size[a] + size[b] - both)
        found.append(np.stack([a[near], b[near]]))
    return tuple(np.concatenate(found, axis=1))


def _links(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each cell; the rows come sorted by cell, side and set."""
    def emit(names: list[int], sides: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        a, b = linked_sets(sets, sum(side == 0 for side in sides) % len(sides), percent) if len(sets) > 1 else ([], [])
        name = np.array(names, np.int64)
        a, b = stars(name[a], name[b]) if len(a) else (name[:0], name[:0])
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    cell, names, sides, sets = None, [], [], []
    for batch in batches:
        for *place, side, name, hashes in zip(*(batch.column(k).to_pylist() for k in range(6))):
            if place != cell:
                if names:
                    yield emit(names, sides, sets)
                cell, names, sides, sets = place, [], [], []
            if not names or name != names[-1]:
                names.append(name)
                sides.append(side)
                sets.append(np.frombuffer(hashes, np.uint64))
    if names:
        yield emit(names, sides, sets)


def _sets_again(docs: DataFrame, shingle: int) -> DataFrame:
    """``docs`` with ``hashes``, the bytes of the set of each text, in place of the text."""
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), memory, shingle).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sets, pa.binary())], names=[*batch.schema.names[1:], "hashes"])

    rest = docs.drop("text")
    return map_batches(docs.select("text", *rest.columns), step, ", ".join(f"{c} {t}" for c, t in rest.dtypes) + ", hashes binary")


def shingle_components(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own included. Null
    and empty texts have no shingles and no links: their component is their own id. Rows with
    equal texts are linked; null ids never name a component that has another id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = document_sets(docs, shingle, percent).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("first")
    sets = (rows.where("set_id is not null").groupBy("set_id")
            .agg(first, F.first("n_shingles").alias("n_shingles")).checkpoint())

    entries = rows.where(F.size("segments") > 0).groupBy("set_id").agg(F.first("segments").alias("segments"))
    entries = entries.select(F.explode("segments").alias("segment"), "set_id")
    near = map_batches(entries.repartition("segment").sortWithinPartitions("segment"), _neighbours, "a long, b long")
    nodes = connected_components(near)
    members = nodes.union(nodes.select("root", "root").distinct()).toDF("set_id", "group").join(sets, "set_id")
    totals = members.groupBy("group").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    members = members.join(totals, "group").select("first.*", "set_id", "group", "blocks")

    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), F.md5("text").alias("_key"), "text")
    texts = (texts.join(members, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key")))
             .select("text", "set_id", "group", "blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    cells = (_sets_again(texts, shingle).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     (F.col("block") > F.col("other")).cast("int").alias("side"), "set_id", "hashes"))
    cells = cells.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "side", "set_id")
    roots = connected_components(map_batches(cells, lambda batches: _links(batches, percent), "a long, b long"))

    named = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = named.groupBy("root").agg(F.min("first.doc_id").alias("component_id"))
    named = named.join(least, "root").select("set_id", "component_id")
    return (rows.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
