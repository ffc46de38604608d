"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits; a bit is 1 when it is set in over half of the hashes of the text's word
shingles. Fingerprints that differ in at most ``radius`` bits are linked. The links are found
through ``2 ** (radius + 1) - 1`` bit masks: every bit position carries a non-zero binary vector
of ``radius + 1`` places, and mask v keeps the positions whose vector has an odd product with v.
Any ``radius`` positions have some v that is orthogonal to all their vectors, so two fingerprints
within the radius agree under that mask: no link can be missed.

Equal fingerprints are merged before the search, so a group of copies costs one entry. Within the
entries that agree under a mask, only a spanning forest of the links leaves the task.

Null and empty texts have the fingerprint zero and are linked like any other. A component is named
by its smallest ``doc_id``; null ids never name one, unless it has no other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, stars
from quarry.llm.workers import map_batches
from quarry.session import ensure_checkpoint_dir

SHINGLE, RADIUS, SEED = 4, 4, 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Entries compared at once; larger sets are first split by further masks.
BLOCK = 2048
CHUNK = 65536


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of a text as an unsigned number."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, CHUNK):
        spans = zip(starts[at:min(n, at + CHUNK)].tolist(), last[at:at + CHUNK].tolist())
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_key`` (MD5 of the text) and ``fingerprint`` (signed long) of every row."""
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text, shingle) for text in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(found.view(np.int64))],
                                             names=["doc_id", "text_key", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.md5("text").alias("text_key"), "text")
    return map_batches(texts, step, "doc_id long, text_key string, fingerprint long")


def covering_masks(radius: int = RADIUS, turn: int = 0) -> list[int]:
    """Masks under which any two fingerprints within ``radius`` bits agree at least once.

    Vectors are dealt out to the bit positions evenly; ``turn`` deals them in another order.
    """
    vectors = 2 ** (radius + 1) - 1
    order = np.random.default_rng(turn).permutation(64)
    vector = {int(bit): 1 + i % vectors for i, bit in enumerate(order)}
    return [sum(1 << bit for bit, v in vector.items() if (v & mask).bit_count() % 2) for mask in range(1, vectors + 1)]


def close_pairs(prints: np.ndarray, radius: int, turn: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all of ``prints`` (distinct, unsigned) which differ in at most ``radius`` bits."""
    if len(prints) <= BLOCK or turn > 3:
        parts = []
        for at in range(0, len(prints), 256):
            rest = prints[at:]
            near = np.bitwise_count(rest[:256, None] ^ rest[None, :]) <= radius
            i, j = np.nonzero(np.triu(near, 1))
            parts.append(stars(rest[i].view(np.int64), rest[j].view(np.int64)))
        return _joined(parts)
    parts = []
    for mask in covering_masks(radius, turn):
        key = prints & np.uint64(mask)
        order = np.argsort(key, kind="stable")
        for group in np.split(prints[order], np.flatnonzero(np.diff(key[order])) + 1):
            if len(group) > 1:
                parts.append(close_pairs(group, radius, turn + 1))
    return _joined(parts)


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return stars(np.concatenate([a for a, _ in parts]), np.concatenate([b for _, b in parts]))


def _links_in_order(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links among entries with equal ``bucket``; the rows come sorted by it."""
    def links(bucket: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        parts = []
        edges = np.flatnonzero(np.diff(bucket)) + 1
        sizes = np.diff(np.concatenate([[0], edges, [len(bucket)]]))
        large = sizes > 64
        for start, size in zip((np.cumsum(sizes) - sizes)[large], sizes[large]):
            parts.append(close_pairs(np.unique(prints[start:start + size]), radius))
        open_rows = np.flatnonzero(~np.repeat(large, sizes))
        # small buckets all together: each row against the one 1, 2, ... places on
        step = 1
        while len(open_rows):
            open_rows = open_rows[open_rows + step < len(bucket)]
            open_rows = open_rows[bucket[open_rows] == bucket[open_rows + step]]
            near = open_rows[np.bitwise_count(prints[open_rows] ^ prints[open_rows + step]) <= radius]
            parts.append((prints[near].view(np.int64), prints[near + step].view(np.int64)))
            step += 1
        a, b = _joined(parts)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    bucket, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        bucket = np.concatenate([bucket, batch.column("bucket").to_numpy()])
        prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
        whole = int(np.searchsorted(bucket == bucket[-1], True)) if len(bucket) else 0
        if whole >= 200_000:
            yield links(bucket[:whole], prints[:whole])
            bucket, prints = bucket[whole:], prints[whole:]
    if len(bucket):
        yield links(bucket, prints)


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` whose components are those of all pairs of fingerprints within ``radius`` bits.

    ``prints`` has one column ``fingerprint`` of distinct longs.
    """
    masks = F.array(*(F.lit(m - 2 ** 64 if m >= 2 ** 63 else m) for m in covering_masks(radius)))
    entries = (prints.select("fingerprint", F.posexplode(masks).alias("table", "mask"))
               .select(F.xxhash64("table", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket"), "fingerprint"))
    return map_batches(entries.repartition("bucket").sortWithinPartitions("bucket"),
                       lambda batches: _links_in_order(batches, radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, ``text_key`` and ``root`` of every row.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own included;
    ``root`` tells components apart even where no row has an id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected_components(fingerprint_links(prints.select("fingerprint"), radius))
    named = (prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("root", F.coalesce("root", "fingerprint")))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = named.join(least, "root").select("fingerprint", "component_id", "root")
    return (rows.join(named, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "text_key", "root"))


def keep_one_each(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each component: that of the smallest ``doc_id``, then text hash.

    Of rows with equal id and text one stays. Rows without an id stay only where their component
    has no id at all.
    """
    found = near_duplicates(docs, shingle, radius).withColumn("text_key", F.coalesce("text_key", F.lit("")))
    kept = (found.groupBy("root")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
            .select(F.col("first.doc_id").alias("_kept_id"), F.col("first.text_key").alias("_kept_key")))
    key = F.coalesce(F.md5("text"), F.lit(""))
    return (docs.withColumn("_key", key)
            .join(kept, F.col("doc_id").cast("long").eqNullSafe(F.col("_kept_id")) & (F.col("_key") == F.col("_kept_key")), "left_semi")
            .dropDuplicates(["doc_id", "_key"]).drop("_key"))
