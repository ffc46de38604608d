"""Scoring texts with a probabilistic suffix tree.

The model reads a text byte by byte: words, each with a start and a stop, and a final end of text. It
predicts every byte from the longest known context, up to ``DEPTH`` bytes of the word so far; for the
first ``HEAD`` bytes of a word the context reaches back into the last ``TAIL`` bytes of the word
before, which mostly gives the language away. A context is known if it was seen ``MIN_COUNT`` times
and the bytes that follow it diverge from those after the next shorter known context, so the tree
grows with the corpus. Next-symbol distributions are smoothed with that shorter context, down to a
uniform one, so every text has a probability.

Counting runs over all training texts: first words and the junctions between them, then contexts from
the distinct ones. The tree is a stored table and never whole in one process. The most frequent
symbols, words and junctions are looked up in memory (``HELD_GRAMS``, ``FREQUENT``,
``FREQUENT_JUNCTIONS``), the others are joined by shuffle; where a score is looked up does not change it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.hashing import LOWER, mix
from quarry.llm.workers import map_batches
from quarry.session import ensure_checkpoint_dir

DEPTH, TAIL, HEAD = 6, 3, 3
MIN_COUNT = 2
MIN_DIVERGENCE = 8.0
SMOOTHING = 2.0
FREQUENT, FREQUENT_JUNCTIONS, HELD_GRAMS = 150_000, 300_000, 300_000
# White space never occurs in a word, so it can stand for the symbols between words.
START, STOP, END = "\n", " ", "\t"
LOWERED = np.frombuffer(LOWER, np.uint8)
SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LOW_BYTES = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
U = np.uint64
HELD_ENTRIES, SLICE_BYTES = 2_000_000, 4_000_000


def _bytes_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all strings with eight more before and after them, and where each string starts, then the end."""
    strings = strings.cast(pa.string()).fill_null("")
    bounds = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset:strings.offset + len(strings) + 1].astype(np.int64)
    data = np.zeros(bounds[-1] - bounds[0] + 16, np.uint8)
    if len(data) > 16:
        data[8:-8] = np.frombuffer(strings.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0] + 8


def _eight(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, the first byte lowest."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[at]


def _low(numbers: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The lowest ``size`` bytes (up to eight) of each number."""
    return numbers & LOW_BYTES[size]


def pack(strings: Sequence[str]) -> np.ndarray:
    """Strings of up to seven characters below U+0100 as numbers: a byte for each character, the length in the highest."""
    return np.array([int.from_bytes(s.encode("latin-1"), "little") | len(s) << 56 for s in strings], np.uint64)


def unpack(packed: np.ndarray) -> pa.Array:
    """The strings that ``pack`` was given."""
    sizes = (packed >> U(56)).astype(np.int64)
    data = packed.astype("<u8").view(np.uint8).reshape(-1, 8)[np.arange(8) < sizes[:, None]]
    widths = np.concatenate([[0], np.cumsum(1 + (data >= 128))])
    bounds = widths[np.concatenate([[0], np.cumsum(sizes)])].astype(np.int32)
    return pa.StringArray.from_buffers(len(packed), pa.py_buffer(bounds), pa.py_buffer(data.tobytes().decode("latin-1").encode()))


def _sums(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct key, and the sum of ``n`` over all its places."""
    if not len(keys):
        return np.zeros(0, np.int64), n
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return order[first], np.add.reduceat(n[order], first)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of keys in a sorted table, and which keys are there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class Words:
    """Words of texts (runs of anything but ASCII white space, with A-Z lowered) and the junctions between them.

    ``keys`` are 64-bit hashes of the words, ``docs`` the texts they are in. ``junctions`` has, for each word
    and then for each text's end, the last bytes of the word before, a start, and the first symbols, packed.
    """

    def __init__(self, texts: pa.Array):
        data, bounds = _bytes_of(texts)
        self.data = data = LOWERED[data]
        inside = ~SPACES[data]
        inside[:8] = inside[-8:] = False
        cut = np.zeros(len(data), bool)
        cut[bounds] = True
        before = np.concatenate([[False], inside[:-1]])
        self.starts, self.stops = np.flatnonzero(inside & (cut | ~before)), np.flatnonzero(before & (cut | ~inside))
        self.per_text = np.diff(np.searchsorted(self.starts, bounds))
        self.docs = np.repeat(np.arange(len(texts)), self.per_text)
        self.keys = self._hashes()
        self.junctions, self.junction_docs = self._junctions(), np.concatenate([self.docs, np.arange(len(texts))])

    def _hashes(self) -> np.ndarray:
        sizes = self.stops - self.starts
        keys = mix(_low(_eight(self.data, self.starts), np.minimum(sizes, 8)) ^ mix(sizes.astype(np.uint64)))
        longer, done = np.flatnonzero(sizes > 8), 8
        while len(longer) and done < 64:
            keys[longer] = mix(keys[longer] ^ _low(_eight(self.data, self.starts[longer] + done), np.minimum(sizes[longer] - done, 8)))
            done += 8
            longer = longer[sizes[longer] > done]
        for i in longer:
            keys[i] = xxhash.xxh64_intdigest(self.data[self.starts[i]:self.stops[i]])
        return keys

    def _junctions(self) -> np.ndarray:
        sizes = self.stops - self.starts
        tail_sizes = np.minimum(sizes, TAIL)
        tails = _eight(self.data, self.stops - 8) >> (8 * (8 - tail_sizes)).astype(np.uint64)
        heads = _low(_eight(self.data, self.starts), np.minimum(sizes, HEAD))
        short = sizes < HEAD
        heads[short] |= U(ord(STOP)) << (8 * sizes[short]).astype(np.uint64)
        ends = np.cumsum(self.per_text)
        filled = self.per_text > 0
        # The word before: none for a text's first word, the last one for a text's end.
        previous = np.concatenate([np.arange(len(sizes)) - 1, np.where(filled, ends - 1, -1)])
        previous[(ends - self.per_text)[filled]] = -1
        tails, tail_sizes = np.append(tails, U(0))[previous], np.append(tail_sizes, 0)[previous]
        heads = np.concatenate([heads, np.full(len(ends), ord(END), np.uint64)])
        head_sizes = np.concatenate([np.minimum(sizes + 1, HEAD), np.ones(len(ends), np.int64)])
        shift = (8 * tail_sizes).astype(np.uint64)
        return tails | U(ord(START)) << shift | heads << (shift + U(8)) | (tail_sizes + 1 + head_sizes).astype(np.uint64) << U(56)

    def spelled(self, at: np.ndarray) -> pa.Array:
        """The words at the given places as strings."""
        sizes = self.stops[at] - self.starts[at]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        data = self.data[np.repeat(self.starts[at] - bounds[:-1], sizes) + np.arange(bounds[-1])]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, with about ``SLICE_BYTES`` of text at a time."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES, "right")))
            yield batch.slice(at, upto - at)
            at = upto


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[tuple]] = {"word": [], "junction": []}

    def emit() -> Iterator[pa.RecordBatch]:
        for kind, parts in held.items():
            if parts:
                keys, n = (np.concatenate([p[i] for p in parts]) for i in range(2))
                at, n = _sums(keys, n)
                terms = pa.concat_arrays([p[2] for p in parts]).take(pa.array(at)) if kind == "word" else unpack(keys[at])
                yield pa.RecordBatch.from_arrays([pa.array([kind]).take(pa.array(np.zeros(len(n), np.int64))), terms, pa.array(n)], names=["kind", "term", "n"])
                parts.clear()

    for batch in _slices(batches):
        words = Words(batch.column("text"))
        training = batch.column("training").to_numpy(zero_copy_only=False).astype(np.int64)
        at, n = _sums(words.keys, training[words.docs])
        held["word"].append((words.keys[at], n, words.spelled(at)))
        at, n = _sums(words.junctions, training[words.junction_docs])
        held["junction"].append((words.junctions[at], n))
        if sum(len(part[0]) for parts in held.values() for part in parts) >= HELD_ENTRIES:
            yield from emit()
    yield from emit()


def count_terms(docs: DataFrame) -> DataFrame:
    """``kind`` (word or junction), ``term`` and ``n``, its count in the texts marked as ``training``.

    Terms of the other texts are listed too, with no count of their own. A junction's bytes are given
    as characters.
    """
    return map_batches(docs.select("text", "training"), _count_terms, "kind string, term string, n long").groupBy("kind", "term").agg(F.sum("n").alias("n"))


def _spelled_bytes(terms: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """``_bytes_of`` terms as the model reads them: words between a start and a stop, junctions as they are."""
    if kind == "word":
        return _bytes_of(pc.binary_join_element_wise(START, terms, STOP, ""))
    data, bounds = _bytes_of(terms)
    characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    return np.frombuffer(data.tobytes().decode().encode("latin-1"), np.uint8), characters[bounds]


def _grams(data: np.ndarray, bounds: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each symbol from ``first`` on, its term's number and the packed symbol after its longest context."""
    sizes = np.maximum(bounds[1:] - first, 0)
    terms = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(terms)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    length = np.minimum(at - bounds[terms] + 1, DEPTH + 1)
    return terms, _eight(data, at - 7) >> (8 * (8 - length)).astype(np.uint64) | length.astype(np.uint64) << U(56)


def _count_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of grams (a context and the symbol after it) from terms and their counts.

    Only the longest context of each symbol is counted there; shorter ones follow from the counts of
    the longer. Contexts of a junction that lie within its word are left to the words.
    """
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {"word": [], "junction": []}

    def emit() -> Iterator[pa.RecordBatch]:
        for kind, parts in held.items():
            if not parts:
                continue
            grams, n = (np.concatenate(p) for p in zip(*parts))
            parts.clear()
            sizes = grams >> U(56)
            shorter, shorter_n = grams[:0], n[:0]
            for size in range(DEPTH + 1, 0, -1):
                level = np.concatenate([grams[sizes == size], shorter])
                at, level_n = _sums(level, np.concatenate([n[sizes == size], shorter_n]))
                level = level[at]
                yield pa.RecordBatch.from_arrays([unpack(level), pa.array(level_n)], names=["gram", "n"])
                shorter, shorter_n = (level & LOW_BYTES[7]) >> U(8) | U(size - 1) << U(56), level_n
                if kind == "junction":
                    kept = shorter & U(255) != ord(START)
                    shorter, shorter_n = shorter[kept], shorter_n[kept]

    for batch in batches:
        for kind, parts in held.items():
            rows = batch.filter(pc.equal(batch.column("kind"), kind))
            if rows.num_rows:
                data, bounds = _spelled_bytes(rows.column("term"), kind)
                first = np.flatnonzero(data == ord(START)) + 1
                if kind == "junction":
                    first = np.where(first - bounds[:-1] > 1, first, bounds[1:])
                terms, grams = _grams(data, bounds, first)
                at, n = _sums(grams, rows.column("n").to_numpy()[terms])
                parts.append((grams[at], n))
        if sum(len(part[0]) for parts in held.values() for part in parts) >= HELD_ENTRIES:
            yield from emit()
    yield from emit()


def symbol_scores(grams: DataFrame) -> DataFrame:
    """``gram``, ``n`` and ``score``, the log10 probability of the gram's last symbol after the others.

    ``grams`` has ``gram`` and ``n``, its count in training, which may be 0. With each gram it has to
    hold those that lack its first symbols.
    """
    floor = 1 / (grams.where("length(gram) = 1 and n > 0").count() + 1)
    levels: list[DataFrame] = []
    context = Window.partitionBy("context")
    for size in range(1, DEPTH + 2):
        level = grams.where(F.length("gram") == size).select("gram", "n", F.expr(f"left(gram, {size - 1})").alias("context"), F.expr("substring(gram, 2)").alias("shorter"))
        if levels:
            level = level.join(levels[-1].select(F.col("gram").alias("shorter"), F.pow(F.lit(10.0), "score").alias("before")), "shorter")
        else:
            level = level.withColumn("before", F.lit(floor))
        level = level.withColumn("total", F.sum("n").over(context)).withColumn("weight", SMOOTHING * F.count_if(F.col("n") > 0).over(context))
        divergence = F.sum(F.when(F.col("n") > 0, F.col("n") * F.log10(F.col("n") / F.col("total") / F.col("before"))).otherwise(0.0)).over(context)
        known = (F.col("total") >= MIN_COUNT) & (F.col("divergence") >= MIN_DIVERGENCE) if levels else F.col("total") > 0
        smoothed = (F.col("n") + F.col("weight") * F.col("before")) / (F.col("total") + F.col("weight"))
        levels.append(level.withColumn("divergence", divergence).select("gram", "n", F.log10(F.when(known, smoothed).otherwise(F.col("before"))).alias("score")).checkpoint())
    return reduce(DataFrame.unionAll, levels)


def fit_tree(terms: DataFrame, texts: int) -> DataFrame:
    """``symbol_scores`` of all grams in the result of ``count_terms``, given the number of training texts."""
    ends = terms.sparkSession.createDataFrame([(START + END, texts), (END, texts)], "gram string, n long")
    grams = map_batches(terms.select("kind", "term", "n"), _count_contexts, "gram string, n long").unionAll(ends)
    return symbol_scores(grams.groupBy("gram").agg(F.sum("n").alias("n")).checkpoint())


def _lists(rows: int, at: np.ndarray, values: pa.Array) -> pa.Array:
    """A list for each of ``rows``, of the values whose ``at`` is its number; ``at`` has to be in order."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(at, minlength=rows))]), pa.int32()), values)


def _most_frequent(counted: DataFrame, key: str, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The packed keys with the highest counts, in order, and their scores."""
    top = counted.orderBy(F.desc("n"), key).limit(limit).select(key, "score").toArrow()
    keys = pack(top[key].to_pylist())
    order = np.argsort(keys)
    return keys[order], top["score"].to_numpy()[order]


def _term_scorer(held: np.ndarray, scores: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores of terms, with the grams that are not in ``held`` left for later.

    A junction counts the symbols after its start, a word those that follow its junction's.
    """
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind in ("word", "junction"):
                rows = batch.filter(pc.equal(batch.column("kind"), kind))
                if rows.num_rows:
                    data, bounds = _spelled_bytes(rows.column("term"), kind)
                    first = bounds[:-1] + HEAD + 1 if kind == "word" else np.flatnonzero(data == ord(START)) + 1
                    terms, grams = _grams(data, bounds, first)
                    at, found = _find(held, grams)
                    sums = np.bincount(terms[found], scores[at[found]], rows.num_rows)
                    yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(sums, pa.float64()), _lists(rows.num_rows, terms[~found], unpack(grams[~found]))],
                                                     names=["id", "held", "grams"])

    return step


def score_terms(terms: DataFrame, tree: DataFrame) -> DataFrame:
    """``terms`` (with an ``id``) and the ``score`` of each under the result of ``fit_tree``."""
    found = map_batches(terms.select("id", "kind", "term"), _term_scorer(*_most_frequent(tree, "gram", HELD_GRAMS)), "id long, held double, grams array<string>")
    parts = (found.select("id", F.explode("grams").alias("gram")).join(tree.select("gram", "score"), "gram").select("id", "score")
             .unionAll(found.select("id", F.col("held").alias("score"))))
    return terms.join(parts.groupBy("id").agg(F.sum("score").alias("score")), "id").drop("id")


def score_texts(docs: DataFrame, training: Column, folder: str) -> DataFrame:
    """Learn from the rows of ``docs`` where ``training`` holds, and score all of them.

    Columns: ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (unigrams with 0.1 added to each count) and ``score`` (the
    tree's log10 probability of the text). Word counts and partial sums are stored in ``folder``.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    count_terms(docs).withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/terms")
    terms = spark.read.schema("id long, kind string, term string, n long").parquet(f"{folder}/terms")
    texts = docs.where("training").count()
    size = terms.where("kind = 'word'").agg(F.count_if(F.col("n") > 0).alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("total")).first()
    tokens, distinct = size.total + texts, size.distinct + (texts > 0)
    norm = math.log10(tokens + 0.1 * (distinct + 1))
    score_terms(terms, fit_tree(terms, texts)).write.partitionBy("kind").parquet(f"{folder}/term_scores")
    scores = spark.read.schema("term string, n long, score double, kind string").parquet(f"{folder}/term_scores")
    top = scores.where("kind = 'word' and n > 0").orderBy(F.desc("n"), "term").limit(FREQUENT).toArrow()
    keys = Words(top["term"].combine_chunks()).keys
    order = np.argsort(keys)
    words = keys[order], np.log10(top["n"].to_numpy() + 0.1)[order] - norm, top["score"].to_numpy()[order]
    joined = _most_frequent(scores.where("kind = 'junction'"), "term", FREQUENT_JUNCTIONS)
    map_batches(docs.select("doc_id", "text"), _scorer(words, joined, texts, norm),
                "row long, doc_id long, n_tokens long, n_known long, base double, score double, terms array<string>, counts array<int>"
                ).write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    is_word = F.col("kind") == "word"
    rare = (scored.select("row", F.explode(F.arrays_zip("terms", "counts")).alias("t")).select("row", F.col("t.terms").alias("term"), F.col("t.counts").alias("k"))
            .join(scores.withColumnRenamed("score", "each"), "term")
            .groupBy("row").agg(F.sum(F.when(is_word & (F.col("n") > 0), F.col("k")).otherwise(0)).alias("known"),
                                F.sum(F.when(is_word, F.col("k") * (F.log10(F.col("n") + 0.1) - norm)).otherwise(0.0)).alias("rare_base"),
                                F.sum(F.col("k") * F.col("each")).alias("rare_score")))
    return (scored.drop("terms", "counts").join(rare, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
                    (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score")))


def _scorer(common: tuple[np.ndarray, np.ndarray, np.ndarray], joined: tuple[np.ndarray, np.ndarray], texts: int,
            norm: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores of each text, with the words not in ``common`` and the junctions not in ``joined`` left for later."""
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end_base = math.log10(texts + 0.1) - norm
        row = TaskContext.get().partitionId() << 40
        for batch in _slices(batches):
            rows = batch.num_rows
            words = Words(batch.column("text"))
            at, found = _find(common[0], words.keys)
            docs, at = words.docs[found], at[found]
            known = np.bincount(docs, minlength=rows) + int(texts > 0)
            low, high = np.bincount(docs, common[1][at], rows) + end_base, np.bincount(docs, common[2][at], rows)
            at, joint = _find(joined[0], words.junctions)
            high = high + np.bincount(words.junction_docs[joint], joined[1][at[joint]], rows)
            rare, rare_docs, counts = [], [], []
            for keys, docs, left in ((words.keys, words.docs, np.flatnonzero(~found)), (words.junctions, words.junction_docs, np.flatnonzero(~joint))):
                at, n = _sums(mix(keys[left] ^ mix(docs[left].astype(np.uint64) + U(1))), np.ones(len(left), np.int32))
                rare.append(left[at])
                rare_docs.append(docs[left[at]])
                counts.append(n)
            order = np.argsort(np.concatenate(rare_docs), kind="stable")
            docs = np.concatenate(rare_docs)[order]
            terms = pa.concat_arrays([words.spelled(rare[0]), unpack(words.junctions[rare[1]])]).take(pa.array(order))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + rows)), batch.column("doc_id"), pa.array(words.per_text + 1), pa.array(known), pa.array(low), pa.array(high),
                 _lists(rows, docs, terms), _lists(rows, docs, pa.array(np.concatenate(counts)[order], pa.int32()))],
                names=["row", "doc_id", "n_tokens", "n_known", "base", "score", "terms", "counts"])
            row += rows

    return step
