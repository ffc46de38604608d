"""Collocations by set-oriented phrase mining over stored occurrence relations.

Words are stored once as occurrences in order: per document the hashes of its words, with borders
between pieces. Phrases grow one word at a time. For every length, occurrences next to each other in
the same piece are merged into longer ones, these are counted by group, and the stored relation is
reduced to the occurrences of frequent phrases before the next length: no phrase is more frequent
than its parts.

That reduction tests phrases against a map of ``MAP_BITS`` bits, whose size does not depend on the
corpus. A rare phrase may pass it by chance and is refused by its count later, so counts are exact.
Words and phrases are told apart by 64-bit hashes that include the language.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.hashing import LOWER, WordHashes, run_hashes
from quarry.llm.workers import map_batches
from quarry.session import ensure_checkpoint_dir

LONGEST, LEAST = 5, 100
MAP_BITS = 2 ** 27
# Occurrences counted at once in a task, and words remembered for each language.
HELD, MEMORY = 2_000_000, 100_000
# Words of a stored row. Spark reads thousands of rows at once.
ROW = 500
# One task of this many spells phrases first.
TURNS = 16
# Characters that end a piece, and tab beside the space between words.
MARKS = LOWER.translate(bytes.maketrans(b".,;:!?\x0b\x0c\x0d\t", b"\n" * 9 + b" "))
BORDER = 0


def _marked(texts: DataFrame) -> DataFrame:
    return texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")


def _words(text: str | None) -> list[bytes]:
    """The words of a text in order, with a line feed between pieces."""
    marked = (text or "").encode("utf-8", "replace").translate(MARKS).replace(b"\n", b" \n ")
    return [word for word in marked.split(b" ") if word]


def _seed(lang: str) -> int:
    return zlib.crc32(lang.encode("utf-8", "replace")) + 1


def frequent_words(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang``, ``word``, ``n``, ``total`` (all words of the language) and ``id`` of words that occur ``least`` times or more."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def vocabulary() -> pa.RecordBatch:
            rows = [(lang, word.decode("utf-8"), n) for lang, found in counts.items() for word, n in found.items()]
            rows += [(lang, None, found.total()) for lang, found in counts.items()]
            counts.clear()
            langs, words, n = zip(*rows) if rows else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(n, pa.int64())],
                                              names=["lang", "word", "n"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                found = counts.setdefault(lang, Counter())
                found.update(_words(text.as_py()))
                del found[b"\n"]
                if sum(map(len, counts.values())) > 2 * MEMORY:
                    yield vocabulary()
        yield vocabulary()

    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [xxhash.xxh64_intdigest(word.encode("utf-8"), _seed(lang)) for lang, word in zip(*(batch.column(k).to_pylist() for k in (0, 1)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.array(ids, np.uint64).view(np.int64))], names=[*batch.schema.names, "id"])

    # The row without a word holds the language's total.
    found = (map_batches(_marked(docs), count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
             .where((F.col("n") >= least) | F.col("word").isNull()).checkpoint())
    totals = found.where("word is null").select("lang", F.col("n").alias("total"))
    return map_batches(found.where("word is not null").join(totals, "lang").select("lang", "word", "n", "total"), name,
                       "lang string, word string, n long, total long, id long").checkpoint()


def occurrences(docs: DataFrame, frequent: bytes) -> DataFrame:
    """``words`` of every text in order: hashes, with 0 between pieces and for words outside the map."""
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = _opened(frequent)
        memories: dict[str, WordHashes] = {}
        for batch in batches:
            relation, held = [], 0
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                memory = memories.setdefault(lang, WordHashes(_seed(lang), MEMORY))
                memory[b"\n"] = BORDER
                hashes = memory.array(_words(text.as_py()))
                relation += _rows(np.where(_runs(hashes, 1, marks)[1], hashes, np.uint64(BORDER)))
                held += len(hashes)
                if sum(map(len, memories.values())) > 2 * MEMORY:
                    memories.clear()
                if held >= MEMORY:
                    yield pa.RecordBatch.from_arrays([_arrays(relation)], names=["words"])
                    relation, held = [], 0
            yield pa.RecordBatch.from_arrays([_arrays(relation)], names=["words"])

    return map_batches(_marked(docs), step, "words array<long>")


def _rows(words: np.ndarray) -> list[np.ndarray]:
    """``words`` cut before borders into rows of about ``ROW`` words, so that a batch of rows stays small."""
    if len(words) <= ROW:
        return [words]
    borders = np.flatnonzero(words == BORDER)
    nearest = np.searchsorted(borders, np.arange(ROW, len(words), ROW))
    return np.split(words, borders[np.unique(nearest[nearest < len(borders)])])


def _arrays(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def phrase_map(phrases: DataFrame) -> bytes:
    """A map of ``MAP_BITS`` bits, compressed, in which the bit of every ``id`` of ``phrases`` is set."""
    slot = F.col("id").bitwiseAND(F.lit(MAP_BITS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(64)).cast("int"))
    found = phrases.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toPandas()
    cells = np.zeros(MAP_BITS // 64, np.int64)
    cells[found["cell"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return zstandard.compress(cells.tobytes(), 1)


def _opened(frequent: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(frequent), np.uint64)


def _runs(words: np.ndarray, width: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and which of them are within a piece and in the map."""
    runs = run_hashes(words, width)
    edges = np.concatenate([[0], np.cumsum(words == BORDER)])
    slot = runs & np.uint64(64 * len(frequent) - 1)
    set_bits = (frequent[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1)
    return runs, (set_bits == 1) & (edges[width:] == edges[:len(runs)])


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The words of about ``MEMORY`` occurrences at a time, with a border after each document."""
    for batch in batches:
        column = batch.column("words")
        ends = column.offsets.to_numpy()
        words = column.values.to_numpy().view(np.uint64)
        cuts = np.unique([0, *np.searchsorted(ends, np.arange(ends[0] + MEMORY, ends[-1], MEMORY)), len(column)])
        for start, end in zip(cuts, cuts[1:]):
            yield np.insert(words[ends[start]:ends[end]], ends[start + 1:end + 1] - ends[start], BORDER)


def _reduced(relation: DataFrame, width: int, frequent: bytes) -> DataFrame:
    """The relation without words outside all frequent phrases of ``width`` words."""
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = _opened(frequent)
        for words in _documents(batches):
            _, kept = _runs(words, width, marks)
            covered = np.zeros(len(words) + 1, np.int64)
            np.add.at(covered, kept.nonzero()[0], 1)
            np.subtract.at(covered, kept.nonzero()[0] + width, 1)
            words = np.where(np.cumsum(covered[:-1]) > 0, words, np.uint64(BORDER))
            words = words[(words != BORDER) | (np.concatenate([[BORDER], words[:-1]]) != BORDER)]
            yield pa.RecordBatch.from_arrays([_arrays(_rows(words))], names=["words"])

    return map_batches(relation, step, "words array<long>")


def _longer(relation: DataFrame, width: int, frequent: bytes) -> DataFrame:
    """Counts of the phrases of ``width + 1`` words made of two adjoining frequent ones: ``id``, ``n``."""
    def emit(held: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["id", "n"])

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        marks = _opened(frequent)
        for words in _documents(batches):
            _, kept = _runs(words, width, marks)
            held.append(run_hashes(words, width + 1)[kept[:-1] & kept[1:]])
            if sum(map(len, held)) >= HELD:
                yield emit(held)
                held = []
        if held:
            yield emit(held)

    return map_batches(relation, step, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _spelled(relation: DataFrame, width: int, phrases: DataFrame) -> DataFrame:
    """``phrases`` (``id``, ``n``) with the hashes of their words and of their parts: ``words``, ``heads``, ``tails``.

    Frequent phrases occur nearly everywhere, so most are found in one task of ``TURNS``; the other
    tasks look for the rest only.
    """
    def found_in(first: bool, frequent: bytes) -> DataFrame:
        def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if (TaskContext.get().partitionId() % TURNS == 0) != first:
                return
            marks, seen = _opened(frequent), np.empty(0, np.uint64)
            for words in _documents(batches):
                runs, kept = _runs(words, width, marks)
                found, at = np.unique(runs[kept], return_index=True)
                new = ~np.isin(found, seen, assume_unique=True)
                found, at = found[new], kept.nonzero()[0][at[new]]
                seen = np.concatenate([seen, found]) if len(seen) < HELD else found
                parts = [words[at[:, None] + np.arange(width)]]
                for cuts in ([(k, 0) for k in range(1, width)], [(width - k, k) for k in range(1, width)]):
                    parts.append(np.stack([run_hashes(words, k)[at + shift] for k, shift in cuts], axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *(_arrays(list(p)) for p in parts)],
                                                 names=["id", "words", "heads", "tails"])

        found = map_batches(relation, step, "id long, words array<long>, heads array<long>, tails array<long>")
        return phrases.join(found.groupBy("id").agg(*(F.min(c).alias(c) for c in ("words", "heads", "tails"))), "id")

    most = found_in(True, phrase_map(phrases)).checkpoint()
    rest = phrases.join(most, "id", "left_anti")
    return most.union(found_in(False, phrase_map(rest)).join(most.select("id"), "id", "left_anti")).checkpoint()


def frequent_phrases(docs: DataFrame, folder: str, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """(words, phrases) of the texts in ``docs`` (``lang``, ``text``).

    ``words`` has ``lang``, ``id``, ``word``, ``n`` and ``total`` (all words of the language) for every
    word that occurs ``least`` times or more; ``phrases`` has ``id``, ``n``,
    ``words``, ``heads`` and ``tails`` for the phrases of 2 to ``longest`` words that occur ``least``
    times or more. ``folder`` is a new shared folder for the relations.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    words = frequent_words(docs, least)
    frequent = phrase_map(words)
    occurrences(docs, frequent).write.parquet(f"{folder}/length_1")
    relation = spark.read.schema("words array<long>").parquet(f"{folder}/length_1")
    phrases = None
    for width in range(2, longest + 1):
        counts = _longer(relation, width - 1, frequent).where(F.col("n") >= least).checkpoint()
        frequent = phrase_map(counts)
        _reduced(relation, width, frequent).write.parquet(f"{folder}/length_{width}")
        relation = spark.read.schema("words array<long>").parquet(f"{folder}/length_{width}")
        found = _spelled(relation, width, counts)
        phrases = found if phrases is None else phrases.union(found)
    return words, phrases


def collocations(docs: DataFrame, folder: str, top: int = 2000, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """The strongest phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` counts the phrase, ``n`` all words of the language. A phrase is cut in two where
    floor(1000 a n / (l r)) is lowest, ``l`` and ``r`` being the counts of the two parts (of equal
    cuts, the first). Phrases that never occur outside one longer frequent phrase are left out.
    Ranks go by score and ``a``, both descending, then by the phrase's bytes. A null language
    counts as ``und``, a null text as empty; languages without frequent phrases have no rows.
    """
    words, phrases = frequent_phrases(docs, folder, longest, least)
    # A part is as frequent as a longer phrase around it only if the phrases between are, too.
    around = phrases.where(F.size("words") > 2).select(
        F.explode(F.array(F.element_at("heads", -1), F.element_at("tails", 1))).alias("id"), "n").distinct()
    open_phrases = phrases.join(around, ["id", "n"], "left_anti")

    parts = words.select("id", "n").union(phrases.select("id", "n"))
    cuts = open_phrases.select("id", F.col("n").alias("a"), F.element_at("words", 1).alias("first"),
                               F.posexplode(F.arrays_zip("heads", "tails")).alias("cut", "part"))
    cuts = (cuts.select("id", "a", "first", "cut", F.col("part.heads").alias("head"), F.col("part.tails").alias("tail"))
            .join(parts.select(F.col("id").alias("head"), F.col("n").alias("l")), "head")
            .join(parts.select(F.col("id").alias("tail"), F.col("n").alias("r")), "tail"))
    cuts = cuts.join(words.select(F.col("id").alias("first"), "lang", "total"), "first")
    score = F.expr("(1000 * cast(a as decimal(15,0)) * cast(total as decimal(18,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    best = (cuts.groupBy("id", "a", "lang", "total").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
            .select("id", "a", "lang", F.col("total").alias("n"), "best.*"))

    spelled = (open_phrases.select("id", F.posexplode("words").alias("at", "word_id"))
               .join(words.select(F.col("id").alias("word_id"), "word"), "word_id")
               .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
               .select("id", F.array_join("words.word", " ").alias("phrase")))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rank = F.row_number()
    # First within parts of a language, so that no task sorts all phrases of a common one.
    near = best.join(spelled, "id").withColumn("part", F.pmod("id", F.lit(64)))
    near = near.withColumn("rank", rank.over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    return (near.withColumn("rank", rank.over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
