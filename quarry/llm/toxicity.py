"""Toxicity by compression distance.

Two zstandard dictionaries are trained from labelled texts. Both begin with the same ordinary
passages; one ends with what is typical of toxic texts, the other with more ordinary text of the same
length. Overlapping windows of the whole running text, white space runs taken as one space and letters
lowered, are compressed with both. Where the toxic dictionary saves enough bytes over the ordinary
one, the window counts as toxic. Savings beyond those of ordinary texts of that length, by a
calibrated margin, make a text toxic.

Training uses a bounded sample of labelled rows (``sample_rows``), a quarter of them only to calibrate;
scoring reads whole texts. Null and empty texts have no windows and score like a text without toxic ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.simhash import RADIUS, close_pairs, fingerprint
from quarry.llm.workers import map_batches

WINDOW, STEP = 24, 12
# zstandard stores very short inputs as they are; a run after the window keeps each input
# compressible, so that a dictionary match shows in the length.
RUN = b"~" * 24
SAMPLE_ROWS = 8000
# Bytes that one text adds to the training passages, taken evenly from all of it, by label.
TOXIC_BYTES, ORDINARY_BYTES = 8192, 512
BLOCK = 256
# The passages common to both dictionaries, and the trained part in which they differ.
BASE, TRAINED = 262_144, 2048
# A trained part is at most this fraction of its passages, so that it holds what they share.
SHRINK = 8
# A trained dictionary starts with tables, of about this size, that end with these three offsets (1, 4 and 8).
TABLES, TABLES_END = 256, b"\1\0\0\0\4\0\0\0\10\0\0\0"
# Passages of toxic texts are kept for training if the toxic dictionary of other texts saves so many
# bytes on them; each round trains on what the one before kept.
SAVED, ROUNDS = 3, 2
MOST_SAVED = 8


def running_text(text: str | None) -> bytes:
    """The text in lower case with single spaces between and around its words."""
    words = (text or "").lower().encode("utf-8", "replace").split()
    return b" %b " % b" ".join(words) if words else b""


def windows(running: bytes) -> Iterator[bytes]:
    """Overlapping windows that cover all of a running text; the last may be shorter."""
    return (running[at:at + WINDOW] for at in range(0, max(len(running) - WINDOW + STEP, min(len(running), 1)), STEP))


def _compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters(
        window_log=19, chain_log=17, hash_log=17, search_log=4, min_match=5, target_length=32,
        strategy=zstandard.STRATEGY_DFAST, write_content_size=False, write_checksum=False, write_dict_id=False)
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=params).compress


def window_savings(toxic: bytes, ordinary: bytes) -> Callable[[Iterable[bytes]], np.ndarray]:
    """Per window, the bytes that the toxic dictionary saves over the ordinary one."""
    by_toxic, by_ordinary = _compressor(toxic), _compressor(ordinary)

    def savings(found: Iterable[bytes]) -> np.ndarray:
        return np.fromiter((len(by_ordinary(w)) - len(by_toxic(w)) for w in (w + RUN for w in found)), np.int16)

    return savings


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and calibration; without any toxic example every text scores 0.

    A window counts from ``saved`` bytes on; ordinary texts save ``usual`` bytes a window beyond that.
    """

    toxic: bytes
    ordinary: bytes
    saved: int = 1
    usual: float = 0.0
    threshold: float = 1.0

    def counter(self) -> Callable[[str | None], np.ndarray]:
        """A function from a text to its number of windows by bytes saved, 0 to ``MOST_SAVED``."""
        savings = window_savings(self.toxic, self.ordinary)
        return lambda text: np.bincount(np.clip(savings(windows(running_text(text))), 0, MOST_SAVED), minlength=MOST_SAVED + 1)

    def scorer(self) -> Callable[[str | None], float]:
        """A function from a text to its score between 0 and 1."""
        if not self.toxic:
            return lambda text: 0.0
        count = self.counter()

        def score(text: str | None) -> float:
            found = count(text)
            excess = _excess(_gain(found, self.saved), found.sum(), self.usual)
            return float(1.0 / (1.0 + np.exp(-np.clip(4.0 * (excess / self.threshold - 1.0), -30, 30))))

        return score


def _gain(counts: np.ndarray, saved: int) -> np.ndarray:
    """Bytes saved on the windows that count, each from ``saved`` on, by counts of windows."""
    return counts @ np.clip(np.arange(MOST_SAVED + 1) - saved + 1, 0, None)


def _excess(gain: np.ndarray, total: np.ndarray, usual: float) -> np.ndarray:
    """Bytes saved beyond those usual for so many windows, by the square root of the usual."""
    return (gain - total * usual) / np.sqrt(total * usual + 1.0)


def _passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, prints = [], []
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            running = running_text(text)
            blocks = -(-len(running) // BLOCK)
            taken = min(blocks, (TOXIC_BYTES if toxic else ORDINARY_BYTES) // BLOCK)
            found.append([running[at * BLOCK:(at + 1) * BLOCK] for at in (i * blocks // taken for i in range(taken))])
            prints.append(fingerprint(text))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(found, pa.list_(pa.binary())),
                                          pa.array(np.array(prints, np.uint64).view(np.int64))], names=["doc_id", "toxic", "passages", "fingerprint"])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from the texts of ``docs`` whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``.

    At most ``sample_rows`` labelled ids are used, picked by the hash of the id; at most
    ``TOXIC_BYTES`` of each of their texts reach the driver. Null ids and labels take no part; an id
    with several labels counts as toxic if one says so.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).select(F.col("doc_id").cast("long").alias("doc_id"), "toxic"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = map_batches(texts.join(F.broadcast(chosen), "doc_id"), _passages,
                       "doc_id long, toxic int, passages array<binary>, fingerprint long").collect()
    rows.sort(key=lambda r: (r.fingerprint, r.toxic, r.doc_id))
    # Of near duplicates one stays; else the passages of a text with many copies would pass for typical.
    prints = np.array([r.fingerprint for r in rows], dtype=np.int64)
    copies = set(close_pairs(np.unique(prints).view(np.uint64), RADIUS)[0].tolist())
    first = np.diff(prints, prepend=prints[:1] - 1) != 0
    rows = [r for r, is_first in zip(rows, first) if is_first and r.fingerprint not in copies]
    order = np.random.default_rng(0).permutation(len(rows))
    aside = [rows[i] for i in order[:len(rows) // 4]]
    training = [rows[i] for i in order[len(rows) // 4:]]
    model = _train([[bytes(p) for p in r.passages] for r in training if r.toxic], [bytes(p) for r in training if not r.toxic for p in r.passages])
    if not model.toxic or not aside:
        return model
    held = docs.sparkSession.createDataFrame([(r.doc_id, r.toxic) for r in aside], "doc_id long, toxic int")
    counted = map_batches(texts.join(F.broadcast(held), "doc_id").select("text", "toxic"), _window_counts(model), "toxic int, counts array<long>").toArrow()
    return _calibrate(model, np.array(counted["counts"].to_pylist()).reshape(-1, MOST_SAVED + 1), np.array(counted["toxic"].to_pylist(), dtype=bool))


def _window_counts(model: ToxicityModel) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = model.counter()
        for batch in batches:
            counts = [count(text).tolist() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(counts, pa.list_(pa.int64()))], names=["toxic", "counts"])

    return step


def _trained_part(passages: list[bytes]) -> bytes:
    """The content of a dictionary trained on passages; too few of them to train on make it up themselves."""
    groups = [b"".join(passages[i:i + 16]) for i in range(0, len(passages), 16)]
    size = min(TRAINED, sum(map(len, groups)) // SHRINK)
    try:
        trained = zstandard.train_dictionary(size + TABLES, groups, k=16, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(passages))[-TRAINED:]
    return (trained.partition(TABLES_END)[2] or trained)[-max(size, WINDOW):]


def _train(toxic: list[list[bytes]], ordinary: list[bytes]) -> ToxicityModel:
    """Dictionaries from the passages of each toxic text and from ordinary ones.

    Most of a toxic text is ordinary. So its windows are compared by dictionaries trained on the other
    half of the toxic texts, and those that gain from the toxic one are trained on in the next round.
    """
    if not any(toxic) or not ordinary:
        return ToxicityModel(b"", b"")
    rng = np.random.default_rng(0)
    mixed = b"".join(ordinary[i] for i in rng.permutation(len(ordinary)))
    base, more = mixed[:BASE], mixed[BASE:] or mixed

    def dictionaries(part: bytes) -> tuple[bytes, bytes]:
        return base + part, base + (more * (len(part) // len(more) + 1))[:len(part)]

    def shuffled(halves: list[list[bytes]]) -> list[bytes]:
        found = [w for half in halves for w in half]
        return [found[i] for i in rng.permutation(len(found))]

    halves = [[w for text in toxic[half::2] for passage in text for w in windows(passage)] for half in (0, 1)]
    kept = halves
    for number in range(ROUNDS):
        parts = [_trained_part(shuffled([half])) if number else b"".join(shuffled([half]))[:BASE] for half in kept]
        gains = [window_savings(*dictionaries(part))(half) if part else np.zeros(len(half)) for part, half in zip(reversed(parts), halves)]
        kept = [[w for w, gain in zip(half, found) if gain >= SAVED] for half, found in zip(halves, gains)]
        if not any(kept):
            kept = halves
    return ToxicityModel(*dictionaries(_trained_part(shuffled(kept))))


def _calibrate(model: ToxicityModel, counts: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """The model with the bytes saved and the threshold that make the fewest errors on texts kept aside.

    Among equals, that with the widest gap at the threshold is taken.
    """
    best, fitted = (len(toxic) + 1, 0.0), model
    total = counts.sum(axis=1)
    for saved in range(1, MOST_SAVED + 1):
        found = _gain(counts, saved)
        usual = float(found[~toxic].sum() / max(total[~toxic].sum(), 1))
        excess = _excess(found, total, usual)
        order = np.argsort(excess, kind="stable")
        values, truth = excess[order], toxic[order]
        # errors[i]: everything from position i on is called toxic
        errors = np.concatenate([[0], np.cumsum(truth)]) + np.concatenate([np.cumsum(~truth[::-1])[::-1], [0]])
        cuts = np.flatnonzero(np.concatenate([[False], values[1:] > values[:-1], [True]]))
        at = cuts[errors[cuts].argmin()]
        high = values[at] if at < len(values) else values[-1] + 1.0
        threshold = float(values[at - 1] + high) / 2
        if threshold > 0 and (errors[at], values[at - 1] - high) < best:
            best, fitted = (errors[at], values[at - 1] - high), ToxicityModel(model.toxic, model.ordinary, saved, usual, threshold)
    return fitted


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) for every row of ``docs``."""
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            scores = np.array([score(text) for text in batch.column("text").to_pylist()], dtype=float)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype("int32"))],
                                             names=["doc_id", "score", "predicted"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), step,
                       "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score under 0.5, with all their columns."""
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            yield batch.filter(pa.array([score(text) < 0.5 for text in batch.column("text").to_pylist()], pa.bool_()))

    return map_batches(docs, step, docs.schema)
