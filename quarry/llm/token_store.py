"""Token ids of documents in compressed files with access to single documents.

Documents are sorted by id and encoded. Each one's ids are serialized as little-endian numbers and
compressed on their own with zstandard, using one dictionary trained on the serialized ids of a
sample, since short documents hardly compress without. Frames are packed into blocks of about
``BLOCK_BYTES``. A block holds the dictionary's hash, the ids of its documents, the offset of each
frame, and the frames; a document is read by decompressing its frame alone.

A store is a folder with the tables ``dictionary`` and ``blocks``. Null and empty texts consist of
the end id only. Null document ids come first; documents with equal ids are ordered by checksum.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.workers import map_batches

BLOCK_BYTES = 4 << 20
DICTIONARY_BYTES = 1 << 16
SAMPLE_ROWS = 2000
LEVEL = 3
TEXTS_AT_ONCE = 64
CACHE_SIZE = 1_600_000
BLOCKS = "part int, dictionary string, width int, start long, tokens long, doc_ids array<long>, offsets array<long>, frames binary"


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str, end_id: int) -> Callable[[list[str | None]], list[bytes]]:
    """A function from texts to their ids, each with the end id after them, as little-endian 32-bit numbers.

    The tokenizer splits at white space and drops it, so words are encoded once and remembered for as
    long as the worker process lives.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    known: dict[str, bytes] = {}
    end = np.array([end_id], "<u4").tobytes()

    def encode(texts: list[str | None]) -> list[bytes]:
        split = [(text or "").replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*split).difference(known))
        for word, found in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[word] = array("I", found.ids).tobytes()
        encoded = [b"".join([*map(known.__getitem__, words), end]) for words in split]
        if len(known) > CACHE_SIZE:
            # the words met first stay: frequent ones are among them
            for word in new:
                del known[word]
        return encoded

    return encode


def _width(tokenizer_json: str, end_id: int) -> int:
    """Bytes for an id: two if all ids of the vocabulary fit."""
    from tokenizers import Tokenizer

    return 2 if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= 1 << 16 else 4


def _train_dictionary(docs: DataFrame, tokenizer_json: str, end_id: int, width: int) -> bytes:
    """A dictionary from at most ``SAMPLE_ROWS`` documents, picked by the hash of their id; empty if they are too few."""
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json, end_id)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([_narrow(ids, width) for ids in encode(batch.column("text").to_pylist())], pa.binary())], names=["ids"])

    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    rows = map_batches(docs.join(F.broadcast(chosen), "doc_id").select("text"), step, "ids binary").limit(2 * SAMPLE_ROWS).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sorted(bytes(r.ids) for r in rows)).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    if not data:
        return None
    dictionary = zstandard.ZstdCompressionDict(data)
    dictionary.precompute_compress(level=LEVEL)
    return dictionary


def _narrow(ids: bytes, width: int) -> bytes:
    """Little-endian 32-bit numbers written with ``width`` bytes each."""
    return np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()


def write_store(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``doc_id`` and ``text`` of all rows into a new store at ``folder``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    spark = docs.sparkSession
    width = _width(tokenizer_json, end_id)
    data = _train_dictionary(docs, tokenizer_json, end_id, width)
    name = hashlib.sha256(data).hexdigest()
    spark.createDataFrame([(name, data)], "dictionary string, data binary").coalesce(1).write.parquet(f"{folder}/dictionary")

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = encoder(tokenizer_json, end_id), TaskContext.get().partitionId(), 0
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(data))
        ids: list[int | None] = []
        offsets, frames, size, tokens = [0], [], 0, 0

        def block() -> pa.RecordBatch:
            values = [part, name, width, start, tokens, ids, offsets, b"".join(frames)]
            types = [pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                              names=["part", "dictionary", "width", "start", "tokens", "doc_ids", "offsets", "frames"])

        for batch in batches:
            texts = (encode(batch.column("text").slice(at, TEXTS_AT_ONCE).to_pylist()) for at in range(0, batch.num_rows, TEXTS_AT_ONCE))
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), chain.from_iterable(texts)):
                frames.append(compressor.compress(_narrow(found, width)))
                ids.append(doc_id)
                tokens += len(found) // 4
                size += len(frames[-1])
                offsets.append(size)
                if size >= BLOCK_BYTES:
                    yield block()
                    start += tokens
                    ids, offsets, frames, size, tokens = [], [0], [], 0, 0
        if ids:
            yield block()

    # Rows equal in id and checksum are the same to the store; the row number only spreads them.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.crc32("text").alias("_crc"), F.monotonically_increasing_id().alias("_row"))
    order = ["doc_id", "_crc", "_row"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    map_batches(ordered, step, BLOCKS).write.parquet(f"{folder}/blocks")


def _frames(store: bytes, name: str) -> Callable[[dict], Iterator[tuple[int | None, bytes]]]:
    """Reads a block's documents one after the other as (id, ids as little-endian 32-bit numbers)."""
    decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(store))

    def read(block: dict) -> Iterator[tuple[int | None, bytes]]:
        if block["dictionary"] != name:
            raise ValueError(f"block compressed with dictionary {block['dictionary']}, store has {name}")
        for doc_id, start, end in zip(block["doc_ids"], block["offsets"], block["offsets"][1:]):
            yield doc_id, np.frombuffer(decompressor.decompress(block["frames"][start:end]), f"<u{block['width']}").astype("<u4").tobytes()

    return read


def read_store(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``crc32`` of the ids as
    little-endian 32-bit numbers and, if asked for, ``ids`` of every stored document."""
    stored = spark.read.parquet(f"{folder}/dictionary").first()
    name, data = stored.dictionary, bytes(stored.data)
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    # One row for each written partition.
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    ahead = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.join(F.broadcast(parts.select("part", ahead.alias("before"))), "part")

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _frames(data, name)
        for batch in batches:
            for block in batch.to_pylist():
                start, rows = block["before"] + block["start"], []
                for doc_id, ids in frames(block):
                    rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), np.frombuffer(ids, "<u4").tolist() if with_ids else None))
                    start += len(ids) // 4
                types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "start", "n_tokens", "crc32", "ids"])

    found = map_batches(blocks, step, "doc_id long, start long, n_tokens long, crc32 long, ids array<long>")
    return found if with_ids else found.drop("ids")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[list[int]]:
    """The ids of each document stored under an id; only its own frames are read and decompressed."""
    stored = spark.read.parquet(f"{folder}/dictionary").first()
    decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(bytes(stored.data)))
    entries = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks").where(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
    at = F.explode(F.filter(F.sequence(F.lit(1), F.size("doc_ids")), lambda i: F.element_at("doc_ids", i) == doc_id)).alias("at")
    frame = F.expr("substring(frames, cast(offsets[at - 1] + 1 as int), cast(offsets[at] - offsets[at - 1] as int))")
    rows = entries.select("*", at).select("part", "start", "at", "width", frame.alias("frame")).orderBy("part", "start", "at").collect()
    return [np.frombuffer(decompressor.decompress(bytes(r.frame)), f"<u{r.width}").tolist() for r in rows]
