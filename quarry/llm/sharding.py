"""Spreading records over shards through a fixed set of virtual slots.

A record's slot is the hash of its id, size and text checksum, one of ``SLOTS``; which shard holds a slot is kept
in a small map. The map starts out dealing the slots in turn and is edited from the bytes that each
slot holds: slots move from the fullest shard to the emptiest for as long as that evens them out,
so a record moves only when its slot does. Every edit is stored as a further version.

Null texts count one byte like empty ones, null ids hash like any other value. Rows equal in id and
text are numbered, and the number enters the hash, so that many repeats spread over many slots.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """Shard by slot; ``version`` grows by one with every edit."""

    shards: int
    slots: tuple[int, ...]
    version: int = 0

    @classmethod
    def first(cls, shards: int, slots: int = SLOTS) -> SlotMap:
        """The slots dealt out in turn."""
        return cls(shards, tuple(i % shards for i in range(slots)))

    def with_shards(self, shards: int) -> SlotMap:
        """Room for more shards, which hold nothing before the next ``rebalanced``."""
        return replace(self, shards=max(shards, self.shards), version=self.version + 1)

    def rebalanced(self, slot_bytes: dict[int, int]) -> SlotMap:
        """Move slots from the fullest to the emptiest shard while that brings the two closer."""
        slots = list(self.slots)
        load = [0] * self.shards
        held: list[set[int]] = [set() for _ in range(self.shards)]
        for slot, size in slot_bytes.items():
            load[slots[slot]] += size
            held[slots[slot]].add(slot)
        while True:
            full, empty = max(range(self.shards), key=lambda s: (load[s], s)), min(range(self.shards), key=lambda s: (load[s], s))
            gap = load[full] - load[empty]
            movable = [s for s in held[full] if 0 < slot_bytes[s] < gap]
            if not movable:
                return replace(self, slots=tuple(slots), version=self.version + 1)
            slot = min(movable, key=lambda s: (abs(2 * slot_bytes[s] - gap), s))
            held[full].remove(slot)
            held[empty].add(slot)
            slots[slot] = empty
            load[full] -= slot_bytes[slot]
            load[empty] += slot_bytes[slot]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Store this version below ``folder``; a version that is there already is an error."""
        row = [(self.version, self.shards, json.dumps(self.slots))]
        spark.createDataFrame(row, "version int, shards int, slots string").coalesce(1).write.parquet(f"{folder}/version={self.version}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str, version: int) -> SlotMap:
        """Read a stored version."""
        row = spark.read.parquet(f"{folder}/version={version}").first()
        return cls(row.shards, tuple(json.loads(row.slots)), version)

    def shard_of(self, slot: Column) -> Column:
        """The shard of a slot column."""
        return F.element_at(F.array(*map(F.lit, self.slots)), slot + 1)


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus one, for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def slot_of(doc_id: Column, size: Column, crc: Column, copy: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; ``copy`` numbers records that are equal in the other values."""
    return F.pmod(F.xxhash64(doc_id, size, crc, copy), F.lit(slots)).cast("int")


def _records(docs: DataFrame, slots: int) -> DataFrame:
    """One narrow row per row of ``docs``, with its slot. Equal rows are counted, then numbered."""
    return (docs.groupBy(F.col("doc_id"), text_bytes(F.col("text")).alias("size"), F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"))
            .agg(F.count("*").alias("copies"))
            .select("doc_id", "size", "text_crc32", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
            .withColumn("virtual_slot", slot_of(F.col("doc_id"), F.col("size"), F.col("text_crc32"), F.col("copy"), slots)))


def _slot_totals(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows by slot: at most as many entries as there are slots."""
    totals = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    return {r.virtual_slot: (r.bytes, r.n) for r in totals}


def assign_shards(docs: DataFrame, folder: str, shards: int, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard``, ``position`` and ``virtual_slot`` for every row of ``docs``.

    ``position`` numbers the rows of a shard from 0 without gaps. The map is stored in ``folder``:
    version 0 deals the slots in turn, version 1 balances their bytes.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    records = _records(docs, slots).checkpoint()
    totals = _slot_totals(records)
    first = SlotMap.first(shards, slots)
    balanced = first.rebalanced({slot: size for slot, (size, _) in totals.items()})
    first.save(spark, folder)
    balanced.save(spark, folder)
    ahead, before = [0] * shards, [0] * slots
    for slot, shard in enumerate(balanced.slots):
        before[slot] = ahead[shard]
        ahead[shard] += totals.get(slot, (0, 0))[1]
    places = spark.createDataFrame([(slot, balanced.slots[slot], before[slot]) for slot in range(slots)], "virtual_slot int, shard int, before long")
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32", "copy")
    return (records.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(places), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("position"), "virtual_slot"))


def with_shard(docs: DataFrame, folder: str, shards: int, slots: int = SLOTS) -> DataFrame:
    """``docs`` with a column ``shard``, placed so that the shards' bytes are near equal; the map is stored in ``folder``.

    Meant for texts that hardly repeat: here equal rows share a slot.
    """
    slot = slot_of(F.col("doc_id"), text_bytes(F.col("text")), F.coalesce(F.crc32("text"), F.lit(0)), F.lit(1).cast("long"), slots)
    sizes = docs.select(slot.alias("virtual_slot"), text_bytes(F.col("text")).alias("size"))
    balanced = SlotMap.first(shards, slots).rebalanced({k: size for k, (size, _) in _slot_totals(sizes).items()})
    balanced.save(docs.sparkSession, folder)
    return docs.withColumn("shard", balanced.shard_of(slot))
