"""Mixing sources to target weights by exact block quotas.

The words of a source form one long row, its documents ordered by a seeded hash, cut into blocks of
``BLOCK`` words. A source's target is met exactly: whole passes over all its blocks, then a draw of
blocks without replacement for the rest, the last of them cut to the words still missing. Which
output shard gets how many blocks of each source comes from a splitting tree: at every node the
quotas of all sources are divided between two halves of the shards by a multivariate hypergeometric
draw, so every shard has the mixture of the whole. Shards then draw disjoint runs of a seeded
permutation of the source's blocks, and their rows are shuffled within the shard.

Only one row per source reaches the driver. Null texts and texts without words take no part and are
never drawn; a null source is a source of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

BLOCK = 1024
SHARDS = 64
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, cap: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source.

    The sources, ordered by code point with null last, carry ``weights`` in turn and share
    ``share`` times all words. A target stops at ``cap`` times its source's words; what it
    leaves is shared among the others by weight, until no target is above its cap.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, target = share * sum(sizes.values()), list(order), {}
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if unit * weight[s] > cap * sizes[s]]
        if not full:
            return target | {s: unit * weight[s] for s in open_sources}
        for s in full:
            target[s] = cap * sizes[s]
            left -= target[s]
        open_sources = [s for s in open_sources if s not in target]
    return target


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """``shards`` rows that add up to ``quotas``: blocks of each source for each output shard.

    The shards' totals differ by at most one at each split of the tree.
    """
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    take = int(round(int(quotas.sum()) * left / shards))
    # numpy's draw holds for totals below 1e9; larger ones are split by their expectation first
    scale = max(1, int(quotas.sum()) // 500_000_000 + 1)
    share = _draw(quotas // scale, take // scale, rng) * scale if scale > 1 else _draw(quotas, take, rng)
    return np.concatenate([split_quotas(share, left, rng), split_quotas(quotas - share, shards - left, rng)])


def _draw(quotas: np.ndarray, take: int, rng: np.random.Generator) -> np.ndarray:
    return rng.multivariate_hypergeometric(quotas, min(take, int(quotas.sum())), method="marginals")


@dataclass(frozen=True)
class SourcePlan:
    """How one source is drawn: ``passes`` over everything, then ``blocks`` drawn ones and ``rest`` words of one more."""

    size: int
    target: float
    passes: int
    blocks: int
    rest: int
    factor: int
    shift: int
    bounds: tuple[int, ...]


def plan_sources(targets: dict[str | None, float], sizes: dict[str | None, int], shards: int, block: int, seed: int) -> dict[str | None, SourcePlan]:
    """Draw plans by source: quotas from the splitting tree, and for each source a permutation
    ``(factor * block number + shift) mod whole blocks`` whose runs the shards take in turn."""
    rng = np.random.default_rng(seed)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    words = {s: min(int(round(targets[s])), 2 * sizes[s]) for s in order}
    passes = {s: words[s] // sizes[s] if sizes[s] else 0 for s in order}
    drawn = {s: divmod(words[s] - passes[s] * sizes[s], block) for s in order}
    quotas = split_quotas(np.array([drawn[s][0] for s in order], dtype=np.int64), shards, rng)
    plans = {}
    for i, s in enumerate(order):
        whole = max(1, sizes[s] // block)
        factor = int(rng.integers(1, whole + 1))
        while np.gcd(factor, whole) != 1:
            factor = factor % whole + 1
        plans[s] = SourcePlan(sizes[s], targets[s], passes[s], *drawn[s], factor, int(rng.integers(whole)),
                              tuple(np.cumsum(quotas[:, i]).tolist()))
    return plans


def _word_positions(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` reduced to ``doc_id``, ``source``, ``text_key``, ``size``, ``copy`` and ``start``, the
    place of the document's first word in its source.

    Sums run within buckets of a source's hash order, then over the buckets, so no task needs a
    whole source.
    """
    rows = (docs.select(F.col("doc_id"), F.col("source"), F.md5("text").alias("text_key"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
            .groupBy("doc_id", "source", "text_key", "size").agg(F.count("*").alias("copies"))
            .select("doc_id", "source", "text_key", "size", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
            .withColumn("place", F.xxhash64("doc_id", "text_key", "copy", F.lit(seed)))
            .withColumn("bucket", F.shiftright("place", 52)).checkpoint())
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "text_key", "copy").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(buckets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
            .select("doc_id", "source", "text_key", "size", "copy", (F.col("before") + F.col("inside")).alias("start")))


def draw_mixture(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, cap: float = 2.0,
                 shards: int = SHARDS, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """What the mixture takes of every row of ``docs``.

    Columns: ``doc_id``, ``source``, ``text_key`` (MD5 of the text), ``copy`` (number among rows
    equal in all of these), ``size`` (words), ``source_size``, ``target`` (words of its source),
    ``passes`` (how often the whole text is taken), ``pieces`` (word ranges taken once more:
    ``start`` from 0, ``words``, ``shard``) and ``taken`` (words in all).
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    placed = _word_positions(docs, seed).checkpoint()
    sizes = {r.source: r.words for r in placed.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    plans = plan_sources(source_targets(sizes, weights, share, cap), sizes, shards, block, seed)
    schema = ("_source string, source_size long, target double, passes long, blocks long, rest long, factor long, shift long, bounds array<long>")
    table = spark.createDataFrame([(s, p.size, p.target, p.passes, p.blocks, p.rest, p.factor, p.shift, list(p.bounds)) for s, p in plans.items()], schema)
    rows = placed.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source")))
    return (rows.withColumn("pieces", _pieces(block))
            .withColumn("taken", F.col("passes") * F.col("size") + F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p.words))
            .select("doc_id", "source", "text_key", "copy", "size", "source_size", "target", "passes", "pieces", "taken"))


def _pieces(block: int) -> Column:
    """The drawn word ranges of a document, from its place in the source and the source's plan."""
    start, end, whole = F.col("start"), F.col("start") + F.col("size"), F.greatest(F.floor(F.col("source_size") / block), F.lit(1))
    numbers = F.when(F.col("size") > 0, F.sequence(F.floor(start / block), F.floor((end - 1) / block))).otherwise(F.array().cast("array<long>"))

    def piece(number: Column) -> Column:
        # the short block at a source's end comes last of all
        rank = F.when(number < F.floor(F.col("source_size") / block), F.pmod(number * F.col("factor") + F.col("shift"), whole)).otherwise(F.floor(F.col("source_size") / block))
        words = F.when(rank < F.col("blocks"), F.lit(block)).when(rank == F.col("blocks"), F.col("rest")).otherwise(F.lit(0))
        low, high = F.greatest(start, number * block), F.least(end, number * block + words)
        shard = F.size(F.filter("bounds", lambda b: b <= rank))
        return F.struct((low - start).alias("start"), F.greatest(high - low, F.lit(0)).cast("long").alias("words"),
                        F.least(shard, F.size("bounds") - 1).alias("shard"))

    return F.filter(F.transform(numbers, piece), lambda p: p.words > 0)


def mixed_documents(docs: DataFrame, seed: int = 0, **settings) -> DataFrame:
    """The mixture as documents: the columns of ``docs``, a row for each whole pass over a text and for
    each piece drawn once more (its words joined by spaces), with ``n_chars`` of the new text.

    Every output shard is one partition, its rows in a seeded random order.
    """
    key = [F.col("doc_id"), F.col("source"), F.md5("text")]
    others = [c for c in docs.columns if c not in ("doc_id", "source")]
    # Texts come once each; those that repeat very often are laid out once per thousand repeats.
    texts = (docs.groupBy(*(k.alias(n) for k, n in zip(key, ("_id", "_source", "_key")))).agg(
        F.first(F.struct(*others)).alias("_row"), F.count("*").alias("_n"))
        .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / 1000)))))
    drawn = draw_mixture(docs, seed=seed, **settings).where("taken > 0")
    rows = drawn.join(texts, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
                      & (F.col("text_key") == F.col("_key")) & (F.floor((F.col("copy") - 1) / 1000) == F.col("_part")))
    text, shards = F.col("_row.text"), settings.get("shards", SHARDS)
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    whole = F.when(F.col("passes") > 0, F.transform(F.sequence(F.lit(1).cast("long"), "passes"), lambda i: F.struct(
        F.pmod(F.xxhash64("doc_id", "text_key", "copy", i, F.lit(seed)), F.lit(shards)).cast("int").alias("shard"), text.alias("text"))))
    cut = F.when(F.size("pieces") > 0, F.transform("pieces", lambda p: F.struct(
        p.shard.alias("shard"), F.array_join(F.slice(words, (p.start + 1).cast("int"), p.words.cast("int")), " ").alias("text"))))
    none = F.array().cast("array<struct<shard:int,text:string>>")
    rows = rows.select("doc_id", "source", "_row", F.explode(F.concat(F.coalesce(whole, none), F.coalesce(cut, none))).alias("_out"))
    columns = {c: F.col(f"_row.{c}") for c in others} | {"doc_id": F.col("doc_id"), "source": F.col("source"), "text": F.col("_out.text")}
    if "n_chars" in others:
        columns["n_chars"] = F.length("_out.text").cast(docs.schema["n_chars"].dataType)
    return (rows.repartition(F.col("_out.shard"))
            .sortWithinPartitions("_out.shard", F.xxhash64("_out.text", "doc_id", F.lit(seed)))
            .select(*(columns[c].alias(c) for c in docs.columns)))
