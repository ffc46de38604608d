"""Finding and removing training documents that contain passages of a benchmark.

Texts are compared by windows of ``WINDOW`` consecutive normalised words (letters A-Z lowered,
everything but digits, letters and non-ASCII characters dropped). The hashes of all benchmark
windows are broadcast and looked up inside the scan of the documents, first by half windows at every
few words, then by the whole windows around those found; a hit counts only if its words are equal. An item with fewer words than a window is one window of
its own length. All steps are DataFrame expressions.

A benchmark with more windows than ``MAX_BROADCAST`` is broadcast in parts of that size, one scan
of the documents for each. Null and empty texts have no words; items with a null id or text take
no part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
MAX_BROADCAST = 2_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Java matches these two named classes several times faster than the same characters as a negated list of ranges.
WORD = r"[\p{Alnum}\P{ASCII}]+"


def words(text: Column) -> Column:
    """The normalised words of a text; none for null."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``hash``, ``gram`` (its words) and ``items`` (ids) for each distinct window of ``item_id``, ``text``."""
    found = benchmark.where("item_id is not null").select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    grams = found.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("gram"))
    return grams.groupBy("gram").agg(F.collect_set("item_id").alias("items")).select(F.xxhash64("gram").alias("hash"), "gram", "items")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each distinct text with a benchmark window: ``text_key`` (its MD5), ``spans`` (start word
    from 1 and number of words of each hit, in order) and ``items`` (ids of the items found)."""
    grams = benchmark_windows(benchmark, window).checkpoint()
    sizes = {r.n: r.rows for r in grams.groupBy(F.size("gram").alias("n")).agg(F.count("*").alias("rows")).collect()}
    parts = -(-sum(sizes.values()) // MAX_BROADCAST)
    texts = docs.select(F.md5("text").alias("text_key"), words(F.col("text")).alias("words"))
    hits = [_hits(texts, grams.where(F.pmod("hash", F.lit(parts)) == part), sorted(sizes)) for part in range(parts)]
    if not hits:
        hits = [_hits(texts.limit(0), grams, [window])]
    return (reduce(DataFrame.union, hits).groupBy("text_key")
            .agg(F.array_sort(F.collect_set(F.struct("start", "size"))).alias("spans"),
                 F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))


def _hits(texts: DataFrame, grams: DataFrame, sizes: list[int]) -> DataFrame:
    """The windows of ``texts`` that are in ``grams``, whose windows have the given sizes."""
    return reduce(DataFrame.union, (_hits_of_size(texts, grams.where(F.size("gram") == n), n) for n in sizes))


def _hits_of_size(texts: DataFrame, grams: DataFrame, n: int) -> DataFrame:
    """Hits among windows of ``n`` words.

    Every window holds a run of ``step`` words that starts at a multiple of ``step``. Only those runs
    are looked up first, and then the windows around the ones found.
    """
    step = (n + 1) // 2
    runs = grams.select(F.explode(F.transform(F.sequence(F.lit(1), F.lit(n - step + 1)), lambda i: F.xxhash64(F.slice("gram", i, step)))).alias("run")).distinct()
    starts = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - step + 1, F.lit(step))).otherwise(F.array().cast("array<int>"))
    # Only positions are exploded. Words are sliced after that, in compiled code that copies no text for runs that are not found.
    near = (texts.select("text_key", "words", F.explode(starts).alias("at"))
            .withColumn("run", F.xxhash64(F.slice("words", F.col("at"), step)))
            .join(F.broadcast(runs), "run"))
    around = F.sequence(F.greatest(F.col("at") - (n - step), F.lit(1)), F.least(F.col("at"), F.size("words") - n + 1))
    return (near.select("text_key", "words", F.explode(around).alias("start"))
            .select("text_key", "start", F.lit(n).alias("size"), F.slice("words", F.col("start"), n).alias("found"))
            .withColumn("hash", F.xxhash64("found"))
            .join(F.broadcast(grams), "hash").where("found = gram")
            .select("text_key", "start", "size", "items"))


def words_covered(spans: Column) -> Column:
    """How many words the spans cover together; they come ordered by start."""
    step = F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")), lambda seen, s: F.struct(
        F.greatest(seen.end, s.start + s["size"]).alias("end"),
        (seen.n + F.greatest(F.lit(0), s.start + s["size"] - F.greatest(seen.end, s.start))).cast("long").alias("n")))
    return step.n


def overlap_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside a benchmark window) and ``items``."""
    found = find_passages(docs, benchmark, window).select(F.col("text_key"), words_covered(F.col("spans")).alias("n_hit"), "items")
    rows = docs.select(F.col("doc_id"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
                       F.md5("text").alias("text_key"))
    return (rows.join(found, "text_key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array()).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with all their columns."""
    found = find_passages(docs, benchmark, window).select(F.col("text_key").alias("_found"))
    return docs.join(found, F.md5("text") == F.col("_found"), "left_anti")
