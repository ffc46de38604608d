"""Line and token processing over numbered lines or documents.

Inputs carry explicit order columns (a document id and a line or token position); every
operator keeps work inside a document's partition or inside the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import words


def grep_lines(lines: DataFrame, text: str, pattern: str, invert: bool = False,
               ignore_case: bool = False) -> DataFrame:
    """Lines matching (or, with ``invert``, not matching) a regular expression."""
    rx = ("(?i)" if ignore_case else "") + pattern
    hit = F.coalesce(F.col(text).rlike(rx), F.lit(False))
    return lines.where(~hit if invert else hit)


def grep_counts(lines: DataFrame, group: str, text: str, pattern: str, ignore_case: bool = False) -> DataFrame:
    """Matching lines per file or document (``grep -c``), files without matches included."""
    rx = ("(?i)" if ignore_case else "") + pattern
    return lines.groupBy(group).agg(F.count_if(F.coalesce(F.col(text).rlike(rx), F.lit(False))).alias("matches"))


def search_lines(df: DataFrame, doc: str, text: str, terms: Sequence[str]) -> DataFrame:
    """``term``, ``doc``, ``line_no`` and ``line`` for each line of ``text`` holding a term, whatever the case of A to Z.

    Lines end at line feeds and are numbered from 1. All terms are tried in one pass over the
    texts, and only texts that hold some term are cut into lines.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def held(value: Column) -> Column:
        folded = F.translate(value, letters, letters.lower())
        sought = {term: term.translate(str.maketrans(letters, letters.lower())) for term in terms}
        return F.array_compact(F.array(*[F.when(folded.contains(folded_term), F.lit(term)) for term, folded_term in sought.items()]))

    lines = (df.where(F.size(held(F.col(text))) > 0)
             .select(doc, F.posexplode(F.split(F.col(text), "\n", -1)).alias("_at", "line")))
    return lines.select(F.explode(held(F.col("line"))).alias("term"), doc, (F.col("_at") + 1).cast("long").alias("line_no"), "line")


def text_counts(df: DataFrame, text: str) -> DataFrame:
    """Lines, words and characters of each text (``wc``); a null text counts nothing."""
    t = F.col(text)
    lines = F.when(t.isNull() | (t == ""), F.lit(0)).otherwise(F.regexp_count(t, F.lit("\n")) +
                                                              F.when(t.endswith("\n"), 0).otherwise(1))
    return df.withColumns({"lines": lines, "words": F.coalesce(F.regexp_count(t, F.lit(r"\S+")), F.lit(0)),
                           "chars": F.coalesce(F.length(t), F.lit(0))})


def adjacent_runs(df: DataFrame, group: str, order: str, value: str, bucket_rows: int = 100_000) -> DataFrame:
    """Collapse runs of equal adjacent values per group (``uniq -c``): first position and length.

    ``order`` must be an integer position (line or token number). Positions are cut into
    buckets of ``bucket_rows``, so one huge document is spread over many tasks: each bucket
    also sees the last row of the bucket before it (to tell whether its first row starts a
    run), run starts are counted per bucket, and the counts are carried across buckets with a
    window over one row per bucket. Nulls compare equal to each other.
    """
    pos = F.col(order)
    home = df.withColumn("_bucket", F.floor(pos / bucket_rows)).withColumn("_home", F.lit(True))
    # The last row of each bucket is also placed in the next non-empty bucket of its group, as
    # that bucket's left neighbour (one row per bucket decides where it goes).
    tail_pos = home.groupBy(group, "_bucket").agg(F.max(order).alias(order)).withColumn(
        "_next", F.lead("_bucket").over(Window.partitionBy(group).orderBy("_bucket")))
    tails = (home.join(tail_pos.where(F.col("_next").isNotNull()), [group, "_bucket", order])
             .withColumn("_bucket", F.col("_next")).drop("_next").withColumn("_home", F.lit(False)))
    both = home.unionByName(tails)
    w = Window.partitionBy(group, "_bucket").orderBy(order)
    prev = F.lag(value).over(w)
    flagged = both.withColumn("_start", (F.row_number().over(w) == 1) | ~prev.eqNullSafe(F.col(value)))
    # A home row is first in its bucket only when there is no earlier bucket of the group.
    rows = flagged.where("_home").withColumn("_start", F.col("_start").cast("int"))
    local = rows.withColumn(
        "_local_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_bucket = rows.groupBy(group, "_bucket").agg(F.sum("_start").alias("_starts"))
    by_bucket = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(group, "_bucket", F.coalesce(F.sum("_starts").over(by_bucket), F.lit(0))
                                .alias("_offset"))
    runs = local.join(offsets, [group, "_bucket"]).withColumn("_run", F.col("_offset") + F.col("_local_run"))
    return runs.groupBy(group, "_run").agg(F.min(order).alias("first"), F.min_by(value, order).alias(value),
                                           F.count(F.lit(1)).alias("count")).drop("_run")


def tokenize(df: DataFrame, doc: str, text: str, lower: bool = True, pattern: str = r"[^\w']+") -> DataFrame:
    """(doc, pos, token) rows: normalized words with 1-based positions, empty pieces dropped."""
    t = F.lower(F.col(text)) if lower else F.col(text)
    return df.select(doc, F.posexplode(words(t, pattern)).alias("pos", "token")) \
        .withColumn("pos", F.col("pos") + 1)


def label_sections(tokens: DataFrame, pos: str, bounds: Sequence[tuple[int, str]], default: str | None = None,
                   name: str = "section") -> DataFrame:
    """Label token ranges: ``bounds`` = [(first position of section, title), ...] ascending."""
    label = None
    for first, title in reversed(list(bounds)):
        test = F.col(pos) >= first
        label = F.when(test, F.lit(title)) if label is None else label.when(test, F.lit(title))
    label = label.otherwise(F.lit(default)) if default is not None else label
    return tokens.withColumn(name, label)


def sliding_tuples(tokens: DataFrame, doc: str, pos: str, token: str, width: int = 3,
                   bucket_rows: int = 100_000) -> DataFrame:
    """Each token with its next ``width - 1`` successors in the same document (nulls at the end).

    ``pos`` must be consecutive integers per document. Positions are cut into buckets of
    ``bucket_rows``; the first ``width - 1`` rows of each bucket are copied into the bucket
    before it, so ``lead`` inside a bucket sees across the boundary and one huge document
    is spread over many tasks.
    """
    p = F.col(pos)
    home = tokens.select(doc, pos, token, F.floor(p / bucket_rows).alias("_bucket"), F.lit(True).alias("_home"))
    spill = (home.where(F.pmod(p, F.lit(bucket_rows)) < width - 1)
             .withColumn("_bucket", F.col("_bucket") - 1).withColumn("_home", F.lit(False)))
    w = Window.partitionBy(doc, "_bucket").orderBy(pos)
    both = home.unionByName(spill)
    out = both.select(doc, pos, "_home", F.col(token).alias("w1"),
                      *[F.lead(token, k).over(w).alias(f"w{k + 1}") for k in range(1, width)])
    return out.where("_home").drop("_home")


def extract_metric(text: Column, label: str) -> Column:
    """The number written after ``label:`` in a report, as a double."""
    return F.regexp_extract(text, rf"{label}\s*:\s*([-+]?[0-9]*\.?[0-9]+)", 1).try_cast("double")


def route_by_metric(df: DataFrame, text: str, label: str, threshold: float, high: str = "good",
                    low: str = "bad") -> DataFrame:
    """Route each report by its metric: at or above ``threshold`` is ``high``, below is ``low``."""
    m = extract_metric(F.col(text), label)
    return df.withColumn("metric", m).withColumn("route", F.when(m >= threshold, high).when(m < threshold, low))


def replace_first(text: Column, pattern: str, replacement: str) -> Column:
    """Replace only the first match of ``pattern`` (``sed 's/a/b/'``); the pattern must not
    contain capturing groups."""
    return F.regexp_replace(text, f"^(.*?){pattern}", f"$1{replacement}")


# Day names for the weekday and weekend classification.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday"]
WEEKEND = ["Saturday", "Sunday"]


def day_type(day_name: Column) -> Column:
    """'weekday', 'weekend' or 'invalid' for a day name."""
    return F.when(day_name.isin(*WEEKDAYS), "weekday").when(day_name.isin(*WEEKEND), "weekend").otherwise("invalid")


def text_sort_keys(text: Column, numeric: bool = False, ignore_blanks: bool = False,
                   fold_case: bool = False) -> Column:
    """A sort key reproducing ``sort -n``, ``-b`` and ``-f`` orders; text without a number counts as 0."""
    key = F.ltrim(text) if ignore_blanks else text
    if numeric:
        number = F.regexp_extract(F.ltrim(key), r"^[-+]?[0-9]*\.?[0-9]+", 0).try_cast("double")
        return F.coalesce(number, F.lit(0.0))
    return F.lower(key) if fold_case else key
