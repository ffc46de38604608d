"""Short text messages: word statistics, tags, and two text classifiers.

Tokens are produced inside each row with array functions (split, filter, slice), so counting
words or n-grams shuffles only the (token, partial count) pairs of the final aggregate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import words
from quarry.operators.ml import accuracy, area_under_roc, balance_classes, hash_split
from quarry.session import job_dir, run_dir
from quarry.sources.storage import latest_version_path, mark_complete, next_version_path
from quarry.sources.tables import read_table

# Stop words left out of word counts (compared in lower case).
STOP_WORDS = ["a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on",
              "that", "the", "this", "to", "was", "with"]

# Characters that separate words for n-grams, besides the space.
NGRAM_SEPARATORS = r"""[ _|.?!",'\[\]*()]"""


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "messages")


def top_counts(counts: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based position (``k`` is a small fixed cut)."""
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *counts.columns)


def message_word_counts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words (case kept) after removing stop words (case folded)."""
    tokens = _messages(spark, root).select(F.explode(words(F.col("text"))).alias("word"))
    counts = (tokens.where(~F.lower("word").isin(*STOP_WORDS))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    return top_counts(counts, k, [F.col("count").desc(), F.col("word").asc()])


MESSAGE_WORD_COUNTS_SQL = """
WITH w AS (SELECT unnest(regexp_split_to_array(text, '\\s+')) AS word FROM messages),
c AS (SELECT word, COUNT(*) AS count FROM w
      WHERE word <> '' AND lower(word) NOT IN ('a', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'from',
            'in', 'is', 'it', 'of', 'on', 'that', 'the', 'this', 'to', 'was', 'with')
      GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS position, word, count
FROM c ORDER BY count DESC, word LIMIT 10
"""


def ngrams(tokens: Column, n: int) -> Column:
    """Array of structs (w1..wn) of consecutive tokens; empty when there are fewer than ``n``."""
    starts = F.when(F.size(tokens) >= n, F.sequence(F.lit(1), F.size(tokens) - (n - 1))) \
        .otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(*[F.element_at(tokens, i + j).alias(f"w{j + 1}")
                                                     for j in range(n)]))


def message_top_trigrams(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent three-word sequences inside messages (lower-cased)."""
    tokens = words(F.lower(F.col("text")), NGRAM_SEPARATORS)
    grams = _messages(spark, root).select(F.inline(ngrams(tokens, 3)))
    counts = grams.groupBy("w1", "w2", "w3").agg(F.count(F.lit(1)).alias("count"))
    return top_counts(counts, k, [F.col("count").desc(), F.col("w1"), F.col("w2"), F.col("w3")])


MESSAGE_TOP_TRIGRAMS_SQL = """
WITH p AS (SELECT msg_id, unnest(regexp_split_to_array(lower(text), '[ _|.?!",''\\[\\]*()]')) AS w,
                  generate_subscripts(regexp_split_to_array(lower(text), '[ _|.?!",''\\[\\]*()]'), 1) AS i
           FROM messages),
t AS (SELECT msg_id, w, row_number() OVER (PARTITION BY msg_id ORDER BY i) AS pos FROM p WHERE w <> ''),
g AS (SELECT a.w AS w1, b.w AS w2, c.w AS w3 FROM t a
      JOIN t b ON b.msg_id = a.msg_id AND b.pos = a.pos + 1
      JOIN t c ON c.msg_id = a.msg_id AND c.pos = a.pos + 2),
n AS (SELECT w1, w2, w3, COUNT(*) AS count FROM g GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY count DESC, w1, w2, w3) AS INTEGER) AS position, w1, w2, w3, count
FROM n ORDER BY count DESC, w1, w2, w3 LIMIT 10
"""


def most_frequent_next(texts: DataFrame, tokens: Column, width: int = 2) -> DataFrame:
    """For every ``width`` consecutive tokens of a text, what most often follows them.

    Returns ``w1``, ``w2``, ..., ``next_word`` (null for the end of the text), ``pairs`` (how often
    they occur together) and ``followed`` (how often ``next_word`` follows). Ties go to the first
    word in code-point order, the end last. Occurrences are counted before they are moved.
    """
    lists = texts.select(tokens.alias("_t")).where(F.size("_t") >= width)
    places = F.sequence(F.lit(1), F.size("_t") - (width - 1))
    names = [f"w{k + 1}" for k in range(width)]
    # ``get`` gives null past the end; places count from one, its positions from zero.
    runs = lists.select(F.explode(F.transform(places, lambda i: F.struct(
        *[F.get("_t", i - 1 + k).alias(c) for k, c in enumerate(names)], F.get("_t", i - 1 + width).alias("next_word")))).alias("r"))
    counts = runs.select("r.*").groupBy(*names, "next_word").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col("next_word").isNull().alias("end"), "next_word"))
    return (counts.groupBy(*names).agg(F.sum("n").alias("pairs"), best.alias("b"))
            .select(*names, "b.next_word", "pairs", (-F.col("b.n")).alias("followed")))


def message_next_word(spark: SparkSession, root: str) -> DataFrame:
    """Next-word prediction: what most often follows every two consecutive words of the messages."""
    return most_frequent_next(_messages(spark, root), words(F.lower(F.col("text")), NGRAM_SEPARATORS))


MESSAGE_NEXT_WORD_SQL = """
WITH t AS (SELECT list_filter(regexp_split_to_array(lower(text), '[ _|.?!",''\\[\\]*()]'), lambda x: x <> '') AS t FROM messages),
r AS (SELECT t[i] AS w1, t[i + 1] AS w2, t[i + 2] AS next_word FROM (SELECT t, unnest(range(1, len(t))) AS i FROM t)),
c AS (SELECT *, COUNT(*) AS n FROM r GROUP BY ALL)
SELECT w1, w2, next_word, CAST(pairs AS BIGINT) AS pairs, n AS followed FROM (
  SELECT *, SUM(n) OVER (PARTITION BY w1, w2) AS pairs,
         row_number() OVER (PARTITION BY w1, w2 ORDER BY n DESC, next_word NULLS LAST) AS rank FROM c) WHERE rank = 1
"""


def message_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every hashtag (#word) and mention (@word), exactly as written."""
    tokens = _messages(spark, root).select(F.explode(words(F.col("text"))).alias("tag"))
    kind = F.when(F.col("tag").startswith("#"), "hashtag").when(F.col("tag").startswith("@"), "mention")
    return (tokens.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .groupBy("tag", "kind").agg(F.count(F.lit(1)).alias("count")))


MESSAGE_TAG_COUNTS_SQL = """
WITH w AS (SELECT unnest(regexp_split_to_array(text, '\\s+')) AS tag FROM messages)
SELECT tag, CASE WHEN starts_with(tag, '#') THEN 'hashtag' ELSE 'mention' END AS kind, COUNT(*) AS count
FROM w WHERE starts_with(tag, '#') OR starts_with(tag, '@') GROUP BY 1, 2
"""

# --------------------------------------------------------------------------------------------
# Spam classifier


def spam_pipeline(features: int = 1 << 12) -> Pipeline:
    """Hashed term frequencies of space-separated words, then a logistic regression."""
    return Pipeline(stages=[HashingTF(inputCol="words", outputCol="features", numFeatures=features),
                            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100)])


def _spam_rows(spark: SparkSession, root: str) -> DataFrame:
    return _messages(spark, root).select("msg_id", F.split("text", " ").alias("words"),
                                         F.col("is_spam").cast("double").alias("label"))


def _spam_models(spark: SparkSession, root: str) -> str:
    """Folder of the saved spam model versions (one complete version per training run)."""
    return f"{job_dir(spark, 'spam_classifier', root)}/models"


def spam_classifier(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Train on ~80% of messages (split by id hash), save the model, report held-out accuracy."""
    train, test = hash_split(_spam_rows(spark, root), "msg_id", 0.8, seed)
    model = spam_pipeline().fit(train)
    path = next_version_path(spark, _spam_models(spark, root))
    model.write().save(path)
    mark_complete(spark, path)
    scored = model.transform(test)
    acc = accuracy(scored).first()[0]
    stats = test.agg(F.count(F.lit(1)).alias("test_rows"), F.avg("label").alias("_pos"))
    return stats.select(F.lit(train.count()).cast("bigint").alias("train_rows"), "test_rows",
                        F.lit(acc).cast("double").alias("accuracy"),
                        F.greatest(F.col("_pos"), 1 - F.col("_pos")).alias("majority"))


def spam_batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score every message with the saved spam model; stored keyed by message id."""
    path = latest_version_path(spark, _spam_models(spark, root))
    if path is None:
        spam_classifier(spark, root)
        path = latest_version_path(spark, _spam_models(spark, root))
    model = PipelineModel.load(path)
    scored = model.transform(_spam_rows(spark, root)).select(
        "msg_id", F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("probability"))
    target = f"{run_dir(spark, 'spam_batch_scoring', root)}/scores"
    scored.write.parquet(target)
    return spark.read.parquet(target)

# --------------------------------------------------------------------------------------------
# End-word classifier


def end_word_balanced_examples(spark: SparkSession, root: str, end_word: str = "him") -> DataFrame:
    """Messages labelled by whether their last word is ``end_word``, classes balanced."""
    tokens = words(F.col("text"))
    rows = (_messages(spark, root).select("msg_id", tokens.alias("_w")).where(F.size("_w") > 0)
            .select("msg_id", (F.element_at("_w", -1) == end_word).cast("int").alias("label"),
                    F.slice("_w", 1, F.size("_w") - 1).alias("words")))
    return balance_classes(rows, "label", "msg_id")


def end_word_classifier(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Term counts of the words before the last; logistic regression; held-out AUC and accuracy."""
    examples = end_word_balanced_examples(spark, root).withColumn("label", F.col("label").cast("double"))
    terms = examples.select(F.explode("words")).distinct().count()
    vectors = CountVectorizer(inputCol="words", outputCol="features", vocabSize=max(terms, 1)).fit(examples).transform(examples)
    train, test = hash_split(vectors, "msg_id", 0.8, seed)
    model = LogisticRegression(maxIter=50, regParam=0.6, elasticNetParam=0.3).fit(train)
    scored = model.transform(test)
    auc = area_under_roc(scored)
    acc = accuracy(scored).first()[0]
    return test.agg(F.count(F.lit(1)).alias("test_rows")).select(
        F.lit(train.count()).cast("bigint").alias("train_rows"), "test_rows",
        F.lit(float(auc)).alias("auc"), F.lit(acc).cast("double").alias("accuracy"))
