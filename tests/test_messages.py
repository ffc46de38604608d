"""Message jobs: reference SQL, hand-made n-gram edge cases and model laws."""

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import words
from quarry.plans import messages as m
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (m.message_word_counts, m.MESSAGE_WORD_COUNTS_SQL),
    (m.message_top_trigrams, m.MESSAGE_TOP_TRIGRAMS_SQL),
    (m.message_tag_counts, m.MESSAGE_TAG_COUNTS_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same(job(spark, root), root, sql)


def test_ngrams_edge_cases(spark):
    df = spark.createDataFrame([(1, ""), (2, "one two"), (3, "  a  b   c d "), (4, None)], "id int, t string")
    got = {r.id: [tuple(g) for g in r.g] if r.g is not None else None
           for r in df.select("id", m.ngrams(words(F.col("t")), 3).alias("g")).collect()}
    assert got[1] == [] and got[2] == []
    assert got[3] == [("a", "b", "c"), ("b", "c", "d")]
    assert not got[4]


def test_spam_classifier_law_and_scoring(spark):
    root = data_root("sf0.1")
    row = m.spam_classifier(spark, root).first()
    assert row.test_rows >= 100 and row.accuracy >= 0.9 and row.accuracy > row.majority
    scores = m.spam_batch_scoring(spark, root)
    labels = spark.read.parquet(f"{root}/messages.parquet")
    joined = scores.join(labels, "msg_id")
    assert joined.count() == labels.count()
    assert joined.where((F.col("prediction") == 1) != (F.col("probability") > 0.5)).count() == 0
    agree = joined.agg(F.avg((F.col("prediction") == F.col("is_spam")).cast("double"))).first()[0]
    assert agree >= 0.9


def test_end_word_examples_are_balanced(spark):
    root = data_root("odd")
    ex = m.end_word_balanced_examples(spark, root)
    pos = ex.where("label = 1").count()
    neg = ex.where("label = 0").count()
    assert pos > 0 and neg == pos
    assert ex.select("msg_id").distinct().count() == ex.count()
    again = m.end_word_balanced_examples(spark, root)
    assert sorted(ex.select("msg_id").collect()) == sorted(again.select("msg_id").collect())


def test_end_word_classifier_law(spark):
    row = m.end_word_classifier(spark, data_root("sf0.1")).first()
    assert row.test_rows >= 100 and row.auc >= 0.7
