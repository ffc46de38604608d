"""Table layout and change helpers, and the caller-supplied Python paths, on small tables."""

import os

import pandas as pd
from pyspark.sql import functions as F

from quarry.functions import udfs
from quarry.operators import tables as tb


class ThresholdModel:
    """A stand-in for a caller's fitted model: scores 1.0 above a threshold."""

    def __init__(self, threshold):
        self.threshold = threshold

    def predict(self, frame):
        return (frame["x"] > self.threshold).astype(float)


def test_score_batches_and_flat_map(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(20)], "id long, x double")
    scored = udfs.score_batches(df, lambda: ThresholdModel(9.5), ["x"])
    assert sorted((r.id, r.score) for r in scored.collect()) == [(i, float(i > 9.5)) for i in range(20)]

    def explode_words(batch: pd.DataFrame) -> pd.DataFrame:
        rows = [(i, w) for i, t in zip(batch["id"], batch["t"]) if t for w in t.split()]
        return pd.DataFrame(rows, columns=["id", "word"])

    # Made-up messages for the test, one without text.
    texts = spark.createDataFrame([(1, "a b"), (2, None), (3, "c")], "id long, t string")
    words = udfs.flat_map(texts, explode_words, "id long, word string")
    assert sorted(tuple(r) for r in words.collect()) == [(1, "a"), (1, "b"), (3, "c")]


def test_layouts_snapshot_and_changes(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a", None), (2, "b", 5), (3, "zz", 7)], "id int, grp string, v int")
    out = os.path.join(scratch_dir, "by_group")
    rejected = tb.write_partitioned(df, out, "grp", allowed=["a", "b"])
    assert [r.id for r in rejected.collect()] == [3]
    assert sorted(n for n in os.listdir(out) if n.startswith("grp=")) == ["grp=a", "grp=b"]
    clustered = os.path.join(scratch_dir, "clustered")
    tb.write_clustered(df, clustered, ["id"], 2)
    assert spark.read.parquet(clustered).count() == 3

    frozen = tb.snapshot(df.where("id > 1"), "later_rows")
    assert spark.table("later_rows").count() == 2 and frozen.count() == 2

    moved = tb.migrate_columns(df, add={"w": F.col("v") * 2}, rename={"grp": "group_name"}, drop=["id"])
    assert moved.columns == ["group_name", "v", "w"]
    keys = spark.createDataFrame([(2,), (2,)], "id int")
    upd = tb.update_where_in(df, "id", keys, {"v": F.lit(0)})
    assert sorted(tuple(r) for r in upd.collect()) == [(1, "a", None), (2, "b", 0), (3, "zz", 7)]
    assert [r.id for r in tb.null_violations(df, ["grp", "v"]).collect()] == [1]

    before = spark.createDataFrame([(1, 10), (2, 20)], "k int, d int")
    after = spark.createDataFrame([(1, 10), (2, 25), (3, 1)], "k int, d int")
    hist = tb.value_history(before, after, "k", ["d"], as_of=F.lit("2024-01-01").cast("date"))
    assert sorted((r.k, r.old_d, r.new_d) for r in hist.collect()) == [(1, 10, 10), (2, 20, 25)]
    changes = spark.createDataFrame([(1, "U", "x"), (2, "D", "y"), (3, "D", None)], "id int, op string, who string")
    ok, refused = tb.guard_changes(changes, (F.col("op") == "D") & (F.col("who") != "admin"), "not_admin")
    assert sorted(r.id for r in ok.collect()) == [1, 3] and [r.reason for r in refused.collect()] == ["not_admin"]
