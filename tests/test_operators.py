"""Building blocks on small hand-made tables, each with odd rows (nulls, ties, repeats)."""

import datetime as dt
import os
import random

import pytest
from pyspark.ml.linalg import SparseVector, Vectors
from pyspark.sql import functions as F

from quarry.operators.text import text_sort_keys
from quarry.functions import documents as doc
from quarry.functions import udfs
from quarry.functions.numbers import ratio_half_up, trunc_toward_zero
from quarry.functions.text import ellipsis, major_category, name_parts, standardize_label
from quarry.operators import relational as rel
from quarry.operators import tables as tb
from quarry.operators import text as tx
from quarry.operators.alerts import fan_out, rule_alerts
from quarry.operators.checks import key_violations, orphans, unique_violations
from quarry.operators.numbering import continue_numbering, number_rows
from quarry.operators.pairs import co_occurring_pairs
from quarry.operators.profiling import candidate_keys, correlation_matrix, equal_width_histogram, null_profile
from quarry.sources import files


def test_number_rows_is_dense_and_ordered(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 1, 2, 2, 3])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v int")
    out = number_rows(df, [F.col("v").asc_nulls_last(), F.col("id")], partitions=7).collect()
    got = sorted((r.row_no, r.v, r.id) for r in out)
    expect = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    assert [(n, v, i) for n, (i, v) in zip(range(1, 501), expect)] == got
    more = continue_numbering(df.limit(3), [F.col("id")], 500)
    assert sorted(r.row_no for r in more.collect()) == [501, 502, 503]


def test_ratio_half_up_and_truncation(spark):
    df = spark.createDataFrame([(1, 8), (29, 200), (-1, 8), (5, 0), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("a"), F.col("b"), 2)).collect()]
    assert [str(x) if x is not None else None for x in got] == ["0.13", "0.15", "-0.13", None, "0.67"]
    nums = spark.createDataFrame([(42.1256,), (12564.12,), (-3.99,)], "x double")
    assert [float(r[0]) for r in nums.select(trunc_toward_zero(F.col("x"), 2)).collect()] == [42.12, 12564.12, -3.99]
    assert [float(r[0]) for r in nums.select(trunc_toward_zero(F.col("x"), -2)).collect()][1] == 12500.0


def test_text_functions(spark):
    df = spark.createDataFrame([("Trash: Cart",), ("a - b: c",), ("x | y",), ("plain",), (None,)], "c string")
    got = [r[0] for r in df.select(major_category(F.col("c"))).collect()]
    assert got == ["Trash", "a - b", "x", "plain", None]
    got = [r[0] for r in spark.createDataFrame([("  Big   BIN ",)], "c string").select(standardize_label(F.col("c"))).collect()]
    assert got == ["big bin"]
    assert spark.range(1).select(ellipsis(F.lit("abcdef"), 3)).first()[0] == "abc..."
    first, last = name_parts(F.lit("Ada  King Lovelace"))
    assert tuple(spark.range(1).select(first, last).first()) == ("Ada", "Lovelace")


def test_profiles(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 2.0, None), (None, 2.0, "a")], "k int, x double, s string")
    prof = {r.column: (r.position, r.rows, r.nulls) for r in null_profile(df).collect()}
    assert prof == {"k": (1, 3, 1), "x": (2, 3, 1), "s": (3, 3, 1)}
    keys = {r.columns: r.is_key for r in candidate_keys(df, [["k"], ["k", "x"]]).collect()}
    assert keys == {"k": False, "k,x": True}
    # No row is copied for each column set.
    assert "Expand" not in candidate_keys(df, [["k"], ["k", "x"]])._jdf.queryExecution().toString()
    const = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, None)], "a double, b double")
    m = {r.measure: (r.a, r.b) for r in correlation_matrix(const, ["a", "b"]).collect()}
    assert m["a"][0] == 1.0 and m["a"][1] is None and m["b"][1] is None


def test_equal_width_histogram_edges(spark):
    df = spark.createDataFrame([(0,), (10,), (5,), (10,)], "d int")
    got = [(r.bin, r["count"]) for r in equal_width_histogram(df, "d", 2).orderBy("bin").collect()]
    assert got == [(1, 1), (2, 3)]
    same = spark.createDataFrame([(7,), (7,)], "d int")
    assert [(r.bin, r["count"]) for r in equal_width_histogram(same, "d", 5).collect()] == [(1, 2)]


def test_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "c")], "id int, v string")
    kv = {r.id: (r.rows, r.exact_repeats) for r in key_violations(df, "id").collect()}
    assert kv == {1: (2, 1), None: (2, 1)}
    assert [r.id for r in unique_violations(df, ["id"]).collect()] == [1]
    parent = spark.createDataFrame([(1,)], "id int")
    assert sorted((r.id, r.v) for r in orphans(df, parent, "id").collect()) == [(2, "b")]


def test_relational(spark):
    a = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    b_null = spark.createDataFrame([(2,), (None,)], "k int")
    b = spark.createDataFrame([(2,)], "k int")
    assert rel.anti_join_null_aware(a, b_null, "k").count() == 0
    assert [r.k for r in rel.anti_join_null_aware(a, b, "k").collect()] == [1]
    assert {r.k for r in rel.anti_join_null_aware(a, b.limit(0), "k").collect()} == {1, 2, None}
    numbers = spark.createDataFrame([("b",), ("3",), ("-2",)], "t string")
    assert [r.t for r in numbers.orderBy(text_sort_keys(F.col("t"), numeric=True)).collect()] == ["-2", "b", "3"]
    sd = {(r.k, r.side) for r in rel.symmetric_difference(a, b).collect()}
    assert sd == {(1, "left"), (None, "left")}
    left = spark.createDataFrame([("x", 2), ("y", 1)], "l string, o int")
    right = spark.createDataFrame([(10,), (20,)], "r int")
    z = sorted(tuple(r) for r in rel.zip_by_position(left, right, ["o"], ["r"]).collect())
    assert z == [("x", 2, 20), ("y", 1, 10)]
    s = rel.slice_rows(spark.range(10), [F.col("id")], 3, 5)
    assert sorted(r.id for r in s.collect()) == [2, 3, 4]
    stacked = rel.stack_tagged({"a": a, "b": spark.createDataFrame([(5, "z")], "k int, extra string")})
    assert stacked.where("source = 'b'").first().extra == "z" and stacked.count() == 4


def test_table_changes(spark):
    t = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "id int, v int")
    up = tb.update_rows(t, {"v": F.col("v") + 1}, "v > 15")
    assert sorted(tuple(r) for r in up.collect()) == [(1, 10), (2, None), (3, 31)]
    assert sorted(r.id for r in tb.delete_rows(t, "v > 15").collect()) == [1, 2]
    src = spark.createDataFrame([(2, 5)], "id int, v int")
    assert sorted(tuple(r) for r in tb.update_from(t, src, "id", ["v"]).collect()) == [(1, 10), (2, 5), (3, 30)]
    with pytest.raises(ValueError):
        tb.update_from(t, src.union(src), "id", ["v"])
    good, bad = tb.retype(spark.createDataFrame([("1",), ("x",), (None,)], "c string"), "c", "int")
    assert sorted((r.c is None, r.c) for r in good.collect()) == [(False, 1), (True, None)] and bad.count() == 1
    dim, fact = tb.normalize(spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), (None, 4)], "g string, x int"),
                             ["g"], "g_id")
    assert dim.count() == 3 and fact.count() == 4
    parents = spark.createDataFrame([(1,), (2,)], "id int")
    kids = spark.createDataFrame([(10, 1), (11, None)], "kid int, parent int")
    assert [r.id for r in tb.restrict_delete(parents, kids, "id", "parent").collect()] == [1]
    kept, kept_kids = tb.cascade_delete(parents, spark.createDataFrame([(1,)], "id int"), "id",
                                        {"kids": (kids, "parent")})
    assert [r.id for r in kept.collect()] == [2] and [r.kid for r in kept_kids["kids"].collect()] == [11]
    viol = tb.domain_violations(spark.createDataFrame([("123456", "ab"), ("12", "abcdef")], "ssn string, p string"),
                                {"ssn": ("int", None), "p": ("string", 3)})
    assert [list(r.violations) for r in viol.collect()] == [["p"]]
    before = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    after = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")
    kinds = {r.k: r.change for r in tb.classify_changes(before, after, "k").collect()}
    assert kinds == {1: "DELETE", 2: "UPDATE", 3: "INSERT"}


def test_text_operators(spark):
    lines = spark.createDataFrame([("f", 1, "a"), ("f", 2, "a"), ("f", 3, None), ("f", 4, None), ("f", 5, "a"),
                                   ("g", 1, "b")], "doc string, n int, v string")
    runs = sorted((r.doc, r.first, r.v, r["count"]) for r in tx.adjacent_runs(lines, "doc", "n", "v").collect())
    assert runs == [("f", 1, "a", 2), ("f", 3, None, 2), ("f", 5, "a", 1), ("g", 1, "b", 1)]
    assert tx.grep_lines(lines, "v", "A", ignore_case=True).count() == 3
    assert tx.grep_lines(lines, "v", "a", invert=True).count() == 3
    c = spark.createDataFrame([("one two\nthree\n",), ("",), (None,)], "t string")
    assert [(r.lines, r.words, r.chars) for r in tx.text_counts(c, "t").collect()] == [(2, 3, 14), (0, 0, 0), (0, 0, 0)]
    toks = tx.tokenize(spark.createDataFrame([(1, "Hello, World!  It's me")], "d int, t string"), "d", "t")
    assert [r.token for r in toks.orderBy("pos").collect()] == ["hello", "world", "it's", "me"]
    rep = spark.createDataFrame([("Accuracy: 90",), ("Accuracy: 89.5",), ("none",)], "t string")
    assert [r.route for r in tx.route_by_metric(rep, "t", "Accuracy", 90).collect()] == ["good", "bad", None]
    assert spark.range(1).select(tx.replace_first(F.lit("a-a-a"), "a", "b")).first()[0] == "b-a-a"
    days = spark.createDataFrame([("Monday",), ("Sunday",), ("Funday",)], "d string")
    assert [r[0] for r in days.select(tx.day_type(F.col("d"))).collect()] == ["weekday", "weekend", "invalid"]


def test_udfs_agree_with_native_forms(spark):
    # Made-up texts for the test.
    df = spark.createDataFrame([("short",), ("long enough text",), (None,), ("",)], "t string")
    a = [r[0] for r in df.select(udfs.short_or_missing("t")).collect()]
    b = [r[0] for r in df.select(udfs.short_or_missing_native(F.col("t"))).collect()]
    assert a == b
    a = [r[0] for r in df.select(udfs.reverse_text("t")).collect()]
    b = [r[0] for r in df.select(udfs.reverse_text_native(F.col("t"))).collect()]
    assert a == b
    arr = spark.createDataFrame([(["a", "bb", "bb", "", "cc"],), ([],), (None,)], "x array<string>")
    a = [r[0] for r in arr.select(udfs.drop_trivial_tokens("x")).collect()]
    b = [r[0] for r in arr.select(udfs.drop_trivial_tokens_native(F.col("x"))).collect()]
    assert a == b
    vecs = spark.createDataFrame([(SparseVector(4, [1, 3], [1.0, 3.0]),), (Vectors.dense([0.0, 0.0]),),
                                  (SparseVector(4, [], []),)], ["v"])
    assert [r[0] for r in vecs.select(udfs.first_stored_index("v")).collect()] == [1.0, 0.0, 0.0]


def test_documents(spark):
    schema = "id long, info struct<name string, loc struct<lat double, lon double>>, " \
             "prizes array<struct<year string, category string, share string>>"
    df = spark.createDataFrame([(1, ("a", (1.0, 2.0)), [("1901", "physics", "1"), ("1950", "peace", None)])], schema)
    flat = doc.flatten_struct(df.drop("prizes"))
    assert flat.columns == ["id", "info_name", "info_loc_lat", "info_loc_lon"]
    recs = doc.flatten_records(df, "prizes", ["id"], prefix="prize_")
    assert recs.columns == ["id", "prize_year", "prize_category", "prize_share"] and recs.count() == 2
    fields = ["year", "category", "share"]
    got = df.select(doc.element_equals(F.col("prizes"), {"year": "1950", "category": "peace"}, fields).alias("a"),
                    doc.element_equals(F.col("prizes"), {"year": "1901", "category": "physics"}, fields).alias("b")).first()
    assert got.a is True and got.b is False
    js = spark.createDataFrame([('{"born": null}',), ('{"x": 1}',), ('{"born": "1900"}',)], "j string")
    assert [r[0] for r in js.select(doc.field_present(F.col("j"), "$.born")).collect()] == [True, False, True]


def test_pairs_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 30), rng.randint(1, 12)) for _ in range(400)] + [(99, None)]
    df = spark.createDataFrame(rows, "u long, m long")
    got = {(r.item_a, r.item_b): r.groups for r in co_occurring_pairs(df, "u", "m").collect()}
    sets = {}
    for u, m in rows:
        if m is not None:
            sets.setdefault(u, set()).add(m)
    expect = {}
    for items in sets.values():
        for a in items:
            for b in items:
                if a < b:
                    expect[(a, b)] = expect.get((a, b), 0) + 1
    assert got == expect


def test_alerts(spark):
    # Made-up scooter reports and subscribers for the test.
    reports = spark.createDataFrame([("negative", 1, "broken"), ("positive", 1, "fine"), ("negative", 0, "x")],
                                    "sentiment string, scooter int, text string")
    out = rule_alerts(reports, (F.col("sentiment") == "negative") & (F.col("scooter") == 1), "scooters",
                      "Scooter report: %s", ["text"], "Scooter alert")
    subs = spark.createDataFrame([("scooters", "email", "ops@example.org"), ("other", "sms", "555")],
                                 "topic string, protocol string, endpoint string")
    rows = fan_out(out, subs).collect()
    assert [(r.endpoint, r.message) for r in rows] == [("ops@example.org", "Scooter report: broken")]


def test_file_sources(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "csv")
    os.makedirs(folder)
    # Made-up rows for the test: a leading-zero zip, a quoted separator, a short and a long row.
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write('zipcode,agi_stub,N1\n00501,1,"1,000"\n12345,2\n99999,3,4,5\n10001,NA,7\n')
    schema = "zipcode string, agi_stub int, N1 string"
    good, bad = files.read_csv_with_rejects(spark, folder, spark.createDataFrame([], schema).schema)
    assert good.where("zipcode = '00501'").first().N1 == "1,000"
    assert {r.line for r in bad.collect()} == {"12345,2", "99999,3,4,5", "10001,NA,7"}
    text = files.read_csv_as_text(spark, folder, ["zipcode", "agi_stub", "N1"], {"agi_stub": "int"})
    assert text.where("zipcode = '00501'").count() == 1
    marked = files.null_markers(text, {"N1": ["7"]})
    assert marked.where("zipcode = '10001'").first().N1 is None
    lines = files.read_numbered_lines(spark, folder)
    assert [r.value for r in lines.orderBy("line_no").collect()][:2] == ["zipcode,agi_stub,N1", '00501,1,"1,000"']
    inv = files.file_inventory(spark, folder)
    assert [r.name for r in inv.collect()] == ["a.csv"]
    manifest = spark.createDataFrame([(inv.first().path,), ("file:/nowhere.csv",)], "path string")
    assert sorted(r.present for r in files.manifest_reconcile(manifest, inv).collect()) == [False, True]
    assert files.select_positions(good, "1,3").columns == ["zipcode", "N1"]


def test_bucketed_runs_and_tuples_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for doc in ("a", "b"):
        for n in list(range(1, 400)) + list(range(450, 470)):
            rows.append((doc, n, rng.choice(["x", "y", None]) if n % 7 else "x"))
    df = spark.createDataFrame(rows, "doc string, n long, v string")
    got = sorted((r.doc, r.first, r.v, r["count"]) for r in tx.adjacent_runs(df, "doc", "n", "v", bucket_rows=13).collect())
    expect = []
    for doc in ("a", "b"):
        seq = [(n, v) for d, n, v in rows if d == doc]
        start, cur, count = seq[0][0], seq[0][1], 0
        for n, v in seq:
            if v == cur and count:
                count += 1
            elif count == 0:
                count = 1
            else:
                expect.append((doc, start, cur, count))
                start, cur, count = n, v, 1
        expect.append((doc, start, cur, count))
    assert got == sorted(expect, key=lambda r: (r[0], r[1]))
    toks = df.where("n < 400").select("doc", "n", F.coalesce("v", F.lit("z")).alias("t"))
    tuples = {(r.doc, r.n): (r.w1, r.w2, r.w3) for r in tx.sliding_tuples(toks, "doc", "n", "t", 3, bucket_rows=10).collect()}
    words = {(d, n): (v if v is not None else "z") for d, n, v in rows if n < 400}
    for (d, n), t in tuples.items():
        assert t == (words[(d, n)], words.get((d, n + 1)), words.get((d, n + 2)))
    assert len(tuples) == len([r for r in rows if r[1] < 400])


def test_top_fraction_is_exact_with_heavy_ties(spark):
    rng = random.Random(2)
    # Many equal values around the cut, plus a few nulls that never qualify.
    rows = [(i, float(rng.choice([1, 2, 3, 5, 5, 5, 8]))) for i in range(2000)] + [(5000 + i, None) for i in range(5)]
    df = spark.createDataFrame(rows, "id long, v double")
    from quarry.operators.numbering import top_fraction
    for frac in (0.01, 0.2, 0.5):
        got = [(r.position, r.id) for r in top_fraction(df, "v", "id", frac).orderBy("position").collect()]
        ranked = sorted((r for r in rows if r[1] is not None), key=lambda r: (-r[1], r[0]))
        import math
        need = math.ceil(len(rows) * frac)
        assert got == [(i + 1, r[0]) for i, r in enumerate(ranked[:need])]


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    from quarry.plans.delivery import exact_quantiles

    rng = np.random.default_rng(4)
    values = np.concatenate([rng.exponential(100.0, 3000).round(2), np.full(1500, 42.0), [None] * 3])
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "v double")
    clean = np.array([v for v in values if v is not None], dtype=float)
    fractions = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    expect = [float(np.percentile(clean, 100 * p)) for p in fractions]
    got = exact_quantiles(df, "v", fractions)
    assert np.allclose(got, expect, rtol=0, atol=1e-9), (got, expect)
    assert exact_quantiles(df.where("v IS NULL"), "v", [0.5]) == [None]


def test_numbered_lines_across_file_splits(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "text")
    os.makedirs(folder)
    # Made-up log lines for the test, long enough to span several file splits.
    expect = {}
    for name, count in (("big.txt", 3000), ("small.txt", 3)):
        lines = [f"{name} line {i} " + "x" * (i % 50) for i in range(1, count + 1)]
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        expect.update({(name, i): line for i, line in enumerate(lines, start=1)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = {(r.path.rsplit("/", 1)[-1], r.line_no): r.value
               for r in files.read_numbered_lines(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expect


def test_more_file_sources_and_sinks(spark, scratch_dir):
    import json

    import pytest
    from pyspark.errors import AnalysisException

    docs = os.path.join(scratch_dir, "docs")
    os.makedirs(docs)
    # Made-up API responses for the test: records wrapped in an envelope.
    for i in range(2):
        with open(os.path.join(docs, f"resp{i}.json"), "w") as fh:
            json.dump({"businesses": [{"name": f"b{i}{j}", "rating": 4.0 + j} for j in range(3)]}, fh)
    recs = files.read_json_documents(spark, docs, records="businesses")
    assert sorted(r.name for r in recs.collect()) == ["b00", "b01", "b02", "b10", "b11", "b12"]

    csvs = os.path.join(scratch_dir, "csvs")
    os.makedirs(csvs)
    for name, rows in (("a.csv", ["k,v", "1,x", "2,y"]), ("b.csv", ["k,v", "3,z"]), ("skip.txt", ["k,v", "9,q"])):
        with open(os.path.join(csvs, name), "w") as fh:
            fh.write("\n".join(rows) + "\n")
    df = files.read_csv(spark, csvs, schema="k int, v string", glob="*.csv", with_file=True)
    assert sorted((r.k, r.file_name) for r in df.collect()) == [(1, "a.csv"), (2, "a.csv"), (3, "b.csv")]
    joined = files.sql_over_files(spark, {files.view_name("x/a.csv"): df.where("k < 3"), "other": df},
                                  "SELECT a.k FROM a JOIN other o ON a.k = o.k")
    assert sorted(r.k for r in joined.collect()) == [1, 2]

    out = os.path.join(scratch_dir, "stamped")
    files.write_csv_stamped(df.select("k"), out, as_of=F.lit("2024-01-01 00:00:00").cast("timestamp"))
    back = spark.read.option("header", True).csv(out)
    assert back.count() == 3 and "created_at" in back.columns
    with pytest.raises(AnalysisException):
        files.write_csv_stamped(df.select("k"), out)

    lines = spark.createDataFrame([("leak at 5th",), ("tree down",), ("leak and tree",)], "t string")
    keys = spark.createDataFrame([("leak",), ("tree",)], "key string")
    split = os.path.join(scratch_dir, "split")
    files.split_by_keys(lines, "t", keys, "key", split)
    assert sorted(n for n in os.listdir(split) if not n.startswith(".")) == ["_SUCCESS", "key=leak", "key=tree"]
    assert spark.read.parquet(split).where("key = 'tree'").count() == 2

    inv = files.file_inventory(spark, csvs)
    totals = {r.directory: (r.files, r.bytes) for r in files.size_totals(inv).collect()}
    assert totals[None][0] == 3 and totals[None][1] == sum(os.path.getsize(os.path.join(csvs, n)) for n in os.listdir(csvs))


def test_latest_version_both_ways(spark):
    from quarry.operators.versions import latest_version

    # Key 1 has a replayed copy at its latest time; key 2 has a null value in its latest row.
    rows = [(1, 1, "a", 5), (1, 2, "b", 6), (1, 2, "b", 6), (2, 3, None, None), (2, 1, "z", 1), (3, 7, "c", 2)]
    df = spark.createDataFrame(rows, "k long, t long, s string, n int")
    a = sorted(tuple(r) for r in latest_version(df, "k", "t").collect())
    b = sorted(tuple(r) for r in latest_version(df, "k", "t", ties_are_copies=True).collect())
    assert a == b == [(1, 2, "b", 6), (2, 3, None, None), (3, 7, "c", 2)]
