"""Table changes, star schema, runs, JSON fields and searches on rows written for each case."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.functions.dates import month_day_year
from quarry.functions.documents import is_json_object, json_integer
from quarry.operators.cascade import Child, delete_cascade
from quarry.operators.sequences import equal_runs
from quarry.operators.text import search_lines
from quarry.plans.customers import migrated_customers, order_delete_restrict, order_value_by_nation_and_segment
from quarry.plans.events import event_props_load, event_sessions
from quarry.plans.messages import most_frequent_next
from quarry.plans.order_feed import load_star_schema
from quarry.sources.storage import read_latest_version, write_split
from tests.conftest import data_root


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def save(spark, folder, **tables):
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


CUSTOMER = "c_custkey long, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
ORDERS = "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz"


def test_migration_fills_columns_and_keeps_customers_without_orders(spark):
    customers = spark.createDataFrame([(1, "A", 7, 1.5, "BUILDING"), (2, None, 8, None, None), (3, "C", None, 2.0, "AUTO"),
                                       (4, "D", 7, 0.0, "Auto")], CUSTOMER)
    nations = spark.createDataFrame([(7, "PERU"), (None, "NOWHERE")], "n_nationkey int, n_name string")
    day = dt.datetime
    orders = spark.createDataFrame([(1, 1, "F", 1.0, day(2000, 12, 31)), (2, 1, "F", 1.0, day(2001, 1, 1)), (3, 3, "F", 1.0, None),
                                    (4, 4, "O", 1.0, day(2000, 12, 31, 23, 59, 59)), (5, None, "O", 1.0, day(2022, 1, 1))], ORDERS)
    assert rows(migrated_customers(customers, nations, orders)) == [
        (1, "A", "building", 1.5, "PERU", day(2001, 1, 1)), (2, None, None, None, None, None), (3, "C", "auto", 2.0, None, None)]


def test_cascade_follows_two_levels_and_keeps_everything_else(spark, scratch_dir):
    parent = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y"), (4, None), (None, "y")], "id long, kind string")
    orders = spark.createDataFrame([(10, 1), (11, 1), (12, 3), (13, None), (14, 99), (None, 1)], "order long, owner long")
    lines = spark.createDataFrame([(10, "a"), (10, "a"), (11, "b"), (12, "c"), (None, "d"), (77, "e")], "of long, what string")
    gone = delete_cascade(parent, "id", F.col("kind") == "x", [Child("orders", orders, "owner", "order"), Child("lines", lines, "of")], scratch_dir + "/t")
    assert rows(gone) == [(1, 3, 3), (2, 0, 0)]

    def left(table, columns):
        return rows(spark.read.parquet(f"{scratch_dir}/t/{table}/passed=true").select(*columns))

    assert left("parent", ["id"]) == [(3,), (4,), (None,)]
    assert left("orders", ["order", "owner"]) == [(12, 3), (13, None), (14, 99)]
    assert left("lines", ["of", "what"]) == [(12, "c"), (77, "e"), (None, "d")]


def test_restricted_delete_refuses_orders_with_lines(spark, scratch_dir):
    root = save(spark, scratch_dir, orders=([(1, 1, "F", 1.0, None), (2, 1, "F", 1.0, None), (3, 1, "O", 1.0, None), (4, 1, None, 1.0, None)], ORDERS),
                lineitem=([(1,), (1,), (3,)], "l_orderkey long"))
    assert rows(order_delete_restrict(spark, root)) == [(1, 2, False), (2, 0, True)]


def test_value_report_counts_each_customer_once_per_level(spark, scratch_dir):
    root = save(spark, scratch_dir,
                customer=([(1, "A", 1, 0.0, "S"), (2, "B", 1, 0.0, None), (3, "C", 2, 0.0, "S"), (4, "D", 9, 0.0, "S")], CUSTOMER),
                orders=([(1, 1, "F", 2.0, None), (2, 1, "F", None, None), (3, 2, "F", None, None), (4, 3, "F", 4.0, None), (5, 4, "F", 8.0, None),
                         (6, None, "F", 8.0, None)], ORDERS),
                nation=([(1, "N1", 1), (2, "N2", 1)], "n_nationkey int, n_name string, n_regionkey int"), region=([(1, "R")], "r_regionkey int, r_name string"))
    assert rows(order_value_by_nation_and_segment(spark, root)) == sorted([
        ("nation", "R", "N1", None, 3, 2, 2.0), ("nation", "R", "N2", None, 1, 1, 4.0), ("segment", None, None, "S", 3, 2, 6.0),
        ("segment", None, None, None, 1, 1, None), ("total", None, None, None, 4, 3, 6.0)], key=repr)


def test_split_write_puts_null_tests_with_the_failed(spark, scratch_dir):
    passed, failed = write_split(spark.createDataFrame([(1,), (None,), (-1,)], "n int"), scratch_dir + "/a", F.col("n") > 0)
    assert rows(passed) == [(1,)] and rows(failed) == [(-1,), (None,)]
    passed, failed = write_split(passed, scratch_dir + "/b", F.lit(True))
    assert passed.count() == 1 and failed.count() == 0


def test_star_schema_keeps_keys_over_loads(spark, scratch_dir):
    schema = "order_id long, user_id long, meal_id long, order_date timestamp_ntz, order_quantity int"
    meals = "meal_id long, eatery string, meal_name string, meal_price decimal(10,2), meal_cost decimal(10,2)"
    first = [(1, 50, 1, dt.datetime(2024, 1, 1, 9), 2), (2, 40, None, dt.datetime(2024, 1, 1, 23), 1), (3, 50, 9, dt.datetime(2024, 1, 3), 1)]
    menu = [(1, "E", "M", Decimal("3.50"), None)]
    base = scratch_dir + "/star"
    before = {r.order_id: r for r in load_star_schema(spark.createDataFrame(first, schema), spark.createDataFrame(menu, meals), base).collect()}
    assert before[1].revenue == 7 and before[1].meal_key is not None
    assert before[2].meal_key is None and before[3].meal_key is None and before[3].revenue is None
    assert before[1].user_key == before[3].user_key != before[2].user_key
    assert before[1].date_key == before[2].date_key != before[3].date_key

    more = first + [(4, 10, 2, dt.datetime(2023, 12, 31), 1), (5, 45, 1, dt.datetime(2024, 1, 3), 1)]
    table = load_star_schema(spark.createDataFrame(more, schema), spark.createDataFrame(menu + [(2, "E", "N", Decimal("1.00"), None)], meals), base)
    after = {r.order_id: r for r in table.collect()}
    assert all(after[k] == before[k] for k in before)
    assert {after[4].user_key, after[5].user_key} == {3, 4} and after[4].date_key == 3 and after[4].meal_key == 2
    stored = read_latest_version(spark, f"{base}/meals")
    assert rows(stored.select("meal_key", "meal_id", "meal_name")) == [(1, 1, "M"), (2, 2, "N")]


def test_runs_continue_over_partitions(spark):
    values = ["a"] * 5 + ["b"] + ["a"] * 400 + [None, None, ""] + ["a"]
    table = spark.createDataFrame([(3 * i + 1, v, None) for i, v in enumerate(values)], "n long, v string, w string").repartition(5)
    conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    old = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        got = rows(equal_runs(table, "n", ["v", "w"], ["v"]).select("first", "last", "length", "v"))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    want, at = [], 0
    for length, v in [(5, "a"), (1, "b"), (400, "a"), (2, None), (1, ""), (1, "a")]:
        want.append((3 * at + 1, 3 * (at + length - 1) + 1, length, v))
        at += length
    assert got == sorted(want, key=repr)
    assert equal_runs(table.limit(0), "n", ["v"]).count() == 0


def test_runs_continue_over_batches_of_a_partition(spark):
    table = spark.range(0, 50_000, 1, 1).select(F.col("id").alias("n"), F.floor(F.col("id") / 7000).alias("v"))
    got = rows(equal_runs(table, "n", ["v"], ["v"]).select("first", "last", "length"))
    assert got == sorted([(n, min(n + 7000, 50_000) - 1, min(7000, 50_000 - n)) for n in range(0, 50_000, 7000)], key=repr)


# Valid and deliberately broken texts, made up for the test.
JSON_TEXTS = ['{"k": 26}', ' {"a":[1,{"k":3}],"k" : -7 }\n', '{"K":1}', '{"k":"26"}', '{"k":26.0}', '{"k":1e2}', '{"k":9223372036854775807}',
              '{"k":9223372036854775808}', '{"k":null}', '{"k":true}', '{"k":1} x', '{"k":1},{"k":2}', '{"k":1}],[{}', '{"k":1},"w":{"a":1}',
              '{"k":1}}', "[1]", '"{a}"', "5", "", " ", '{"k":1', "{k:1}", "{'k':1}", '{"k":01}', '{"a":NaN,"k":1}', '{"k":1,}', "{}",
              '{"a":{"k":5}}', '{"k":[1]}', "null", '{"k":12}{"k":13}', '{"a":"é","k":8}']


def _parsed(text):
    def refuse(name):
        raise ValueError(name)

    try:
        value = json.loads(text, parse_constant=refuse, parse_int=lambda digits: (int(digits),))
    except ValueError:
        return False, None
    if not isinstance(value, dict):
        return False, None
    k = value.get("k")
    return True, k[0] if isinstance(k, tuple) and -2 ** 63 <= k[0] < 2 ** 63 else None


def test_json_fields_follow_the_standard(spark, scratch_dir):
    table = spark.createDataFrame([(t,) for t in JSON_TEXTS], "t string").repartition(3)
    valid = is_json_object(F.col("t"))
    got = {r.t: (r.valid, r.k) for r in table.select("t", valid.alias("valid"), F.when(valid, json_integer(F.col("t"), "k")).alias("k")).collect()}
    assert got == {t: _parsed(t) for t in JSON_TEXTS}

    events = [(i, None, i, "view", 0.5, t) for i, t in enumerate([*JSON_TEXTS, None, JSON_TEXTS[0]])]
    root = save(spark, scratch_dir, events=(events, "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"))
    loaded = event_props_load(spark, root)
    assert rows(loaded.select("event_id", "k")) == sorted([(i, _parsed(t)[1] if t else None) for i, *_, t in events], key=repr)
    quarantine = loaded.inputFiles()[0].rsplit("/", 2)[0] + "/quarantine"
    assert rows(spark.read.parquet(quarantine).select("props")) == sorted([(t,) for t in JSON_TEXTS if not _parsed(t)[0]], key=repr)


def test_sessions_end_after_the_gap(spark, scratch_dir):
    start = dt.datetime(2024, 1, 1, 23, 50)
    minutes = [(1, 0, "view"), (2, 30, "purchase"), (2, 30, "purchase"), (3, 60, None), (4, 60, "view"), (5, 91, "view"), (1, 91, "purchase")]
    events = [(i, start + dt.timedelta(minutes=m), 7, kind, 0.0, None) for i, m, kind in minutes] + [(9, None, 7, "view", 0.0, None), (9, start, None, "view", 0.0, None)]
    root = save(spark, scratch_dir, events=(events, "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"))
    at = [start + dt.timedelta(minutes=m) for m in (0, 60, 91)]
    assert rows(event_sessions(spark, root)) == [(7, at[0], at[1], 4, 1), (7, at[2], at[2], 2, 1)]


def test_compact_dates(spark):
    cases = {"060124": dt.date(2024, 6, 1), "123168": dt.date(2068, 12, 31), "010169": dt.date(1969, 1, 1), "022900": dt.date(2000, 2, 29),
             "022923": None, "023023": None, "130124": None, " 060124": None, "70424": None, "0601245": None, "060124\n": None, "06-124": None,
             "٠٦٠١٢٤": None, "": None, None: None}
    table = spark.createDataFrame([(t,) for t in cases], "t string").repartition(2)
    assert {r.t: r.d for r in table.select("t", month_day_year(F.col("t")).alias("d")).collect()} == cases


def test_next_words_prefer_frequent_then_smaller_then_the_end(spark):
    texts = spark.createDataFrame([("a b c",), ("a b d",), ("a b",), ("b a b",), ("x y",), ("x y z",), ("one",), ("",)], "text string")
    got = rows(most_frequent_next(texts, F.filter(F.split("text", " "), lambda w: w != "")))
    assert got == sorted([("a", "b", None, 4, 2), ("b", "a", "b", 1, 1), ("b", "c", None, 1, 1), ("b", "d", None, 1, 1), ("x", "y", "z", 2, 1),
                          ("y", "z", None, 1, 1)], key=repr)


def test_line_search_keeps_lines_and_numbers(spark):
    texts = [(1, "\nMy TOKENs, token\r\n\nno\nLicense of a token"), (2, None), (3, ""), (4, "tok\nen"), (5, "toKen\n")]
    got = rows(search_lines(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id", "text", ["license", "Token"]))
    assert got == [("Token", 1, 2, "My TOKENs, token\r"), ("Token", 1, 5, "License of a token"), ("Token", 5, 1, "toKen"), ("license", 1, 5, "License of a token")]


def test_event_load_keeps_every_row(spark):
    root = data_root("odd")
    assert event_props_load(spark, root).count() == spark.read.parquet(f"{root}/events.parquet").count()
