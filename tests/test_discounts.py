"""Discount feed jobs against reference SQL and a sequential replay written in plain Python."""

import datetime as dt
import decimal
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.operators.changes import merge_changes
from quarry.plans import discounts as dsc
from quarry.sources.keyed import read_units
from quarry.sources.storage import committed
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (dsc.discount_current_state, dsc.DISCOUNT_CURRENT_STATE_SQL),
    (dsc.discount_value_history, dsc.DISCOUNT_VALUE_HISTORY_SQL),
    (dsc.discount_change_audit, dsc.DISCOUNT_CHANGE_AUDIT_SQL),
    (dsc.discount_rejected_changes, dsc.DISCOUNT_REJECTED_CHANGES_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same(job(spark, root), root, sql)


def replay(rows):
    """Apply changes one at a time, the way a database trigger would see them."""
    seen, table, applied_updates = set(), {}, []
    for change_id, batch_id, customer, op, value, at, by in sorted(rows, key=lambda r: (r[1], r[5], r[0])):
        if change_id in seen:
            continue
        seen.add(change_id)
        if op == "I":
            table[customer] = (value, at, by)
        elif op == "U" and customer in table:
            applied_updates.append((change_id, customer, table[customer][0], value))
            table[customer] = (value, at, by)
        elif op == "D" and customer in table:
            del table[customer]
    return table, applied_updates


def test_state_equals_sequential_replay(spark):
    root = data_root("odd")
    rows = duckdb.connect().execute(
        f"SELECT change_id, batch_id, customer, op, discount, changed_at, changed_by "
        f"FROM '{root}/discount_changes.parquet'").fetchall()
    table, updates = replay(rows)
    got = {r.customer: (r.discount, r.updated_at, r.updated_by) for r in dsc.discount_current_state(spark, root).collect()}
    assert got == table
    hist = sorted(tuple(r)[:4] for r in dsc.discount_value_history(spark, root).collect())
    assert hist == sorted(updates)


def test_merge_in_one_go_equals_batch_by_batch(spark):
    root = data_root("odd")
    changes = dsc.discount_changes(spark, root)
    whole, _ = merge_changes(None, changes)
    batched = dsc.discount_current_state(spark, root)
    a = sorted(tuple(r) for r in whole.collect())
    b = sorted(tuple(r) for r in batched.collect())
    assert a == b


def test_hand_made_feed(spark):
    d = decimal.Decimal
    # Made-up changes for the test: update before insert, delete of an absent key,
    # update after a delete, a replay and two changes at the same time.
    rows = [
        (1, 0, "a", "U", d("1.00"), "2024-01-01 00:00:00", "x"),
        (2, 0, "a", "I", d("2.00"), "2024-01-01 00:00:01", "x"),
        (3, 0, "b", "D", None, "2024-01-01 00:00:02", "y"),
        (4, 1, "a", "D", None, "2024-01-02 00:00:00", "y"),
        (5, 1, "a", "U", d("3.00"), "2024-01-02 00:00:01", "y"),
        (6, 1, "b", "I", d("4.00"), "2024-01-02 00:00:02", "z"),
        (6, 1, "b", "I", d("4.00"), "2024-01-02 00:00:02", "z"),
        (8, 1, "b", "U", None, "2024-01-02 00:00:03", "z"),
        (7, 1, "b", "U", d("5.00"), "2024-01-02 00:00:03", "z"),
    ]
    df = spark.createDataFrame(rows, "change_id long, batch_id long, key string, op string, value decimal(5,2), "
                                     "changed_at string, changed_by string") \
        .selectExpr("change_id", "batch_id", "key", "op", "value", "CAST(changed_at AS TIMESTAMP_NTZ) AS changed_at",
                    "changed_by")
    state, log = merge_changes(None, df)
    assert [(r.key, r.value) for r in state.collect()] == [("b", None)]
    reasons = {r.change_id: r.reason for r in log.where("NOT applied").collect()}
    assert reasons == {1: "update_missing", 3: "delete_missing", 5: "update_missing"}
    assert log.count() == 8


def test_scan_does_not_depend_on_segments(spark):
    root = data_root("odd")
    changes = dsc.discount_changes(spark, root)
    plain_state, plain_log = merge_changes(None, changes, partitions=1)
    seg_state, seg_log = merge_changes(None, changes, partitions=7)
    assert sorted(tuple(r) for r in plain_state.collect()) == sorted(tuple(r) for r in seg_state.collect())
    assert sorted(tuple(r) for r in plain_log.collect()) == sorted(tuple(r) for r in seg_log.collect())


def test_segmented_scan_on_one_hot_key(spark):
    d = decimal.Decimal
    # Made-up feed for the test: one customer with many changes spread over several partitions.
    ops = ["I", "U", "U", "D", "U", "D", "I", "U"] * 40
    rows = [(i, i // 50, "hot", op, None if op == "D" else d(i % 90), f"2024-01-01 00:{(i // 60) % 60:02d}:{i % 60:02d}",
             "x") for i, op in enumerate(ops)]
    rows += [(10_000 + i, 0, f"k{i}", "I", d(i), "2024-01-01 00:00:00", "y") for i in range(20)]
    df = spark.createDataFrame(rows, "change_id long, batch_id long, key string, op string, value decimal(5,2), "
                                     "changed_at string, changed_by string") \
        .selectExpr("change_id", "batch_id", "key", "op", "value", "CAST(changed_at AS TIMESTAMP_NTZ) AS changed_at",
                    "changed_by")
    plain = merge_changes(None, df, partitions=1)
    seg = merge_changes(None, df, partitions=9)
    for a, b in zip(plain, seg):
        assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    table, updates = replay([(r[0], r[1], r[2], r[3], r[4], r[5], r[6]) for r in df.collect()])
    got = {r.key: (r.value, r.updated_at, r.updated_by) for r in seg[0].collect()}
    assert got == table


def test_interrupted_batch_is_redone_not_doubled(spark, scratch_dir):
    import os

    from pyspark.sql import functions as F

    from quarry.session import job_dir
    from quarry.sources.storage import new_attempt, write_attempt

    expect = sorted(tuple(r) for r in dsc.discount_current_state(spark, data_root("odd")).collect())
    # A fresh input root (a link to the same tables) gets a job folder of its own.
    root = os.path.join(scratch_dir, "tables")
    os.symlink(data_root("odd"), root)
    # Simulate a run that stopped after writing the first batch's outputs but before committing.
    base = job_dir(spark, "discount_feed", root)
    changes = dsc.discount_changes(spark, root)
    first = changes.agg(F.min("batch_id")).first()[0]
    state, log = merge_changes(None, changes.where(F.col("batch_id") == first))
    attempt = new_attempt()
    write_attempt(log.limit(3), base, "log", "batch_id", first, attempt)
    write_attempt(state.limit(1), base, "state", "batch_id", first, attempt)
    got = sorted(tuple(r) for r in dsc.discount_current_state(spark, root).collect())
    assert got == expect
    audit = dsc.discount_change_audit(spark, root)
    assert audit.count() == changes.select("batch_id").distinct().count()
    assert sorted(tuple(r) for r in dsc.discount_current_state(spark, root).collect()) == expect

def many_batches(spark, folder):
    """A made-up feed of 40 small batches over few customers, with replays in later batches."""
    rng = random.Random(5)
    at = dt.datetime(2024, 1, 1)
    rows = [(i, i // 20, f"c{rng.randrange(15)}", rng.choice("IUUD"), decimal.Decimal(rng.randrange(50)), at + dt.timedelta(minutes=rng.randrange(60)), "x")
            for i in range(800)]
    rows += [rows[i] for i in rng.sample(range(800), 50)]
    schema = "change_id long, batch_id long, customer string, op string, discount decimal(5,2), changed_at timestamp_ntz, changed_by string"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/discount_changes.parquet")
    return rows


def test_waiting_batches_are_merged_in_few_passes(spark, scratch_dir):
    rows = many_batches(spark, scratch_dir)
    base = dsc.run_discount_feed(spark, scratch_dir, pass_changes=300)
    assert len(committed(spark, base, "through")) == 3
    audit = {r.batch_id: r for r in dsc.discount_change_audit(spark, scratch_dir).collect()}
    _, updates = replay(rows)
    assert sorted(audit) == list(range(40)) and sum(r.updates for r in audit.values()) == len(updates)
    assert all(r.inserts + r.updates + r.deletes + r.ignored == 20 for r in audit.values())
    # The table's state after every batch is kept.
    state = read_units(spark, base, "state", "through", committed(spark, base, "through"))
    for batch in (0, 7, 20, 39):
        table, _ = replay([r for r in rows if r[1] <= batch])
        upto = state.where(state.batch_id <= batch).groupBy("key").agg(F.max_by(F.struct("present", "value"), "batch_id").alias("s"))
        assert {r.key: r.s.value for r in upto.collect() if r.s.present} == {k: v[0] for k, v in table.items()}


def test_state_after_many_waiting_batches(spark, scratch_dir):
    table, _ = replay(many_batches(spark, scratch_dir))
    got = {r.customer: (r.discount, r.updated_at, r.updated_by) for r in dsc.discount_current_state(spark, scratch_dir).collect()}
    assert got == table
    assert len(committed(spark, dsc.run_discount_feed(spark, scratch_dir), "through")) == 1


def test_rejections_of_many_waiting_batches(spark, scratch_dir):
    many_batches(spark, scratch_dir)
    assert_same(dsc.discount_rejected_changes(spark, scratch_dir), scratch_dir, dsc.DISCOUNT_REJECTED_CHANGES_SQL)
    assert len(committed(spark, dsc.run_discount_feed(spark, scratch_dir), "through")) == 1


def test_history_of_many_waiting_batches(spark, scratch_dir):
    _, updates = replay(many_batches(spark, scratch_dir))
    got = sorted((r.change_id, r.customer, r.old_discount, r.new_discount) for r in dsc.discount_value_history(spark, scratch_dir).collect())
    assert got == sorted(updates)
    assert len(committed(spark, dsc.run_discount_feed(spark, scratch_dir), "through")) == 1
