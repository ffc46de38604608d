"""Stream jobs give the batch answer, also when input lands in pieces with restarts between."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from quarry.plans import discounts as dsc
from quarry.plans import streams as st
from quarry.sources.keyed import units_since_whole
from quarry.streaming.change_feed import apply_changes, read_state
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (st.meal_orders_stream_upsert, st.MEAL_ORDERS_STREAM_UPSERT_SQL),
    (st.order_notifications, st.ORDER_NOTIFICATIONS_SQL),
    (st.discount_change_stream_history, st.DISCOUNT_CHANGE_STREAM_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_single_run_matches_reference_sql(spark, job, sql):
    root = data_root("odd")
    assert_same(job(spark, root), root, sql)
    # A rerun with no new input changes nothing.
    assert_same(job(spark, root), root, sql)


def land_in_pieces(source: str, table: str, order: str, pieces: int, landing: str) -> list[str]:
    """Write the table as ``pieces`` files in arrival order; returns their paths (not yet visible)."""
    con = duckdb.connect()
    n = con.execute(f"SELECT COUNT(*) FROM '{source}/{table}.parquet'").fetchall()[0][0]
    paths = []
    step = -(-n // pieces)
    for i in range(pieces):
        path = os.path.join(landing, f".{table}-{i:04d}.parquet")
        con.execute(f"COPY (SELECT * FROM '{source}/{table}.parquet' ORDER BY {order} "
                    f"LIMIT {step} OFFSET {i * step}) TO '{path}' (FORMAT PARQUET)")
        paths.append(path)
    return paths


def publish(path: str) -> None:
    folder, name = os.path.split(path)
    os.rename(path, os.path.join(folder, name.lstrip(".")))


@pytest.mark.parametrize("job_name,table,order,sql", [
    ("upsert", "meal_orders", "ingested_at, order_id", st.MEAL_ORDERS_STREAM_UPSERT_SQL),
    ("notify", "meal_orders", "ingested_at, order_id", st.ORDER_NOTIFICATIONS_SQL),
    ("history", "discount_changes", "batch_id, changed_at, change_id", st.DISCOUNT_CHANGE_STREAM_HISTORY_SQL),
])
def test_pieces_and_restarts_match_batch(spark, scratch_dir, job_name, table, order, sql):
    source = data_root("odd")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    base = os.path.join(scratch_dir, "out")
    pieces = land_in_pieces(source, table, order, 4, landing)
    # The first piece is copied so the stream source can read the table's schema by name.
    duckdb.connect().execute(f"COPY (SELECT * FROM '{source}/{table}.parquet' LIMIT 0) "
                             f"TO '{landing}/{table}.parquet' (FORMAT PARQUET)")
    run = {
        "upsert": lambda: st.upsert_orders(spark, st.table_stream(spark, landing, table), base, buckets=8),
        "notify": lambda: st.notify_orders(spark, st.table_stream(spark, landing, table), base),
        "history": lambda: st.discount_history(spark, st.table_stream(spark, landing, table), base),
    }[job_name]
    for path in pieces:
        publish(path)
        result = run()
    assert_same(result, source, sql)
    assert_same(run(), source, sql)


def test_uncommitted_upsert_attempt_is_ignored(spark, scratch_dir):
    from pyspark.sql import functions as F

    from quarry.sources.storage import new_attempt, write_attempt
    from quarry.sources.keyed import bucket_of
    from quarry.streaming.upsert import read_current

    source = data_root("odd")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    base = os.path.join(scratch_dir, "out")
    pieces = land_in_pieces(source, "meal_orders", "ingested_at, order_id", 2, landing)
    duckdb.connect().execute(f"COPY (SELECT * FROM '{source}/meal_orders.parquet' LIMIT 0) "
                             f"TO '{landing}/meal_orders.parquet' (FORMAT PARQUET)")
    publish(pieces[0])
    st.upsert_orders(spark, st.table_stream(spark, landing, "meal_orders"), base, buckets=8)
    # A later micro-batch that wrote damaged bucket files and stopped before its commit.
    junk = (spark.read.parquet(f"{source}/meal_orders.parquet").limit(5)
            .withColumn("order_quantity", F.lit(-99)).withColumn("_bucket", bucket_of("order_id", 8)))
    write_attempt(junk, f"{base}/current", "table", "epoch", 99, new_attempt(), partition_by=["_bucket"])
    assert read_current(spark, f"{base}/current", "order_id", "ingested_at").where("order_quantity = -99").count() == 0
    publish(pieces[1])
    result = st.upsert_orders(spark, st.table_stream(spark, landing, "meal_orders"), base, buckets=8)
    assert_same(result, source, st.MEAL_ORDERS_STREAM_UPSERT_SQL)


def test_table_stream_reads_folders_of_part_files(spark, scratch_dir):
    df = spark.range(100).withColumnRenamed("id", "v")
    df.repartition(4).write.parquet(f"{scratch_dir}/facts.parquet")
    df.coalesce(1).write.parquet(f"{scratch_dir}/facts_other.parquet")
    stream = st.table_stream(spark, scratch_dir, "facts")
    stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/cp").option("path", f"{scratch_dir}/out") \
        .trigger(availableNow=True).start().awaitTermination()
    assert sorted(r.v for r in spark.read.parquet(f"{scratch_dir}/out").collect()) == list(range(100))


JOBS = [st.meal_orders_stream_upsert, st.order_notifications, st.discount_change_stream_history, dsc.discount_current_state,
        dsc.discount_value_history, dsc.discount_change_audit, dsc.discount_rejected_changes]


def test_empty_tables_give_empty_results(spark, scratch_dir):
    for table in ("meal_orders", "discount_changes"):
        spark.read.parquet(f"{data_root('odd')}/{table}.parquet").limit(0).write.parquet(f"{scratch_dir}/{table}.parquet")
    for job in JOBS:
        filled = job(spark, data_root("odd"))
        empty = job(spark, scratch_dir)
        assert empty.count() == 0 and empty.dtypes == filled.dtypes, job.__name__


@pytest.mark.parametrize("job,sql,table,order", [
    (st.meal_orders_stream_upsert, st.MEAL_ORDERS_STREAM_UPSERT_SQL, "meal_orders", "ingested_at"),
    (st.order_notifications, st.ORDER_NOTIFICATIONS_SQL, "meal_orders", "ingested_at"),
    (st.discount_change_stream_history, st.DISCOUNT_CHANGE_STREAM_HISTORY_SQL, "discount_changes", "change_id"),
])
def test_part_files_in_any_order(spark, scratch_dir, job, sql, table, order):
    rows = spark.read.parquet(f"{data_root('odd')}/{table}.parquet")
    # The latest records are written first, a file at a time.
    values = sorted(r[0] for r in rows.select(order).collect())
    low, high = values[len(values) * 3 // 10], values[len(values) * 7 // 10]
    for part in (rows[order] > high, (rows[order] <= high) & (rows[order] > low), rows[order] <= low):
        rows.where(part).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{table}.parquet")
    assert_same(job(spark, scratch_dir), data_root("odd"), sql)


def test_a_batch_writes_only_the_keys_it_names(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("quarry.streaming.change_feed.WHOLE_EVERY", 3)
    schema = "change_id long, batch_id long, key string, op string, value decimal(5,2), changed_at timestamp_ntz, changed_by string"
    at = dt.datetime(2024, 1, 1)

    def apply(number, rows):
        apply_changes(spark, spark.createDataFrame([(i, number, key, op, value, at, "x") for i, key, op, value in rows], schema), scratch_dir, "batch", number)

    apply(1, [(i, f"c{i}", "I", Decimal(i % 50)) for i in range(1000)])
    apply(2, [(2000, "c1", "U", Decimal(7)), (2001, "c2", "D", None), (2002, "new", "U", Decimal(1)), (5, "c5", "I", Decimal(9))])
    apply(3, [(2000, "c1", "U", Decimal(7))])  # a replay, and nothing else
    stored = spark.read.option("basePath", f"{scratch_dir}/state").parquet(f"{scratch_dir}/state/batch=2")
    assert sorted(r.key for r in stored.collect()) == ["c1", "c2", "new"]
    for number in range(4, 7):
        apply(number, [(3000 + number, "c3", "U", Decimal(number))])
    state = {r.key: r.value for r in read_state(spark, scratch_dir, "batch").collect()}
    assert len(state) == 999 and (state["c1"], state["c3"], state["c5"]) == (7, 6, 5) and "c2" not in state
    assert len(units_since_whole(spark, scratch_dir, "batch")) < 4
