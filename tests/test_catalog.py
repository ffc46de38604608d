"""The data dictionary against counts taken with pyarrow."""

import pyarrow.parquet as pq

from quarry.plans.catalog import PROJECT_TABLES, data_dictionary
from tests.conftest import data_root


def test_dictionary_counts_and_types(spark):
    root = data_root("odd")
    got = {(r.table_name, r.column_name): r for r in data_dictionary(spark, root).collect()}
    for t in PROJECT_TABLES:
        table = pq.read_table(f"{root}/{t}.parquet")
        for pos, name in enumerate(table.column_names, start=1):
            row = got[(t, name)]
            assert row.position == pos
            assert row.rows == table.num_rows
            assert row.nulls == table.column(name).null_count
    assert got[("meals", "meal_price")].data_type == "decimal(10,2)"
    assert got[("meal_orders", "order_date")].data_type == "timestamp_ntz"
    assert got[("laureates", "prizes")].data_type.startswith("array<struct<year:string")
