"""Flight jobs: reference SQL, feature vectors against a pandas rebuild, and model laws."""

import duckdb
import pytest

from quarry.plans import flights as fl
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (fl.flights_typed_load, fl.FLIGHTS_TYPED_LOAD_SQL),
    (fl.flight_delay_by_month_dest, fl.FLIGHT_DELAY_BY_MONTH_DEST_SQL),
    (fl.flight_delay_correlations, fl.FLIGHT_DELAY_CORRELATIONS_SQL),
    (fl.route_speed, fl.ROUTE_SPEED_SQL),
    (fl.flights_per_plane, fl.FLIGHTS_PER_PLANE_SQL),
    (fl.distance_equal_width_histogram, fl.DISTANCE_EQUAL_WIDTH_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, dataset, job, sql):
    root = data_root(dataset)
    assert_same(job(spark, root), root, sql)


def test_feature_vectors_match_pandas_rebuild(spark):
    root = data_root("odd")
    df = duckdb.connect().execute(fl.FLIGHTS_TYPED_LOAD_SQL.replace("FROM flights f", f"FROM '{root}/flights.parquet' f")
                                  .replace("JOIN planes p", f"JOIN '{root}/planes.parquet' p")).df()
    kept = df.dropna(subset=["arr_delay", "dep_delay", "air_time", "plane_year"])

    def order(col):
        counts = kept[col].value_counts()
        return sorted(counts.index, key=lambda v: (-counts[v], v))

    carriers, dests = order("carrier"), order("dest")
    expect = []
    for r in kept.itertuples():
        onehot_c = [1.0 if carriers.index(r.carrier) == i else 0.0 for i in range(len(carriers) - 1)]
        onehot_d = [1.0 if dests.index(r.dest) == i else 0.0 for i in range(len(dests) - 1)]
        vec = [float(r.month), float(r.air_time)] + onehot_c + onehot_d + [float(r.plane_age)]
        expect.append((r.carrier, r.dest, 1.0 if r.arr_delay > 0 else 0.0, tuple(vec)))
    got = [(r.carrier, r.dest, r.label, tuple(r.features)) for r in fl.flight_feature_vectors(spark, root).collect()]
    assert sorted(got) == sorted(expect)


def test_late_arrival_model_law(spark):
    row = fl.late_arrival_model(spark, data_root("sf0.01")).first()
    kept = fl.model_rows(spark, data_root("sf0.01")).count()
    assert row.train_rows + row.test_rows == kept
    assert row.test_rows >= 100 and row.auc >= 0.65
    assert 0.0 <= row.best_reg <= 0.09 and row.best_mixing in (0.0, 1.0)


def test_late_arrival_model_tunes_on_model_columns_only(spark, monkeypatch):
    class Seen(Exception):
        pass

    def fit(self, rows):
        raise Seen(*rows.columns)

    monkeypatch.setattr(fl.CrossValidator, "fit", fit)
    with pytest.raises(Seen) as seen:
        fl.late_arrival_model(spark, data_root("odd"))
    assert seen.value.args == ("label", "features")


def test_kmeans_sweep_costs(spark):
    rows = fl.route_kmeans_sweep(spark, data_root("sf0.01")).orderBy("k").collect()
    assert [r.k for r in rows] == [13, 14, 15, 16]
    assert all(r.wssse > 0 for r in rows)
