"""Flight records: typing the raw landing, delay statistics and models of late arrival.

The raw table holds times and delays as text with the marker ``NA`` for cancelled or diverted
flights; :func:`typed_flights` turns them into integers (``NA`` and any other non-number
become null) and adds flight hours and plane age from the plane register.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.ml import area_under_roc, hash_split
from quarry.operators.profiling import correlation_matrix, equal_width_histogram
from quarry.session import run_dir
from quarry.sources.tables import read_table

TEXT_NUMBERS = ["dep_time", "dep_delay", "arr_time", "arr_delay", "air_time"]


def na_int(c: Column) -> Column:
    """Integer from text, with the marker 'NA' (and anything else non-numeric) as null."""
    return F.when(c != "NA", c).try_cast("int")


def typed_flights(spark: SparkSession, root: str) -> DataFrame:
    """Flights with integer times and delays, flight hours, plane year and age, and a late flag."""
    flights = read_table(spark, root, "flights")
    planes = read_table(spark, root, "planes").select("tailnum", F.col("year").alias("plane_year"))
    typed = flights.withColumns({c: na_int(F.col(c)) for c in TEXT_NUMBERS})
    # The plane register is a fixed-size reference table; the planner broadcasts it.
    joined = typed.join(planes, "tailnum", "left")
    return joined.select(
        "year", "month", "day", "dep_time", "dep_delay", "arr_time", "arr_delay", "carrier", "tailnum", "flight",
        "origin", "dest", "air_time", "distance", "hour", "minute",
        (F.col("air_time") / F.lit(60.0)).alias("duration_hrs"), "plane_year",
        (F.col("year") - F.col("plane_year")).alias("plane_age"), (F.col("arr_delay") > 0).alias("is_late"))


def flights_typed_load(spark: SparkSession, root: str) -> DataFrame:
    """Type the raw flights, enrich them and store them as Parquet; returns the stored table."""
    target = f"{run_dir(spark, 'flights_typed_load', root)}/flights"
    typed_flights(spark, root).write.parquet(target)
    return spark.read.parquet(target)


def _typed_sql(col: str) -> str:
    return f"TRY_CAST(NULLIF({col}, 'NA') AS INTEGER)"


FLIGHTS_TYPED_LOAD_SQL = f"""
SELECT f.year, f.month, f.day, {_typed_sql('dep_time')} AS dep_time, {_typed_sql('dep_delay')} AS dep_delay,
       {_typed_sql('arr_time')} AS arr_time, {_typed_sql('arr_delay')} AS arr_delay, f.carrier, f.tailnum, f.flight,
       f.origin, f.dest, {_typed_sql('air_time')} AS air_time, f.distance, f.hour, f.minute,
       {_typed_sql('air_time')} / 60.0 AS duration_hrs, p.year AS plane_year, f.year - p.year AS plane_age,
       {_typed_sql('arr_delay')} > 0 AS is_late
FROM flights f LEFT JOIN planes p ON f.tailnum = p.tailnum
"""


def flight_delay_by_month_dest(spark: SparkSession, root: str) -> DataFrame:
    """Flights, mean and sample deviation of departure delay per month and destination."""
    delay = na_int(F.col("dep_delay"))
    out = read_table(spark, root, "flights").groupBy("month", "dest").agg(
        F.count(F.lit(1)).alias("flights"), F.avg(delay).alias("avg_dep_delay"),
        F.stddev_samp(delay).alias("_sd"), F.count(delay).alias("_n"))
    return out.select("month", "dest", "flights", "avg_dep_delay",
                      F.when(F.col("_n") >= 2, F.col("_sd")).alias("stddev_dep_delay"))


FLIGHT_DELAY_BY_MONTH_DEST_SQL = f"""
SELECT month, dest, COUNT(*) AS flights, AVG({_typed_sql('dep_delay')}) AS avg_dep_delay,
       CASE WHEN COUNT({_typed_sql('dep_delay')}) >= 2 THEN STDDEV_SAMP({_typed_sql('dep_delay')}) END
           AS stddev_dep_delay
FROM flights GROUP BY month, dest
"""

CORRELATION_MEASURES = ["dep_delay", "arr_delay", "air_time", "distance"]


def flight_delay_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Rounded pairwise correlations of delays, air time and distance (one row per measure)."""
    flights = read_table(spark, root, "flights").select(
        *[na_int(F.col(c)).alias(c) for c in ["dep_delay", "arr_delay", "air_time"]], "distance")
    return correlation_matrix(flights, CORRELATION_MEASURES, 2)


def _corr_sql(a: str, b: str) -> str:
    return (f"CAST(ROUND(CAST(CASE WHEN COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
            f"AND STDDEV_SAMP({a}) FILTER (WHERE {b} IS NOT NULL) * STDDEV_SAMP({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
            f"THEN GREATEST(-1.0, LEAST(1.0, COVAR_SAMP({a}, {b}) / (STDDEV_SAMP({a}) FILTER (WHERE {b} IS NOT NULL) "
            f"* STDDEV_SAMP({b}) FILTER (WHERE {a} IS NOT NULL)))) END AS DECIMAL(38,18)), 2) AS DOUBLE)")


FLIGHT_DELAY_CORRELATIONS_SQL = "WITH t AS (SELECT " + ", ".join(
    [f"{_typed_sql(c)} AS {c}" for c in ["dep_delay", "arr_delay", "air_time"]] + ["CAST(distance AS DOUBLE) AS distance"]
) + " FROM flights)\n" + " UNION ALL ".join(
    f"SELECT '{m}' AS measure, " + ", ".join(f"{_corr_sql(m, o)} AS {o}" for o in CORRELATION_MEASURES) + " FROM t"
    for m in CORRELATION_MEASURES)


def route_speed(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed in miles per hour per (origin, destination) over flights with air time > 0."""
    air = na_int(F.col("air_time"))
    speed = F.when(air > 0, F.col("distance") / (air / F.lit(60.0)))
    return (read_table(spark, root, "flights").groupBy("origin", "dest")
            .agg(F.count(speed).alias("flights"), F.avg(speed).alias("avg_speed"))
            .where(F.col("flights") > 0))


ROUTE_SPEED_SQL = f"""
SELECT origin, dest, COUNT(*) AS flights, AVG(distance / ({_typed_sql('air_time')} / 60.0)) AS avg_speed
FROM flights WHERE {_typed_sql('air_time')} > 0 GROUP BY origin, dest
"""


def flights_per_plane(spark: SparkSession, root: str) -> DataFrame:
    """Flights, hours in the air and distance range per tail number (null tail numbers together)."""
    air = na_int(F.col("air_time"))
    return read_table(spark, root, "flights").groupBy("tailnum").agg(
        F.count(F.lit(1)).alias("flights"), (F.coalesce(F.sum(air), F.lit(0)) / F.lit(60.0)).alias("hours"),
        F.min("distance").alias("min_distance"), F.max("distance").alias("max_distance"))


FLIGHTS_PER_PLANE_SQL = f"""
SELECT tailnum, COUNT(*) AS flights, COALESCE(SUM({_typed_sql('air_time')}), 0) / 60.0 AS hours,
       MIN(distance) AS min_distance, MAX(distance) AS max_distance
FROM flights GROUP BY tailnum
"""


def plane_next_departures(spark: SparkSession, root: str) -> DataFrame:
    """Each plane's timetable: every scheduled departure, the plane's next one and its minutes in the air so far.

    Flights are summed per plane and moment before they are put in order, so a plane's window holds
    one row for each of its departures at most.
    """
    departure = F.make_timestamp_ntz("year", "month", "day", "hour", "minute", F.lit(0))
    flown = (read_table(spark, root, "flights").where(F.col("tailnum").isNotNull()).groupBy("tailnum", departure.alias("departure"))
             .agg(F.count(F.lit(1)).alias("flights"), F.coalesce(F.sum(na_int(F.col("air_time"))), F.lit(0)).alias("_air")))
    by_time = Window.partitionBy("tailnum").orderBy("departure")
    following = F.lead("departure").over(by_time)
    return flown.select("tailnum", "departure", "flights", following.alias("next_departure"),
                        F.timestamp_diff("MINUTE", F.col("departure"), following).alias("minutes_to_next"),
                        F.sum("_air").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("air_minutes_total"))


PLANE_NEXT_DEPARTURES_SQL = f"""
WITH d AS (SELECT tailnum, make_timestamp(year, month, day, hour, minute, 0) AS departure, COUNT(*) AS flights,
                  COALESCE(SUM({_typed_sql('air_time')}), 0) AS air FROM flights WHERE tailnum IS NOT NULL GROUP BY 1, 2)
SELECT tailnum, departure, flights, lead(departure) OVER w AS next_departure,
       date_diff('minute', departure, lead(departure) OVER w) AS minutes_to_next, CAST(SUM(air) OVER w AS BIGINT) AS air_minutes_total
FROM d WINDOW w AS (PARTITION BY tailnum ORDER BY departure)
"""


def distance_equal_width_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Flights in equal-width distance bins from the shortest to the longest flight."""
    hist = equal_width_histogram(read_table(spark, root, "flights"), "distance", bins)
    return hist.select("bin", "lower", "upper", F.col("count").alias("flights"))


DISTANCE_EQUAL_WIDTH_HISTOGRAM_SQL = """
WITH s AS (SELECT MIN(distance) AS lo, MAX(distance) AS hi FROM flights),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 1 ELSE LEAST(CAST(FLOOR((f.distance - s.lo) * 20 / (s.hi - s.lo)) AS INTEGER) + 1, 20) END AS bin
      FROM flights f, s WHERE f.distance IS NOT NULL),
c AS (SELECT bin, COUNT(*) AS flights FROM b GROUP BY bin),
spine AS (SELECT CAST(i AS INTEGER) AS bin FROM s, range(1, 21) t(i) WHERE i = 1 OR s.hi > s.lo)
SELECT spine.bin, s.lo + (spine.bin - 1) * (CAST(s.hi - s.lo AS DOUBLE) / 20) AS lower,
       s.lo + spine.bin * (CAST(s.hi - s.lo AS DOUBLE) / 20) AS upper, COALESCE(c.flights, 0) AS flights
FROM spine CROSS JOIN s LEFT JOIN c ON spine.bin = c.bin
"""

# --------------------------------------------------------------------------------------------
# Models


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed flights with every model input present, labelled 1.0 when the arrival was late."""
    typed = typed_flights(spark, root)
    kept = typed.where(F.col("arr_delay").isNotNull() & F.col("dep_delay").isNotNull()
                       & F.col("air_time").isNotNull() & F.col("plane_year").isNotNull())
    return kept.withColumn("label", (F.col("arr_delay") > 0).cast("double"))


def feature_stages() -> list:
    """Index carrier and destination by frequency, one-hot them (last category dropped), assemble."""
    return [
        StringIndexer(inputCol="carrier", outputCol="carrier_idx", stringOrderType="frequencyDesc"),
        StringIndexer(inputCol="dest", outputCol="dest_idx", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=["carrier_idx", "dest_idx"], outputCols=["carrier_fact", "dest_fact"], dropLast=True),
        VectorAssembler(inputCols=["month", "air_time", "carrier_fact", "dest_fact", "plane_age"],
                        outputCol="features"),
    ]


def flight_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Model rows as (carrier, dest, label, features array)."""
    rows = model_rows(spark, root)
    fitted = Pipeline(stages=feature_stages()).fit(rows)
    return fitted.transform(rows).select("carrier", "dest", "label",
                                         vector_to_array("features").alias("features"))


def late_arrival_model(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Tune a logistic regression by 3-fold cross-validation; held-out area under the ROC curve.

    The grid is regularization 0.00..0.09 times elastic-net mixing 0 and 1. The best setting is
    refitted on all training rows by the cross-validator and saved with the feature stages.
    """
    rows = model_rows(spark, root)
    # The split key is the row's content, so the split never depends on partitioning;
    # repeated rows fall on the same side.
    rows = rows.withColumn("_key", F.concat_ws("|", *[F.col(c).cast("string") for c in rows.columns]))
    features = Pipeline(stages=feature_stages()).fit(rows)
    keyed = features.transform(rows).select("_key", "label", "features")
    train, test = hash_split(keyed, "_key", 0.6, seed)
    # The cross-validator keeps every column of its folds in memory, so the key goes first.
    train = train.drop("_key").cache()
    lr = LogisticRegression(featuresCol="features", labelCol="label")
    grid = (ParamGridBuilder().addGrid(lr.regParam, [round(0.01 * i, 2) for i in range(10)])
            .addGrid(lr.elasticNetParam, [0.0, 1.0]).build())
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, numFolds=3, seed=seed, parallelism=4,
                        evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC"))
    fitted = cv.fit(train)
    best = fitted.bestModel
    PipelineModel([*features.stages, best]).write().save(f"{run_dir(spark, 'late_arrival_model', root)}/model")
    auc = area_under_roc(best.transform(test))
    counts = keyed.agg(F.count(F.lit(1)).alias("_all"))
    train_rows = train.count()
    train.unpersist()
    return counts.select(F.lit(train_rows).cast("bigint").alias("train_rows"),
                         (F.col("_all") - F.lit(train_rows)).cast("bigint").alias("test_rows"),
                         F.lit(float(best.getRegParam())).alias("best_reg"),
                         F.lit(float(best.getElasticNetParam())).alias("best_mixing"),
                         F.lit(float(auc)).alias("auc"))


def route_kmeans_sweep(spark: SparkSession, root: str, ks: tuple[int, ...] = (13, 14, 15, 16),
                       seed: int = 42) -> DataFrame:
    """Cluster flights by distance and air time for each k; within-cluster squared error per k."""
    flights = read_table(spark, root, "flights").select(
        F.col("distance").cast("double").alias("distance"), na_int(F.col("air_time")).cast("double").alias("air_time"))
    points = VectorAssembler(inputCols=["distance", "air_time"], outputCol="features") \
        .transform(flights.dropna()).select("features").cache()
    rows = []
    for k in ks:
        model = KMeans(k=k, seed=seed, featuresCol="features").fit(points)
        rows.append((k, float(model.summary.trainingCost)))
    points.unpersist()
    return spark.createDataFrame(rows, "k int, wssse double")
