"""Stored tables that are replaced or extended without deleting anything.

Parquet folders cannot be changed in place, and jobs never remove files of earlier runs.
These patterns cover every stored output:

* **Versions** (:func:`publish_version`): each rebuild writes a new folder ``v=<n>``; a version
  is visible once its write committed (``_SUCCESS``), readers take the newest complete one.
* **Attempts** (:func:`write_attempt`, :func:`commit`, :func:`committed`): restartable jobs
  write each unit of work (a batch, a micro-batch) to a fresh attempt folder and then record
  it in a commit table; a retried unit writes a new attempt, and readers use the last
  committed attempt of every unit, so a half-written attempt is never read.
* **Halves** (:func:`write_split`): a load that keeps some rows and turns others away writes
  both in one pass.
* **Run folders** (``quarry.session.run_dir``): one-shot jobs write to a new folder per run.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system API (works for any scheme)."""
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there yet."""
    return spark.read.parquet(path) if path_exists(spark, path) else None


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write an empty ``_SUCCESS`` marker into a folder written by something other than a
    DataFrame writer (for example a saved model)."""
    fs, hpath = _fs(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")
    if not fs.exists(marker):
        fs.create(marker, False).close()


def _versions(spark: SparkSession, base: str) -> tuple[list[int], list[int]]:
    """(all version numbers present, complete version numbers), ascending."""
    fs, root = _fs(spark, base)
    if not fs.exists(root):
        return [], []
    present, complete = [], []
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            present.append(int(name[2:]))
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                complete.append(int(name[2:]))
    return sorted(present), sorted(complete)


def next_version_path(spark: SparkSession, base: str) -> str:
    """Folder of the next version: above every version present, complete or not."""
    present, _ = _versions(spark, base)
    return f"{base}/v={(present[-1] + 1) if present else 1}"


def publish_version(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of a table; returns its folder.

    Readers see either the previous complete version or the new one, never a mix. Older
    versions stay in place for readers that started before.
    """
    path = next_version_path(df.sparkSession, base)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version_path(spark: SparkSession, base: str) -> str | None:
    """Folder of the newest complete version, or None when there is none."""
    _, complete = _versions(spark, base)
    return f"{base}/v={complete[-1]}" if complete else None


def read_latest_version(spark: SparkSession, base: str) -> DataFrame:
    """The newest complete version of a versioned table."""
    path = latest_version_path(spark, base)
    if path is None:
        raise FileNotFoundError(f"no complete version under {base}")
    return spark.read.parquet(path)


def read_all_versions(spark: SparkSession, base: str) -> DataFrame | None:
    """All complete versions of a table whose versions add rows to each other, or None."""
    _, complete = _versions(spark, base)
    return spark.read.parquet(*(f"{base}/v={v}" for v in complete)) if complete else None


def write_split(df: DataFrame, path: str, test: Column) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` once and return (rows passing ``test``, the other rows), as stored.

    The two halves lie in the folders ``passed=true`` and ``passed=false`` of ``path``, so every
    row is in exactly one of them. A null test counts as false.
    """
    df.withColumn("passed", F.coalesce(test, F.lit(False))).write.partitionBy("passed").parquet(path)
    halves = (f"{path}/passed=true", f"{path}/passed=false")
    spark = df.sparkSession
    return tuple(spark.read.schema(df.schema).parquet(half) if path_exists(spark, half) else df.limit(0) for half in halves)


def new_attempt() -> str:
    """A new attempt id."""
    return uuid.uuid4().hex[:12]


def attempt_path(base: str, name: str, unit: str, value: int, attempt: str) -> str:
    """Folder of output ``name`` of one attempt of a unit of work."""
    return f"{base}/{name}/{unit}={value}/attempt={attempt}"


def write_attempt(df: DataFrame, base: str, name: str, unit: str, value: int, attempt: str,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as output ``name`` of one attempt of a unit of work; returns the folder.

    The unit column, if present, is left out of the files: it is part of the folder name.
    """
    path = attempt_path(base, name, unit, value, attempt)
    writer = (df.drop(unit) if unit in df.columns else df).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def commit(spark: SparkSession, base: str, unit: str, value: int, attempt: str, **extra) -> None:
    """Record that ``attempt`` of unit ``value`` is complete (appends one row to the commits)."""
    cols = {unit: int(value), "attempt": attempt, **extra, "_order": time.time_ns()}
    spark.createDataFrame([tuple(cols.values())], schema=_schema(cols)).write.mode("append") \
        .parquet(f"{base}/_commits")


def _schema(cols: dict) -> str:
    types = []
    for k, v in cols.items():
        if isinstance(v, bool):
            t = "boolean"
        elif isinstance(v, int):
            t = "bigint"
        elif isinstance(v, list):
            t = "array<int>"
        else:
            t = "string"
        types.append(f"{k} {t}")
    return ", ".join(types)


def commits(spark: SparkSession, base: str) -> DataFrame | None:
    """The commit table (one row per committed attempt), or None before the first commit."""
    return read_if_exists(spark, f"{base}/_commits")


def committed(spark: SparkSession, base: str, unit: str, below: int | None = None) -> list[tuple[int, str]]:
    """(unit value, attempt) of the last committed attempt of every unit, ascending.

    The list has one entry per unit of work (batches, micro-batches), which the job itself
    bounds; it is what readers use to pick the folders to read.
    """
    table = commits(spark, base)
    if table is None:
        return []
    if below is not None:
        table = table.where(F.col(unit) < below)
    # Several commits of one unit exist only after a retried unit; the last one counts.
    latest = table.groupBy(unit).agg(F.max_by("attempt", F.col("_order")).alias("attempt"))
    return sorted((r[0], r[1]) for r in latest.collect())


def read_committed(spark: SparkSession, base: str, unit: str, name: str, schema=None,
                   below: int | None = None) -> DataFrame | None:
    """Union of the committed attempts of every unit for output ``name`` (None if none)."""
    paths = [attempt_path(base, name, unit, v, a) for v, a in committed(spark, base, unit, below)]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return None
    reader = spark.read.option("basePath", f"{base}/{name}")
    if schema is not None:
        reader = reader.schema(schema)
    # The unit value comes from the folder name; it is stored as a 64-bit id.
    return reader.parquet(*paths).drop("attempt").withColumn(unit, F.col(unit).cast("bigint"))
