"""Database tables in and out through Spark's JDBC source.

Reads split the key range into ``partitions`` parallel queries, so a large table is pulled by
many tasks at once; writes create, replace or append a table. These need a database that
every executor can reach, which the test environment does not provide.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_by_key_range(spark: SparkSession, url: str, table_or_query: str, key: str, lower: int, upper: int,
                      partitions: int, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a table, or a ``(SELECT ...) AS q`` subquery, in ``partitions`` key ranges."""
    return spark.read.jdbc(url, table_or_query, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(properties or {}))


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: Mapping[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest key, asked from the database with one aggregate query."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) AS bounds"
    row = spark.read.jdbc(url, q, properties=dict(properties or {})).first()
    return row["lo"], row["hi"]


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                properties: Mapping[str, str] | None = None) -> None:
    """Create (``errorifexists``), replace (``overwrite``) or ``append`` to a database table."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def export_query_csv(spark: SparkSession, url: str, query: str, path: str,
                     properties: Mapping[str, str] | None = None, mode: str = "errorifexists") -> None:
    """Run a query in the database and write its rows as CSV with a header."""
    df = spark.read.format("jdbc").options(url=url, query=query, **dict(properties or {})).load()
    df.write.mode(mode).option("header", True).csv(path)
