"""A data dictionary of the project's tables: columns, types, row counts and null counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.profiling import null_profile
from quarry.sources.tables import read_table

# The project's own tables described by the dictionary.
PROJECT_TABLES = ["meals", "meal_orders", "stock", "courses", "course_ratings", "laureates", "service_requests",
                  "discount_changes", "flights", "planes", "messages", "tax_lines"]


def describe_table(df: DataFrame, name: str) -> DataFrame:
    """One row per top-level column: table, column, position, Spark type, rows and nulls.

    Types come from the schema; counts come from one aggregate over the table.
    """
    types = F.create_map(*[x for f in df.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    profile = null_profile(df)
    return profile.select(F.lit(name).alias("table_name"), F.col("column").alias("column_name"), "position",
                          F.element_at(types, F.col("column")).alias("data_type"), "rows", "nulls")


def data_dictionary(spark: SparkSession, root: str, tables=tuple(PROJECT_TABLES)) -> DataFrame:
    """Every column of every table with its position, Spark type, the table's rows and its nulls."""
    parts = [describe_table(read_table(spark, root, t), t) for t in tables]
    return reduce(DataFrame.unionByName, parts)
