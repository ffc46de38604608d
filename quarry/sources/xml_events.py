"""Typed audit columns out of XML schema-change event records (``EVENT_INSTANCE`` documents).

Parsing uses Spark's native ``from_xml`` with a declared schema, so records are read inside
code generation with no Python in the path; fields missing from a record come back null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_SCHEMA = ("EventType STRING, PostTime STRING, LoginName STRING, DatabaseName STRING, SchemaName STRING, "
                "ObjectName STRING, ObjectType STRING, TSQLCommand STRUCT<CommandText: STRING>")


def parse_event(xml: Column) -> Column:
    """An ``EVENT_INSTANCE`` XML record parsed into a struct of its fields."""
    return F.from_xml(xml, EVENT_SCHEMA, {"rowTag": "EVENT_INSTANCE"})


def audit_columns(events: DataFrame, xml_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """event_type, post_time (timestamp), login, database, schema, object, object type, command."""
    e = events.select(*keep, parse_event(F.col(xml_col)).alias("_e"))
    return e.select(*keep,
                    F.col("_e.EventType").alias("event_type"),
                    F.col("_e.PostTime").try_cast("timestamp_ntz").alias("post_time"),
                    F.col("_e.LoginName").alias("login_name"), F.col("_e.DatabaseName").alias("database_name"),
                    F.col("_e.SchemaName").alias("schema_name"), F.col("_e.ObjectName").alias("object_name"),
                    F.col("_e.ObjectType").alias("object_type"),
                    F.trim(F.col("_e.TSQLCommand.CommandText")).alias("command_text"))
