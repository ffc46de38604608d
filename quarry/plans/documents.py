"""Searching the lines of the document collection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.text import search_lines
from quarry.session import run_dir
from quarry.sources.tables import read_table

TERMS = ("license", "token")


def document_line_search(spark: SparkSession, root: str, terms: Sequence[str] = TERMS) -> DataFrame:
    """Lines of all documents that hold a search term, stored with their numbers in one folder per term."""
    target = f"{run_dir(spark, 'document_line_search', root)}/lines"
    found = search_lines(read_table(spark, root, "documents"), "doc_id", "text", terms)
    found.write.partitionBy("term").parquet(target)
    return spark.read.schema(found.schema).parquet(target).select(*found.columns)


DOCUMENT_LINE_SEARCH_SQL = """
WITH l AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS line_no FROM documents)
SELECT term, doc_id, line_no, line FROM l, (VALUES ('license'), ('token')) t(term)
WHERE contains(translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), term)
"""
