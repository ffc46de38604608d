"""Parsing landed delimited text files that arrive as (file, line number, line) rows.

Each file carries its own header on line 1; a file is tab-separated when its header holds a
tab, else comma-separated. Fields are split on the separator except inside double quotes,
and the quotes are then removed. Columns are found by header name, so files may add columns
(they are ignored) or order them differently. Null markers become nulls, and each data line
is either a typed row or a rejected line with a reason.

Splitting, header matching, validation, typing and the split into valid and rejected rows are all
Column expressions. Headers are joined to their lines by file name: one row per file. Lines of a file
without a header are rejected like those with a wrong number of fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that means "no value" in the landed files.
NULL_MARKERS = ["NA", "-", "n/a", ""]


# Stands for a separator outside quotes; it never occurs in text files.
SPLIT = "\x00"


def quoted_split(line: Column, sep: Column) -> Column:
    """Split on ``sep`` outside double quotes, dropping the quote characters.

    Between two quote characters lies text that is outside and inside quotes in turn; an unclosed
    quote reaches to the end of the line.
    """
    pieces = F.transform(F.split(line, '"'), lambda piece, i: F.when(i % 2 == 0, F.replace(piece, sep, F.lit(SPLIT))).otherwise(piece))
    return F.split(F.array_join(pieces, ""), SPLIT)


def _null_if_marker(c: Column, markers: Sequence[str]) -> Column:
    return F.when(~c.isin(*markers), c)


def parse_landed_lines(lines: DataFrame, columns: dict[str, str], whole_numbers: Sequence[str],
                       markers: Sequence[str] = tuple(NULL_MARKERS)) -> DataFrame:
    """Parse (file_name, line_no, line) rows into typed columns or a rejection reason.

    ``columns`` maps header names to (output name and type), e.g. ``{"N1": "n1 bigint"}``.
    ``whole_numbers`` lists header names whose values must be null or digits only.
    Returns every data line with the typed columns, ``reason`` (null when valid:
    'field_count' or 'bad_number') and the original ``line``.
    """
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_name", F.col("line").alias("_header"))
               .withColumn("_sep", F.when(F.col("_header").contains("\t"), F.lit("\t")).otherwise(F.lit(",")))
               .withColumn("_names", quoted_split(F.col("_header"), F.col("_sep"))))
    data = lines.where(F.col("line_no") > 1).join(headers, "file_name", "left")
    data = data.withColumn("_fields", quoted_split(F.col("line"), F.col("_sep")))
    out = {}
    checks = []
    for header_name, spec in columns.items():
        name, typ = spec.split()
        pos = F.array_position(F.col("_names"), header_name)
        raw = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))
        value = _null_if_marker(raw, markers)
        if header_name in whole_numbers:
            typed = value.try_cast(typ)
            checks.append(value.isNull() | (value.rlike("^[0-9]+$") & typed.isNotNull()))
            out[name] = typed
        else:
            out[name] = value.cast(typ)
    count_ok = F.coalesce(F.size("_fields") == F.size("_names"), F.lit(False))
    numbers_ok = F.lit(True)
    for c in checks:
        numbers_ok = numbers_ok & c
    reason = F.when(~count_ok, F.lit("field_count")).when(~numbers_ok, F.lit("bad_number"))
    return data.select("file_name", "line_no", *[v.alias(k) for k, v in out.items()], reason.alias("reason"), "line")
