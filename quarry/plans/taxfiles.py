"""Landed tax return files: inventory, parsing with quarantine, selection by name and pivots.

The files arrive as rows of ``tax_lines`` (file name, 1-based line number, raw line). Parsing
follows ``quarry.sources.delimited``: a header per file, tab or comma, quotes, null markers
(NA, -, n/a, empty) and digits-only whole numbers for the bracket and the return count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import glob_to_regex
from quarry.session import run_dir
from quarry.sources.delimited import parse_landed_lines
from quarry.sources.tables import read_table

# Header names of the tax files mapped to the loaded column and its declared type.
TAX_COLUMNS = {"zipcode": "zipcode string", "agi_stub": "agi_stub int", "N1": "n1 bigint"}
TAX_NUMBERS = ["agi_stub", "N1"]
INCOME_BRACKETS = [1, 2, 3, 4, 5, 6]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tax_lines")


def parsed_tax_lines(lines: DataFrame) -> DataFrame:
    """Every data line of the landed tax files, typed, with its rejection reason (null when valid)."""
    return parse_landed_lines(lines, TAX_COLUMNS, TAX_NUMBERS)


def tax_returns_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load valid tax rows as Parquet and quarantine malformed lines; returns the loaded rows.

    Every line is parsed once into a staging table, from which both outputs are cut.
    """
    base = run_dir(spark, "tax_returns_ingest", root)
    parsed_tax_lines(_lines(spark, root)).write.parquet(f"{base}/staging")
    staged = spark.read.parquet(f"{base}/staging")
    (staged.where(F.col("reason").isNull()).select("file_name", "line_no", "zipcode", "agi_stub", "n1")
     .write.parquet(f"{base}/returns"))
    (staged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
     .write.parquet(f"{base}/quarantine"))
    return spark.read.parquet(f"{base}/returns")


def valid_tax_rows(spark: SparkSession, root: str) -> DataFrame:
    """The valid data rows of the landed tax files, typed (file, line, zip code, bracket, returns)."""
    parsed = parsed_tax_lines(_lines(spark, root))
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", "zipcode", "agi_stub", "n1")


def tax_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Malformed data lines with the reason they were rejected."""
    parsed = parsed_tax_lines(_lines(spark, root))
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def tax_files_by_pattern(spark: SparkSession, root: str, pattern: str = "tax/2024/returns_p*_0000?.csv") -> DataFrame:
    """Valid data rows of the files whose whole name matches a shell pattern, tagged by file.

    The name test runs before parsing, so lines of other files are never split.
    """
    picked = _lines(spark, root).where(F.col("file_name").rlike(glob_to_regex(pattern)))
    parsed = parsed_tax_lines(picked)
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", "zipcode", "agi_stub", "n1")


def tax_returns_by_zip(spark: SparkSession, root: str) -> DataFrame:
    """Returns per zip code, one column per income bracket and a total; rows without a zip code are left out."""
    rows = valid_tax_rows(spark, root).where("agi_stub is not null and zipcode is not null")
    brackets = [F.sum(F.when(F.col("agi_stub") == b, F.col("n1"))).cast("bigint").alias(f"stub_{b}") for b in INCOME_BRACKETS]
    return rows.groupBy("zipcode").agg(*brackets, F.sum("n1").cast("bigint").alias("total"))


def landed_file_size_totals(spark: SparkSession, root: str) -> DataFrame:
    """Files, lines and bytes (UTF-8, plus one line end per line) per directory, with a total."""
    per_file = _lines(spark, root).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("line") + 1).alias("bytes"))
    directory = F.regexp_extract("file_name", r"^(.*)/[^/]*$", 1)
    return (per_file.rollup(directory.alias("directory"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("bytes").cast("bigint").alias("bytes")))


LANDED_FILE_SIZE_TOTALS_SQL = """
WITH f AS (SELECT file_name, regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS directory, COUNT(*) AS lines,
                  SUM(octet_length(CAST(line AS BLOB)) + 1) AS bytes FROM tax_lines GROUP BY file_name)
SELECT directory, COUNT(*) AS files, CAST(SUM(lines) AS BIGINT) AS lines, CAST(SUM(bytes) AS BIGINT) AS bytes
FROM f GROUP BY ROLLUP (directory)
"""
