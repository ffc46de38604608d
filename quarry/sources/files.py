"""Readers and writers for delimited, text and JSON files, plus file inventories.

Every reader takes an explicit schema when one is known (type inference runs an extra pass
over the data and guesses zip codes as numbers), and reports malformed input as rows instead
of dropping it.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.session import ensure_checkpoint_dir

CORRUPT = "_corrupt_record"


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, header: bool = True,
             sep: str = ",", glob: str | None = None, with_file: bool = False,
             names: Sequence[str] | None = None) -> DataFrame:
    """Delimited files (gzip and other codecs are read transparently, one task per such file).

    ``glob`` filters file names; ``with_file`` adds the source file name; ``names`` renames
    the columns positionally (for files without a header).
    """
    reader = spark.read.option("header", header).option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.csv(path)
    if names:
        df = df.toDF(*names)
    if with_file:
        df = df.withColumn("file_name", F.col("_metadata.file_name"))
    return df


def read_csv_as_text(spark: SparkSession, path: str, columns: Sequence[str], overrides: Mapping[str, str],
                     header: bool = True, sep: str = ",") -> DataFrame:
    """Read every column as text, then cast only the columns named in ``overrides``.

    Reading as text first keeps leading zeros and exact spellings of columns such as zip
    codes; ``try_cast`` leaves unparseable values null instead of failing the job.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    df = spark.read.option("header", header).option("sep", sep).schema(schema).csv(path)
    return df.select(*[F.col(c).try_cast(overrides[c]).alias(c) if c in overrides else F.col(c) for c in columns])


def null_markers(df: DataFrame, markers: Sequence[str] | Mapping[str, Sequence[str]]) -> DataFrame:
    """Turn sentinel texts into nulls, for all string columns or per column.

    Spark's ``nullValue`` option takes a single marker for the whole file; this takes a list,
    or a mapping of column to its own list.
    """
    if isinstance(markers, Mapping):
        per_col = {c: list(m) for c, m in markers.items()}
    else:
        per_col = {f.name: list(markers) for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.withColumns({c: F.when(~F.col(c).isin(*m), F.col(c)) for c, m in per_col.items()})


def read_csv_with_rejects(spark: SparkSession, path: str, schema: StructType, header: bool = True,
                          sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """(good rows, rejected raw lines with their file) of delimited files.

    Malformed lines (wrong field count, values that do not fit their type) are kept by the
    permissive parser in a corrupt-record column instead of being dropped silently.
    """
    full = StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])
    df = (spark.read.option("header", header).option("sep", sep).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", CORRUPT).schema(full).csv(path)
          .withColumn("file_name", F.col("_metadata.file_name")))
    # Parsing once and cutting both outputs from the cached parse keeps them consistent.
    df = df.cache()
    good = df.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = df.where(F.col(CORRUPT).isNotNull()).select("file_name", F.col(CORRUPT).alias("line"))
    return good, bad


def read_numbered_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """(path, line_no, value) for every line of every text file, numbered from 1 per file.

    Files are read as ordinary splittable text, so one large file is spread over many tasks.
    Each row knows the file block it was read from, and rows of a block arrive in file order:
    a line's number is the lines of the earlier blocks of its file plus its place in its
    block. The lines are pinned with a checkpoint so the ids and the block counts agree;
    only one row per block takes part in the running sum.
    """
    ensure_checkpoint_dir(spark)
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.text(path).select(F.col("_metadata.file_path").alias("path"),
                                     F.col("_metadata.file_block_start").alias("_block"), "value",
                                     F.monotonically_increasing_id().alias("_mono"))
    pinned = lines.checkpoint(eager=True)
    blocks = pinned.groupBy("path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = pinned.join(offsets.select("path", "_block", "_first", "_offset"), ["path", "_block"])
    return numbered.select("path", (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).alias("line_no"),
                           "value")


def read_json_documents(spark: SparkSession, path: str, schema: StructType | str | None = None,
                        records: str | None = None) -> DataFrame:
    """JSON documents (one per file, multi-line); ``records`` unwraps an array inside an envelope."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    return df.select(F.inline(F.col(records))) if records else df


def file_inventory(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """(path, directory, name, bytes, modified) of the data files under ``path``.

    Uses the ``binaryFile`` source without selecting ``content``, so no file body is read.
    Like every Spark file source it skips empty files and names starting with '_' or '.'.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select("path", "length", "modificationTime")
    return files.select("path", F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("directory"),
                        F.regexp_extract("path", r"([^/]*)$", 1).alias("name"),
                        F.col("length").alias("bytes"), F.col("modificationTime").alias("modified"))


def size_totals(inventory: DataFrame) -> DataFrame:
    """Files and bytes per directory with a grand total (directory null)."""
    return inventory.rollup("directory").agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))


def manifest_reconcile(manifest: DataFrame, inventory: DataFrame, path_col: str = "path") -> DataFrame:
    """Each manifest path marked present or missing against a file inventory."""
    found = inventory.select(F.col("path").alias(path_col)).distinct().withColumn("_found", F.lit(True))
    return manifest.join(found, path_col, "left").withColumn("present", F.coalesce("_found", F.lit(False))) \
        .drop("_found")


def sql_over_files(spark: SparkSession, tables: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Run SQL over several frames, each registered as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def view_name(path: str) -> str:
    """The view name of a file: its stem with non-word characters replaced."""
    stem = os.path.basename(path.rstrip("/")).split(".")[0]
    return "".join(ch if ch.isalnum() else "_" for ch in stem)


def write_csv_stamped(df: DataFrame, path: str, as_of: Column | None = None, mode: str = "errorifexists") -> None:
    """Delimited output with a ``created_at`` column (the given time, or the job's start)."""
    stamp = as_of if as_of is not None else F.current_timestamp()
    df.withColumn("created_at", stamp).write.mode(mode).option("header", True).csv(path)


def split_by_keys(lines: DataFrame, text_col: str, keys: DataFrame, key_col: str, path: str,
                  mode: str = "errorifexists") -> DataFrame:
    """Lines containing each search key, written to one output folder per key.

    The keys are matched with a join on ``contains``; a line holding several keys goes to
    each of them. Returns what was written.
    """
    matched = lines.join(keys, F.col(text_col).contains(F.col(key_col))).select(key_col, text_col)
    matched.write.mode(mode).partitionBy(key_col).parquet(path)
    return matched


def select_positions(df: DataFrame, spec: str) -> DataFrame:
    """Columns by 1-based positions and ranges, e.g. ``'2-5,8'``."""
    picked = []
    for part in spec.split(","):
        part = part.strip()
        if "-" in part:
            a, b = part.split("-")
            picked.extend(range(int(a), int(b) + 1))
        elif part:
            picked.append(int(part))
    return df.select(*[df.columns[i - 1] for i in picked])
