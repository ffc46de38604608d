"""Table changes, constraints and layouts on immutable files.

Parquet tables cannot be updated in place, so each change is a function from DataFrames to the
new table state, written to a new location (or a new version, see
``quarry.sources.storage.publish_version``). Constraints are queries returning the rows that
break them, so a load can quarantine instead of failing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.numbering import number_rows
from quarry.session import ensure_checkpoint_dir


def _pred(p: Column | str) -> Column:
    return F.expr(p) if isinstance(p, str) else p


def update_rows(df: DataFrame, assignments: Mapping[str, Column], where: Column | str | None = None) -> DataFrame:
    """``UPDATE t SET c = v [WHERE p]``: rows whose predicate is true get the new values."""
    hit = F.coalesce(_pred(where), F.lit(False)) if where is not None else F.lit(True)
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_rows(df: DataFrame, where: Column | str) -> DataFrame:
    """``DELETE FROM t WHERE p``: a row whose predicate is null is kept, as in SQL."""
    return df.where(~F.coalesce(_pred(where), F.lit(False)))


def update_from(target: DataFrame, source: DataFrame, key: str, columns: Sequence[str], unique: bool = False) -> DataFrame:
    """``UPDATE target SET cols FROM source WHERE key matches``.

    A source key held by several rows would make the result depend on row order, so it is
    refused with an error naming the first duplicate key. ``unique=True`` skips that check for a
    source known to hold each key once, such as an aggregate by it.
    """
    dup = [] if unique else source.groupBy(key).count().where(F.col("count") > 1).select(key).limit(1).collect()
    if dup:
        raise ValueError(f"source key {dup[0][0]!r} appears more than once")
    src = source.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    joined = target.join(src, key, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(*[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
                           for c in target.columns])


def update_where_in(df: DataFrame, key: str, keys: DataFrame, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE t SET ... WHERE key IN (SELECT key ...)``, as a join to the distinct keys."""
    marks = keys.select(key).distinct().withColumn("_in", F.lit(True))
    joined = df.join(marks, key, "left")
    hit = F.coalesce(F.col("_in"), F.lit(False))
    return joined.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()}) \
        .select(*df.columns)


def migrate_columns(df: DataFrame, add: Mapping[str, Column] | None = None, rename: Mapping[str, str] | None = None,
                    drop: Sequence[str] = ()) -> DataFrame:
    """``ALTER TABLE`` ADD, RENAME and DROP COLUMN as one projection."""
    out = df.drop(*drop).withColumnsRenamed(dict(rename or {}))
    return out.withColumns(dict(add or {})) if add else out


def retype(df: DataFrame, column: str, type_name: str, using: Column | None = None,
           max_length: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``ALTER COLUMN c TYPE t [USING e]``: (retyped table, rows whose value does not fit).

    A value fits when it is null or converts (``try_cast``) and, for text, is not longer than
    ``max_length``. Rows that do not fit are returned instead of failing the migration.
    """
    source = using if using is not None else F.col(column)
    converted = source.try_cast(type_name)
    fits = source.isNull() | converted.isNotNull()
    if max_length is not None:
        fits = fits & (F.length(source.cast("string")) <= max_length)
    marked = df.withColumn("_fits", fits)
    good = marked.where("_fits").withColumn(column, converted).drop("_fits")
    bad = marked.where(~F.col("_fits")).drop("_fits")
    return good, bad


def normalize(df: DataFrame, dimension: Sequence[str], key: str) -> tuple[DataFrame, DataFrame]:
    """Split a wide table into a dimension with dense surrogate keys and a keyed fact."""
    dim = number_rows(df.select(*dimension).distinct(), [F.col(c) for c in dimension], name=key)
    fact = df.join(dim, [df[c].eqNullSafe(dim[c]) for c in dimension]) \
        .select(*[df[c] for c in df.columns if c not in dimension], dim[key])
    return dim, fact


def write_partitioned(df: DataFrame, path: str, column: str, allowed: Sequence | None = None,
                      mode: str = "errorifexists") -> DataFrame:
    """Write one folder per value of ``column``; rows outside ``allowed`` are returned, not written.

    With ``mode="overwrite"`` (the caller's choice) only the partitions written are replaced.
    """
    if allowed is not None:
        inside = F.col(column).isin(*allowed)
        rejected = df.where(~F.coalesce(inside, F.lit(False)))
        df = df.where(inside)
    else:
        rejected = df.limit(0)
    (df.hint("rebalance", column).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
    return rejected


def write_clustered(df: DataFrame, path: str, columns: Sequence[str], files: int,
                    mode: str = "errorifexists") -> None:
    """Lay rows out sorted by ``columns`` across ``files`` range-partitioned files.

    Parquet keeps min/max statistics per row group, so lookups on the leading column skip
    most files and row groups: the data-lake stand-in for an index.
    """
    df.repartitionByRange(files, *columns).sortWithinPartitions(*columns).write.mode(mode).parquet(path)


def snapshot(df: DataFrame, name: str) -> DataFrame:
    """Freeze a result for the session (checkpointed, so later reads do not recompute it)."""
    ensure_checkpoint_dir(df.sparkSession)
    frozen = df.checkpoint(eager=True)
    frozen.createOrReplaceTempView(name)
    return frozen


def null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows missing a required value, with the list of empty required columns."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return df.withColumn("missing", missing).where(F.size("missing") > 0)


def domain_violations(df: DataFrame, rules: Mapping[str, tuple[str, int | None]]) -> DataFrame:
    """Rows whose values break declared types: ``{column: (type, max_length or None)}``.

    Returns the row with ``violations``, the names of the columns that do not fit.
    """
    broken = []
    for c, (type_name, max_length) in rules.items():
        v = F.col(c)
        bad = v.isNotNull() & v.try_cast(type_name).isNull()
        if max_length is not None:
            bad = bad | (F.length(v.cast("string")) > max_length)
        broken.append(F.when(bad, F.lit(c)))
    return df.withColumn("violations", F.array_compact(F.array(*broken))).where(F.size("violations") > 0)


def restrict_delete(doomed: DataFrame, children: DataFrame, key: str, child_key: str) -> DataFrame:
    """Parents that may not be deleted because children still refer to them (``NO ACTION``)."""
    refs = children.select(F.col(child_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return doomed.join(refs, key, "left_semi")


def cascade_delete(parent: DataFrame, doomed_keys: DataFrame, key: str,
                   children: Mapping[str, tuple[DataFrame, str]]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete parents and, down each given relationship, their children (``ON DELETE CASCADE``).

    ``children`` maps a name to (child table, its column referring to ``key``). Returns the
    remaining parent rows and the remaining rows of each child.
    """
    keys = doomed_keys.select(key).distinct()
    kept_children = {name: child.join(keys.withColumnRenamed(key, fk), fk, "left_anti")
                     for name, (child, fk) in children.items()}
    return parent.join(keys, key, "left_anti"), kept_children


def value_history(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str],
                  as_of: Column | None = None) -> DataFrame:
    """Old and new values of updated rows (rows present in both images), unchanged ones too."""
    old = before.select(key, *[F.col(c).alias(f"old_{c}") for c in columns])
    new = after.select(key, *[F.col(c).alias(f"new_{c}") for c in columns])
    stamp = as_of if as_of is not None else F.current_timestamp()
    return old.join(new, key).withColumn("changed_at", stamp)


def classify_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Per key: 'INSERT' (after only), 'DELETE' (before only) or 'UPDATE' (both)."""
    b = before.select(key).distinct().withColumn("_b", F.lit(True))
    a = after.select(key).distinct().withColumn("_a", F.lit(True))
    both = b.join(a, key, "full")
    kind = (F.when(F.col("_a") & F.col("_b"), "UPDATE").when(F.col("_a"), "INSERT").otherwise("DELETE"))
    return both.select(key, kind.alias("change"))


def guard_changes(changes: DataFrame, forbidden: Column | str,
                  reason: str = "forbidden") -> tuple[DataFrame, DataFrame]:
    """(accepted changes, refused changes with a reason); a null test counts as allowed."""
    blocked = F.coalesce(_pred(forbidden), F.lit(False))
    return changes.where(~blocked), changes.where(blocked).withColumn("reason", F.lit(reason))


def register_table(spark: SparkSession, df: DataFrame, name: str, path: str, mode: str = "errorifexists") -> None:
    """Store a result as a Parquet table at ``path`` and register it in the catalog."""
    df.write.mode(mode).parquet(path)
    if spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
