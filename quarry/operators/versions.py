"""Keeping the current version of records that arrive more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str] | str, version: str, ties_are_copies: bool = False) -> DataFrame:
    """For each key, the row with the greatest ``version`` value.

    Written as one aggregation of ``max(struct(version, ...))`` rather than a ranking window:
    the aggregate runs partially before the shuffle, so a key repeated many times (replays, a
    hot key) is collapsed on the map side and only one row per key and partition moves.
    Ties on ``version`` go to the greatest remaining columns, which makes the choice
    deterministic; for inputs whose equal versions are copies, any choice is the same row.
    Rows whose ``version`` is null lose against any dated row of the same key.

    When the data guarantees that rows tied on (key, version) are exact copies,
    ``ties_are_copies=True`` picks each column with ``max_by(column, version)`` instead: with
    fixed-width columns that aggregate is hash-based (no sort), still combining on the map side.
    Without that guarantee tied rows could then be mixed column by column, so it is opt-in.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys and c != version]
    if ties_are_copies:
        picked = df.groupBy(*keys).agg(F.max(version).alias(version),
                                       *[F.max_by(c, version).alias(c) for c in rest])
        return picked.select(*df.columns)
    best = F.max(F.struct(F.col(version).alias(version), *[F.col(c) for c in rest])).alias("_v")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_v.{c}").alias(c) for c in [version] + rest]) \
        .select(*df.columns)


def first_version(df: DataFrame, keys: Sequence[str] | str, version: str) -> DataFrame:
    """For each key, the row with the smallest ``version`` value (ties to the smallest row)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys and c != version]
    best = F.min(F.struct(F.col(version).alias(version), *[F.col(c) for c in rest])).alias("_v")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_v.{c}").alias(c) for c in [version] + rest]) \
        .select(*df.columns)
