"""User-defined functions for logic the caller supplies, each beside its native equivalent.

Native Column expressions run inside code generation and should be preferred; the Arrow-
batched versions exist for functions that have no built-in form, and the tests check that
each agrees with its native twin.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType

import quarry
from quarry.session import ship_package


@F.pandas_udf(BooleanType())
def short_or_missing(text: pd.Series) -> pd.Series:
    """True when the text is null or shorter than 10 characters."""
    return text.isna() | (text.str.len() < 10)


def short_or_missing_native(text: Column) -> Column:
    """Native twin of :func:`short_or_missing`."""
    return text.isNull() | (F.length(text) < 10)


@F.pandas_udf(StringType())
def reverse_text(text: pd.Series) -> pd.Series:
    """Each text reversed character by character (Arrow-batched)."""
    return text.map(lambda s: None if s is None else s[::-1])


def reverse_text_native(text: Column) -> Column:
    """Native twin of :func:`reverse_text`."""
    return F.reverse(text)


@F.pandas_udf(ArrayType(StringType()))
def drop_trivial_tokens(tokens: pd.Series) -> pd.Series:
    """Remove empty tokens and single letters, keeping first occurrences only."""
    def clean(xs):
        if xs is None:
            return None
        seen, out = set(), []
        for x in xs:
            if x is not None and len(x) > 1 and x not in seen:
                seen.add(x)
                out.append(x)
        return out
    return tokens.map(clean)


def drop_trivial_tokens_native(tokens: Column) -> Column:
    """Native twin of :func:`drop_trivial_tokens`."""
    return F.array_distinct(F.filter(tokens, lambda x: F.length(x) > 1))


def _first_index(v):
    if v is None:
        return None
    if isinstance(v, SparseVector):
        return float(v.indices[0]) if len(v.indices) else 0.0
    nz = [i for i, x in enumerate(v) if x != 0]
    return float(nz[0]) if nz else 0.0


first_stored_index = F.udf(_first_index, DoubleType())
first_stored_index.__doc__ = "First stored index of a vector (sparse indices kept as stored), else 0.0."


def vector_type() -> VectorUDT:
    """The ML vector column type, for schemas of vector columns."""
    return VectorUDT()


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a function that returns zero or more rows per input row, batch by batch."""
    ship_package(df.sparkSession, quarry)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


def score_batches(df: DataFrame, load_model: Callable[[], object], features: Sequence[str],
                  schema: str = "score double") -> DataFrame:
    """Apply a caller's model to every row; the model is loaded once per task, then used on
    Arrow batches. ``load_model()`` must return an object with ``predict(pandas.DataFrame)``."""
    out_col = schema.split()[0]
    ship_package(df.sparkSession, quarry)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for batch in batches:
            batch[out_col] = model.predict(batch[list(features)])
            yield batch

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    return df.mapInPandas(run, f"{fields}, {schema}")
