"""Predicates and extractors over nested document columns (structs inside arrays).

Document-store filters have three distinct meanings on array paths, and each maps to a
higher-order function evaluated inside the row, with no explode and no shuffle:

* *any element* matches (``{'prizes.category': v}``)          -> :func:`any_element`
* *no element* matches, true when the path is absent (``$ne``) -> :func:`no_element`
* *one element* meets several conditions (``$elemMatch``)      -> :func:`any_element` with
  the conditions combined in the element predicate; conditions met by *different* elements
  are :func:`any_element` once per condition, combined outside.

``exists`` returns null when the predicate is null for some element and true for none, so
every test is coalesced to false before it is negated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def any_element(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """True when some element satisfies ``predicate``; false for null or empty arrays."""
    return F.coalesce(F.exists(array, predicate), F.lit(False))


def no_element(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """True when no element satisfies ``predicate`` (also for null or empty arrays)."""
    return ~any_element(array, predicate)


def array_size(array: Column) -> Column:
    """Number of elements, 0 for a null array."""
    return F.when(array.isNull(), F.lit(0)).otherwise(F.size(array))


def nested_values(outer: Column, inner_field: str, leaf: str, leaf_type: str = "string") -> Column:
    """All ``outer[].inner_field[].leaf`` values as one flat array (null inner arrays skipped)."""
    empty = F.array().cast(f"array<{leaf_type}>")
    inner = F.transform(outer, lambda o: F.coalesce(F.transform(o[inner_field], lambda i: i[leaf]), empty))
    return F.coalesce(F.flatten(inner), empty)


def any_nested(outer: Column, inner_field: str, predicate: Callable[[Column], Column]) -> Column:
    """True when some element of some inner array (two array levels down) satisfies ``predicate``."""
    return any_element(outer, lambda o: any_element(o[inner_field], predicate))


def distinct_sorted(values: Column, drop_nulls: bool = True) -> Column:
    """Distinct values of an array, ascending, nulls removed when asked."""
    if drop_nulls:
        values = F.filter(values, lambda v: v.isNotNull())
    return F.array_sort(F.array_distinct(values))


def flatten_struct(df: DataFrame, sep: str = "_") -> DataFrame:
    """Every struct leaf as its own column named by its path (arrays are left as they are)."""
    def leaves(schema, prefix):
        for f in schema.fields:
            path = prefix + [f.name]
            if isinstance(f.dataType, StructType):
                yield from leaves(f.dataType, path)
            else:
                yield path

    return df.select(*[F.col(".".join(f"`{p}`" for p in path)).alias(sep.join(path))
                       for path in leaves(df.schema, [])])


def flatten_records(df: DataFrame, array: str, meta: Sequence[str], prefix: str = "") -> DataFrame:
    """One row per element of ``array`` with chosen parent fields; element fields get ``prefix``."""
    exploded = df.select(*meta, F.explode(array).alias("_e"))
    fields = exploded.schema["_e"].dataType.fieldNames()
    return exploded.select(*meta, *[F.col(f"_e.{f}").alias(prefix + f) for f in fields])


def element_equals(array: Column, document: dict, all_fields: Sequence[str]) -> Column:
    """Some element equals ``document`` exactly: its fields match and the other ``all_fields`` are null."""
    def same(e):
        test = F.lit(True)
        for k in all_fields:
            test = test & ((e[k] == F.lit(document[k])) if k in document else e[k].isNull())
        return test
    return any_element(array, same)


def field_present(json_text: Column, path: str) -> Column:
    """Whether a field exists in a JSON document, telling an absent field from a JSON null.

    Parsed as a variant: ``variant_get`` is null only when the path is absent, while a JSON
    null comes back as a variant null.
    """
    return F.try_variant_get(F.parse_json(json_text), F.lit(path), "variant").isNotNull()


# JSON as its standard has it: no single quotes and no numbers such as NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is one valid JSON object and nothing else; true for null.

    The parser stops after the first value and ignores what follows. The text is therefore read
    as the only element of an array and as the only field of an object: no text but a single
    value fits both.
    """
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)) == 1
    field = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "value string", STRICT_JSON)["value"].isNotNull()
    return text.isNull() | F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & alone & field, F.lit(False))


def json_integer(text: Column, name: str) -> Column:
    """The whole number under the top-level ``name`` of a JSON object.

    Null when the name is absent (names compare exactly) or its value is anything but digits, after
    an optional minus, that fit 64 bits: texts, fractions and exponents are no whole numbers.
    """
    return F.from_json(text, f"`{name}` bigint", STRICT_JSON)[name]


def count_instances(labels: Column, name: str, min_confidence: float) -> Column:
    """Instances of the label ``name`` with confidence at least ``min_confidence`` in a
    ``Labels[].Instances[]`` detection response."""
    picked = F.filter(labels, lambda l: l["Name"] == name)
    confident = F.transform(picked, lambda l: F.size(F.filter(l["Instances"], lambda i: i["Confidence"] >= min_confidence)))
    return F.aggregate(confident, F.lit(0), lambda acc, x: acc + F.greatest(x, F.lit(0)))


def detected_text(detections: Column, kind: str) -> Column:
    """Detected texts of one type from a ``TextDetections[]`` response."""
    return F.transform(F.filter(detections, lambda d: d["Type"] == kind), lambda d: d["DetectedText"])


def project_fields(array: Column, fields: Sequence[str]) -> Column:
    """Keep only ``fields`` of every element, preserving the array shape."""
    return F.transform(array, lambda e: F.struct(*[e[f].alias(f) for f in fields]))
