"""String helpers over Columns: previews, label cleaning, splitting and name parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators that end the major part of a category label, tried in this order.
CATEGORY_SEPARATORS = [": ", " - ", " | "]


def ellipsis(text: Column, width: int, marker: str = "...") -> Column:
    """``text`` cut to ``width`` characters with ``marker`` appended when it was longer."""
    return F.when(F.length(text) > width, F.concat(F.substring(text, 1, width), F.lit(marker))).otherwise(text)


def major_category(label: Column, separators: Sequence[str] = tuple(CATEGORY_SEPARATORS)) -> Column:
    """The text before the first separator of the first kind the label contains."""
    out = None
    for sep in separators:
        part = F.substring_index(label, sep, 1)
        out = F.when(label.contains(sep), part) if out is None else out.when(label.contains(sep), part)
    return out.otherwise(label)


def standardize_label(label: Column) -> Column:
    """Lower case, white space runs made single spaces, outer spaces removed."""
    return F.trim(F.regexp_replace(F.lower(label), r"\s+", " "))


def words(text: Column, pattern: str = r"\s+") -> Column:
    """Non-empty pieces of ``text`` split on ``pattern`` (Spark's split keeps empty pieces)."""
    return F.filter(F.split(text, pattern), lambda w: w != "")


def name_parts(full_name: Column) -> tuple[Column, Column]:
    """(first word, last word) of a space-separated full name; null when absent."""
    parts = words(full_name, " ")
    return F.try_element_at(parts, F.lit(1)), F.try_element_at(parts, F.lit(-1))


def glob_to_regex(pattern: str) -> str:
    """Anchored regex for a shell pattern: ``*`` any run without '/', ``?`` one such character."""
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = pattern.find("]", i + 1)
            if j == -1:
                out.append(r"\[")
            else:
                body = pattern[i + 1:j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append("\\" + ch if not ch.isalnum() and ch != "/" else ch)
        i += 1
    return "^" + "".join(out) + "$"
