"""Calendar helpers over date and timestamp columns (weeks start on Monday)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(c: Column | str) -> Column:
    """Calendar day of a timestamp, as a date."""
    return F.to_date(_col(c))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def week_start(c: Column | str) -> Column:
    """The Monday starting the week, as a date."""
    return F.trunc(F.to_date(_col(c)), "week")


def quarter_label(c: Column | str) -> Column:
    """Labels such as ``q1_2023``."""
    c = _col(c)
    return F.concat(F.lit("q"), F.quarter(c).cast("string"), F.lit("_"), F.year(c).cast("string"))


def quarter_labels(first_year: int, last_year: int) -> list[str]:
    """Quarter labels from the first quarter of ``first_year`` to the last of ``last_year``."""
    return [f"q{q}_{y}" for y in range(first_year, last_year + 1) for q in range(1, 5)]


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double (microsecond precision).

    Computed on the stored wall-clock values with no session time zone involved, so a
    daylight-saving change of the session zone cannot add or remove an hour.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(3600.0 * 1e6)


def month_day_year(text: Column, first_past_year: int = 69) -> Column:
    """The date in text of the exact form MMDDYY; null for any other text and for days that do not exist.

    Two-digit years from ``first_past_year`` on belong to the 1900s, those below to the 2000s.
    """
    year = F.substring(text, 5, 2)
    century = F.when(year.try_cast("int") < first_past_year, "20").otherwise("19")
    iso = F.concat(century, year, F.lit("-"), F.substring(text, 1, 2), F.lit("-"), F.substring(text, 3, 2))
    return F.when(text.rlike(r"\A[0-9]{6}\z"), iso.try_cast("date"))
