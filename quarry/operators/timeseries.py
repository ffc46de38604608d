"""Calendar spines, gap filling and period-over-period changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_spine(days: DataFrame, day_col: str = "day", inclusive: bool = True) -> DataFrame:
    """Every calendar day between the smallest and largest value of ``day_col``.

    Only the two bounds are aggregated; the spine is generated from them, so its size grows
    with the time span, not with the number of input rows.
    """
    bounds = days.agg(F.min(day_col).alias("_lo"), F.max(day_col).alias("_hi"))
    if not inclusive:
        bounds = bounds.select(F.date_add("_lo", 1).alias("_lo"), F.date_sub("_hi", 1).alias("_hi"))
    return (bounds.where(F.col("_lo") <= F.col("_hi"))
            .select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias(day_col)))


def gap_fill(spine: DataFrame, values: DataFrame, on: str, fill: dict[str, object]) -> DataFrame:
    """Left-join per-period values onto a spine of periods, filling empty periods."""
    out = spine.join(values, on, "left")
    return out.fillna(fill) if fill else out


def missing_periods(spine: DataFrame, present: DataFrame, on: str) -> DataFrame:
    """Periods of the spine with no row in ``present``."""
    return spine.join(present.select(on).distinct(), on, "left_anti")


def previous_calendar_value(df: DataFrame, period: str, value: str, months: int = 1,
                            name: str = "previous") -> DataFrame:
    """Attach the value of the period ``months`` calendar months earlier (null if absent).

    A join on the shifted period rather than ``lag``, so a skipped month compares with nothing
    instead of with the month before the gap.
    """
    prev = df.select(F.add_months(F.col(period), months).alias(period), F.col(value).alias(name))
    return df.join(prev, period, "left")
