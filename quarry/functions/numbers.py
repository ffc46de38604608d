"""Exact money arithmetic and rounding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def money(c: Column) -> Column:
    """The column as an exact money decimal (38 digits, 2 after the point)."""
    return c.cast(MONEY)


def ratio_half_up(numerator: Column, denominator: Column, scale: int = 2,
                  precision: int = 38) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places, exactly.

    Decimal division in Spark first rounds to a working scale and a second rounding could then
    move a value sitting just under a half. Scaling the numerator to an integer and dividing
    with integer division keeps the single rounding exact. Null when the denominator is 0.
    """
    factor = 10 ** scale
    scaled = (numerator * F.lit(factor)).cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    magnitude = (F.abs(scaled) * 2 + F.abs(den)).cast("decimal(38,0)")
    twice_den = (F.abs(den) * 2).cast("decimal(38,0)")
    # floor(magnitude / twice_den) without a rounded decimal quotient: subtract the remainder
    # first, so the division below is exact.
    quotient = ((magnitude - F.pmod(magnitude, twice_den)) / twice_den).cast("decimal(38,0)")
    signed = F.when(F.signum(scaled) * F.signum(den) < 0, -quotient).otherwise(quotient)
    result = (signed.cast("decimal(38,0)") / F.lit(factor)).cast(f"decimal({precision},{scale})")
    return F.when(den != 0, result)


def trunc_toward_zero(c: Column, scale: int = 0) -> Column:
    """Cut a number toward zero at ``scale`` places (negative scales cut left of the point)."""
    return F.when(c >= 0, F.floor(c, scale)).otherwise(F.ceil(c, scale))
