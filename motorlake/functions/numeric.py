"""Exact decimal rounding, half away from zero, as Column expressions.

Floating-point averages and ``round(double, 2)`` misround ties (a 20% discount makes
many prices end in exactly half a cent), so money is rounded in decimal arithmetic and
averages are computed from exact sums and counts with exact integral division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double has at most 17 significant digits, so this decimal holds its shortest text
# exactly for every magnitude below 1e20.
_WIDE = "decimal(38,18)"


def cents_from_double_15_digits(value: Column, max_exponent: int = 7) -> Column:
    """Round a double to cents the way a 15-significant-digit decimal conversion does.

    The double is written with 15 significant digits and that decimal is rounded half
    away from zero to two places. Significant digits are applied for magnitudes up to
    ``10 ** max_exponent``; larger values (never valid money here) are rounded from
    their shortest text. Values of 1e20 or more, NaN and infinities give null.
    """
    exact = value.try_cast(_WIDE)
    magnitude = F.floor(F.log10(F.abs(value)))
    # Below 0.001 the value rounds to zero cents whatever its significant digits are.
    rounded = F.when(F.abs(value) < F.lit(0.001), exact)
    for exponent in range(-3, max_exponent + 1):
        rounded = rounded.when(magnitude == F.lit(exponent), F.round(exact, 14 - exponent))
    return F.round(rounded.otherwise(exact), 2)


def cents_of_price(value: Column, limit: float = 1e8) -> Column:
    """A double price rounded to cents as ``cents_from_double_15_digits`` does, as a long.

    Most values are far from a half cent, where plain double arithmetic rounds the same
    way as any exact method; only values within 1e-3 cent of a tie (and values at or
    above ``limit``) take the exact decimal path. Null for NaN, infinities and 1e20+.
    """
    magnitude = F.abs(value)
    hundredths = magnitude * F.lit(100.0)
    fraction = hundredths - F.floor(hundredths)
    clear = (magnitude < F.lit(limit)) & (F.abs(fraction - F.lit(0.5)) >= F.lit(1e-3))
    fast = F.signum(value).cast("long") * F.floor(hundredths + F.lit(0.5)).cast("long")
    exact = (cents_from_double_15_digits(value) * F.lit(100)).try_cast("long")
    return F.when(F.isnan(value) | (magnitude == F.lit(float("inf"))), F.lit(None).cast("long")) \
        .when(clear, fast).otherwise(exact)


def decimal_from_cents(cents: Column, precision: int = 10) -> Column:
    """Cents (a long) as a decimal with two places."""
    return (cents.cast(f"decimal({precision},0)") * F.expr("0.01BD")).cast(f"decimal({precision},2)")


def decimal6(value: Column) -> Column:
    """A double as a decimal with six places.

    At money magnitudes this stands in for a 15-significant-digit conversion: a later
    rounding to cents differs only where the double lies within 5e-7 of a half cent.
    """
    return value.try_cast("decimal(38,6)")


def integral_div(a: Column, b: Column) -> Column:
    """Exact integral quotient of two integral values (``a div b``), as a long."""
    return F.call_function("div", a, b)


def round_ratio_half_away(numerator: Column, denominator: Column) -> Column:
    """The integer nearest to ``numerator / denominator``, halves away from zero.

    Both arguments are integral (longs or integral-valued decimals); nothing is
    rounded before the final step.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    magnitude = integral_div(F.abs(num) * F.lit(2) + den, den * F.lit(2))
    return F.signum(num).cast("long") * magnitude


def exact_mean(total: Column, count: Column, scale: int, out_type: str) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``scale`` places.

    ``total`` is an exact decimal sum with at most six decimal places; it is scaled to
    an integer number of millionths first. Null when ``count`` is 0.
    """
    units = (total * F.lit(10 ** 6)).cast("decimal(38,0)")  # total in millionths
    per = F.lit(10 ** (6 - scale))
    rounded = round_ratio_half_away(units, count.cast("decimal(38,0)") * per)
    return F.when(count > 0, (rounded.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(out_type))
