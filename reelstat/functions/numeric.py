"""Exact arithmetic on ratings.

Ratings carry one decimal, so every sum of ratings is an integer number of
tenths. Means, shares and deviations are computed from those integer sums, and
rounding to a fixed number of places uses integral division, so a mean such as
3.0375 always rounds to 3.038 however a floating-point sum would have drifted.
All expressions are native Spark SQL.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_to_ntz(seconds: Column | str) -> Column:
    """Epoch seconds as UTC wall time without a zone (independent of the session zone)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", _col(seconds), epoch)


def tenths(rating: Column | str) -> Column:
    """A DECIMAL(3,1) rating as an integer number of tenths."""
    return (_col(rating) * 10).cast("long")


def int_div(num: Column, den: Column) -> Column:
    """Integral division (Spark's ``div``), truncating toward zero."""
    return F.call_function("div", num, den)


def as_exact(col: Column) -> Column:
    return col.cast("decimal(38,0)")


def round_ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as DOUBLE.

    ``num`` and ``den`` are integer-valued and ``den`` is positive. The rounding
    is exact; only the final result is converted to double.
    """
    scale = 10**places
    num_d = as_exact(num)
    den_d = as_exact(den)
    magnitude = int_div(F.abs(num_d) * (2 * scale) + den_d, den_d * 2)
    signed = F.when(num_d < 0, -magnitude).otherwise(magnitude)
    return signed.cast("double") / F.lit(float(scale))


def mean_from_tenths(sum_tenths: Column, count: Column) -> Column:
    """Unrounded mean rating: the correctly rounded double of sum / count."""
    return sum_tenths.cast("double") / (count * 10).cast("double")


def round_mean_half_up(sum_tenths: Column, count: Column, places: int = 3) -> Column:
    """Mean rating rounded half up to ``places`` decimals, computed exactly."""
    return round_ratio_half_up(sum_tenths, count * 10, places)


def percent_half_up(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half up, null when ``whole`` is 0."""
    return F.when(whole > 0, round_ratio_half_up(part * 100, whole, places))


def sample_stddev_from_tenths(count: Column, sum_tenths: Column, sumsq_tenths: Column) -> Column:
    """Sample standard deviation from exact integer moments; null below two values.

    variance = (n * sum(x^2) - sum(x)^2) / (n * (n - 1)) with x in tenths,
    divided by 100 to return to rating units. The numerator is exact.
    """
    n = as_exact(count)
    s = as_exact(sum_tenths)
    q = as_exact(sumsq_tenths)
    numerator = n * q - s * s
    denominator = n * (n - 1) * 100
    return F.when(count >= 2, F.sqrt(numerator.cast("double") / denominator.cast("double")))


def decimal_lit(value: float | str | Decimal) -> Column:
    """A DECIMAL literal holding exactly the written value of ``value``."""
    d = Decimal(str(value))
    digits = max(1, len(d.as_tuple().digits))
    scale = max(0, -d.as_tuple().exponent)
    precision = max(digits, scale + 1)
    return F.lit(str(d)).cast(f"decimal({precision},{scale})")
