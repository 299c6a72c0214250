"""Arithmetic helpers that handle nulls, NaN and infinities in numeric input fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(name: str) -> Column:
    """Replace NaN and infinite values with null so that sums and means ignore them."""
    return F.expr(f"CASE WHEN abs({name}) < double('Infinity') THEN {name} END")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is zero. Equal fractions give equal results."""
    return F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator)


def weighted_mean(sum_col: str, count_col: str) -> Column:
    """Compute the overall mean from partial sums and counts."""
    return F.try_divide(F.sum(sum_col), F.sum(count_col))


def mean_rounded_to_cents(name: str) -> Column:
    """Round amounts to whole cents, compute their exact mean, and round it half up to whole cents.

    Whole cents sum exactly. Spark's decimal average would round to six decimal places first, and
    that double rounding can be off by a cent.
    """
    cents = F.rint(F.round(finite(name), 2) * 100)
    return F.round(F.avg(cents)) / 100
