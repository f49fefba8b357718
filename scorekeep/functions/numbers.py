"""Exact fixed-point arithmetic on scores.

Scores have two decimal places, so they are represented as integer hundredths. Integer sums do not
depend on the order in which partitions are merged, which keeps ties and rounding deterministic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    struct,
    try_divide,
    when,
)

# Up to this many scores, products of their sums fit into 64 bits.
SMALL_COUNT = 1_000_000


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def widen_to_decimal(value: Column) -> Column:
    """Cast a 64-bit integer to decimal so that multiplying two of them cannot overflow."""
    return value.cast("decimal(19,0)")


def to_hundredths(score: Column) -> Column:
    """Convert a score to integer hundredths, rounding half up.

    Only values near a rounding boundary need the slower decimal arithmetic.
    """
    rounded_double = rint(score * 100).cast("bigint")
    rounded_decimal = (score.cast("decimal(6,2)") * 100).cast("bigint")
    return when(F.abs(score * 100 - rounded_double) < 0.49, rounded_double).otherwise(
        rounded_decimal
    )


def from_hundredths(hundredths: Column) -> Column:
    """Convert hundredths back to a score."""
    return hundredths / 100


def mean_score(total: Column, count: Column) -> Column:
    """Return the unrounded mean score from a `total` in hundredths, or null if `count` is zero."""
    return try_divide(total, count * 100)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key of integer and fractional parts that orders fractions exactly.

    The fractional part has 24 decimal places, enough to distinguish any two fractions with
    denominators up to 10**12. Doubles start to collide at denominators of a few million.
    """
    fractional_part = (numerator % denominator).cast(
        "decimal(38,24)"
    ) / widen_to_decimal(denominator)
    return struct(
        quotient(numerator, denominator).alias("whole"), fractional_part.alias("rest")
    )


def comoment(count: Column, sum_xy: Column, sum_x: Column, sum_y: Column) -> Column:
    """Return the population covariance times the squared count, as an exact integer."""
    return widen_to_decimal(count) * widen_to_decimal(sum_xy) - widen_to_decimal(
        sum_x
    ) * widen_to_decimal(sum_y)


def rounded_mean(total: Column, count: Column) -> Column:
    """Return the mean of positive integers, rounded half up to an integer."""
    return quotient(2 * total + count, 2 * count)


def rounded_deviation(total: Column, sum_squares: Column, count: Column) -> Column:
    """Return the population standard deviation in integer hundredths, rounded half up.

    The result is the largest k with (2k - 1)**2 <= 4 * variance. The left side is an integer, so
    the right side can be truncated first. The truncated value is small enough that floating-point
    error in its square root cannot affect the result.
    """
    bigint_result = quotient(4 * (count * sum_squares - total * total), count * count)
    decimal_result = quotient(
        4 * comoment(count, sum_squares, total, total),
        widen_to_decimal(count) * widen_to_decimal(count),
    )
    scaled_variance = when(count <= SMALL_COUNT, bigint_result).otherwise(
        decimal_result
    )
    return quotient(floor(sqrt(scaled_variance)) + 1, 2)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp `value` to the inclusive range from `lower` to `upper`."""
    return least(greatest(value, lit(float(lower))), lit(float(upper)))


def is_finite(value: Column) -> Column:
    """Check that `value` is not null, NaN or infinite."""
    return coalesce(F.abs(value) < float("inf"), lit(False))
