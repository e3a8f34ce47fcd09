"""Numeric expressions that safely handle nulls, NaN and division by zero."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log1p,
    rint,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

# Values that agree to this many decimals count as tied.
TIE_DECIMALS = 9

# Values beyond these magnitudes are rescaled, as their squares may overflow or underflow a double.
HUGE, TINY, UNIT = 1e120, 1e-120, 2.0**600


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def zscore(value: Column, mean: Column, std: Column) -> Column:
    """Return the z-score, or null if an input is missing or the standard deviation is 0."""
    return finite_or_null(try_divide(value - mean, std))


def stable_moment(moment_fn: Callable[[Column], Column], column: str) -> Column:
    """Compute a moment, rescaling values whose squares could overflow or underflow a double."""
    value = col(column)
    max_abs = F.max(F.abs(value))
    return (
        when(max_abs > HUGE, moment_fn(value / UNIT) * UNIT)
        .when(max_abs < TINY, moment_fn(value * UNIT) / UNIT)
        .otherwise(moment_fn(value))
    )


def safe_scale_factor(max_abs: Column) -> Column:
    """Return a power-of-two divisor that makes values up to ``max_abs`` safe to square."""
    return when(max_abs > HUGE, UNIT).when(max_abs < TINY, 1 / UNIT).otherwise(1.0)


def fast_round(value: Column) -> Column:
    """Round a moderately sized value to ``TIE_DECIMALS`` decimals; adding 0 turns -0.0 into 0.0.

    ``F.round`` builds a decimal for every value, which is many times slower.
    """
    return rint(value * 10.0**TIE_DECIMALS) / 10.0**TIE_DECIMALS + 0.0


def round_for_comparison(value: Column) -> Column:
    """Round off floating-point noise before comparison, leaving very large values unchanged."""
    return when(
        F.abs(value) < 2**53 / 10**TIE_DECIMALS, fast_round(value)
    ).otherwise(value)


def clipped_log1p(value: Column) -> Column:
    """Compute ``ln(1 + max(x, 0))``, preserving nulls."""
    return log1p(when(value < 0, 0).otherwise(value))


def uniform(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic uniform number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def flag_above(score: Column, threshold: float | None) -> Column:
    """Return 1 if the score is strictly above the threshold; 0 otherwise or if either is null."""
    return when(score > lit(threshold), 1).otherwise(0)
