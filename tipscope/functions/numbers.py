"""Numeric expressions for values that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    format_string,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    log1p,
    shiftrightunsigned,
    when,
    xxhash64,
)

# log1p of the largest finite double is just below this.
_LOG_CEILING = 710.0


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinite values."""
    return isnotnull(value) & (F.abs(value) < math.inf)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregate functions ignore it."""
    return when(~isnan(value), as_column(value))


def fill_null(value: Column | str, default: float | str) -> Column:
    """Replace null with ``default``. Unlike ``DataFrame.fillna``, this preserves NaN."""
    return coalesce(value, lit(default))


def clip(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null ``value`` to ``[low, high]``. NaN becomes ``high`` because Spark sorts it highest."""
    return least(greatest(value, lit(low)), lit(high))


def int_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division, even on counts that exceed double precision."""
    return call_function("div", as_column(dividend), lit(divisor))


def tip_percent(fare: Column | str, tip: Column | str) -> Column:
    """Return the tip as a percentage of the fare, or 0 if the tip is null or the fare is not positive.

    Spark treats NaN as greater than 0, so NaN fares must be excluded explicitly.
    """
    fare = as_column(fare)
    return when(
        (fare > 0) & ~isnan(fare), fill_null(tip, 0.0) / fare * 100.0
    ).otherwise(0.0)


def round_significant(value: Column | str) -> Column:
    """Round ``value`` to 13 significant digits so that equal means tie regardless of summation order."""
    return when(isnotnull(value), format_string("%.12e", value).cast("double"))


def magnitude_bucket(value: Column | str, resolution: int) -> Column:
    """Return a log-scale bucket index that is non-decreasing in ``value``, with NaN in the highest bucket.

    Buckets have a relative width of about ``1 / resolution``, so there are at most ``1420 * resolution + 1``
    regardless of the data.
    """
    bucket = floor(least(log1p(F.abs(value)), lit(_LOG_CEILING)) * resolution)
    return when(as_column(value) < 0, -bucket).otherwise(bucket)


def deterministic_uniform(seed: int, *key_columns: Column | str) -> Column:
    """Hash ``seed`` and ``key_columns`` to a uniform value in ``[0, 1)`` that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_columns), 11) / float(2**53)
