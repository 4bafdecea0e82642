"""Trip features shared by several models. None uses the tip or the total amount."""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, greatest, lit, when

from tipscope.functions.numbers import as_column, clip, is_finite, magnitude_bucket
from tipscope.schema import CHARGE_COLUMNS, FARE, HOUR

DAYPART_HOURS = 4
# Includes one extra bucket for trips without a pickup hour.
NUM_DAYPARTS = 24 // DAYPART_HOURS + 1


def pre_tip_total() -> Column:
    """Return the amount due before the tip: the fare plus all finite, positive charges, clipped to avoid overflow."""
    charges = (
        when(is_finite(name) & (col(name) > 0), col(name)).otherwise(0.0)
        for name in CHARGE_COLUMNS
    )
    return clip(sum(charges, col(FARE)), 0.0, sys.float_info.max)


def fare_band() -> Column:
    """Return the fare bucket. Fares in the same bucket are within about 40% of each other."""
    return magnitude_bucket(greatest(FARE, lit(0.0)), 3)


def daypart() -> Column:
    """Return the zero-based four-hour bucket of the day, or -1 if the pickup hour is missing."""
    return floor(col(HOUR) / DAYPART_HOURS)


def shrunk_mean(
    total: Column | str, count: Column | str, prior: Column | float, prior_weight: float
) -> Column:
    """Return ``total / count`` shrunk towards ``prior``, which counts as ``prior_weight`` pseudo-observations."""
    return (as_column(total) + prior_weight * lit(prior)) / (
        as_column(count) + prior_weight
    )
