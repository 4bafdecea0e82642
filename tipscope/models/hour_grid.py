"""Estimate the expected tip percentage for every zone and hour, including hours with few or no trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    exp,
    explode,
    get,
    least,
    lit,
    struct,
    zeroifnull,
)

from tipscope.functions.numbers import clip
from tipscope.models.features import shrunk_mean
from tipscope.operators.ranking import aggregate_hourly_stats, merge_stats
from tipscope.schema import HOUR, HOURS_OF_DAY, SUM_PCT, TIP_PCT, TRIPS, ZONE_ID
from tipscope.workspace import materialize

# Trip counts at which the observed mean of an hour, zone or zone-hour cell gets the same weight as its prior.
HOUR_PRIOR_WEIGHT = 10.0
ZONE_PRIOR_WEIGHT = 6.0
CELL_PRIOR_WEIGHT = 50.0
# Bandwidth of the Gaussian kernel that smooths a cell over the zone's neighbouring hours.
BANDWIDTH_HOURS = 1.5


def estimate_zone_hour_grid(trips: DataFrame) -> DataFrame:
    """Return ``train_trips`` and ``expected_tip_pct`` for each zone and all 24 hours, from trips with a pickup time.

    The estimate is the citywide hourly mean, plus the zone's average offset from it, plus the zone's
    kernel-smoothed residual around that hour. Percentages are clipped to between 0 and 100.
    """
    hourly_stats = materialize(
        aggregate_hourly_stats(trips.withColumn(TIP_PCT, clip(TIP_PCT, 0.0, 100.0)))
    )
    city_mean = lit(_compute_city_hourly_means(hourly_stats))[col(HOUR)]
    residual = col(SUM_PCT) - col(TRIPS) * city_mean
    zone_stats = hourly_stats.groupBy(ZONE_ID).agg(
        shrunk_mean(F.sum(residual), F.sum(TRIPS), 0.0, ZONE_PRIOR_WEIGHT).alias(
            "zone_lead"
        ),
        collect_list(struct(HOUR, TRIPS, residual.alias("lead"))).alias("cells"),
    )

    def kernel_weighted_sum(value_fn) -> Column:
        return aggregate(
            "cells",
            lit(0.0),
            lambda acc, cell: acc + _kernel_weight(cell[HOUR]) * value_fn(cell),
        )

    smoothed_residual = shrunk_mean(
        kernel_weighted_sum(lambda cell: cell["lead"] - cell[TRIPS] * col("zone_lead")),
        kernel_weighted_sum(lambda cell: cell[TRIPS]),
        0.0,
        CELL_PRIOR_WEIGHT,
    )
    current_cell = get(F.filter("cells", lambda cell: cell[HOUR] == col(HOUR)), 0)
    return zone_stats.withColumn(HOUR, explode(lit(list(HOURS_OF_DAY)))).select(
        ZONE_ID,
        HOUR,
        zeroifnull(current_cell[TRIPS]).alias("train_trips"),
        clip(city_mean + col("zone_lead") + smoothed_residual, 0.0, 100.0).alias(
            "expected_tip_pct"
        ),
    )


def _compute_city_hourly_means(hourly_stats: DataFrame) -> list[float]:
    totals_by_hour = {
        row[HOUR]: (row[SUM_PCT], row[TRIPS])
        for row in merge_stats(hourly_stats, HOUR).collect()
    }
    sums, counts = zip(*(totals_by_hour.get(hour, (0.0, 0)) for hour in HOURS_OF_DAY))
    prior = sum(sums) / max(sum(counts), 1)
    return [
        (total + HOUR_PRIOR_WEIGHT * prior) / (count + HOUR_PRIOR_WEIGHT)
        for total, count in zip(sums, counts)
    ]


def _kernel_weight(other_hour: Column) -> Column:
    hour_diff = F.abs(other_hour - col(HOUR))
    return exp(-0.5 * (least(hour_diff, 24 - hour_diff) / BANDWIDTH_HOURS) ** 2)
