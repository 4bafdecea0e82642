"""Two-way fixed effects model: a tipping level per zone and an effect per hour, fitted by least squares.

Given the hour effects, each zone's level is a simple mean. Substituting it into the normal equations leaves
one equation per hour. Spark aggregates these over the zones, so the driver solves only a 25 by 25 system.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, map_from_entries, struct

from tipscope.operators.ranking import aggregate_hourly_stats
from tipscope.schema import HOUR, HOURS_OF_DAY, MISSING, SUM_PCT, TRIPS, ZONE_ID
from tipscope.workspace import materialize

_HOURS = (MISSING, *HOURS_OF_DAY)


def fit_zone_and_hour_effects(trips: DataFrame) -> DataFrame:
    """Return ``zone_level`` and ``hour_effect`` per zone and hour, from trips with a finite tip percentage.

    Within each connected component of zones and hours, the hour effects have a trip-weighted mean of 0.
    """
    hourly_stats = materialize(aggregate_hourly_stats(trips))
    hour_effect = lit(_solve_hour_effects(hourly_stats).tolist())[col(HOUR) - MISSING]
    zone_window = Window.partitionBy(ZONE_ID)
    zone_level = F.sum(col(SUM_PCT) - col(TRIPS) * hour_effect).over(
        zone_window
    ) / F.sum(TRIPS).over(zone_window)
    return hourly_stats.select(
        ZONE_ID,
        HOUR,
        TRIPS,
        zone_level.alias("zone_level"),
        hour_effect.alias("hour_effect"),
    )


def _solve_hour_effects(hourly_stats: DataFrame) -> np.ndarray:
    counts, residuals, overlap = _build_normal_equations(hourly_stats)
    np.fill_diagonal(overlap, 0.0)
    system = np.diag(overlap.sum(axis=1)) - overlap
    # Effects are identified only up to a constant per connected component. Add its mean to make the solution unique.
    connected = np.linalg.matrix_power(
        (overlap > 0) | np.eye(len(_HOURS), dtype=bool), len(_HOURS)
    )
    counts = np.maximum(counts, 1.0)
    system += connected * np.outer(counts / (connected @ counts), counts)
    return np.linalg.solve(system, residuals)


def _build_normal_equations(
    hourly_stats: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-hour trip counts, summed residuals from the zone means, and the hour-by-hour zone overlap matrix."""
    zone_window = Window.partitionBy(ZONE_ID)
    zone_share = col(TRIPS) / F.sum(TRIPS).over(zone_window)
    rows = (
        hourly_stats.withColumns(
            {
                "share": zone_share,
                "excess": col(SUM_PCT) - zone_share * F.sum(SUM_PCT).over(zone_window),
                "zone_hours": map_from_entries(
                    collect_list(struct(HOUR, TRIPS)).over(zone_window)
                ),
            }
        )
        .groupBy(HOUR)
        .agg(
            F.sum(TRIPS),
            F.sum("excess"),
            *(expr(f"sum(share * nvl(zone_hours[{h}], 0))") for h in _HOURS),
        )
        .collect()
    )
    table = np.zeros((len(_HOURS), len(_HOURS) + 2))
    for hour, *sums in rows:
        table[_HOURS.index(hour)] = sums
    return table[:, 0], table[:, 1], table[:, 2:]
