"""Rank pickup zones by mean tip percentage.

Trips are pre-aggregated by zone and hour before any shuffle, and zone names are joined only to the rows
that are reported.
"""

from collections.abc import Mapping, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    row_number,
    try_divide,
    when,
)

from tipscope.functions.numbers import is_finite
from tipscope.operators.cleaning import union_all
from tipscope.operators.cumulative import with_running_totals
from tipscope.operators.lookup import with_zone_names
from tipscope.schema import AVG_PCT, HOUR, SUM_PCT, TIP_PCT, TRIPS, ZONE_ID
from tipscope.sources.rankings import get_ranking_order
from tipscope.workspace import materialize

DEFAULT_TOP_K = 20
POSITION = "position"
# Scores are rounded to this many decimals before ranking, so summation order cannot change a position.
TIE_DECIMALS = 6


class Weighting(StrEnum):
    """How a zone's mean is weighted: equally per trip, or equally per hour of day that has trips."""

    TRIP = "trip"
    HOUR = "hour"


def aggregate_tip_stats(
    trips: DataFrame, *keys: Column | str, **extra: Column
) -> DataFrame:
    """Compute the sum, count and mean of the tip percentage column per group, plus any ``extra`` aggregates."""
    return _aggregate_with_mean(
        trips, keys, {SUM_PCT: F.sum(TIP_PCT), TRIPS: count("*"), **extra}
    )


def merge_stats(stats: DataFrame, *keys: Column | str, **extra: Column) -> DataFrame:
    """Roll up ``aggregate_tip_stats`` output per group, as if the underlying trips had been aggregated together."""
    return _aggregate_with_mean(
        stats, keys, {SUM_PCT: F.sum(SUM_PCT), TRIPS: F.sum(TRIPS), **extra}
    )


def _aggregate_with_mean(
    df: DataFrame, keys: Sequence[Column | str], aggregates: Mapping[str, Column]
) -> DataFrame:
    sums = df.groupBy(*keys).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return sums.withColumn(AVG_PCT, try_divide(SUM_PCT, TRIPS))


def aggregate_hourly_stats(trips: DataFrame) -> DataFrame:
    """Aggregate tip statistics by zone and hour of day. Hour -1 is treated as a regular group."""
    return aggregate_tip_stats(trips, ZONE_ID, HOUR)


def compute_zone_means(stats: DataFrame, weighting: Weighting) -> DataFrame:
    """Compute each zone's ``avg_tip_pct`` and the ``count`` of trips or hours averaged.

    Hour weighting requires hourly ``stats``; trip weighting accepts any ``aggregate_tip_stats`` output by zone.
    """
    if Weighting(weighting) is Weighting.TRIP:
        return merge_stats(stats, ZONE_ID).select(
            ZONE_ID, AVG_PCT, col(TRIPS).alias("count")
        )
    return stats.groupBy(ZONE_ID).agg(
        avg(AVG_PCT).alias(AVG_PCT), count("*").alias("count")
    )


def sort_by_mean_desc(means: DataFrame) -> DataFrame:
    """Sort all zones in ranking order, highest mean first."""
    return means.orderBy(*get_ranking_order())


def get_top_zones(means: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` zones. Each task keeps only its local top ``k``, which avoids a global sort."""
    return sort_by_mean_desc(means).limit(k)


def rank_zones(
    stats: DataFrame, zones: DataFrame, weighting: Weighting, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` zones by mean tip percentage, with their names, in the schema of a saved ranking."""
    return get_top_zones(
        with_zone_names(compute_zone_means(stats, weighting), zones), k
    )


def union_rankings(rankings: Mapping[Weighting, DataFrame]) -> DataFrame:
    """Union the rankings, labeling each with a leading ``weighting`` column."""
    return union_all(
        ranking.select(lit(kind.value).alias("weighting"), "*")
        for kind, ranking in rankings.items()
    )


def round_score(score: Column | str) -> Column:
    """Round ``score`` to the precision used for ranking."""
    return F.round(score, TIE_DECIMALS)


def get_top_k_per_group(
    df: DataFrame, by: Sequence[str], k: int, score: str = AVG_PCT
) -> DataFrame:
    """Return the top ``k`` zones per group, with their ``position``. Tasks drop the rest before the shuffle."""
    window = Window.partitionBy(*by).orderBy(round_score(score).desc(), ZONE_ID)
    return df.withColumn(POSITION, row_number().over(window)).filter(col(POSITION) <= k)


def with_position(
    df: DataFrame, score: str = AVG_PCT, by: Sequence[str] = (), name: str = POSITION
) -> DataFrame:
    """Prepend a column with each zone's 1-based rank within its group, highest score first."""
    # Materialize because the running totals read the scores twice, and floating-point sums are not deterministic.
    scored = materialize(
        df.withColumns({"_score": round_score(score), "_zones": lit(1)})
    )
    ranked = with_running_totals(
        scored, "_score", ["_zones"], by, descending=True, ties=[ZONE_ID]
    )
    return ranked.select(col("_zones_upto").alias(name), *df.columns)


def compare_rankings(
    by_trip: DataFrame, by_hour: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return both means, their ``delta`` and a comparison ``status`` for each zone in either ranking."""
    left = col("by_trip_pct")
    right = col("by_hour_pct")
    is_close = F.abs(left - right) <= tolerance * greatest(F.abs(left), F.abs(right))
    is_equal = (left == right) | (is_finite(left) & is_finite(right) & is_close)
    status = (
        when(right.isNull(), "left_only")
        .when(left.isNull(), "right_only")
        .when(is_equal, "equal")
        .otherwise("different")
    )
    return (
        by_trip.select(ZONE_ID, col(AVG_PCT).alias("by_trip_pct"))
        .join(
            by_hour.select(ZONE_ID, col(AVG_PCT).alias("by_hour_pct")), ZONE_ID, "full"
        )
        .withColumns(
            {"delta": when(is_equal, 0.0).otherwise(left - right), "status": status}
        )
    )
