"""Ranking audits: differences between the two weightings, and sensitivity to outliers and corrections."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from tipscope.functions.numbers import magnitude_bucket
from tipscope.operators.cleaning import prepare_trips, union_all
from tipscope.operators.corrections import compute_corrected_sums
from tipscope.operators.ranking import (
    aggregate_hourly_stats,
    merge_stats,
    aggregate_tip_stats,
    with_position,
)
from tipscope.schema import AVG_PCT, HOUR, SUM_PCT, TIP_PCT, TRIPS, ZONE_ID
from tipscope.workspace import materialize


def decompose_weighting_gaps(trips: DataFrame) -> DataFrame:
    """Decompose each zone's hour-weighted minus trip-weighted mean into per-hour ``gap_points``.

    An hour contributes when its mean deviates from the zone's and the two means weight it differently.
    Expects finite prepared trips.
    """
    zone_window = Window.partitionBy(ZONE_ID)
    zone_trips = F.sum(TRIPS).over(zone_window)
    trip_weight = col(TRIPS) / zone_trips
    hour_weight = 1 / count("*").over(zone_window)
    deviation = col(AVG_PCT) - F.sum(SUM_PCT).over(zone_window) / zone_trips
    return aggregate_hourly_stats(trips).select(
        ZONE_ID,
        HOUR,
        TRIPS,
        AVG_PCT,
        trip_weight.alias("trip_weight"),
        hour_weight.alias("hour_weight"),
        ((hour_weight - trip_weight) * deviation).alias("gap_points"),
    )


def compute_rank_sensitivity(trips: DataFrame) -> DataFrame:
    """Rank zones from finite prepared trips, with and without each zone's highest tip percentage.

    A zone with a single trip keeps its original position, and its ``rest_`` columns are null.
    """
    # Sum per order of magnitude to avoid catastrophic cancellation when subtracting a huge percentage.
    buckets = aggregate_tip_stats(
        trips, ZONE_ID, magnitude_bucket(TIP_PCT, 1), highest=F.max(TIP_PCT)
    )
    is_top_bucket = col("highest") == F.max("highest").over(Window.partitionBy(ZONE_ID))
    buckets = buckets.withColumn(
        "rest", col(SUM_PCT) - when(is_top_bucket, col("highest")).otherwise(0.0)
    )
    mean_without_max = try_divide(F.sum("rest"), F.sum(TRIPS) - 1)
    zones = merge_stats(
        buckets, ZONE_ID, top_tip_pct=F.max("highest"), rest_tip_pct=mean_without_max
    )
    zones = materialize(
        zones.select(ZONE_ID, TRIPS, AVG_PCT, "top_tip_pct", "rest_tip_pct")
    )
    ranking_without_max = with_position(
        zones.filter(col(TRIPS) > 1), "rest_tip_pct", name="rest_position"
    )
    joined = zones.join(
        ranking_without_max.select(ZONE_ID, "rest_position"), ZONE_ID, "left"
    )
    return with_position(joined.select("rest_position", *zones.columns))


def compute_corrected_ranking(trip_dfs: Iterable[DataFrame]) -> DataFrame:
    """Rank zones by trip-weighted mean after all corrections, alongside their uncorrected ranking.

    ``trip_dfs`` holds raw trips from ``corrections.flag_file_versions``, one DataFrame per schema. Reissued files
    replace their old versions, trips are deduplicated, non-finite percentages are dropped, and reversals are
    removed along with the trips they cancel. Rows are matched on the columns available in their schema. A zone
    with no remaining trips appears only in the raw ranking.
    """
    sums = union_all(compute_corrected_sums(prepare_trips(trips)) for trips in trip_dfs)
    zones = materialize(
        sums.groupBy(ZONE_ID).agg(
            F.sum("net_trips").alias(TRIPS),
            try_divide(F.sum("net_sum_pct"), F.sum("net_trips")).alias(AVG_PCT),
            F.sum("raw_trips").alias("raw_trips"),
            try_divide(F.sum("raw_sum_pct"), F.sum("raw_trips")).alias("raw_tip_pct"),
        )
    )
    corrected = with_position(
        zones.select(ZONE_ID, TRIPS, AVG_PCT).filter(col(TRIPS) > 0)
    )
    raw = zones.select(ZONE_ID, "raw_trips", "raw_tip_pct").filter(col("raw_trips") > 0)
    joined = corrected.join(
        with_position(raw, "raw_tip_pct", name="raw_position"), ZONE_ID, "full"
    )
    return joined.select(*corrected.columns, "raw_position", "raw_trips", "raw_tip_pct")
