"""Impute cash tips, which meters record as 0, from similar card trips.

This assumes that tipping is independent of payment type. The data cannot test that assumption, so the
resulting ranking is conditional on it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, try_divide, when

from tipscope.functions.numbers import clip, fill_null
from tipscope.models.features import daypart, fare_band, shrunk_mean
from tipscope.operators.cleaning import has_card_tip, has_valid_fare
from tipscope.schema import PAYMENT_CASH, PAYMENT_TYPE, SUM_PCT, TIP_PCT, TRIPS, ZONE_ID
from tipscope.workspace import materialize

# Card trip count at which a group's own mean gets the same weight as its parent group's mean.
PRIOR_WEIGHT = 20.0
MAX_DONOR_PCT = 100.0


def compute_imputed_means(
    trips: DataFrame, max_donor_pct: float = MAX_DONOR_PCT
) -> DataFrame:
    """Return each zone's ``recorded_tip_pct``, and its ``estimated_tip_pct`` with cash tips imputed.

    Expects trips with a finite tip percentage. A cash trip with a zero tip gets the mean percentage of the
    card trips in the same zone, daypart and fare band. Sparse groups are shrunk towards the citywide mean for
    that daypart and fare band, scaled by the zone's ratio of observed to expected tips. Nothing is added if
    there are no card trips. Donor percentages are capped at ``max_donor_pct``, so that one near-zero fare
    cannot inflate many cash trips.
    """
    needs_imputation = (
        (col(PAYMENT_TYPE) == PAYMENT_CASH) & has_valid_fare() & (col(TIP_PCT) == 0)
    )
    group_stats = materialize(
        trips.groupBy(
            ZONE_ID, daypart().alias("daypart"), fare_band().alias("fare_band")
        ).agg(
            count("*").alias(TRIPS),
            F.sum(TIP_PCT).alias(SUM_PCT),
            count_if(needs_imputation).alias("unrecorded"),
            count_if(has_card_tip()).alias("donors"),
            F.sum(
                when(has_card_tip(), clip(TIP_PCT, 0.0, max_donor_pct)).otherwise(0.0)
            ).alias("donated"),
        )
    )
    city_mean = (
        group_stats.agg(try_divide(F.sum("donated"), F.sum("donors"))).first()[0] or 0.0
    )
    # Safe to broadcast: at most 7 dayparts by 2,131 fare bands, regardless of the fares.
    baselines = group_stats.groupBy("daypart", "fare_band").agg(
        shrunk_mean(F.sum("donated"), F.sum("donors"), city_mean, PRIOR_WEIGHT).alias(
            "typical"
        )
    )

    def smoothed_zone_sum(value: Column | str) -> Column:
        return F.sum(value).over(Window.partitionBy(ZONE_ID)) + PRIOR_WEIGHT * city_mean

    zone_factor = fill_null(
        try_divide(
            smoothed_zone_sum("donated"),
            smoothed_zone_sum(col("donors") * col("typical")),
        ),
        1.0,
    )
    return (
        group_stats.join(broadcast(baselines), ["daypart", "fare_band"])
        .withColumn(
            "estimate",
            shrunk_mean(
                "donated", "donors", col("typical") * zone_factor, PRIOR_WEIGHT
            ),
        )
        .groupBy(ZONE_ID)
        .agg(
            F.sum(TRIPS).alias(TRIPS),
            F.sum("unrecorded").alias("imputed_trips"),
            (F.sum(SUM_PCT) / F.sum(TRIPS)).alias("recorded_tip_pct"),
            (
                F.sum(col(SUM_PCT) + col("unrecorded") * col("estimate")) / F.sum(TRIPS)
            ).alias("estimated_tip_pct"),
        )
    )
