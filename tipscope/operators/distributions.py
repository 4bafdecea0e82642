"""Exact distribution statistics for per-trip tip percentages. Inputs must be trips with a finite tip percentage.

These build on ``cumulative.compute_tip_distribution`` to avoid sorting trips or holding a zone's values in memory.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnotnull,
    last_day,
    lit,
    map_from_entries,
    max_by,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tipscope.functions.numbers import clip, int_divide, fill_null
from tipscope.operators.cumulative import (
    TOTAL_TRIPS,
    CUMULATIVE_TRIPS,
    interpolated_quantile,
    nearest_rank,
    with_running_totals,
    compute_tip_distribution,
    value_counts,
    weighted_mean,
)
from tipscope.operators.joins import join_skewed, join_lookup
from tipscope.operators.lookup import with_zone_names
from tipscope.schema import AVG_PCT, FILE_MONTH, TIP_PCT, TRIPS, ZONE_ID
from tipscope.workspace import materialize

# A value must exceed a threshold by this margin, so that floating-point noise is not flagged as an outlier.
EXCESS_MARGIN = 1e-6
# The standard normal quantile of a two-sided 95% interval.
Z_95 = 1.96


def zone_quantiles(
    trips: DataFrame, percents: tuple[int, ...] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute each zone's trip count, mean and linearly interpolated quantiles (in columns such as ``p50``)."""
    return (
        compute_tip_distribution(trips, [ZONE_ID])
        .groupBy(ZONE_ID)
        .agg(
            F.sum(TRIPS).alias(TRIPS),
            weighted_mean().alias(AVG_PCT),
            *(
                interpolated_quantile(percent / 100).alias(f"p{percent}")
                for percent in percents
            ),
        )
    )


def trimmed_means(trips: DataFrame, cut_percent: int = 5) -> DataFrame:
    """Compute each zone's mean after trimming ``cut_percent`` of trips from each tail, rounded down to whole trips."""
    if not 0 <= cut_percent < 50:
        raise ValueError("The cut at each end must be from 0 to below 50 percent")
    trim_count = int_divide(col(TOTAL_TRIPS) * cut_percent, 100)
    lower = trim_count
    upper = col(TOTAL_TRIPS) - trim_count
    retained_count = clip(CUMULATIVE_TRIPS, lower, upper) - clip(
        col(CUMULATIVE_TRIPS) - col(TRIPS), lower, upper
    )
    return (
        compute_tip_distribution(trips, [ZONE_ID])
        .groupBy(ZONE_ID)
        .agg(
            F.sum(TRIPS).alias(TRIPS),
            F.sum(retained_count).alias("kept_trips"),
            weighted_mean().alias(AVG_PCT),
            weighted_mean(weight=retained_count).alias("trimmed_tip_pct"),
        )
    )


def compute_confidence_intervals(
    trips: DataFrame, min_trips: int = 30, z: float = Z_95
) -> DataFrame:
    """Compute the normal confidence interval of the mean for each zone with at least ``min_trips`` trips."""
    # Merging partial aggregates can yield a tiny nonzero standard deviation for identical values.
    stddev = when(F.min(TIP_PCT) < F.max(TIP_PCT), stddev_samp(TIP_PCT)).otherwise(0.0)
    margin = z * col("sd_tip_pct") / sqrt(TRIPS)
    return (
        trips.groupBy(ZONE_ID)
        .agg(
            count("*").alias(TRIPS),
            avg(TIP_PCT).alias(AVG_PCT),
            stddev.alias("sd_tip_pct"),
        )
        .filter(col(TRIPS) >= min_trips)
        .withColumns(
            {"low_pct": col(AVG_PCT) - margin, "high_pct": col(AVG_PCT) + margin}
        )
    )


def find_outlier_trips(trips: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return trips whose tip percentage exceeds their zone's upper Tukey ``fence``, ``Q3 + iqr_multiplier * IQR``.

    ``mean_points`` is the trip's contribution to its zone's mean, in percentage points.
    """
    q1, q3 = nearest_rank(25), nearest_rank(75)
    fences = (
        compute_tip_distribution(trips, [ZONE_ID])
        .groupBy(ZONE_ID)
        .agg(
            (q3 + iqr_multiplier * (q3 - q1)).alias("fence"),
            F.sum(TRIPS).alias("zone_trips"),
        )
    )
    return (
        join_lookup(trips, materialize(fences), [ZONE_ID], "inner")
        .filter(col(TIP_PCT) - col("fence") > EXCESS_MARGIN)
        .withColumn("mean_points", col(TIP_PCT) / col("zone_trips"))
    )


def with_percentiles(trips: DataFrame) -> DataFrame:
    """Add zone and citywide percentiles: the fraction of trips with an equal or lower tip percentage."""
    cdf = col(CUMULATIVE_TRIPS) / col(TOTAL_TRIPS)
    zone_dist = compute_tip_distribution(trips, [ZONE_ID]).select(
        ZONE_ID, TIP_PCT, TRIPS, cdf.alias("zone_percentile")
    )
    city_dist = with_running_totals(zone_dist, TIP_PCT)
    percentiles = materialize(
        city_dist.select(
            ZONE_ID, TIP_PCT, TRIPS, "zone_percentile", cdf.alias("city_percentile")
        )
    )
    return join_skewed(trips, percentiles.drop(TRIPS), percentiles, [ZONE_ID, TIP_PCT])


def compute_borough_histogram(
    trips: DataFrame, zones: DataFrame, top_bin: int = 100
) -> DataFrame:
    """Count each borough's trips in bins one percentage point wide, including empty bins.

    Bin -1 holds all negative percentages, and ``top_bin`` holds all values at or above it.
    """
    by_zone = trips.groupBy(
        ZONE_ID, floor(clip(TIP_PCT, -1, top_bin)).cast("int").alias("bin")
    ).count()
    by_borough = (
        with_zone_names(by_zone, zones)
        .groupBy("borough", "bin")
        .agg(F.sum("count").alias(TRIPS))
    )
    borough_window = Window.partitionBy("borough")
    return (
        by_borough.groupBy("borough")
        .agg(map_from_entries(collect_list(struct("bin", TRIPS))).alias("filled"))
        .select("*", explode(sequence(lit(-1), lit(top_bin))).alias("bin"))
        .select(
            "borough",
            "bin",
            fill_null(try_element_at("filled", "bin"), 0).alias("frequency"),
        )
        .withColumn(
            "cumulative_share",
            F.sum("frequency").over(borough_window.orderBy("bin"))
            / F.sum("frequency").over(borough_window),
        )
    )


def monthly_drift(trips: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``distance`` between each zone's tip percentages in consecutive file months."""
    counts = value_counts(trips, [ZONE_ID, FILE_MONTH])
    # The last day of a short month lies one calendar month before several days of the next.
    next_start = add_months(FILE_MONTH, 1)
    next_end = when(
        last_day(FILE_MONTH) == col(FILE_MONTH), last_day(next_start)
    ).otherwise(next_start)
    current = counts.select(
        ZONE_ID, FILE_MONTH, TIP_PCT, TRIPS, lit(0).alias("previous_trips")
    )
    previous = (
        counts.withColumn("next_month", explode(sequence(next_start, next_end)))
        .filter(add_months("next_month", -1) == col(FILE_MONTH))
        .select(ZONE_ID, "next_month", TIP_PCT, lit(0), TRIPS)
    )
    weights = (TRIPS, "previous_trips")
    cdf, prev_cdf = (
        try_divide(f"{weight}_upto", f"{weight}_total") for weight in weights
    )
    return (
        with_running_totals(
            current.union(previous), TIP_PCT, weights, [ZONE_ID, FILE_MONTH]
        )
        .groupBy(ZONE_ID, FILE_MONTH)
        .agg(
            *(F.sum(weight).alias(weight) for weight in weights),
            F.max(F.abs(cdf - prev_cdf)).alias("distance"),
        )
        .filter(isnotnull("distance"))
    )


def huber_means(trips: DataFrame, limit: float = 10.0) -> DataFrame:
    """Compute each zone's Huber location estimate: the value at which residuals clipped to +/- ``limit`` sum to zero.

    That sum is a non-increasing, piecewise linear function of the estimate, with a breakpoint wherever a
    residual enters or leaves the unclipped range. Running totals over the breakpoints give every segment,
    and therefore the exact root, without iterating.
    """
    counts = value_counts(trips, [ZONE_ID])
    zone_stats = materialize(
        with_running_totals(counts, TIP_PCT, by=[ZONE_ID])
        .groupBy(ZONE_ID)
        .agg(
            F.sum(TRIPS).alias(TRIPS),
            weighted_mean().alias(AVG_PCT),
            interpolated_quantile(0.5).alias("median"),
        )
    )
    counts_with_median = join_lookup(
        counts, zone_stats.select(ZONE_ID, "median"), [ZONE_ID]
    )
    shifts = _find_huber_roots(
        materialize(_compute_huber_breakpoints(counts_with_median, limit)), limit
    )
    huber_mean = col("median") + col("shift")
    return zone_stats.join(shifts, ZONE_ID).select(
        ZONE_ID, TRIPS, AVG_PCT, huber_mean.alias("robust_tip_pct")
    )


def _compute_huber_breakpoints(counts: DataFrame, limit: float) -> DataFrame:
    """Return each ``level``, relative to the zone's median, at which residuals enter or leave the unclipped range.

    ``passed`` counts the trips that enter or leave; ``near`` and ``near_sum`` are the changes in the count
    and summed offset of the unclipped trips.
    """
    # The root is within ``limit`` of the median, so clipping offsets at twice the limit does not affect it,
    # and the breakpoints beyond the limit can be merged.
    offset = clip(col(TIP_PCT) - col("median"), -2 * limit, 2 * limit)
    sign, weight = col("turn"), col(TRIPS)
    return (
        counts.withColumn("turn", explode(lit([1, -1])))
        .groupBy(
            ZONE_ID,
            clip(offset - sign * limit, -1.01 * limit, 1.01 * limit).alias("level"),
        )
        .agg(
            F.sum(weight).alias("passed"),
            F.sum(sign * weight).alias("near"),
            F.sum(sign * weight * offset).alias("near_sum"),
        )
    )


def _find_huber_roots(breakpoints: DataFrame, limit: float) -> DataFrame:
    """Find each zone's ``shift`` from its median: the root of the last segment that starts at or below its root."""
    intercept = limit * (col("passed_total") / 2 - col("passed_upto")) + col(
        "near_sum_upto"
    )
    root = try_divide(intercept, "near_upto")
    last_candidate_root = max_by(root, when(root >= col("level"), col("level")))
    # If all residuals are clipped, with equally many on each side, the roots form an interval around the median.
    is_balanced = (col("near_upto") == 0) & (
        col("passed_upto") * 2 == col("passed_total")
    )
    return (
        with_running_totals(
            breakpoints, "level", ["passed", "near", "near_sum"], [ZONE_ID]
        )
        .groupBy(ZONE_ID)
        .agg(
            when(bool_or(is_balanced), 0.0)
            .otherwise(last_candidate_root)
            .alias("shift")
        )
    )
