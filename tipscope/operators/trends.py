"""Daily and monthly tipping trends. All transformations expect trips with a pickup date.

Windows run over each zone's daily or monthly aggregates, so their size is bounded by the date range, not trip volume.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    isnan,
    lag,
    min_by,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from tipscope.functions.times import month_start
from tipscope.operators.ranking import (
    POSITION,
    DEFAULT_TOP_K,
    aggregate_tip_stats,
    get_top_k_per_group,
    with_position,
)
from tipscope.schema import AVG_PCT, DATE, MONTH, SUM_PCT, TRIPS, ZONE_ID

# A baseline standard deviation below this is floating-point noise, so the baseline is treated as constant.
MIN_BASELINE_SD = 1e-6


def aggregate_daily_stats(trips: DataFrame) -> DataFrame:
    """Aggregate tip statistics by zone and pickup date (see ``aggregate_tip_stats``)."""
    return aggregate_tip_stats(trips, ZONE_ID, DATE)


def _zone_date_window() -> WindowSpec:
    return Window.partitionBy(ZONE_ID).orderBy(unix_date(DATE))


def get_monthly_top_zones(trips: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` zones per month, with their rank and mean from the previous calendar month."""
    ranked = with_position(
        aggregate_tip_stats(trips, month_start(DATE).alias(MONTH), ZONE_ID), by=[MONTH]
    )
    ranked = ranked.withColumn(POSITION, col(POSITION).cast("int"))
    prev_row = lag(struct(MONTH, POSITION, AVG_PCT)).over(
        Window.partitionBy(ZONE_ID).orderBy(MONTH)
    )
    prev_month = when(prev_row[MONTH] == add_months(MONTH, -1), prev_row)
    return ranked.withColumns(
        {
            "previous_position": prev_month[POSITION],
            "previous_tip_pct": prev_month[AVG_PCT],
        }
    ).filter(col(POSITION) <= k)


def compute_top_k_streaks(trips: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Compute each zone's number of days in the daily top ``k``, streak count and longest streak."""
    daily_top_k = get_top_k_per_group(aggregate_daily_stats(trips), [DATE], k)
    # Gaps and islands: date minus row number is constant across consecutive dates.
    streak_id = unix_date(DATE) - row_number().over(_zone_date_window())
    return (
        daily_top_k.withColumn("streak", streak_id)
        .groupBy(ZONE_ID, "streak")
        .agg(count("*").alias("days"), F.min(DATE).alias("start"))
        .groupBy(ZONE_ID)
        .agg(
            F.sum("days").alias("days_listed"),
            count("*").alias("streaks"),
            F.max("days").alias("longest_days"),
            min_by("start", struct(-col("days"), "start")).alias("longest_start"),
        )
    )


def compute_rolling_means(trips: DataFrame) -> DataFrame:
    """Compute the daily, trailing seven-day and cumulative trip-weighted means per zone and date."""
    week_window = _zone_date_window().rangeBetween(-6, Window.currentRow)
    cumulative_window = _zone_date_window().rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return aggregate_daily_stats(trips).select(
        ZONE_ID,
        DATE,
        TRIPS,
        AVG_PCT,
        F.sum(TRIPS).over(week_window).alias("week_trips"),
        (F.sum(SUM_PCT).over(week_window) / F.sum(TRIPS).over(week_window)).alias(
            "week_tip_pct"
        ),
        (
            F.sum(SUM_PCT).over(cumulative_window)
            / F.sum(TRIPS).over(cumulative_window)
        ).alias("running_tip_pct"),
    )


def detect_daily_anomalies(
    trips: DataFrame,
    baseline_days: int = 28,
    min_days: int = 14,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return days whose mean has an absolute z-score above ``z_threshold`` against the zone's trailing daily means."""
    baseline_window = _zone_date_window().rangeBetween(-baseline_days, -1)
    return (
        aggregate_daily_stats(trips)
        .withColumns(
            {
                "days": count("*").over(baseline_window),
                "baseline_pct": avg(AVG_PCT).over(baseline_window),
                "baseline_sd": stddev_samp(AVG_PCT).over(baseline_window),
            }
        )
        .withColumn("z", try_divide(col(AVG_PCT) - col("baseline_pct"), "baseline_sd"))
        .filter((col("days") >= min_days) & (col("baseline_sd") > MIN_BASELINE_SD))
        .filter((F.abs("z") > z_threshold) & ~isnan("z"))
        .select(ZONE_ID, DATE, TRIPS, AVG_PCT, "baseline_pct", "baseline_sd", "z")
    )
