"""Data quality checks that surface bad data the rankings would silently drop or include. Inputs are raw trips."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    last_day,
    lit,
    median,
    sequence,
    sort_array,
    weekday,
    when,
)

from tipscope.functions.numbers import is_finite, fill_null
from tipscope.functions.times import calendar_date, month_index, month_start
from tipscope.operators.cleaning import union_all, with_pickup_hour, zone_id_of
from tipscope.schema import (
    CHARGE_COLUMNS,
    DATE,
    FARE,
    FILE_MONTH,
    HOUR,
    MISSING,
    PICKUP_TIME,
    RECENT_CHARGE_COLUMNS,
    SOURCE_FILE,
    TIP,
    TOTAL_AMOUNT,
    TRIPS,
    VENDOR,
    ZONE_ID,
)
from tipscope.workspace import materialize

VERDICT = "verdict"
ACCEPTED = "ok"
# Maps each input column to the file profile column that reports its source data type.
TYPE_COLUMNS = {
    ZONE_ID: "id_type",
    PICKUP_TIME: "time_type",
    FARE: "fare_type",
    TIP: "tip_type",
}


def with_verdict(trips: DataFrame) -> DataFrame:
    """Add ``verdict``: the first validation rule that the row fails, or 'ok'."""
    verdict = (
        when(fill_null(zone_id_of(trips), MISSING) < 0, "bad_location")
        .when(isnull(PICKUP_TIME), "no_time")
        .when(~is_finite(FARE) | (col(FARE) <= 0), "bad_fare")
        .when(~is_finite(TIP) | (col(TIP) < 0), "bad_tip")
        .otherwise(ACCEPTED)
    )
    return trips.withColumn(VERDICT, verdict)


def shares(
    df: DataFrame, group_col: str, category_col: str, count_col: str
) -> DataFrame:
    """Count rows per group and low-cardinality category as ``count_col``, with each category's ``share`` of its group."""
    counts = df.groupBy(group_col, category_col).agg(count("*").alias(count_col))
    return counts.withColumn(
        "share", col(count_col) / F.sum(count_col).over(Window.partitionBy(group_col))
    )


def label_hours_with_layout(trips: DataFrame, layout: str) -> DataFrame:
    """Return each trip's pickup hour, labeled with the ``layout`` name."""
    return with_pickup_hour(trips).select(lit(layout).alias("layout"), HOUR)


def profile_raw_zone_ids(trips: DataFrame) -> DataFrame:
    """Return each distinct raw zone id with its parsed value, whether the rankings keep it, and its trip count."""
    raw_id_counts = trips.groupBy(col(ZONE_ID).alias("raw_id")).agg(
        count("*").alias(TRIPS)
    )
    zone_id = fill_null(zone_id_of(raw_id_counts, "raw_id"), MISSING)
    return raw_id_counts.select(
        "raw_id", zone_id.alias(ZONE_ID), (zone_id >= 0).alias("kept"), TRIPS
    )


def summarize_total_mismatches(
    *layouts: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Reconcile totals against the sum of fare, tip and charges, and summarize the mismatches per file and vendor.

    Each layout is checked using the charge columns in its schema, with null components treated as 0. Rows with a
    null total or a non-finite amount are counted as unchecked.
    """
    difference = col("excess")
    mismatch = when(is_finite(difference) & (F.abs(difference) > tolerance), difference)
    return (
        union_all(map(_compute_total_differences, layouts))
        .groupBy(SOURCE_FILE, VENDOR)
        .agg(
            count("*").alias("row_count"),
            count_if(~is_finite(difference)).alias("unchecked_rows"),
            count(mismatch).alias("mismatched_rows"),
            fill_null(F.sum(mismatch), 0.0).alias("net_excess"),
            F.max(F.abs(mismatch)).alias("largest_mismatch"),
        )
    )


def _compute_total_differences(trips: DataFrame) -> DataFrame:
    amount_cols = [
        name
        for name in (FARE, TIP, *CHARGE_COLUMNS, *RECENT_CHARGE_COLUMNS)
        if name in trips.columns
    ]
    difference = col(TOTAL_AMOUNT) - sum(fill_null(name, 0.0) for name in amount_cols)
    return trips.select(
        SOURCE_FILE,
        fill_null(VENDOR, MISSING).cast("bigint").alias(VENDOR),
        difference.alias("excess"),
    )


def compute_daily_coverage(*layouts: DataFrame, factor: float = 1.5) -> DataFrame:
    """Count trips for every date from the first file month to the last, ignoring trips outside their file month.

    The ``status`` is 'missing' for dates with no trips, as in a month with no file, and 'thin' or 'heavy' if the
    count is off by more than ``factor`` from ``usual_trips``, the median for that weekday in that month.
    """
    daily_counts = materialize(
        union_all(map(_select_in_month_dates, layouts))
        .groupBy(FILE_MONTH, DATE)
        .count()
    )
    month_span = month_index(F.max(FILE_MONTH)) - month_index(F.min(FILE_MONTH))
    date_spine = (
        daily_counts.agg(
            F.min(FILE_MONTH).alias("first"),
            sequence(lit(0), month_span).alias("steps"),
        )
        .select("first", explode("steps").alias("step"))
        .select(add_months("first", "step").alias(FILE_MONTH))
        .withColumn(DATE, explode(sequence(FILE_MONTH, last_day(FILE_MONTH))))
    )
    actual = col(TRIPS)
    expected = col("usual_trips")
    status = (
        when(actual == 0, "missing")
        .when(actual < expected / factor, "thin")
        .when(actual > expected * factor, "heavy")
    )
    return (
        date_spine.join(daily_counts, [FILE_MONTH, DATE], "left")
        .select(FILE_MONTH, DATE, fill_null("count", 0).alias(TRIPS))
        .withColumn(
            "usual_trips",
            median(TRIPS).over(Window.partitionBy(FILE_MONTH, weekday(DATE))),
        )
        .withColumn("status", status.otherwise("usual"))
    )


def _select_in_month_dates(trips: DataFrame) -> DataFrame:
    """Select each trip's file month and pickup date. The date is null if it falls outside that month."""
    day = calendar_date(col(PICKUP_TIME), trips.schema[PICKUP_TIME].dataType)
    month = month_start(FILE_MONTH)
    return trips.select(
        month.alias(FILE_MONTH), when(month_start(day) == month, day).alias(DATE)
    )


def profile_files(layouts: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Profile each layout and source file: total and dropped rows, zones, nulls, min/max amounts and data types.

    ``layouts`` pairs each layout name with trips in their source schema. Pre-aggregating by zone gives the
    distinct zone count without shuffling individual trips.
    """
    by_zone = union_all(
        _profile_zones(trips).withColumn("layout", lit(name)) for name, trips in layouts
    )
    return by_zone.groupBy("layout", SOURCE_FILE).agg(
        F.sum("row_count").alias("row_count"),
        F.sum(when(isnull(ZONE_ID), col("row_count")).otherwise(0)).alias(
            "dropped_rows"
        ),
        count_distinct(ZONE_ID).alias("zone_count"),
        *(
            F.sum(name).alias(name)
            for name in ("null_times", "null_fares", "null_tips")
        ),
        F.min("min_fare").alias("min_fare"),
        *(F.max(name).alias(name) for name in ("max_fare", "max_tip")),
        *(
            array_join(sort_array(collect_set(name)), ", ").alias(name)
            for name in TYPE_COLUMNS.values()
        ),
    )


def _profile_zones(trips: DataFrame) -> DataFrame:
    fare, tip = (col(name).try_cast("double") for name in (FARE, TIP))
    finite_fare, finite_tip = (
        when(is_finite(amount), amount) for amount in (fare, tip)
    )
    by_raw_id = trips.groupBy(SOURCE_FILE, ZONE_ID).agg(
        count("*").alias("row_count"),
        count_if(isnull(PICKUP_TIME)).alias("null_times"),
        count_if(isnull(FARE)).alias("null_fares"),
        count_if(isnull(TIP)).alias("null_tips"),
        F.min(finite_fare).alias("min_fare"),
        F.max(finite_fare).alias("max_fare"),
        F.max(finite_tip).alias("max_tip"),
    )
    zone_id = zone_id_of(trips)
    types = {
        type_col: lit(trips.schema[name].dataType.simpleString())
        for name, type_col in TYPE_COLUMNS.items()
    }
    return by_raw_id.withColumns({ZONE_ID: when(zone_id >= 0, zone_id), **types})
