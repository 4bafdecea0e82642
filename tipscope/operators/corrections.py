"""Handle duplicate trips, reversals and reissued files.

Trips have no primary key, so they are matched by value. Matching uses grouping, which treats nulls and NaN as
equal to themselves and avoids pairing individual rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
    xxhash64,
)

from tipscope.functions.numbers import is_finite, fill_null
from tipscope.operators.joins import join_lookup, semi_join, estimate_size_bytes
from tipscope.schema import (
    AVG_PCT,
    DELIVERY_COLUMNS,
    DROPOFF_TIME,
    DROPOFF_ID,
    FARE,
    PICKUP_TIME,
    SOURCE_FILE,
    SUM_PCT,
    TIP,
    TIP_PCT,
    TRIPS,
    VENDOR,
    ZONE_ID,
)
from tipscope.sizing import get_task_count
from tipscope.workspace import materialize

# Columns that match between a reversal and the trip it cancels.
RIDE_KEY_COLUMNS = (PICKUP_TIME, DROPOFF_TIME, ZONE_ID, DROPOFF_ID, VENDOR)


def get_dedup_keys(trips: DataFrame) -> list[str]:
    """Return the deduplication key columns. Pickup time comes first because it decides most comparisons."""
    return [
        PICKUP_TIME,
        *(
            name
            for name in trips.columns
            if name not in (PICKUP_TIME, *DELIVERY_COLUMNS)
        ),
    ]


def trip_hash(trips: DataFrame) -> Column:
    """Hash the deduplication keys. Duplicates share a hash, and distinct trips rarely collide."""
    return xxhash64(*get_dedup_keys(trips))


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate trips, keeping the earliest delivery of each and counting its occurrences in ``copies``.

    Deliveries are first assigned ordered ids from a scan of their two columns: Spark uses hash aggregation for
    the minimum of a number, but would sort every trip for the minimum of a string.

    Nearly all trips are distinct, so a task holds nearly every row it aggregates. The same scan therefore counts
    the trips, so that they can be repartitioned across enough tasks before aggregation.
    """
    delivery_cols = list(DELIVERY_COLUMNS)
    sorted_counts = (
        trips.groupBy(*delivery_cols)
        .agg(count("*").alias(TRIPS))
        .orderBy(*delivery_cols)
    )
    indexed_counts = materialize(
        sorted_counts.withColumn("_delivery", monotonically_increasing_id())
    )
    num_partitions = get_task_count(
        trips.sparkSession, indexed_counts.agg(F.sum(TRIPS)).first()[0] or 0
    )
    deliveries = indexed_counts.drop(TRIPS)
    size_bytes = estimate_size_bytes(deliveries)
    # Spark does not reuse a partitioning on floating-point columns, so include them through the hash.
    deduplicated = (
        join_lookup(trips, deliveries, delivery_cols, known_bytes=size_bytes)
        .repartition(num_partitions, PICKUP_TIME, trip_hash(trips))
        .groupBy(*get_dedup_keys(trips), trip_hash(trips).alias("_hash"))
        .agg(F.min("_delivery").alias("_delivery"), count("*").alias("copies"))
    )
    return join_lookup(
        deduplicated, deliveries, ["_delivery"], known_bytes=size_bytes
    ).select(*trips.columns, "copies")


def filter_new_trips(trips: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``trips`` not in ``existing``, using a null-safe anti join on the deduplication keys."""
    join_conditions = [
        col(f"new.{name}").eqNullSafe(col(f"old.{name}"))
        for name in get_dedup_keys(trips)
    ]
    return trips.alias("new").join(existing.alias("old"), join_conditions, "left_anti")


def compute_means_net_of_reversals(trips: DataFrame) -> DataFrame:
    """Compute zone means over finite prepared trips, before and after removing matched charge-reversal pairs."""
    sums = _compute_net_sums(_with_charge(trips), counted=lit(True))
    return sums.select(
        ZONE_ID,
        TRIPS,
        "pairs",
        "unpaired_reversals",
        (col(SUM_PCT) / col(TRIPS)).alias(AVG_PCT),
        try_divide("net_sum_pct", "net_trips").alias("net_tip_pct"),
    )


def compute_corrected_sums(trips: DataFrame) -> DataFrame:
    """Aggregate one schema's prepared trips by zone: ``raw_trips`` and ``raw_sum_pct`` over ``delivered`` rows,
    and ``net_trips`` and ``net_sum_pct`` over distinct, finite, unreversed ``current`` rows.

    Duplicates and reversals both match on the ride keys and charge, so one shuffle serves both aggregations.
    """
    keyed = _with_charge(trips)
    deduplicated = (
        keyed.repartition(*_get_reversal_keys(keyed))
        .groupBy(*get_dedup_keys(keyed.drop("delivered", "current")))
        .agg(count_if("delivered").alias("copies"), bool_or("current").alias("current"))
    )
    raw_pct = when(col("copies") > 0, col("copies") * col(TIP_PCT))
    sums = _compute_net_sums(
        deduplicated,
        col("current") & is_finite(TIP_PCT),
        raw_trips=col("copies"),
        raw_sum_pct=raw_pct,
    )
    return sums.select(ZONE_ID, "raw_trips", "raw_sum_pct", "net_trips", "net_sum_pct")


def _is_reversal() -> Column:
    return fill_null(col(FARE) < 0, False)


def _with_charge(trips: DataFrame) -> DataFrame:
    """Add ``_fare`` and ``_tip``, negated for reversals to match the original charge, and their hash ``_charge``."""
    sign = when(_is_reversal(), -1.0).otherwise(1.0)
    normalized = trips.withColumns(
        {"_fare": sign * col(FARE), "_tip": sign * fill_null(TIP, 0.0)}
    )
    # Spark does not reuse a partitioning on floating-point columns, so partition on a hash of the amounts.
    return normalized.withColumn("_charge", F.hash("_fare", "_tip"))


def _get_reversal_keys(trips: DataFrame) -> list[str]:
    return [*(name for name in RIDE_KEY_COLUMNS if name in trips.columns), "_charge"]


def _compute_net_sums(
    trips: DataFrame, counted: Column, **extra_sums: Column
) -> DataFrame:
    """Sum the ``counted`` rows per zone, with and without charge-reversal pairs, and add any ``extra_sums``."""
    charges = col("charges")
    reversals = col("reversals")
    row_count = charges + reversals
    pair_count = least(charges, reversals)
    # Within a group, any reversal can cancel any charge: charges share a tip percentage, and a reversal's is 0.
    groups = trips.groupBy(*_get_reversal_keys(trips), "_fare", "_tip").agg(
        count_if(counted & ~_is_reversal()).alias("charges"),
        count_if(counted & _is_reversal()).alias("reversals"),
        F.sum(when(counted, col(TIP_PCT))).alias(SUM_PCT),
        *(F.sum(value).alias(name) for name, value in extra_sums.items()),
    )
    return groups.groupBy(ZONE_ID).agg(
        F.sum(row_count).alias(TRIPS),
        F.sum(pair_count).alias("pairs"),
        F.sum(reversals - pair_count).alias("unpaired_reversals"),
        F.sum(row_count - 2 * pair_count).alias("net_trips"),
        F.sum(
            col(SUM_PCT) * ((charges - pair_count) / greatest(charges, lit(1)))
        ).alias("net_sum_pct"),
        *(F.sum(name).alias(name) for name in (SUM_PCT, *extra_sums)),
    )


def flag_file_versions(
    stored: DataFrame, reissued: DataFrame | None = None
) -> DataFrame:
    """Union both tables and add version flags. ``delivered`` is true for ``stored`` rows, and ``current`` is true
    unless the row's file is superseded by one in ``reissued``.
    """
    stored = stored.withColumn("delivered", lit(True))
    if reissued is None:
        return stored.withColumn("current", lit(True))
    superseded_files = materialize(
        reissued.select(SOURCE_FILE, lit(False).alias("current")).distinct()
    )
    flagged = join_lookup(stored, superseded_files, [SOURCE_FILE]).withColumn(
        "current", isnull("current")
    )
    return flagged.unionByName(
        reissued.withColumns({"delivered": lit(False), "current": lit(True)})
    )


def diff_file_versions(stored: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return records whose occurrence count changed in the reissued files, with ``old_copies`` and ``new_copies``."""
    previous = semi_join(stored, reissued, SOURCE_FILE).withColumn("_new", lit(False))
    return (
        previous.unionByName(reissued.withColumn("_new", lit(True)))
        .groupBy(*stored.columns)
        .agg(
            count_if(~col("_new")).alias("old_copies"),
            count_if("_new").alias("new_copies"),
        )
        .filter(col("old_copies") != col("new_copies"))
    )
