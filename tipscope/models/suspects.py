"""Score trips for anomalies that suggest meter or data entry errors.

Four readings are each compared within a peer group: distance by route, duration by distance and
daypart, fare by distance and rate code, and tip by fare. Baselines use medians and quartiles on a
logarithmic scale, which makes them robust to the outliers being detected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    percentile,
    posexplode_outer,
    rint,
    struct,
    timestamp_diff,
    when,
    xxhash64,
)

from tipscope.functions.numbers import clip, magnitude_bucket, fill_null
from tipscope.models.features import daypart, fare_band
from tipscope.operators.cleaning import with_pickup_hour
from tipscope.operators.joins import join_lookup, estimate_size_bytes
from tipscope.schema import (
    DISTANCE,
    DROPOFF_TIME,
    DROPOFF_ID,
    FARE,
    MISSING,
    PICKUP_TIME,
    RATE_CODE,
    TIP,
    TRIPS,
    ZONE_ID,
)
from tipscope.workspace import materialize

# Readings are binned in steps of 2%. Within the default range, a group has at most 1,501 bins.
BIN_WIDTH = 0.02
MAX_READING = 15.0
# Groups with fewer trips fall back to the global baseline.
MIN_GROUP_SIZE = 12
# Lower bound on the spread. Without it, a flat fare would give every other fare an infinite z-score.
MIN_SPREAD = 0.2
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
ANOMALY_THRESHOLD = 6.0


@dataclass(frozen=True)
class _AnomalyCheck:
    name: str
    value: Column
    peers: tuple[Column | str, ...]

    def reading(self, limit: float) -> Column:
        # Unlike a logarithm, asinh accepts zero and negative values. NaN is clipped to the upper limit.
        return when(self.value.isNotNull(), clip(asinh(self.value), -limit, limit))

    def group(self) -> Column:
        return xxhash64(*(fill_null(key, MISSING).cast("double") for key in self.peers))


def _build_checks() -> list[_AnomalyCheck]:
    distance_bucket = when(isnotnull(DISTANCE), magnitude_bucket(DISTANCE, 8))
    return [
        # Use tenths of a mile so that the scale is still logarithmic for the shortest rides.
        _AnomalyCheck("distance", col(DISTANCE) * 10, (ZONE_ID, DROPOFF_ID)),
        _AnomalyCheck(
            "duration",
            timestamp_diff("SECOND", PICKUP_TIME, DROPOFF_TIME) / 60,
            (distance_bucket, daypart()),
        ),
        _AnomalyCheck("fare", col(FARE), (distance_bucket, RATE_CODE)),
        # Exclude zero tips: they are normal and say nothing about the size of nonzero tips.
        _AnomalyCheck("tip", nullif(TIP, lit(0.0)), (fare_band(),)),
    ]


def fit_baselines(trips: DataFrame, max_reading: float = MAX_READING) -> DataFrame:
    """Compute the ``centre`` and ``spread`` per ``check`` and peer ``group`` in one scan of raw trips.

    Rows with a null group hold each check's global baseline. Readings are log-scaled and clipped to plus or
    minus ``max_reading``; the default corresponds to a raw value of 1.6 million.
    """
    checks = _build_checks()
    readings = array(
        *(
            struct(
                check.group().alias("group"), check.reading(max_reading).alias("exact")
            )
            for check in checks
        )
    )
    histogram = (
        with_pickup_hour(trips)
        .select(posexplode_outer(readings).alias("index", "found"))
        .groupBy(
            "index",
            "found.group",
            (rint(col("found.exact") / BIN_WIDTH) * BIN_WIDTH).alias("reading"),
        )
        .agg(count("found.exact").alias(TRIPS))
        .withColumn("check", lit([check.name for check in checks])[col("index")])
    )
    quartiles = percentile("reading", [0.25, 0.5, 0.75], col(TRIPS))
    return materialize(
        histogram.groupingSets([["check", "group"], ["check"]], "check", "group")
        .agg(
            F.sum(TRIPS).alias(TRIPS),
            quartiles[1].alias("centre"),
            greatest((quartiles[2] - quartiles[0]) / NORMAL_IQR, lit(MIN_SPREAD)).alias(
                "spread"
            ),
        )
        .filter(isnull("group") | (col(TRIPS) >= MIN_GROUP_SIZE))
    )


def with_anomaly_scores(
    trips: DataFrame,
    baselines: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    max_reading: float = MAX_READING,
) -> DataFrame:
    """Add each ``<check>_z``, the largest absolute one as ``score``, its check as ``reason``, and a ``suspect`` flag.

    Z-scores are in standard deviations from the baseline. A missing reading has a null z-score and is ignored.
    """
    global_baselines = {
        row["check"]: row for row in baselines.filter(isnull("group")).collect()
    }
    size_bytes = estimate_size_bytes(baselines)
    scored, abs_z_scores = with_pickup_hour(trips), {}
    for check in _build_checks():
        lookup = baselines.filter(col("check") == check.name).select(
            "group", "centre", "spread"
        )
        fallback = global_baselines.get(check.name, {"centre": None, "spread": None})
        centre, spread = (
            coalesce(name, lit(fallback[name])) for name in ("centre", "spread")
        )
        scored = join_lookup(
            scored.withColumn("group", check.group()),
            lookup,
            ["group"],
            known_bytes=size_bytes,
        )
        z_score = (check.reading(max_reading) - centre) / spread
        scored = scored.withColumn(f"{check.name}_z", z_score).drop(*lookup.columns)
        abs_z_scores[check.name] = F.abs(f"{check.name}_z")

    score = col("score")
    return scored.withColumn(
        "score", greatest(lit(0.0), *abs_z_scores.values())
    ).select(
        *trips.columns,
        *(f"{name}_z" for name in abs_z_scores),
        score,
        coalesce(
            *(when(abs_z == score, name) for name, abs_z in abs_z_scores.items())
        ).alias("reason"),
        (score > threshold).alias("suspect"),
    )
