"""Cluster zones by their hourly share of tipped trips.

Uses k-means initialized from quantile groups of the overall tipped share. Spark ML's ``KMeans`` does not accept
initial centroids. This implementation needs no seed and never fits worse than the quantile split.
"""

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    map_from_entries,
    struct,
    transform,
    xxhash64,
)

from tipscope.operators.cumulative import with_running_totals
from tipscope.schema import HOUR, HOURS_OF_DAY, TIP_PCT, TRIPS, ZONE_ID
from tipscope.workspace import materialize

ZONES_PER_TASK = 20_000
MAX_STEPS = 1_000
# Squared distances between profiles below this threshold are floating-point noise.
PROFILE_DISTANCE_TOLERANCE = 1e-24


def build_tipping_profiles(trips: DataFrame) -> DataFrame:
    """Return each zone's overall ``tipped_share`` and a ``profile`` of that share for hours 0 to 23.

    Expects trips with a pickup time. Hours without trips default to the zone's overall share.
    """
    hourly_share = col("tipped") / col(TRIPS)
    return (
        trips.groupBy(ZONE_ID, HOUR)
        .agg(count_if(col(TIP_PCT) > 0).alias("tipped"), count("*").alias(TRIPS))
        .groupBy(ZONE_ID)
        .agg(
            (F.sum("tipped") / F.sum(TRIPS)).alias("tipped_share"),
            map_from_entries(collect_list(struct(HOUR, hourly_share))).alias("hours"),
        )
        .withColumn(
            "profile",
            transform(
                lit(list(HOURS_OF_DAY)),
                lambda hour: coalesce(col("hours")[hour], "tipped_share"),
            ),
        )
        .drop("hours")
    )


def cluster_profiles(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Assign each row from ``build_tipping_profiles`` to the ``cluster`` (0 to ``k - 1``) with the nearest centroid.

    All ``k`` clusters are used unless there are fewer distinct profiles.
    """
    profiles = materialize(profiles)
    zone_count = profiles.count()
    if zone_count == 0:
        return profiles.select(ZONE_ID, "profile", lit(0).alias("cluster"))
    profiles = profiles.coalesce(math.ceil(zone_count / ZONES_PER_TASK))
    agg_exprs = (
        expr(
            f"array({', '.join(f'avg(profile[{hour}])' for hour in HOURS_OF_DAY)})"
        ).alias("centre"),
        bit_xor(xxhash64(ZONE_ID)).alias("members"),
    )

    assignments = _assign_quantile_groups(profiles, zone_count, k)
    member_hashes = None
    for _ in range(MAX_STEPS):
        clusters = sorted(assignments.groupBy("cluster").agg(*agg_exprs).collect())
        centroids = [cluster.centre for cluster in clusters]
        if len(centroids) < k:
            centroids += _find_farthest_profile(profiles, centroids)
        member_hashes, previous_hashes = [
            cluster.members for cluster in clusters
        ], member_hashes
        if member_hashes == previous_hashes and len(centroids) == len(clusters):
            return assignments.select(ZONE_ID, "profile", "cluster")
        assignments = _assign_nearest_centroid(profiles, centroids)
    raise RuntimeError(f"Clusters did not settle in {MAX_STEPS} steps")


def _assign_quantile_groups(profiles: DataFrame, zone_count: int, k: int) -> DataFrame:
    """Split the zones into ``k`` equal groups by ascending tipped share. Earlier groups take the remainder."""
    size, remainder = divmod(zone_count, k)
    ends = [group * size + min(group, remainder) for group in range(1, k + 1)]
    ranked = with_running_totals(
        profiles.withColumn("zones", lit(1)), "tipped_share", ["zones"], ties=[ZONE_ID]
    )
    return ranked.withColumn(
        "cluster", F.size(F.filter(lit(ends), lambda end: end < col("zones_upto")))
    )


def _assign_nearest_centroid(
    profiles: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    # Pass the centroids as one constant-folded literal so that new values do not trigger new code generation.
    distances = expr(
        f"""transform(from_json('{json.dumps(centroids)}', 'array<array<double>>'), centre ->
                aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, term) -> sum + term))"""
    )
    return profiles.withColumn("distances", distances).selectExpr(
        ZONE_ID,
        "profile",
        "array_min(distances) AS distance",
        "int(array_position(distances, array_min(distances)) - 1) AS cluster",
    )


def _find_farthest_profile(
    profiles: DataFrame, centroids: list[list[float]]
) -> list[list[float]]:
    """Return the profile farthest from its centroid to reseed an empty cluster, or ``[]`` if all match a centroid."""
    candidates = _assign_nearest_centroid(profiles, centroids).filter(
        col("distance") > PROFILE_DISTANCE_TOLERANCE
    )
    return [
        row.profile for row in candidates.orderBy(desc("distance"), ZONE_ID).take(1)
    ]
