"""Ranking job that reads raw trip files and the lookup CSV and publishes the top zones."""

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tipscope.operators.cleaning import normalize_trips, union_all, with_tip_pct
from tipscope.operators.lookup import get_latest_zones
from tipscope.operators.ranking import (
    DEFAULT_TOP_K,
    Weighting,
    aggregate_hourly_stats,
    rank_zones,
    aggregate_tip_stats,
)
from tipscope.schema import FARE, HOUR, TIP, CORE_COLUMNS, ZONE_ID
from tipscope.sources.rankings import FORMATS, publish_ranking
from tipscope.sources.trip_files import scan_layouts
from tipscope.sources.zone_csv import read_zone_lines
from tipscope.workspace import materialize, run_concurrently

# The rankings that each job number publishes.
JOBS = {1: (Weighting.TRIP,), 2: (Weighting.HOUR,), 3: (Weighting.TRIP, Weighting.HOUR)}


@dataclass(frozen=True)
class RankingRun:
    """Published rankings and their run times in seconds. Each run time includes the shared work."""

    rankings: dict[Weighting, DataFrame]
    seconds: dict[Weighting, float]

    def timing_report(self) -> str:
        """Format each ranking's run time, plus the ratio and difference if both were computed."""
        lines = [
            f"by {weighting}: {seconds:.2f} s"
            for weighting, seconds in self.seconds.items()
        ]
        if self.seconds.keys() == set(Weighting):
            by_trip = self.seconds[Weighting.TRIP]
            by_hour = self.seconds[Weighting.HOUR]
            lines += [
                f"ratio: {by_trip / by_hour:.2f}",
                f"difference: {by_trip - by_hour:+.2f} s",
            ]
        return "\n".join(lines)


def load_trips(
    spark: SparkSession,
    *paths: str,
    drop_invalid: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read trip files of any layout into one DataFrame of zone id, hour, fare and tip.

    With ``drop_invalid=False``, negative ids are kept and unparseable ids become -1. The columns in ``keep``
    are passed through as the leading columns.
    """
    layouts = scan_layouts(spark, *paths, columns=(*keep, *CORE_COLUMNS))
    trips = union_all(normalize_trips(layout.trips, drop_invalid) for layout in layouts)
    return trips.select(*keep, ZONE_ID, HOUR, FARE, TIP)


def run_ranking(
    spark: SparkSession,
    trip_paths: str | Sequence[str],
    lookup_path: str,
    output_prefix: str,
    job: int = 3,
    *,
    k: int = DEFAULT_TOP_K,
    drop_invalid: bool = True,
    formats: Sequence[str] = FORMATS,
) -> RankingRun:
    """Publish the top zones weighted by trip (job 1), by hour (job 2) or both (job 3), scanning the trips once.

    Each ranking is fully materialized before its previous output is overwritten.
    """
    if job not in JOBS:
        raise ValueError(
            f"Unknown job {job!r}: use 1 (by trip), 2 (by hour) or 3 (both)"
        )
    weightings = JOBS[job]
    start_time = time.perf_counter()
    paths = [trip_paths] if isinstance(trip_paths, str) else trip_paths
    trips, zones = run_concurrently(
        spark,
        [
            lambda: with_tip_pct(load_trips(spark, *paths, drop_invalid=drop_invalid)),
            lambda: materialize(get_latest_zones(read_zone_lines(spark, lookup_path))),
        ],
    )
    # Trip weighting does not use the hour, so running it alone avoids reading the pickup time column.
    stats = (
        aggregate_hourly_stats(trips)
        if Weighting.HOUR in weightings
        else aggregate_tip_stats(trips, ZONE_ID)
    )
    if len(weightings) > 1:
        stats = materialize(stats)
    shared_seconds = time.perf_counter() - start_time

    rankings, seconds = {}, {}
    for weighting in weightings:
        start_time = time.perf_counter()
        rankings[weighting] = materialize(rank_zones(stats, zones, weighting, k))
        publish_ranking(rankings[weighting], output_prefix, weighting, formats)
        seconds[weighting] = shared_seconds + time.perf_counter() - start_time
    return RankingRun(rankings, seconds)
