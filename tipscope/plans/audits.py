"""Audit queries for ranking reliability and source data quality."""

from pyspark.sql import DataFrame, SparkSession

from tipscope.functions.numbers import is_finite
from tipscope.jobs.rank import load_trips
from tipscope.operators import audits, evaluation, quality
from tipscope.operators.cleaning import get_finite_trips, with_tip_pct
from tipscope.operators.corrections import flag_file_versions
from tipscope.operators.lookup import with_zone_names
from tipscope.schema import FILE_MONTH, TIP_PCT
from tipscope.sources.dataset import TRIP_LAYOUTS, read_table, get_trip_paths


def weighting_gap_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each hour's contribution to the gap between a zone's hour-weighted and trip-weighted means."""
    return audits.decompose_weighting_gaps(
        get_finite_trips(read_table(spark, folder, "trips"))
    )


def zone_rank_fragility(spark: SparkSession, folder: str) -> DataFrame:
    """Measure rank sensitivity by re-ranking zones after excluding each zone's trip with the highest tip percent."""
    ranked = audits.compute_rank_sensitivity(
        get_finite_trips(read_table(spark, folder, "trips"))
    )
    return with_zone_names(ranked, read_table(spark, folder, "zones"))


def corrected_zone_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Compare raw zone ranks with ranks after applying reissued files, deduplicating and netting out reversals."""
    reissues = {"trips": read_table(spark, folder, "trips_reissued")}
    layout_dfs = (
        flag_file_versions(read_table(spark, folder, name), reissues.get(name))
        for name in TRIP_LAYOUTS
    )
    return with_zone_names(
        audits.compute_corrected_ranking(layout_dfs), read_table(spark, folder, "zones")
    )


def reconcile_trip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips per file and vendor whose total does not match the sum of fare, charges and tip."""
    # The older layouts have no vendor or charge columns, so their totals cannot be reconciled.
    return quality.summarize_total_mismatches(
        *(read_table(spark, folder, name) for name in ("trips", "trips_recent"))
    )


def delivery_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Check each delivery month for missing days and for trip counts that are unusual for the weekday."""
    return quality.compute_daily_coverage(
        *(read_table(spark, folder, name) for name in TRIP_LAYOUTS)
    )


def backtest_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Run a monthly walk-forward backtest comparing tips in the top 20 zones from prior months with all other zones."""
    return evaluation.evaluate_rankings_walk_forward(
        _load_all_finite_trips(spark, folder, FILE_MONTH)
    )


def tip_variance_explained(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of tipping variance explained by pickup zone, hour of day, and both combined."""
    return evaluation.compute_explained_variance(_load_all_finite_trips(spark, folder))


def _load_all_finite_trips(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    return with_tip_pct(load_trips(spark, *get_trip_paths(folder), keep=keep)).filter(
        is_finite(TIP_PCT)
    )
