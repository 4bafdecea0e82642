"""Per-zone mixture model of card tipping habits.

A passenger leaves no tip, selects a preset percentage of the bill, tips a whole amount, rounds the total to
a whole amount, or tips an arbitrary amount. Presets are inferred from the data. One tip can match several
habits (2.00 on a bill of 10.00 matches four), so the mixture is estimated by expectation maximisation (EM).
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log2,
    rint,
    when,
)

from tipscope.functions.numbers import clip
from tipscope.models.features import pre_tip_total
from tipscope.schema import TIP, TRIPS, ZONE_ID
from tipscope.workspace import materialize

CENTS = 100
MAX_PRESET = 100
# A percentage is a preset if the tips matching it to the cent reach these minimums:
# lift over chance, share of tipped trips, and trip count.
PRESET_LIFT = 3.0
PRESET_SHARE = 0.005
PRESET_TRIPS = 10
# Prior weight of the citywide mixture in each zone, in trips.
CITY_STRENGTH = 20.0
# EM has converged when every share changes by less than this tolerance. Exceeding MAX_STEPS raises an error.
SETTLED = 1e-10
MAX_STEPS = 1_000_000


def estimate_habit_mixture(trips: DataFrame, max_preset: int = MAX_PRESET) -> DataFrame:
    """Return the zone's trip count, ``share`` and ``city_share`` for each zone and ``habit``.

    Expects card trips. Candidate presets are the integer percentages up to ``max_preset``.
    """
    feature_counts = materialize(_evidence(trips, max_preset))
    likelihoods = _habit_likelihoods(_find_presets(feature_counts, max_preset))
    habits = list(likelihoods)
    patterns = feature_counts.withColumn("likelihoods", array(*likelihoods.values()))

    def fit_mixture(pattern_counts: pd.DataFrame, prior: np.ndarray) -> np.ndarray:
        likelihood = np.array(
            pattern_counts["likelihoods"].tolist(), dtype=float
        ).reshape(-1, len(habits))
        weights = pattern_counts[TRIPS].to_numpy(dtype=float)
        shares = prior / prior.sum()
        for _ in range(MAX_STEPS):
            shares, previous_shares = (
                shares * ((weights / (likelihood @ shares)) @ likelihood) + prior
            ) / (weights.sum() + prior.sum()), shares
            if np.abs(shares - previous_shares).max() < SETTLED:
                return shares
        raise RuntimeError(f"The mix of habits did not settle in {MAX_STEPS} steps")

    def fit_zone(pattern_counts: pd.DataFrame) -> pd.DataFrame:
        shares = fit_mixture(pattern_counts, CITY_STRENGTH * city_shares)
        zone_id = pattern_counts[ZONE_ID].iloc[0]
        count = pattern_counts[TRIPS].sum()
        return pd.DataFrame(
            {
                ZONE_ID: zone_id,
                "habit": habits,
                TRIPS: count,
                "share": shares,
                "city_share": city_shares,
            }
        )

    # The pandas input is bounded: per zone or citywide, at most four patterns per preset and power of two of the bill.
    trip_count = F.sum(TRIPS).alias(TRIPS)
    city_shares = fit_mixture(
        patterns.groupBy("likelihoods").agg(trip_count).toPandas(),
        np.full(len(habits), 1 / len(habits)),
    )
    schema = f"{ZONE_ID} bigint, habit string, {TRIPS} bigint, share double, city_share double"
    return (
        patterns.groupBy(ZONE_ID, "likelihoods")
        .agg(trip_count)
        .groupBy(ZONE_ID)
        .applyInPandas(fit_zone, schema)
    )


def _evidence(trips: DataFrame, max_preset: int) -> DataFrame:
    """Count trips by zone and by the features that distinguish the habits."""
    due = col("due")
    tip = col("tip")
    percent = col("percent")
    return (
        trips.select(
            ZONE_ID,
            greatest(rint(pre_tip_total() * CENTS), lit(1.0)).alias("due"),
            rint(col(TIP) * CENTS).alias("tip"),
        )
        .withColumn("percent", clip(rint(tip / due * 100), 1, max_preset).cast("int"))
        .groupBy(
            ZONE_ID,
            "percent",
            (tip > 0).alias("tipped"),
            (F.abs(tip * 100 - percent * due) <= 50).alias("exact"),
            (tip % CENTS == 0).alias("whole_tip"),
            ((tip + due) % CENTS == 0).alias("whole_total"),
            # Probability that a tip near a percentage matches it to the cent, rounded to a power of two.
            least(2 ** rint(-log2(due / 100)), lit(1.0)).alias("chance"),
        )
        .agg(F.count("*").alias(TRIPS))
    )


def _find_presets(feature_counts: DataFrame, max_preset: int) -> dict[int, float]:
    """Map each detected preset to the share of non-preset tips within half a percentage point of it."""
    trips = col(TRIPS)
    percent_stats = (
        feature_counts.where("tipped")
        .groupBy("percent")
        .agg(
            F.sum(trips).alias("near"),
            F.sum(trips * col("exact").cast("int")).alias("exact"),
            F.sum(trips * col("chance")).alias("by_chance"),
        )
        .collect()
    )
    tipped_count = sum(row.near for row in percent_stats)
    min_matches = max(PRESET_SHARE * tipped_count, PRESET_TRIPS)
    presets = [
        row
        for row in sorted(percent_stats)
        if row.exact >= max(PRESET_LIFT * row.by_chance, min_matches)
    ]
    non_preset_count = tipped_count - sum(row.exact for row in presets)
    return {
        row.percent: (row.near - row.exact + 1)
        / (1 - row.by_chance / row.near)
        / (non_preset_count + max_preset)
        for row in presets
    }


def _habit_likelihoods(presets: dict[int, float]) -> dict[str, Column]:
    """Return the likelihood of a row's tip under each habit, up to a factor common to all habits."""

    def indicator(condition: Column) -> Column:
        return (col("tipped") & condition).cast("double")

    matches_preset = {
        percent: col("exact") & (col("percent") == percent) for percent in presets
    }
    # Probability of this exact tip under the arbitrary-amount habit. It cancels out when no preset matches.
    any_amount = coalesce(
        *(
            when(matches_preset[percent], share * col("chance"))
            for percent, share in presets.items()
        ),
        lit(1.0),
    )
    return {
        "none": (~col("tipped")).cast("double"),
        **{
            f"preset_{percent}": indicator(is_match)
            for percent, is_match in matches_preset.items()
        },
        "whole_tip": indicator(col("whole_tip")) * any_amount * CENTS,
        "whole_total": indicator(col("whole_total")) * any_amount * CENTS,
        "any_amount": indicator(lit(True)) * any_amount,
    }
