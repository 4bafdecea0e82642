"""Evaluate the predictive value of the rankings. Inputs must be trips with a finite tip percentage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    col,
    explode,
    grouping,
    lead,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from tipscope.functions.numbers import fill_null
from tipscope.operators.cumulative import (
    interpolated_quantile,
    with_running_totals,
    value_counts,
    weighted_mean,
)
from tipscope.operators.joins import join_lookup
from tipscope.operators.ranking import (
    DEFAULT_TOP_K,
    Weighting,
    aggregate_tip_stats,
    get_top_k_per_group,
)
from tipscope.schema import FILE_MONTH, HOUR, SUM_PCT, TIP_PCT, TRIPS, ZONE_ID
from tipscope.workspace import materialize

# Variances below this threshold are floating-point noise and are treated as zero.
MIN_VARIANCE = 1e-12


def evaluate_rankings_walk_forward(
    trips: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Backtest each weighting on every file month after the first. Report the trip count, mean and exact median
    tip percentage for the top ``k`` zones over all prior months (``listed_``) and for the rest (``other_``).
    """
    stats = materialize(aggregate_tip_stats(trips, FILE_MONTH, ZONE_ID, HOUR))
    # The number of months is small, so an unpartitioned window is safe.
    months = (
        stats.select(FILE_MONTH)
        .distinct()
        .withColumn("turn", row_number().over(Window.orderBy(FILE_MONTH)))
    )
    means = _compute_historical_means(stats.join(months, FILE_MONTH), months.count())
    top_zones = (
        get_top_k_per_group(means, ["turn", "weighting"], k, "mean")
        .join(months, "turn")
        .groupBy(FILE_MONTH, ZONE_ID)
    )
    top_zones = top_zones.agg(
        *(
            bool_or(col("weighting") == kind.value).alias(kind.value)
            for kind in Weighting
        )
    )

    (first_day,) = months.agg(F.min(unix_date(FILE_MONTH))).first()
    flagged_trips = join_lookup(
        trips.filter(unix_date(FILE_MONTH) > first_day),
        materialize(top_zones),
        [FILE_MONTH, ZONE_ID],
    )
    top_k_flags = _explode_named_values(
        {kind.value: fill_null(kind.value, False) for kind in Weighting}
    ).alias("weighting", "listed")
    counts = value_counts(
        flagged_trips, [FILE_MONTH, *(kind.value for kind in Weighting)]
    )
    group_keys = ["weighting", FILE_MONTH, "listed"]
    summaries = (
        with_running_totals(
            counts.select(FILE_MONTH, top_k_flags, TIP_PCT, TRIPS),
            TIP_PCT,
            by=group_keys,
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(TRIPS).alias(TRIPS),
            weighted_mean().alias("mean"),
            interpolated_quantile(0.5).alias("median"),
        )
    )

    def pivot_metrics(prefix: str, condition: Column) -> list[Column]:
        count, mean, median = (
            F.max(when(condition, col(name))) for name in (TRIPS, "mean", "median")
        )
        metrics = {"trips": fill_null(count, 0), "tip_pct": mean, "median_pct": median}
        return [value.alias(f"{prefix}_{name}") for name, value in metrics.items()]

    is_top_k = col("listed")
    return summaries.groupBy("weighting", FILE_MONTH).agg(
        *pivot_metrics("listed", is_top_k), *pivot_metrics("other", ~is_top_k)
    )


def compute_explained_variance(trips: DataFrame) -> DataFrame:
    """Compute the share of variance in the tip percentage and the tipped indicator explained by zone, hour and
    both. A single scan computes the moments per zone and hour, from which all other statistics are derived.
    """
    measures = {TIP_PCT: col(TIP_PCT), "tipped": (col(TIP_PCT) > 0).cast("double")}
    moments = (
        struct(avg(value).alias("mean"), var_pop(value).alias("within")).alias(
            f"{name}_moments"
        )
        for name, value in measures.items()
    )
    by_measure = _explode_named_values(
        {name: col(f"{name}_moments") for name in measures}
    ).alias("measure", "moments")
    zone_hour_stats = trips.groupBy(ZONE_ID, HOUR).agg(
        F.count("*").alias(TRIPS), *moments
    )
    zone_hour_stats = materialize(
        zone_hour_stats.select(ZONE_ID, HOUR, TRIPS, by_measure)
    )

    overall_means = zone_hour_stats.groupBy("measure").agg(
        weighted_mean("moments.mean").alias("overall")
    )
    deviation = col("moments.mean") - col("overall")
    factor = (
        when(grouping(HOUR) == 1, "zone")
        .when(grouping(ZONE_ID) == 1, "hour")
        .otherwise("zone_hour")
    )
    group_stats = (
        zone_hour_stats.join(broadcast(overall_means), "measure")
        .groupingSets(
            [["measure", ZONE_ID], ["measure", HOUR], ["measure", ZONE_ID, HOUR]],
            "measure",
            ZONE_ID,
            HOUR,
        )
        .agg(
            factor.alias("factor"),
            F.sum(TRIPS).alias(TRIPS),
            weighted_mean(deviation).alias("lead"),
            weighted_mean(col("moments.within") + deviation * deviation).alias(
                "spread"
            ),
        )
    )

    def compute_variance(squared_deviations: Column) -> Column:
        return when(weighted_mean(squared_deviations) < MIN_VARIANCE, 0.0).otherwise(
            weighted_mean(squared_deviations)
        )

    return (
        group_stats.groupBy("measure", "factor")
        .agg(
            F.sum(TRIPS).alias(TRIPS),
            F.count("*").alias("group_count"),
            compute_variance(col("spread")).alias("total_variance"),
            compute_variance(col("lead") * col("lead")).alias("between_variance"),
        )
        .withColumn("explained_share", try_divide("between_variance", "total_variance"))
    )


def _compute_historical_means(stats: DataFrame, num_months: int) -> DataFrame:
    """Compute each zone's ``mean`` per ``weighting`` over all months before each month index (``turn``)."""
    window = Window.partitionBy(ZONE_ID, HOUR).orderBy("turn")
    # Forward-fill each running sum from the following month through the next month with trips for that zone and hour.
    valid_until = lead("turn", default=num_months).over(window).alias("until")
    running_sums = stats.select(
        ZONE_ID,
        "turn",
        valid_until,
        *(F.sum(name).over(window).alias(name) for name in (SUM_PCT, TRIPS)),
    )
    prior_sums = running_sums.filter(col("turn") < num_months).withColumn(
        "turn", explode(sequence(col("turn") + 1, "until"))
    )
    means = prior_sums.groupBy("turn", ZONE_ID).agg(
        (F.sum(SUM_PCT) / F.sum(TRIPS)).alias(Weighting.TRIP.value),
        avg(col(SUM_PCT) / col(TRIPS)).alias(Weighting.HOUR.value),
    )
    by_weighting = _explode_named_values(
        {kind.value: col(kind.value) for kind in Weighting}
    ).alias("weighting", "mean")
    return means.select("turn", ZONE_ID, by_weighting)


def _explode_named_values(values: dict[str, Column]) -> Column:
    """Unpivot ``values`` into one row per name-value pair."""
    return explode(map_from_arrays(lit(list(values)), array(*values.values())))
