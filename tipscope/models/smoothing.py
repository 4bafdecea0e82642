"""Smooth the means of low-volume zones using their neighbours in the route graph.

Each zone's value is a weighted mean of its own trips and its neighbours' values, which defines a linear
system over the route graph. Scaling each equation by its zone's edge weight makes the system symmetric and
positive definite, so the conjugate gradient method applies. Each iteration is one join with the edge table, and
the number of iterations depends on the smoothing strength, not on the number of zones.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, explode, lit

from tipscope.functions.numbers import is_finite
from tipscope.operators.ranking import merge_stats, aggregate_tip_stats
from tipscope.schema import AVG_PCT, DROPOFF_ID, TRIPS, ZONE_ID
from tipscope.sources.exports import save_table
from tipscope.workspace import materialize, make_scratch_path

SMOOTH_TIP_PCT = "smooth_tip_pct"
MAX_STEPS = 5_000


def compute_smoothed_means(
    trips: DataFrame, strength: float = 50.0, tolerance: float = 1e-8
) -> DataFrame:
    """Return each zone's trip count, mean and ``smooth_tip_pct``, weighting its neighbours as ``strength`` trips.

    Neighbours are weighted by the number of finite prepared trips in either direction. A zone with no neighbours,
    or whose mean overflows, keeps its own mean. Apart from rounding, each value is accurate to ``tolerance``.
    """
    routes = materialize(aggregate_tip_stats(trips, ZONE_ID, DROPOFF_ID))
    zones = materialize(merge_stats(routes, ZONE_ID).select(ZONE_ID, TRIPS, AVG_PCT))
    # Write each iteration to a table instead of checkpointing. Checkpoints retain Spark's size estimate,
    # which every join multiplies, until planning an iteration takes longer than running it.
    scratch_dir = make_scratch_path(trips.sparkSession, "smoothing")
    edges = save_table(
        _links(routes, zones.filter(is_finite(AVG_PCT)), strength),
        f"{scratch_dir}/links",
    )
    # The error is at most strength + 1 times the largest residual, since a zone has at least one trip of its own.
    solution = _solve_conjugate_gradient(edges, scratch_dir, tolerance / (strength + 1))
    return zones.join(solution, ZONE_ID, "left").withColumn(
        SMOOTH_TIP_PCT, coalesce(SMOOTH_TIP_PCT, AVG_PCT)
    )


def _links(routes: DataFrame, zones: DataFrame, strength: float) -> DataFrame:
    """Build the edge table, with one row per direction for each pair of neighbours.

    ``pull`` is the neighbour's weight in the zone's smoothed value, and ``scale`` makes the system symmetric.
    """
    endpoints = explode(create_map(ZONE_ID, DROPOFF_ID, DROPOFF_ID, ZONE_ID)).alias(
        ZONE_ID, "neighbour"
    )
    edges = (
        routes.filter(col(ZONE_ID) != col(DROPOFF_ID))
        .select(endpoints, TRIPS)
        .groupBy(ZONE_ID, "neighbour")
        .agg(F.sum(TRIPS).alias("weight"))
        .join(
            zones.select(ZONE_ID, AVG_PCT).toDF("neighbour", "neighbour_pct"),
            "neighbour",
        )
    )
    totals = zones.join(
        edges.groupBy(ZONE_ID).agg(F.sum("weight").alias("total")), ZONE_ID
    )
    zone_scales = totals.select(
        ZONE_ID, AVG_PCT, (col("total") * (1 + col(TRIPS) / strength)).alias("scale")
    )
    return edges.join(zone_scales, ZONE_ID).withColumn(
        "pull", col("weight") / col("scale")
    )


def _solve_conjugate_gradient(
    edges: DataFrame, scratch_dir: str, residual_tolerance: float
) -> DataFrame:
    """Solve starting from the zone means, using the Chronopoulos-Gear variant (one reduction per iteration)."""
    residual = col("residual")
    matvec = col("image")
    state = edges.groupBy(ZONE_ID, "scale", col(AVG_PCT).alias(SMOOTH_TIP_PCT)).agg(
        F.sum(col("pull") * (col("neighbour_pct") - col(AVG_PCT))).alias("residual"),
        lit(0.0).alias("direction"),
        lit(0.0).alias("direction_image"),
    )
    # Normalize by the previous maximum residual so that the sums of squares cannot overflow.
    normalizer = state.agg(F.max(F.abs(residual))).first()[0]
    if not normalizer:
        return state.select(ZONE_ID, SMOOTH_TIP_PCT)
    prev_norm = alpha = None
    for iteration in range(MAX_STEPS):
        metrics = Observation()
        observed = _with_matrix_vector_product(state, edges).observe(
            metrics,
            F.max(F.abs(residual)).alias("largest"),
            F.sum(
                col("scale") * (residual / normalizer) * (residual / normalizer)
            ).alias("norm"),
            F.sum(col("scale") * (residual / normalizer) * (matvec / normalizer)).alias(
                "curvature"
            ),
        )
        state = save_table(observed, f"{scratch_dir}/{iteration % 2}")
        max_residual, norm, curvature = (
            metrics.get[name] for name in ("largest", "norm", "curvature")
        )
        if max_residual <= residual_tolerance:
            return state.select(ZONE_ID, SMOOTH_TIP_PCT)

        beta = norm / prev_norm if iteration else 0.0
        alpha = norm / (curvature - (beta * norm / alpha if iteration else 0.0))
        prev_norm = norm * (normalizer / max_residual) ** 2
        normalizer = max_residual
        direction = residual + beta * col("direction")
        direction_matvec = matvec + beta * col("direction_image")
        updates = {
            SMOOTH_TIP_PCT: col(SMOOTH_TIP_PCT) + alpha * direction,
            "residual": residual - alpha * direction_matvec,
        }
        state = state.withColumns(
            updates | {"direction": direction, "direction_image": direction_matvec}
        ).drop("image")
    raise RuntimeError(f"Smoothing did not settle in {MAX_STEPS} steps")


def _with_matrix_vector_product(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``image``, the system matrix times the residuals: each zone's residual minus its neighbours' weighted sum."""
    neighbour_residuals = edges.join(
        state.select(col(ZONE_ID).alias("neighbour"), "residual"), "neighbour"
    )
    neighbour_terms = neighbour_residuals.select(
        ZONE_ID, (-col("pull") * col("residual")).alias("image")
    )
    terms = state.withColumn("image", col("residual")).unionByName(
        neighbour_terms, allowMissingColumns=True
    )
    return terms.groupBy(ZONE_ID).agg(
        *(F.sum(name).alias(name) for name in terms.columns if name != ZONE_ID)
    )
