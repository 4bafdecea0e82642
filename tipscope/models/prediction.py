"""Train and apply models that predict a card trip's no-tip probability and expected tip amount.

Both are logistic regressions on categorical location, time, vendor and fare features. The amount is modelled as
a fraction of the maximum plausible tip, which keeps every prediction finite and positive. Trips with identical
features are aggregated into weighted rows, so training scans the trips once regardless of their number.

A model is saved as a Parquet table of each category's log-odds coefficient. The table is easy to inspect, and
scoring takes a few broadcast joins, several times faster than building a feature vector for every trip.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    exp,
    explode,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    try_add,
    try_multiply,
    xxhash64,
)
from pyspark.sql.types import StructType

from tipscope.functions.numbers import clip, fill_null
from tipscope.functions.times import iso_weekday
from tipscope.models.features import NUM_DAYPARTS, pre_tip_total, daypart, fare_band
from tipscope.operators.cumulative import with_running_totals
from tipscope.operators.joins import join_lookup, estimate_size_bytes
from tipscope.schema import HOUR, MISSING, PICKUP_TIME, TIP, TRIPS, VENDOR, ZONE_ID
from tipscope.sources.exports import write_table
from tipscope.workspace import materialize

MODEL_SCHEMA = "factor string, level bigint, effect double"
# Model rows that hold constants: the baseline log-odds, and the multiplier from probability to target value.
INTERCEPT = "intercept"
SCALE = "scale"

MAX_TIP_RATE = 0.5
# L2 regularization strength (the prior precision of each coefficient). Shrinks rare categories toward the average.
RIDGE = 3.0
TOLERANCE = 1e-5
# Training raises an error if it has not converged within this many iterations.
MAX_ITERATIONS = 2_000
CELLS_PER_TASK = 30_000


def train_no_tip_model(trips: DataFrame, path: str) -> None:
    """Train a no-tip probability model on card trips and save it to ``path``."""
    write_table(_fit_model(trips, (col(TIP) == 0).cast("double"), scale=1.0), path)


def with_no_tip_probability(trips: DataFrame, path: str) -> DataFrame:
    """Add the no-tip ``probability`` to prepared trips, using the model saved at ``path``."""
    return _score(trips, path, "probability")


def train_tip_amount_model(
    trips: DataFrame, path: str, max_tip_rate: float = MAX_TIP_RATE
) -> None:
    """Train an expected tip model on card trips and save it to ``path``.

    Tips are capped at ``max_tip_rate`` times the pre-tip total, so that near-zero fares do not distort the fit.
    """
    write_table(_fit_model(trips, col(TIP) / pre_tip_total(), max_tip_rate), path)


def with_predicted_tip(trips: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_tip`` to prepared trips, using the model saved at ``path``."""
    return (
        _score(trips, path, "_rate")
        .withColumn("predicted_tip", col("_rate") * pre_tip_total())
        .drop("_rate")
    )


def _categorical_features() -> dict[str, Column]:
    features = {
        "zone": col(ZONE_ID),
        "hour": col(HOUR),
        "weekday": iso_weekday(PICKUP_TIME),
        "vendor": col(VENDOR),
        "fare_band": fare_band(),
        "zone_daypart": try_add(try_multiply(ZONE_ID, lit(NUM_DAYPARTS)), daypart()),
    }
    return {
        factor: fill_null(level, MISSING).cast("bigint")
        for factor, level in features.items()
    }


def _fit_model(trips: DataFrame, target: Column, scale: float) -> DataFrame:
    """Fit a model of the mean of ``target``, which is clipped to between 0 and ``scale``."""
    cells = materialize(
        trips.groupBy(
            *(
                level.alias(f"_{factor}")
                for factor, level in _categorical_features().items()
            )
        ).agg(
            count("*").alias(TRIPS), F.sum(clip(target / scale, 0.0, 1.0)).alias("hits")
        )
    )
    totals = cells.agg(count("*"), F.sum(TRIPS), F.sum("hits")).first()
    cell_count, trip_count, positives = (total or 0 for total in totals)
    if not 0 < positives < trip_count:
        # Fall back to an intercept-only model when there are no trips or only one class.
        return _create_constants_df(
            trips.sparkSession,
            math.log((positives + 0.5) / (trip_count - positives + 0.5)),
            scale,
        )

    categories = _index_categories(cells)
    regression = LogisticRegression(
        weightCol="weight",
        regParam=RIDGE / trip_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = regression.fit(
        materialize(
            _build_training_examples(
                cells, categories, math.ceil(cell_count / CELLS_PER_TASK)
            )
        )
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The regression did not settle in {MAX_ITERATIONS} iterations"
        )

    coefficients = model.coefficients.toArray()
    effects = pa.table({"number": np.arange(len(coefficients)), "effect": coefficients})
    category_effects = categories.join(
        trips.sparkSession.createDataFrame(effects), "number"
    ).drop("number")
    return category_effects.unionByName(
        _create_constants_df(trips.sparkSession, model.intercept, scale)
    ).hint("rebalance")


def _create_constants_df(
    spark: SparkSession, intercept: float, scale: float
) -> DataFrame:
    constants = pa.table(
        {"factor": [INTERCEPT, SCALE], "level": [0, 0], "effect": [intercept, scale]}
    )
    return spark.createDataFrame(constants)


def _index_categories(cells: DataFrame) -> DataFrame:
    """Return each distinct ``factor`` and ``level`` pair with its feature index in ``number``."""
    pairs = (
        struct(lit(factor).alias("factor"), col(f"_{factor}").alias("level"))
        for factor in _categorical_features()
    )
    categories = (
        cells.select(inline(array(*pairs))).distinct().withColumn("one", lit(1))
    )
    indexed = with_running_totals(categories, "level", ["one"], ties=["factor"])
    return materialize(
        indexed.select("factor", "level", (col("one_upto") - 1).alias("number"))
    )


def _build_training_examples(
    cells: DataFrame, categories: DataFrame, num_partitions: int
) -> DataFrame:
    """Expand each cell into weighted positive and negative examples with one-hot encoded features."""
    keys = [f"_{factor}" for factor in _categorical_features()]
    # Deterministic partitioning and ordering make the fit independent of the input layout.
    partitioned = (
        _join_category_values(cells, categories, "number")
        .repartition(num_partitions, *keys)
        .sortWithinPartitions(xxhash64(*keys))
    )
    # No built-in function creates a sparse vector from indices, but from_json can parse its serialized form.
    sparse_vector = struct(
        lit(0).alias("type"),
        lit(categories.count()).alias("size"),
        sort_array(array(*(f"{key}_number" for key in keys))).alias("indices"),
        lit([1.0] * len(keys)).alias("values"),
    )
    parsed = from_json(
        to_json(struct(sparse_vector.alias("features"))),
        StructType().add("features", VectorUDT()),
    )
    label_weights = create_map(
        lit(1.0), col("hits"), lit(0.0), col(TRIPS) - col("hits")
    )
    encoded = partitioned.withColumn("features", parsed["features"])
    return encoded.select(
        "features", explode(label_weights).alias("label", "weight")
    ).filter(col("weight") > 0)


def _join_category_values(
    df: DataFrame, categories: DataFrame, value_col: str
) -> DataFrame:
    """Look up ``value_col`` for each ``_<factor>`` as ``_<factor>_<value_col>``; null for unknown categories."""
    size_bytes = estimate_size_bytes(categories)
    for factor in _categorical_features():
        lookup = categories.filter(col("factor") == factor).select("level", value_col)
        df = join_lookup(
            df,
            lookup.toDF(f"_{factor}", f"_{factor}_{value_col}"),
            [f"_{factor}"],
            known_bytes=size_bytes,
        )
    return df


def _score(trips: DataFrame, path: str, name: str) -> DataFrame:
    model = trips.sparkSession.read.schema(MODEL_SCHEMA).parquet(path)
    constants = dict(
        model.filter(col("factor").isin(INTERCEPT, SCALE))
        .select("factor", "effect")
        .collect()
    )
    features = {
        f"_{factor}": level for factor, level in _categorical_features().items()
    }
    log_odds = sum(
        (fill_null(f"{key}_effect", 0.0) for key in features), lit(constants[INTERCEPT])
    )
    prediction = constants[SCALE] / (1 + exp(-log_odds))
    return _join_category_values(trips.withColumns(features), model, "effect").select(
        *trips.columns, prediction.alias(name)
    )
