"""Deterministic random sampling of trips.

Each row's random number is a hash of the seed and its ``row_key`` (see ``dataset.with_row_key``). Unlike
``DataFrame.sample``, the result is therefore the same on any cluster size and after any retry.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from tipscope.functions.numbers import deterministic_uniform
from tipscope.operators.joins import join_lookup
from tipscope.schema import FARE, TIP, ZONE_ID
from tipscope.sources.dataset import ROW_KEY
from tipscope.workspace import materialize

DEFAULT_SEED = 42


def _draw(seed: int) -> Column:
    # Hash the column values too, to distinguish rows from two files with the same name and size.
    return deterministic_uniform(seed, ROW_KEY, ZONE_ID, FARE, TIP)


def bernoulli_sample(
    trips: DataFrame, probability: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep each trip independently with ``probability``."""
    return trips.filter(_draw(seed) < probability).drop(ROW_KEY)


def stratified_sample_by_zone(
    trips: DataFrame,
    per_zone: int = 100,
    seed: int = DEFAULT_SEED,
    surplus: float = 2.0,
) -> DataFrame:
    """Sample exactly ``per_zone`` trips from each zone, or all if fewer, adding ``zone_trips`` and a sampling ``weight``.

    The trips with the lowest random draws are selected. Only about ``surplus`` times as many are shuffled, and
    this oversampling factor is increased if a zone has too few rows, so ``surplus`` never changes the result.
    """
    zone_counts = materialize(
        trips.groupBy(ZONE_ID).agg(count("*").alias("zone_trips"))
    )
    sample_size = least("zone_trips", lit(per_zone))
    expected_count = zone_counts.agg(F.sum(sample_size)).first()[0] or 0
    candidates = join_lookup(trips, zone_counts, [ZONE_ID], "inner").withColumn(
        "_draw", _draw(seed)
    )
    row_number = F.row_number().over(Window.partitionBy(ZONE_ID).orderBy("_draw"))
    while True:
        sample = materialize(
            candidates.filter(col("_draw") * col("zone_trips") < surplus * per_zone)
            .withColumn("_place", row_number)
            .filter(col("_place") <= per_zone)
            .drop("_draw", "_place", ROW_KEY)
        )
        if sample.count() == expected_count:
            return sample.withColumn("weight", col("zone_trips") / sample_size)
        surplus = max(4 * surplus, 1.0)
