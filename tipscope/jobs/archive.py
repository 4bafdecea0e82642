"""Archival jobs that validate incoming trips or partition them by pickup month or source file."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5, when
from pyspark.sql.types import LongType, TimestampType

from tipscope.functions.times import month_label, month_index, to_utc_ntz
from tipscope.operators.cleaning import mark_invalid_zones, with_tip_pct
from tipscope.operators.quality import ACCEPTED, VERDICT, shares, with_verdict
from tipscope.operators.ranking import aggregate_tip_stats
from tipscope.schema import (
    AVG_PCT,
    FILE_MONTH,
    MONTH,
    PICKUP_TIME,
    SOURCE_FILE,
    TRIP_SCHEMA,
    TRIPS,
    ZONE_ID,
)
from tipscope.sources.exports import replace_partitions, save_table, write_table
from tipscope.workspace import run_concurrently, with_settings

# Maximum concurrent file writers per task, each with its own buffers. A task only sorts once it hits this limit.
MAX_OPEN_FILES = 16


def quarantine_trips(
    trips: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Split ``trips`` into accepted and quarantine tables, and count the written rows per file and verdict.

    Two filtered writes need no shuffle and avoid the sort that a single partitioned write would require.
    """
    validated = with_verdict(trips)
    is_accepted = col(VERDICT) == ACCEPTED
    accepted, quarantined = run_concurrently(
        trips.sparkSession,
        [
            partial(
                save_table, validated.filter(is_accepted).drop(VERDICT), accepted_path
            ),
            partial(save_table, validated.filter(~is_accepted), quarantine_path),
        ],
    )
    stored_trips = accepted.withColumn(VERDICT, lit(ACCEPTED)).unionByName(quarantined)
    return shares(stored_trips, SOURCE_FILE, VERDICT, "row_count")


def union_layouts(layouts: Sequence[DataFrame]) -> DataFrame:
    """Union typed layouts, converting timezone-aware timestamps to UTC NTZ and filling missing columns with null.

    Numeric columns are promoted to the widest type across layouts. Integers too large to be represented
    exactly as doubles are also preserved in ``<column>_exact``.
    """
    double_columns = {
        name for trips in layouts for name, dtype in trips.dtypes if dtype == "double"
    }

    def align_schema(trips: DataFrame) -> DataFrame:
        column_exprs = {}
        for field in trips.schema:
            value = col(field.name)
            if isinstance(field.dataType, TimestampType):
                column_exprs[field.name] = to_utc_ntz(value)
            elif isinstance(field.dataType, LongType) and field.name in double_columns:
                column_exprs[f"{field.name}_exact"] = when(
                    ~value.between(-(2**53), 2**53), value
                )
        return trips.withColumns(column_exprs)

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(align_schema, layouts),
    )


def write_partitioned_by_month(layouts: Sequence[DataFrame], path: str) -> DataFrame:
    """Write all layouts to one table partitioned by actual pickup month, and return the written table.

    Nearly every input split contains a few late-arriving rows from several months. Rebalancing avoids
    writing those as small files, and spreads large months across multiple tasks.
    """
    trips = union_layouts(layouts).withColumn(MONTH, month_label(PICKUP_TIME))
    return save_table(trips.hint("rebalance", MONTH), path, MONTH)


def compute_arrival_delays(stored_trips: DataFrame) -> DataFrame:
    """Compute trip counts and delays per pickup month and file month from ``write_partitioned_by_month`` output."""
    return (
        stored_trips.groupBy(MONTH, FILE_MONTH)
        .agg(
            count("*").alias(TRIPS),
            F.min(PICKUP_TIME).alias("first_pickup"),
            F.max(PICKUP_TIME).alias("last_pickup"),
        )
        .withColumn(
            "months_late", month_index(FILE_MONTH) - month_index("first_pickup")
        )
    )


@dataclass(frozen=True)
class FileArchive:
    """Trip archive partitioned by source file, so a reissued file overwrites only its own partition."""

    spark: SparkSession
    path: str
    schema: str = TRIP_SCHEMA

    def create(self, trips: DataFrame) -> None:
        """Write the initial version of the files, overwriting any existing archive."""
        stored_trips = save_table(
            self._keyed(trips, reissued=False), f"{self.path}/trips", "file_key"
        )
        write_table(
            stored_trips.select(SOURCE_FILE).distinct(), f"{self.path}/first_edition"
        )

    def reissue(self, trips: DataFrame) -> None:
        """Overwrite or create the partition for each source file in ``trips``. This is idempotent."""
        replace_partitions(
            self._keyed(trips, reissued=True), f"{self.path}/trips", "file_key"
        )

    def trips(self) -> DataFrame:
        """Read the current version of every file, with a ``reissued`` flag."""
        schema = f"{self.schema}, reissued boolean, file_key string"
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.path}/trips")
            .drop("file_key")
        )

    def file_stats(self) -> DataFrame:
        """Return the trip count, mean tip percent and action ('kept', 'replaced' or 'added') per file and zone."""
        stats = aggregate_tip_stats(
            with_tip_pct(mark_invalid_zones(self.trips())),
            SOURCE_FILE,
            ZONE_ID,
            "reissued",
        )
        initial_files = self.spark.read.schema(f"{SOURCE_FILE} string").parquet(
            f"{self.path}/first_edition"
        )
        action = (
            when(~col("reissued"), "kept")
            .when(col("known"), "replaced")
            .otherwise("added")
        )
        return stats.join(
            initial_files.withColumn("known", lit(True)), SOURCE_FILE, "left"
        ).select(SOURCE_FILE, ZONE_ID, action.alias("action"), TRIPS, AVG_PCT)

    @staticmethod
    def _keyed(trips: DataFrame, reissued: bool) -> DataFrame:
        # Hash the file name, which may be empty, too long or otherwise invalid as a partition directory name.
        keyed_trips = trips.withColumns(
            {"reissued": lit(reissued), "file_key": md5(SOURCE_FILE)}
        )
        # Without concurrent writers, each task would buffer and sort all its rows before writing.
        return with_settings(
            keyed_trips,
            {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)},
        )
