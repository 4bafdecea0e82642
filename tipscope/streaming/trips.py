"""Trip-level streaming jobs: enrichment, deduplication and tip alerts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from tipscope.functions.numbers import fill_null
from tipscope.functions.times import date_of
from tipscope.operators.cleaning import get_finite_trips, prepare_trips, zone_id_of
from tipscope.operators.corrections import (
    deduplicate_trips,
    trip_hash,
    filter_new_trips,
)
from tipscope.operators.cumulative import (
    TOTAL_TRIPS,
    nearest_rank,
    with_running_totals,
    value_counts,
)
from tipscope.operators.distributions import EXCESS_MARGIN
from tipscope.operators.joins import join_lookup
from tipscope.operators.lookup import enrich_trips_with_zone_names
from tipscope.schema import (
    DATE,
    FARE,
    HOUR,
    MISSING,
    PICKUP_TIME,
    SOURCE_FILE,
    TIP,
    TIP_PCT,
    TRIP_SCHEMA,
    ZONE_ID,
)
from tipscope.sizing import with_scaled_shuffle_partitions
from tipscope.sources.exports import replace_partitions, write_table
from tipscope.sources.files import list_directory, exists, write_marker
from tipscope.sources.stores import create_empty_df, read_or_empty
from tipscope.streaming.base import StreamJob
from tipscope.workspace import materialize

HASH = "trip_hash"


@dataclass(frozen=True)
class EnrichedTrips(StreamJob):
    """Appends trips enriched with zone names, hour and tip percent to ``trips``, and raw rejects to ``rejects``."""

    zones: DataFrame

    SCHEMA = """source_file string, pulocationid bigint, tpep_pickup_datetime timestamp_ntz,
                borough string, zone string, pickup_hour int, tip_pct double"""

    def writers(self, trips: DataFrame) -> dict[str, DataStreamWriter]:
        enriched = enrich_trips_with_zone_names(prepare_trips(trips), self.zones)
        tables = {
            "trips": enriched.select(
                SOURCE_FILE, ZONE_ID, PICKUP_TIME, "borough", "zone", HOUR, TIP_PCT
            ),
            "rejects": trips.filter(fill_null(zone_id_of(trips), MISSING) < 0),
        }
        return {name: self.appender(df, name) for name, df in tables.items()}

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, self.path("trips"), self.SCHEMA)


@dataclass(frozen=True)
class UniqueTrips(StreamJob):
    """Appends the first occurrence of each trip to ``trips``, dropping duplicates however late they arrive.

    Duplicates share a pickup time, so each batch is compared only with the partitions for its pickup dates.
    Only the hash column is scanned at first; full rows are read only from partitions with a matching hash.
    Output is partitioned by date and batch ID, so a retry overwrites its own partitions.
    """

    schema: str = TRIP_SCHEMA

    def writers(self, trips: DataFrame) -> dict[str, DataStreamWriter]:
        return {"trips": trips.writeStream.foreachBatch(self.absorb)}

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate ``batch_df`` and write the trips not seen in earlier batches."""
        pickup_date = fill_null(date_of(PICKUP_TIME).cast("string"), "unknown")
        new_trips = (
            deduplicate_trips(batch_df)
            .drop("copies")
            .withColumns({HASH: trip_hash(batch_df), DATE: pickup_date})
        )
        if stored_partitions := set(list_directory(self.spark, self.path("trips"))):
            new_trips = materialize(new_trips)
            counts_by_date = dict(new_trips.groupBy(DATE).count().collect())
            date_partitions = stored_partitions & {
                f"{DATE}={date}" for date in counts_by_date
            }
            stored_hashes = (
                self._read(date_partitions)
                .filter(col("batch") < batch_id)
                .select(HASH, DATE, "batch")
            )
            # Scale shuffle partitions by row count: the joins sort, and a batch may be one small file or a backlog.
            row_count = sum(counts_by_date.values()) + stored_hashes.count()
            matches = materialize(
                with_scaled_shuffle_partitions(
                    stored_hashes.join(new_trips.select(HASH), HASH, "left_semi"),
                    row_count,
                )
            )
            matched_partitions = {
                f"{DATE}={date}/batch={stored_batch_id}"
                for date, stored_batch_id in matches.drop(HASH).distinct().collect()
            }
            stored_trips = join_lookup(
                with_scaled_shuffle_partitions(
                    self._read(matched_partitions), row_count
                ),
                matches.select(HASH),
                [HASH],
                "left_semi",
            )
            new_trips = with_scaled_shuffle_partitions(
                filter_new_trips(new_trips, stored_trips), row_count
            )
        output_df = new_trips.withColumn("batch", lit(batch_id))
        replace_partitions(
            output_df.hint("rebalance", DATE), self.path("trips"), DATE, "batch"
        )

    def result(self) -> DataFrame:
        return read_or_empty(
            self.spark, self.path("trips"), self._stored_schema()
        ).drop(HASH, DATE, "batch")

    def _stored_schema(self) -> str:
        return f"{self.schema}, {HASH} bigint, {DATE} string, batch bigint"

    def _read(self, partitions: set[str]) -> DataFrame:
        if not partitions:
            return create_empty_df(self.spark, self._stored_schema())
        reader = self.spark.read.schema(self._stored_schema()).option(
            "basePath", self.path("trips")
        )
        return reader.parquet(
            *(self.path(f"trips/{partition}") for partition in partitions)
        )


@dataclass(frozen=True)
class TipAlerts(StreamJob):
    """Appends to ``alerts`` each trip whose tip percent exceeds a high percentile of its zone's history.

    Call ``learn`` first. Thresholds are persisted, so a restart does not recompute or change them.
    ``time_type`` is the data type of the input pickup time column, which is preserved in the alerts.
    """

    time_type: str = "timestamp_ntz"

    def learn(
        self, history: DataFrame, percent: int = 99, min_trips: int = 100
    ) -> None:
        """Compute and persist per-zone and citywide thresholds from the raw ``history``.

        A zone needs at least ``min_trips`` trips to get its own threshold. If thresholds already exist,
        they are kept and ``history`` is not read. Use a new directory to recompute them.
        """
        marker_path = self.path("thresholds/_learnt")
        if exists(self.spark, marker_path):
            return
        counts = value_counts(get_finite_trips(history), [ZONE_ID])
        # Valid zone IDs are non-negative, so MISSING is a safe sentinel for the citywide group.
        counts_with_citywide = counts.withColumn(
            ZONE_ID, explode(array(ZONE_ID, lit(MISSING)))
        )
        thresholds = (
            with_running_totals(counts_with_citywide, TIP_PCT, by=[ZONE_ID])
            .filter((col(TOTAL_TRIPS) >= min_trips) | (col(ZONE_ID) == MISSING))
            .groupBy(ZONE_ID)
            .agg(nearest_rank(percent).alias("threshold"))
        )
        write_table(thresholds, self.path("thresholds"))
        write_marker(self.spark, marker_path)

    def writers(self, trips: DataFrame) -> dict[str, DataStreamWriter]:
        thresholds = self.spark.read.schema(
            f"{ZONE_ID} bigint, threshold double"
        ).parquet(self.path("thresholds"))
        citywide_row = thresholds.filter(col(ZONE_ID) == MISSING).first()
        alerts = (
            join_lookup(get_finite_trips(trips), thresholds, [ZONE_ID])
            .withColumn(
                "threshold",
                coalesce(
                    "threshold", lit(citywide_row.threshold if citywide_row else None)
                ),
            )
            .filter(col(TIP_PCT) - col("threshold") > EXCESS_MARGIN)
        )
        return {
            "alerts": self.appender(
                alerts.select(ZONE_ID, PICKUP_TIME, FARE, TIP, TIP_PCT, "threshold"),
                "alerts",
            )
        }

    def result(self) -> DataFrame:
        schema = f"""pulocationid bigint, tpep_pickup_datetime {self.time_type},
                     fare_amount double, tip_amount double, tip_pct double, threshold double"""
        return read_or_empty(self.spark, self.path("alerts"), schema)
