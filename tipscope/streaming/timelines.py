"""Streaming jobs that aggregate by pickup time: daily stats, sliding windows and sessions."""

from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tipscope.functions.times import month_label, month_start
from tipscope.operators.cleaning import get_dated_trips
from tipscope.operators.lookup import enrich_trips_with_zone_names
from tipscope.operators.ranking import merge_stats, aggregate_tip_stats
from tipscope.schema import (
    AVG_PCT,
    DATE,
    FILE_MONTH,
    MONTH,
    PICKUP_TIME,
    SUM_PCT,
    TIP_PCT,
    TRIPS,
    ZONE_ID,
)
from tipscope.sources.stores import MergedTable
from tipscope.streaming.base import StreamJob


class TimeSeriesJob(StreamJob):
    """Aggregates each micro-batch and merges the result into a table partitioned by pickup month."""

    # The table's directory name, and the DDL for its columns other than the month and ``aggregate_tip_stats`` metrics.
    TABLE: str
    COLUMNS: str
    # Partitions that any batch may update, regardless of which months it contains.
    SHARED_PARTITIONS: tuple[str, ...] = ()

    @abstractmethod
    def summarize(self, trips: DataFrame) -> DataFrame:
        """Aggregate dated trips into table rows, assigning each row to the month partition it affects."""

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Merge existing and new partial aggregates that belong to the same group."""

    def writers(self, trips: DataFrame) -> dict[str, DataStreamWriter]:
        return {self.TABLE: self.pickups(trips).writeStream.foreachBatch(self.absorb)}

    def pickups(self, trips: DataFrame) -> DataFrame:
        """Select the rows and columns that ``summarize`` needs, since ``foreachBatch`` cannot prune the source scan."""
        return get_dated_trips(trips).select(ZONE_ID, PICKUP_TIME, TIP_PCT)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the table. Replaying the latest batch is idempotent."""
        self.table().merge(
            self.summarize(batch_df), batch_id, self.combine, self.SHARED_PARTITIONS
        )

    def table(self) -> MergedTable:
        """Return the job's output table."""
        schema = f"{self.COLUMNS}, {SUM_PCT} double, {TRIPS} bigint, {AVG_PCT} double, {MONTH} string"
        return MergedTable(self.spark, self.path(self.TABLE), schema, MONTH)


class DailyClose(TimeSeriesJob):
    """Computes daily zone stats from trips delivered in their pickup month, and routes the rest to ``diverted``."""

    TABLE = "days"
    COLUMNS = "pulocationid bigint, pickup_date date, diverted_trips bigint"

    def writers(self, trips: DataFrame) -> dict[str, DataStreamWriter]:
        diverted_df = (
            get_dated_trips(trips).filter(~self._on_time()).select(*trips.columns)
        )
        return super().writers(trips) | {
            "diverted": self.appender(diverted_df, "diverted")
        }

    def pickups(self, trips: DataFrame) -> DataFrame:
        return get_dated_trips(trips).select(
            ZONE_ID, DATE, TIP_PCT, self._on_time().alias("on_time")
        )

    def summarize(self, trips: DataFrame) -> DataFrame:
        on_time_tip_pct = when(col("on_time"), col(TIP_PCT))
        return (
            trips.groupBy(ZONE_ID, DATE)
            .agg(
                F.sum(on_time_tip_pct).alias(SUM_PCT),
                count(on_time_tip_pct).alias(TRIPS),
                avg(on_time_tip_pct).alias(AVG_PCT),
                count_if(~col("on_time")).alias("diverted_trips"),
            )
            .withColumn(MONTH, month_label(DATE))
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return merge_stats(
            df, ZONE_ID, DATE, MONTH, diverted_trips=F.sum("diverted_trips")
        )

    def result(self) -> DataFrame:
        return (
            self.table().read().select(ZONE_ID, DATE, TRIPS, AVG_PCT, "diverted_trips")
        )

    @staticmethod
    def _on_time() -> Column:
        return month_start(DATE) == month_start(FILE_MONTH)


@dataclass(frozen=True)
class SlidingTips(TimeSeriesJob):
    """Computes tip stats per borough over windows of ``steps * step_minutes`` minutes, sliding by ``step_minutes``."""

    zones: DataFrame
    step_minutes: int = 15
    steps: int = 4

    TABLE = "windows"
    COLUMNS = "borough string, window_start timestamp_ntz, max_tip_pct double"

    def pickups(self, trips: DataFrame) -> DataFrame:
        return enrich_trips_with_zone_names(super().pickups(trips), self.zones).select(
            "borough", PICKUP_TIME, TIP_PCT
        )

    def summarize(self, trips: DataFrame) -> DataFrame:
        # Pre-aggregate into tumbling windows so that only aggregates, not trips, are exploded into sliding windows.
        bucket = window(PICKUP_TIME, f"{self.step_minutes} minutes")
        window_starts = [
            col("window.start") - timedelta(minutes=i * self.step_minutes)
            for i in range(self.steps)
        ]
        return (
            aggregate_tip_stats(trips, "borough", bucket, max_tip_pct=F.max(TIP_PCT))
            .withColumn("window_start", explode(array(*window_starts)))
            .withColumn(MONTH, month_label("window_start"))
            .drop("window")
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return merge_stats(
            df, "borough", "window_start", MONTH, max_tip_pct=F.max("max_tip_pct")
        )

    def result(self) -> DataFrame:
        return (
            self.table()
            .read()
            .select("borough", "window_start", TRIPS, AVG_PCT, "max_tip_pct")
        )


@dataclass(frozen=True)
class PickupSpells(TimeSeriesJob):
    """Sessionizes each zone's pickups, starting a new session after a gap longer than ``gap_minutes``.

    Pickups in one time bucket of that length always share a session, so buckets are pre-aggregated before
    sorting. This bounds the work by the time range, even for the busiest zone. Sessions that a trip from another
    month could extend are stored in the 'border' partition, which every batch reprocesses.
    """

    gap_minutes: int = 30

    TABLE = "spells"
    COLUMNS = (
        "pulocationid bigint, first_pickup timestamp_ntz, last_pickup timestamp_ntz"
    )
    SHARED_PARTITIONS = ("border",)

    def __post_init__(self) -> None:
        if self.gap_minutes < 1 or 24 * 60 % self.gap_minutes:
            raise ValueError(
                "The gap must divide a day, so that no slot lies in two months"
            )

    def summarize(self, trips: DataFrame) -> DataFrame:
        bucket = window(PICKUP_TIME, f"{self.gap_minutes} minutes")
        stats_df = aggregate_tip_stats(
            trips,
            ZONE_ID,
            bucket,
            first_pickup=F.min(PICKUP_TIME),
            last_pickup=F.max(PICKUP_TIME),
        )
        return stats_df.drop("window").withColumn(MONTH, month_label("first_pickup"))

    def combine(self, df: DataFrame) -> DataFrame:
        start = col("first_pickup")
        end = col("last_pickup")
        gap = timedelta(minutes=self.gap_minutes)
        zone_window = Window.partitionBy(ZONE_ID).orderBy(start)
        cutoff = (
            F.max(end).over(zone_window.rowsBetween(Window.unboundedPreceding, -1))
            + gap
        )
        labeled_df = df.withColumn("apart", start > cutoff).withColumn(
            "spell", count_if("apart").over(zone_window)
        )
        sessions_df = merge_stats(
            labeled_df,
            ZONE_ID,
            "spell",
            first_pickup=F.min(start),
            last_pickup=F.max(end),
        )
        within_month = month_start(start - gap) == month_start(end + gap)
        return sessions_df.drop("spell").withColumn(
            MONTH, when(within_month, month_label(start)).otherwise("border")
        )

    def result(self) -> DataFrame:
        return (
            self.table()
            .read()
            .select(ZONE_ID, "first_pickup", "last_pickup", TRIPS, AVG_PCT)
        )
