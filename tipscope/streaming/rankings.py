"""Streaming jobs that aggregate tips by zone and hour."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tipscope.jobs.rank import load_trips
from tipscope.operators.cleaning import prepare_trips, with_tip_pct
from tipscope.operators.joins import upsert
from tipscope.operators.lookup import with_zone_names
from tipscope.operators.ranking import (
    DEFAULT_TOP_K,
    Weighting,
    aggregate_hourly_stats,
    merge_stats,
    rank_zones,
    union_rankings,
)
from tipscope.schema import HOUR, ZONE_ID
from tipscope.sources.files import escape_pattern, exists
from tipscope.sources.rankings import (
    RANKING_SCHEMA,
    publish_ranking,
    get_ranking_path,
    read_ranking,
)
from tipscope.sources.stores import SnapshotStore, create_empty_df
from tipscope.streaming.base import StreamJob
from tipscope.workspace import materialize, run_concurrently, with_settings

STATE_PARTITIONS = 16

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATS_SCHEMA = "pulocationid bigint, pickup_hour int, sum_tip_pct double, trips bigint, avg_tip_pct double"


@dataclass(frozen=True)
class HourlyJob(StreamJob):
    """Base class for jobs that maintain aggregates by zone and hour and enrich their results with zone names."""

    zones: DataFrame

    def start(
        self, trips: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        # A query keeps one state store per shuffle partition configured at startup. A session sized for the
        # trip data has thousands, so every micro-batch would commit thousands of nearly empty stores.
        num_partitions = min(
            int(trips.sparkSession.conf.get(_PARTITIONS_SETTING)), STATE_PARTITIONS
        )
        return super().start(
            with_settings(trips, {_PARTITIONS_SETTING: str(num_partitions)}), interval
        )

    def store(self) -> SnapshotStore:
        """Return the snapshot store for the ``stats`` table, used by jobs that persist their aggregates."""
        return SnapshotStore(self.spark, self.path("stats"), {"stats": _STATS_SCHEMA})


class LiveHourlyStats(HourlyJob):
    """Upserts each micro-batch's updated aggregates into the ``stats`` table, keyed by zone and hour."""

    def writers(self, trips: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "stats": aggregate_hourly_stats(prepare_trips(trips))
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        }

    def result(self) -> DataFrame:
        return with_zone_names(self.store().read("stats"), self.zones)

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        # The rows are running totals rather than deltas, so replaying a batch is idempotent.
        store = self.store()
        store.commit(
            stats=upsert(store.read("stats"), materialize(updates_df), [ZONE_ID, HOUR])
        )


@dataclass(frozen=True)
class LiveRankings(HourlyJob):
    """Republishes the ``top_by_trip`` and ``top_by_hour`` rankings as CSV and JSON after each micro-batch."""

    k: int = DEFAULT_TOP_K

    def writers(self, trips: DataFrame) -> dict[str, DataStreamWriter]:
        writer = aggregate_hourly_stats(prepare_trips(trips)).writeStream.outputMode(
            "complete"
        )
        return {
            "rankings": writer.foreachBatch(
                lambda hourly_df, _: self.publish(materialize(hourly_df))
            )
        }

    def publish(self, hourly_df: DataFrame) -> None:
        """Overwrite the published rankings using the already materialized aggregates in ``hourly_df``."""
        run_concurrently(
            self.spark,
            [
                partial(self._publish_one, hourly_df, weighting)
                for weighting in Weighting
            ],
        )

    def result(self) -> DataFrame:
        return union_rankings(
            {weighting: self._published(weighting) for weighting in Weighting}
        )

    def _publish_one(self, hourly_df: DataFrame, weighting: Weighting) -> None:
        publish_ranking(
            materialize(rank_zones(hourly_df, self.zones, weighting, self.k)),
            self.path("top"),
            weighting,
        )

    def _published(self, weighting: Weighting) -> DataFrame:
        path = get_ranking_path(self.path("top"), weighting)
        return (
            read_ranking(self.spark, path)
            if exists(self.spark, path)
            else create_empty_df(self.spark, RANKING_SCHEMA)
        )


class MixedLayoutRankings(LiveRankings):
    """A variant of ``LiveRankings`` for files with differing column types. Consumes a ``file_stream``.

    Each micro-batch loads its files as the batch ranking job does and merges them into the stored aggregates.
    The store commits one version per batch, so the version shows whether a replayed batch was already applied.
    """

    def writers(self, files_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"files": files_df.writeStream.foreachBatch(self.absorb)}

    def absorb(self, files_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of files into the stored aggregates and publish the rankings."""
        store = self.store()
        version = store.version()
        if version == batch_id:
            trips = with_tip_pct(
                load_trips(
                    self.spark,
                    *(escape_pattern(path) for (path,) in files_df.collect()),
                )
            )
            store.commit(
                stats=merge_stats(
                    store.read("stats").unionByName(aggregate_hourly_stats(trips)),
                    ZONE_ID,
                    HOUR,
                )
            )
        elif version != batch_id + 1:
            raise RuntimeError(
                f"The sums in {self.folder} do not belong to its checkpoint; start in a new folder"
            )
        self.publish(store.read("stats"))
