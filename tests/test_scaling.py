"""Query plans minimize scans, aggregate before shuffling, and mitigate key skew."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    input_file_name,
    lit,
    regexp_extract,
    spark_partition_id,
    udf,
)

from tests.support import (
    NAN,
    make_arrow_table,
    assert_same_table,
    get_executed_plan,
    make_df,
    trip,
    collect_tuples,
    write_parquet,
)
from tipscope import sizing
from tipscope.jobs.archive import FileArchive
from tipscope.jobs.rank import load_trips
from tipscope.operators import corrections, distributions, joins
from tipscope.operators.cleaning import get_finite_trips, with_tip_pct
from tipscope.operators.cumulative import with_running_totals
from tipscope.operators.joins import join_lookup, estimate_size_bytes
from tipscope.operators.ranking import Weighting, aggregate_hourly_stats, rank_zones
from tipscope.plans import deliveries, rankings
from tipscope.plans.catalog import get_all_queries
from tipscope.sources import exports
from tipscope.sources.dataset import read_table, get_trip_paths
from tipscope.streaming.base import trip_stream
from tipscope.streaming.trips import UniqueTrips
from tipscope.workspace import materialize


def largest_task_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def many_tasks(settings):
    settings(
        {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.enabled": "false"}
    )


@pytest.fixture
def little_is_small(settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    limits = {
        "BROADCAST_BYTES": 500,
        "MAX_LISTED_KEYS": 0,
        "HOT_ROWS": 100,
        "MAX_HOT_KEYS": 3,
    }
    for name, value in limits.items():
        monkeypatch.setattr(joins, name, value)


@pytest.fixture
def whole_plan(spark, monkeypatch):
    """Return a function that concatenates the executed plans of a DataFrame and all preceding checkpoints."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def recording_checkpoint(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", recording_checkpoint)
    return lambda df: "".join([*plans, get_executed_plan(df)])


def test_ranking_uses_column_pruning_predicate_pushdown_and_top_k(
    spark, typical_folder
):
    hourly_df = aggregate_hourly_stats(
        with_tip_pct(load_trips(spark, *get_trip_paths(typical_folder)))
    )
    plan = get_executed_plan(
        rank_zones(
            hourly_df, read_table(spark, typical_folder, "zones"), Weighting.HOUR
        )
    )
    assert (
        "TakeOrderedAndProject" in plan
        and "BroadcastHashJoin" in plan
        and "partial_sum" in plan
    )
    assert plan.count("GreaterThanOrEqual(pulocationid,0)") == 2
    assert not re.search("Python|rangepartitioning|total_amount", plan)


def test_zone_enrichment_does_not_shuffle(spark, settings, typical_folder):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "hashpartitioning" not in get_executed_plan(
        rankings.enrich_zones(spark, typical_folder)
    )


def test_ranking_comparison_reuses_single_scan(spark, typical_folder):
    plan = get_executed_plan(rankings.compare_jobs(spark, typical_folder))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


@pytest.mark.parametrize(
    "operator",
    [
        distributions.zone_quantiles,
        distributions.trimmed_means,
        distributions.huber_means,
        distributions.monthly_drift,
    ],
)
def test_distributions_scan_trips_once(spark, typical_folder, whole_plan, operator):
    assert (
        whole_plan(
            operator(get_finite_trips(read_table(spark, typical_folder, "trips")))
        ).count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("dedupe_trips", 2, 1),
        ("cancel_reversed_trips", 1, 1),
        ("corrected_zone_ranking", 1, 4),
    ],
)
def test_corrections_shuffle_each_layout_once_without_sort_aggregate(
    spark, settings, small_folder, whole_plan, monkeypatch, name, scans, shuffles
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr(exports, "save_table", lambda df, path: df)
    plan = whole_plan(get_all_queries()[name](spark, small_folder))
    assert plan.count("/trips.parquet]") == scans
    assert plan.count("Exchange hashpartitioning(tpep_pickup_datetime") == shuffles
    assert "SortAggregate" not in plan


def test_percentiles_scan_twice_and_balance_skewed_values(
    spark, tmp_path, many_tasks, little_is_small, whole_plan
):
    # A third of the trips are in one zone and have no tip.
    columns = (
        "if(id % 3 = 0, 7, id % 50) AS pulocationid",
        "double(if(id % 3 = 0, 0, id % 101)) AS tip_pct",
    )
    spark.range(30_000, numPartitions=8).selectExpr(*columns).write.parquet(
        str(tmp_path / "trips")
    )
    percentiles_df = distributions.with_percentiles(
        spark.read.parquet(str(tmp_path / "trips")).repartition(16)
    )
    plan = whole_plan(percentiles_df)
    assert plan.count("FileScan") == 2 and "Broadcast" not in plan
    assert percentiles_df.filter("zone_percentile > 0").count() == 30_000
    assert largest_task_share(percentiles_df) < 0.1


@pytest.mark.parametrize(
    "by, descending, ties",
    [([], False, []), (["zone"], True, []), (["zone"], False, ["id"])],
)
def test_running_totals_match_window_function(spark, by, descending, ties):
    df = spark.range(3000).selectExpr(
        "id",
        "nullif(id % 3, 2) AS zone",
        "id % 7 AS trips",
        """CASE id % 50 WHEN 0 THEN double('nan') WHEN 1 THEN double('inf') WHEN 2 THEN double('-inf')
                        ELSE (id * id % 1009 - 300) / 7 END AS value""",
    )
    group_window = Window.partitionBy(*by)
    running_window = group_window.orderBy(
        desc("value") if descending else "value", *ties
    )
    expected_df = df.withColumns(
        {
            "trips_upto": F.sum("trips").over(running_window),
            "trips_total": F.sum("trips").over(group_window),
        }
    )
    result_df = with_running_totals(
        df, "value", by=by, descending=descending, ties=ties
    )
    assert_same_table(
        result_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )


def test_running_totals_distribute_single_zone_across_partitions(spark, many_tasks):
    df = spark.range(100_000).selectExpr(
        "1 AS zone", "1 AS trips", "10 + id / 5000 AS value"
    )
    assert (
        largest_task_share(
            with_running_totals(df, "value", by=["zone"]).filter("trips_upto > 0")
        )
        < 0.1
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_join_balances_skewed_keys_when_lookup_exceeds_broadcast_limit(
    spark, many_tasks, little_is_small, how
):
    # A third of the rows have join key 7, and another third have a null key.
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS key"
    facts_df = spark.range(60_000, numPartitions=20).selectExpr(key_expr)
    lookup_df = spark.range(4000).selectExpr("id AS key", "string(id) AS name")
    joined_df = join_lookup(facts_df, lookup_df, ["key"], how)
    assert collect_tuples(joined_df) == collect_tuples(
        facts_df.join(lookup_df, "key", how)
    )
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert largest_task_share(joined_df) < 0.1


def test_stream_join_balances_skewed_key_when_lookup_exceeds_broadcast_limit(
    spark, settings, tmp_path, many_tasks, little_is_small
):
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    facts_df = spark.range(60_000, numPartitions=20).selectExpr(
        "if(id % 3 = 0, 7, id % 5000) AS key"
    )
    facts_df.write.parquet(f"{tmp_path}/in")
    lookup_df = spark.range(4000).selectExpr("id AS key", "string(id) AS name")
    joined_df = join_lookup(
        spark.readStream.schema("key bigint").parquet(f"{tmp_path}/in"),
        lookup_df,
        ["key"],
    )
    batches = []
    writer = joined_df.writeStream.foreachBatch(
        lambda df, _: batches.append((df.count(), largest_task_share(df)))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    ((count, share),) = batches
    assert count == 60_000 and share < 0.1


def test_checkpoint_joins_to_its_source_without_adaptive_execution(
    spark, small_folder, many_tasks
):
    trips_df = get_finite_trips(read_table(spark, small_folder, "trips"))
    assert (
        trips_df.join(
            materialize(trips_df.groupBy("pulocationid").count()), "pulocationid"
        ).count()
        == trips_df.count()
    )


def test_size_estimate_includes_string_bytes(spark):
    assert (
        10_000
        < estimate_size_bytes(spark.range(10).withColumn("name", lit("é" * 500)))
        < 11_000
    )


@pytest.mark.parametrize(
    "name",
    [
        "enrich_zones",
        "dedupe_trips",
        "corrected_zone_ranking",
        "diff_reissued_files",
        "trip_tip_percentile",
        "tip_outlier_trips",
        "sample_trips_by_zone",
        "score_suspect_trips",
        "stream_enrich_trips",
    ],
)
def test_results_are_unchanged_with_low_broadcast_limit(
    spark, awkward_folder, request, name
):
    query = get_all_queries()[name]
    broadcast_result = query(spark, awkward_folder).toArrow()
    request.getfixturevalue("little_is_small")
    assert_same_table(query(spark, awkward_folder).toArrow(), broadcast_result)


@pytest.mark.parametrize("step", [FileArchive.create, FileArchive.reissue])
def test_archive_starts_writing_before_task_reads_entire_partition(
    spark, tmp_path, step
):
    # The last row records how many output files had been opened when it was read.
    count_files_udf = udf(
        lambda is_last: len(list(tmp_path.rglob("part-*"))) if is_last else None,
        "bigint",
        useArrow=False,
    )
    trips_df = spark.range(500_000, numPartitions=1).select(
        expr("string(id % 3) AS source_file"),
        count_files_udf(col("id") == 499_999).alias("begun"),
    )
    archive = FileArchive(spark, str(tmp_path), "source_file string, begun bigint")
    step(archive, trips_df)
    assert collect_tuples(archive.trips().agg(F.count("*"), F.max("begun"))) == [
        (500_000, 3)
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_interleaved_source_files_are_archived_in_small_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_SPLIT_BYTES", 16_000)
    original_rows = [
        trip(fare=float(i), source_file=f"file {i % 20}") for i in range(6000)
    ]
    reissued_rows = [
        trip(tip=float(i), source_file=f"file {10 + i % 20}") for i in range(6000)
    ]
    for name, rows in (("trips", original_rows), ("trips_reissued", reissued_rows)):
        pq.write_table(
            make_arrow_table(rows), tmp_path / f"{name}.parquet", row_group_size=1000
        )
    deliveries.replace_reissued_files(spark, str(tmp_path), f"{tmp_path}/archive")

    stored_df = FileArchive(spark, f"{tmp_path}/archive").trips()
    retained_rows = [row for i, row in enumerate(original_rows) if i % 20 < 10]
    assert collect_tuples(stored_df.drop("reissued")) == collect_tuples(
        make_df(spark, retained_rows + reissued_rows)
    )
    task_id = regexp_extract(input_file_name(), r"part-(\d+)", 1)
    assert (
        stored_df.withColumn("task", task_id)
        .groupBy("reissued", "task")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 3000
    )


@pytest.mark.parametrize("tasks_per_core", [2, 6])
def test_deduplication_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, tasks_per_core
):
    monkeypatch.setattr(sizing, "TRIPS_PER_TASK", 200)
    count = 200 * tasks_per_core * spark.sparkContext.defaultParallelism
    # The trips have a null pickup time and differ only in their fare.
    deduped_df = corrections.deduplicate_trips(
        make_df(spark, [trip(time=None, fare=float(fare)) for fare in range(count)])
    )
    _, before_shuffle = get_executed_plan(deduped_df).split("Exchange hashpartitioning")
    assert "Aggregate" not in before_shuffle
    assert deduped_df.count() == count
    assert largest_task_share(deduped_df) * count < 300


def test_deduplication_ignores_sign_of_zero_and_nan(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TRIPS_PER_TASK", 1)
    rows = [
        trip(zone, tip=tip)
        for zone in range(4)
        for tip in (0.0, -0.0, NAN, -NAN, None, None)
    ]
    assert (
        collect_tuples(
            corrections.deduplicate_trips(make_df(spark, rows)).select("copies")
        )
        == [(2,)] * 12
    )


def test_stream_partition_size_stays_bounded_for_large_backlog(
    spark, settings, tmp_path, monkeypatch
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(sizing, "TRIPS_PER_TASK", 200)
    # Disable rebalance hints so each output file holds the rows of one aggregation or join task.
    monkeypatch.setattr(type(spark.range(0)), "hint", lambda df, *_: df)
    job = UniqueTrips(spark, f"{tmp_path}/job")
    for name, count in (("first", 4000), ("second", 8000)):
        rows = [trip(fare=float(fare)) for fare in range(count)]
        write_parquet(tmp_path / "in" / f"{name}.parquet", rows)
        result_df = job.run(trip_stream(spark, f"{tmp_path}/in"))
    assert collect_tuples(result_df) == collect_tuples(make_df(spark, rows))
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("job/trips/*/*/*.parquet")
        )
        < 300
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
