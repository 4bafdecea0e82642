"""Tests for reading trip files and the zone lookup, and for writing exports."""

import json
import os
from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest

from tests.awkward import NAMES
from tests.support import INF, NAN, make_df, collect_tuples, write_parquet
from tipscope.jobs.rank import load_trips
from tipscope.plans import rankings, steps
from tipscope.schema import DELIVERY_COLUMNS, ZONE_SCHEMA
from tipscope.sources import exports, footers, trip_files
from tipscope.sources.files import InputError
from tipscope.sources.zone_csv import read_zone_lines
from tipscope.workspace import make_scratch_path, get_shared_folder


def layout(id_type="bigint", time_type="timestamp_ntz"):
    return f"pulocationid {id_type}, tpep_pickup_datetime {time_type}, fare_amount double, tip_amount double"


@pytest.fixture(params=[32, 0], ids=["few files", "footers read by executors"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(footers, "FEW_FILES", request.param)


def test_each_file_is_read_with_its_own_schema(spark, tmp_path, either_way):
    write_parquet(
        tmp_path / "plain.parquet", [(1, datetime(2023, 1, 1, 5), 10.0, 1.0)], layout()
    )
    write_parquet(tmp_path / "a [b] {c}*%20.parquet", [(2, None, None, NAN)], layout())
    write_parquet(
        tmp_path / "2024" / "zoned.parquet",
        [(3, datetime(2024, 1, 1, 6, tzinfo=UTC), 10.0, None), (-4, None, 1.0, 1.0)],
        layout("int", "timestamp_ltz"),
    )
    write_parquet(
        tmp_path / "text.parquet",
        [(2, "extra", " 4.5", 8, "2022-11-01 07:00"), (2, "extra", "junk", 8, None)],
        "Tip_Amount int, note string, PULocationID string, fare_amount bigint, tpep_pickup_datetime string",
    )
    write_parquet(
        tmp_path / "export.parquet",
        [(5.9, date(2022, 10, 1), 3.0, 1.0)],
        layout("double", "date"),
    )
    (tmp_path / "_SUCCESS").touch()

    assert collect_tuples(load_trips(spark, str(tmp_path))) == [
        (1, 5, 10.0, 1.0),
        (2, -1, 0.0, "nan"),
        (3, 6, 10.0, 0.0),
        (4, 7, 8.0, 2.0),
        (5, -1, 3.0, 1.0),
    ]
    assert sorted(
        len(group.files) for group in trip_files.scan_layouts(spark, tmp_path.as_uri())
    ) == [1, 1, 1, 2]


def test_schema_grouping_falls_back_to_driver_when_executors_cannot_open_files(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(footers, "FEW_FILES", 0)
    id_types = ["int", "string", "int", "int"]
    paths = [
        write_parquet(tmp_path / f"{n} %.parquet", [], layout(id_type))
        for n, id_type in enumerate(id_types)
    ]
    # Hadoop resolves relative paths, but Arrow rejects them.
    files = [f"file://{path}" for path in paths[:3]] + [os.path.relpath(paths[3])]
    assert footers.group_files_by_schema(spark, files) == [
        [files[0], files[2]],
        [files[1]],
        [files[3]],
    ]
    assert "Arrow cannot open 1 files" in caplog.text


def test_partition_directories_are_read_as_columns(spark, tmp_path):
    for month, name, id_type, zone in (
        (1, "001", "int", 7),
        (2, "late", "string", "8"),
    ):
        partition_dir = (
            tmp_path / f"file_month=2023-0{month}-01" / f"source_file={name}"
        )
        write_parquet(
            partition_dir / "part.parquet", [(zone, None, 10.0, 1.0)], layout(id_type)
        )
    assert collect_tuples(load_trips(spark, str(tmp_path), keep=DELIVERY_COLUMNS)) == [
        (date(2023, 1, 1), "001", 7, -1, 10.0, 1.0),
        (date(2023, 2, 1), "late", 8, -1, 10.0, 1.0),
    ]


def test_renamed_column_fails_queries_but_appears_in_raw_scan(spark, tmp_path):
    write_parquet(tmp_path / "zones.parquet", [], ZONE_SCHEMA)
    write_parquet(
        tmp_path / "trips.parquet" / "a.parquet",
        [(1, None, 10.0, 1.0)],
        layout().replace("tip_", "Tip_"),
    )
    assert steps.top_zones(spark, str(tmp_path)).first().avg_tip_pct == 10
    renamed_schema = layout().replace("tip_amount", "gratuity")
    write_parquet(
        tmp_path / "trips.parquet" / "b.parquet", [(2, None, 10.0, 3.0)], renamed_schema
    )
    with pytest.raises(InputError, match="b.parquet lacks tip_amount"):
        rankings.report_top_zones(spark, str(tmp_path), str(tmp_path / "report"))
    assert not (tmp_path / "report").exists()
    assert collect_tuples(steps.scan_trips_parquet(spark, str(tmp_path))) == [
        (1, None, 10, 1, None),
        (2, None, 10, None, 3),
    ]


def test_empty_directory_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="No trip files"):
        load_trips(spark, str(tmp_path))


@pytest.mark.parametrize("absent", range(4))
def test_missing_required_column_raises_input_error(
    spark, tmp_path, either_way, absent
):
    fields = layout().split(", ")
    name = fields.pop(absent).split()[0]
    write_parquet(tmp_path / "a.parquet", [], layout())
    write_parquet(tmp_path / "b.parquet", [], ", ".join(fields))
    with pytest.raises(InputError, match=f"b.parquet lacks {name}"):
        load_trips(spark, str(tmp_path))


@pytest.mark.parametrize("first_end", ["\n", "\r\n"])
@pytest.mark.parametrize("later_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "header", ['"LocationID","Borough","Zone"', "\ufefflocationid,borough,zone"]
)
def test_lookup_is_read_as_strings_in_line_order(
    spark, tmp_path, header, first_end, later_end
):
    lines = ['007,"N/A"," a, ""b"" \\"', '2,"",', "x,Unknown,null", ""]
    (tmp_path / "zones.csv").write_bytes(
        (header + first_end + later_end.join(lines)).encode()
    )
    assert collect_tuples(read_zone_lines(spark, str(tmp_path / "zones.csv"))) == [
        (1, "007", "N/A", ' a, "b" \\'),
        (2, "2", None, None),
        (3, "x", "Unknown", "null"),
    ]


def test_lookup_must_be_single_file_with_required_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("LocationID,Zone\n1,x\n")
    with pytest.raises(InputError, match="lacks Borough"):
        read_zone_lines(spark, str(tmp_path))
    (tmp_path / "b.csv").write_text("LocationID,Zone\n1,x\n")
    with pytest.raises(InputError, match="exactly one file"):
        read_zone_lines(spark, str(tmp_path))


def test_json_export_round_trips_values_and_omits_nulls(spark, tmp_path):
    amounts = [NAN, INF, -INF, 0.1 + 0.2, None]
    rows = [
        (name, amounts[n % 5], datetime(2023, 3, 12, 2, 30, 0, n))
        for n, name in enumerate(NAMES)
    ]
    df = make_df(spark, rows, "name string, amount double, time timestamp_ntz")
    exports.write_json(df.union(df), str(tmp_path))
    exports.write_json(df, str(tmp_path))

    records = [
        json.loads(line)
        for part in tmp_path.glob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    assert collect_tuples(
        exports.read_json(spark, str(tmp_path), df.schema)
    ) == collect_tuples(df)
    assert not any(None in record.values() for record in records)


def test_csv_export_writes_header_in_every_part_file(spark, tmp_path):
    df = spark.range(10, numPartitions=3).selectExpr("id", "' a\\n' || id AS name")
    exports.write_csv(df.repartition(5), str(tmp_path))
    exports.write_csv(df, str(tmp_path), trim=True)
    assert [part.read_text().splitlines()[0] for part in tmp_path.glob("part-*")] == [
        "id,name"
    ] * 3
    assert collect_tuples(exports.read_csv(spark, str(tmp_path), df.schema)) == [
        (n, f"a\n{n}") for n in range(10)
    ]


@pytest.mark.parametrize(
    "write", [exports.write_csv, exports.write_json, exports.write_table]
)
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(InputError, match="holds notes.txt"):
            write(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = make_scratch_path(spark, "x")
    second = make_scratch_path(spark, "x")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
