"""Test helpers for building small inputs and comparing results."""

import itertools
import math
import os
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tipscope.schema import TRIP_SCHEMA

NAN, INF = math.nan, math.inf

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def make_arrow_table(rows, schema=TRIP_SCHEMA):
    """Build an Arrow table from tuples in ``schema`` order or from dicts, where omitted columns are null."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_parquet(path, rows, schema=TRIP_SCHEMA):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def make_df(spark, rows, schema=TRIP_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def trip(zone=1, time="2023-01-10 08:00", fare=10.0, tip=2.0, **overrides):
    """Build a card-paid trip record from the January file; ``overrides`` adds or replaces columns."""
    return {
        "pulocationid": zone,
        "tpep_pickup_datetime": (
            datetime.fromisoformat(time) if isinstance(time, str) else time
        ),
        "fare_amount": fare,
        "tip_amount": tip,
        "payment_type": 1,
        "source_file": "january",
        "file_month": date(2023, 1, 1),
        **overrides,
    }


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def sql_to_arrow(folder, query):
    with connect_duckdb(folder) as connection:
        return connection.sql(query).to_arrow_table()


def sql_to_pandas(folder, query):
    return sql_to_arrow(folder, query).to_pandas()


def collect_tuples(df):
    """Collect a DataFrame as sorted tuples, replacing NaN with a string so that NaNs compare equal."""
    rows = [
        tuple("nan" if value != value else value for value in row)
        for row in df.collect()
    ]
    return sorted(
        rows,
        key=lambda row: [
            (value is None, isinstance(value, str), value) for value in row
        ],
    )


def assert_same_table(actual, expected, tolerance=1e-9):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], name


def _sort_table(table):
    exact_keys = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_keys = [
        pc.add(column.cast(pa.float32()), 0.0)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(index): column for index, column in enumerate(exact_keys + float_keys)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def snapshot_file_stats(folder):
    """Return the size and modification time of every file under ``folder``, keyed by path."""
    return {
        str(path): (path.stat().st_size, path.stat().st_mtime_ns)
        for path in folder.rglob("*")
        if path.is_file()
    }


def corrupt_column(path, column):
    """Corrupt one column of a Parquet file for fault injection, preserving the file's size and modification time."""
    path, original_stat, metadata = (
        Path(path),
        Path(path).stat(),
        pq.read_metadata(path),
    )
    with path.open("r+b") as file:
        file.seek(
            metadata.row_group(0)
            .column(metadata.schema.names.index(column))
            .data_page_offset
        )
        file.write(bytes(16))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    # Remove the .crc file, or Hadoop's checksum verification would reject the whole file.
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_on_call(module, function_name, call_number=1):
    """Return a patch that raises ``SimulatedCrash`` instead of running the function on call ``call_number``."""
    original = getattr(module, function_name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise SimulatedCrash
        return original(*args, **kwargs)

    return mock.patch.object(module, function_name, wrapper)


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
