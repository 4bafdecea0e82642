"""Edge-case tests for column expressions, with ANSI mode on and off."""

import re
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql.functions import col

from tests.support import INF, NAN, make_df
from tipscope.functions.ids import parse_zone_id
from tipscope.functions.numbers import magnitude_bucket, tip_percent
from tipscope.functions.times import hour_of_day, epoch_minutes, month_label, to_utc_ntz


@pytest.fixture(autouse=True, params=["true", "false"])
def ansi_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def evaluate(spark, column_fn, data_type, values):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [
        result
        for (result,) in df.select(
            column_fn(col("value"), df.schema[0].dataType)
        ).collect()
    ]


@pytest.mark.parametrize(
    "kind, values, expected",
    [
        ("string", ["12", " 12 ", "+12", "012", "12.", "12.7"], 12),
        ("string", ["-9", "-9.9"], -9),
        (
            "string",
            [None, "", "x", "1e2", "1_0", ".5", "12\n", "\t12", "４２", str(2**63)],
            None,
        ),
        ("double", [12.0, 12.7], 12),
        ("double", [-0.5], 0),
        ("double", [-(2.0**63)], -(2**63)),
        ("double", [None, NAN, INF, -INF, 1e30, 2.0**63], None),
        ("float", [12.5], 12),
        ("int", [12], 12),
        ("date", [date(2023, 1, 1)], None),
    ],
)
def test_parse_zone_id(spark, kind, values, expected):
    assert evaluate(spark, parse_zone_id, kind, values) == [expected] * len(values)


def test_parse_zone_id_from_decimal(spark):
    df = spark.createDataFrame(
        [(Decimal("12.7"),), (Decimal(2**63),)], "value decimal(30, 1)"
    )
    assert [
        row[0]
        for row in df.select(parse_zone_id(df.value, df.schema[0].dataType)).collect()
    ] == [12, None]


@hypothesis_settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    strategies.lists(
        strategies.text("0123456789 +-.e\n", max_size=22), min_size=100, max_size=200
    )
)
def test_parse_zone_id_matches_reference_regex(spark, texts):
    def reference_parse(text):
        match = re.fullmatch(r"([+-]?[0-9]+)([.][0-9]*)?", text.strip(" "))
        return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None

    assert evaluate(spark, parse_zone_id, "string", texts) == [
        reference_parse(text) for text in texts
    ]


@pytest.mark.parametrize(
    "kind, values, expected",
    [
        ("timestamp_ntz", [datetime(2024, 1, 1, 7, 30), datetime(1500, 1, 1, 7)], 7),
        (
            "timestamp_ltz",
            [
                datetime(2024, 7, 1, 7, 59, tzinfo=UTC),
                datetime(1969, 12, 31, 7, tzinfo=UTC),
            ],
            7,
        ),
        ("timestamp_ntz", [None], -1),
        ("timestamp_ltz", [None], -1),
        ("date", [date(2024, 1, 1)], -1),
        ("bigint", [1_700_000_000], -1),
        (
            "string",
            [
                "2024-01-01 07:30:00",
                "2024-01-01T07:00:00+02:00",
                "2024-01-01 07",
                "2024-01-01  7:05",
            ],
            7,
        ),
        ("string", ["2024-01-01 99:00:00"], 99),
        (
            "string",
            [
                None,
                "",
                "2024-01-01",
                "2024-01-01 7",
                "2024-01-01 7:05:00",
                "2024-01-01 7.5",
            ],
            -1,
        ),
    ],
)
def test_hour_of_day(spark, kind, values, expected):
    assert evaluate(spark, hour_of_day, kind, values) == [expected] * len(values)


def test_tip_percent(spark):
    cases = {
        (10.0, 2.0): 20,
        (0.01, 5.0): 50_000,
        (10.0, -1.0): -10,
        (10.0, None): 0,
        (10.0, NAN): NAN,
    }
    cases |= {(fare, 1.0): 0 for fare in (None, 0.0, -5.0, NAN, INF)}
    df = make_df(spark, list(cases), "fare double, tip double").select(
        tip_percent("fare", "tip")
    )
    assert [row[0] for row in df.collect()] == pytest.approx(
        list(cases.values()), nan_ok=True
    )


def test_to_utc_ntz_is_exact_across_dst_fall_back(spark):
    times = [datetime(2023, 11, 5, hour, 0, 0, 123456) for hour in range(2, 8)]
    aware_times = [time.replace(tzinfo=UTC) for time in times]
    assert (
        evaluate(spark, lambda time, _: to_utc_ntz(time), "timestamp_ltz", aware_times)
        == times
    )


def test_epoch_minutes_and_month_label_at_epoch_boundary(spark):
    times = [datetime(1969, 12, 31, 23, 59, 59), datetime(1970, 1, 1, 0, 0, 59), None]
    assert evaluate(
        spark, lambda time, _: epoch_minutes(time), "timestamp_ntz", times
    ) == [-1, 0, None]
    assert evaluate(
        spark, lambda time, _: month_label(time), "timestamp_ntz", times
    ) == [
        "1969-12",
        "1970-01",
        "unknown",
    ]


def test_magnitude_bucket_is_monotonic(spark):
    values = [
        -INF,
        -1e308,
        -20.0,
        -1e-300,
        -0.0,
        0.0,
        1e-300,
        19.99,
        20.0,
        25.0,
        1e308,
        INF,
        NAN,
    ]
    buckets = evaluate(
        spark, lambda value, _: magnitude_bucket(value, 128), "double", values
    )
    assert buckets == sorted(buckets)
    assert buckets[values.index(20.0)] < buckets[values.index(25.0)]
