"""Generate an edge-case test dataset. All rows, names and malformed strings are synthetic."""

import random
from datetime import date, datetime, timedelta

from tests.support import INF, NAN, write_parquet
from tipscope.sources.dataset import TABLES, get_table_path

NAMES = [
    None,
    "",
    " ",
    "North",
    "north",
    " North ",
    "N/A",
    "Unknown",
    "null",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash",
    "ends\\",
    "two\nlines",
    "cr\r\nlf",
    "\ttabbed\t",
    "#hash",
    "Pré",
    "Pré",
    "～",
    "\U0001f695",
    "x" * 5000,
]
TEXT_IDS = [
    None,
    "",
    " ",
    " 12 ",
    "+12",
    "012",
    "12.",
    "12.7",
    "-0.5",
    "-9",
    "+-9",
    ".5",
    "1e2",
    "1_0",
    "12\n",
    "\t12",
    "４２",
    "4294967301",
    "9223372036854775807",
    "9223372036854775808",
    "0" * 40 + "7",
    "N/A",
    "12,0",
]
TEXT_TIMES = [
    None,
    "",
    "2022-11-01",
    "2022-11-01 0",
    "2022-11-01 20",
    "2022-11-01 7:05:00",
    "2022-11-01  7:08:28",
    "2022-11-01 7 ",
    "2022-11-01 99:00:00",
    "2022-11-01 -3:00",
    "2022-11-01 +4:00",
    "2022-11-01 1.5",
    "2022-11-01 \t5",
    "2022-11-01   ",
    "2022-11-01T07:00:00+02:00",
    "11/01/2022 08:45:53 AM",
    "\U0001f695" * 11 + "06",
]
FLOAT_IDS = [None, NAN, INF, -INF, 1e30, 2.0**63, -(2.0**63), 2.0**53, 12.7, -0.5, -1.0]
# Covers extreme dates, the Gregorian cutover, the Unix epoch, a month boundary and DST transitions.
TIMES = [
    None,
    datetime(1, 2, 1, 5),
    datetime(1582, 10, 10, 12),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(1970, 1, 1),
    datetime(2023, 1, 31, 23, 45),
    datetime(2023, 2, 1, 0, 15),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 11, 5, 4, 0),
    datetime(2023, 12, 5, 9),
    datetime(9999, 12, 30, 23),
]
FILES = [
    "a.parquet",
    "A.parquet",
    "a.parquet ",
    "",
    "001",
    "1",
    "dir/x=1%2F.parquet",
    "é" * 300,
]
FILE_MONTHS = [
    date(1582, 10, 10),
    date(2023, 1, 1),
    date(2023, 2, 1),
    date(2023, 2, 28),
    date(2023, 3, 31),
    date(2023, 12, 1),
]
EDGE_CASE_IDS = [None, -1, -9, 0, 999, 2**31 - 1]
# Limit non-finite tip percentages to these zones so that the rankings also contain finite means.
NON_FINITE_ZONE_VALUES = {3: [NAN], 4: [INF], 5: [-INF], 6: [INF, -INF]}


def write_dataset(data_dir, seed=7):
    """Write every table as multiple Parquet part files and return the dataset path."""
    rng = random.Random(seed)
    trips = _generate_typed_trips(rng, 2400)
    trips += [{**row, "pulocationid": 2**63 - 1} for row in trips[:3]]
    reissued = [
        row
        for row in trips
        if row["source_file"] in ("", "A.parquet") and rng.random() < 0.9
    ]
    reissued += [{**row, "tip_amount": 1.25} for row in reissued[:20]] + reissued[20:30]
    reissued += [{**row, "source_file": "supplement"} for row in trips[:40]]
    tables = {
        "trips": trips,
        "trips_recent": _generate_typed_trips(rng, 400),
        "trips_text": [
            _to_text_layout(rng, row) for row in _generate_typed_trips(rng, 400)
        ],
        "trips_export": [
            _to_export_layout(rng, row) for row in _generate_typed_trips(rng, 200)
        ],
        "trips_reissued": reissued,
        "zones": [
            (zone, rng.choice(NAMES[:9]), NAMES[zone % len(NAMES)], None)
            for zone in range(-1, 45)
        ],
        "zone_lookup": _generate_lookup_rows(rng),
    }
    for table, rows in tables.items():
        for part in range(3):
            write_parquet(
                f"{get_table_path(str(data_dir), table)}/part-{part}.parquet",
                rows[part::3],
                TABLES[table],
            )
    return str(data_dir)


def write_empty_dataset(data_dir):
    """Write every table with zero rows and return the dataset path."""
    for table, schema in TABLES.items():
        write_parquet(get_table_path(str(data_dir), table), [], schema)
    return str(data_dir)


def _maybe_edge_case(rng, default, edge_cases, rate=0.08):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _generate_typed_trips(rng, count):
    rows = [_generate_trip(rng) for _ in range(count)]
    duplicates = [
        {**row, **_delivery(rng)} for row in rng.choices(rows[:40], k=count // 10)
    ]
    reversals = [
        {
            **row,
            "fare_amount": -row["fare_amount"],
            "tip_amount": -(row["tip_amount"] or 0.0),
        }
        for row in rng.choices(rows[:80], k=count // 15)
        if row["fare_amount"] is not None
    ]
    rows += duplicates + reversals
    rng.shuffle(rows)
    return rows


def _delivery(rng):
    return {"source_file": rng.choice(FILES), "file_month": rng.choice(FILE_MONTHS)}


def _generate_trip(rng):
    zone = _maybe_edge_case(
        rng, 12 if rng.random() < 1 / 3 else rng.randrange(1, 40), EDGE_CASE_IDS
    )
    pickup = datetime(2023, 1, 10) + timedelta(
        minutes=15 * rng.randrange(4000), microseconds=rng.randrange(2)
    )
    fare = rng.choice([10.0, 20.0, round(rng.uniform(3, 60), 2)])
    tip = rng.choice([0.0, 2.0, round(rng.uniform(0, 12), 2)])
    return {
        "vendorid": _maybe_edge_case(rng, 1, [None, 2]),
        "tpep_pickup_datetime": _maybe_edge_case(rng, pickup, TIMES),
        "tpep_dropoff_datetime": _maybe_edge_case(
            rng, pickup + timedelta(minutes=fare), TIMES
        ),
        "passenger_count": _maybe_edge_case(rng, 1, [None, 0]),
        "trip_distance": _maybe_edge_case(rng, fare / 4, [None, NAN, INF, 0.0, -1.0]),
        "ratecodeid": _maybe_edge_case(rng, 1, [None, 99]),
        "store_and_fwd_flag": _maybe_edge_case(rng, "N", [None, "", "n"]),
        "pulocationid": zone,
        "dolocationid": _maybe_edge_case(rng, rng.randrange(1, 50), EDGE_CASE_IDS),
        "payment_type": _maybe_edge_case(rng, rng.choice([1, 1, 2]), [None, -1, 0]),
        "fare_amount": _maybe_edge_case(
            rng, fare, [None, NAN, INF, -INF, 0.0, -0.0, -5.0, 0.01]
        ),
        "tip_amount": _maybe_edge_case(
            rng,
            tip,
            [None, -0.0, -1.5, 900.0, *NON_FINITE_ZONE_VALUES.get(zone, []) * 4],
            0.12,
        ),
        "tolls_amount": _maybe_edge_case(rng, 0.0, [None, NAN, INF, 1e300]),
        **_delivery(rng),
    }


def _to_text_layout(rng, row):
    return {
        **row,
        "pulocationid": _maybe_edge_case(rng, str(row["pulocationid"]), TEXT_IDS, 0.4),
        "tpep_pickup_datetime": _maybe_edge_case(
            rng, str(row["tpep_pickup_datetime"]), TEXT_TIMES, 0.4
        ),
        **dict.fromkeys(["dolocationid", "payment_type", "tpep_dropoff_datetime"]),
    }


def _to_export_layout(rng, row):
    pickup = row["tpep_pickup_datetime"]
    zone = _maybe_edge_case(rng, row["pulocationid"], FLOAT_IDS, 0.3)
    return {
        **row,
        "pulocationid": zone,
        "tpep_pickup_datetime": pickup and pickup.date(),
    }


def _generate_lookup_rows(rng):
    zone_ids = [*map(str, range(-1, 35)), *map(str, range(5, 25)), *TEXT_IDS]
    row_ids = rng.sample(range(-5, 1000), len(zone_ids))
    return [
        (row_id, zone, rng.choice(NAMES), rng.choice(NAMES), None)
        for row_id, zone in zip(row_ids, zone_ids)
    ]
