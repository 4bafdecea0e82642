"""SQL fragments shared by the reference queries."""

# Round the mean to drop the trailing digits, which depend on floating-point summation order.
ROUNDED_MEAN = "printf('%.12e', avg_tip_pct)::DOUBLE"


def parse_text_id(column: str) -> str:
    """Build an expression that parses a string ID as BIGINT, or returns null if it is invalid."""
    return f"try_cast(regexp_extract({column}, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS BIGINT)"


def join_zone_names(relation: str, lookup: str = "zones") -> str:
    """Build a subquery that left-joins borough and zone names to a table or subquery on pickup location ID."""
    return f"""(
    SELECT r.*, if(z.locationid IS NULL, 'Unknown', z.borough) AS borough,
           if(z.locationid IS NULL, 'Unknown', z.zone) AS zone
    FROM {relation} r LEFT JOIN {lookup} z ON r.pulocationid = z.locationid)"""


def position(score_col: str = "avg_tip_pct", partition: str = "NULL") -> str:
    """Build a window expression that ranks zones by ``score_col`` in descending order."""
    return f"row_number() OVER (PARTITION BY {partition} ORDER BY round({score_col}, 6) DESC, pulocationid)"


def means_by_trip(trips: str) -> str:
    """Build a subquery for each zone's trip-weighted mean tip percent."""
    return f"(SELECT pulocationid, avg(tip_pct) AS avg_tip_pct, count(*) AS count FROM {trips} GROUP BY 1)"


def means_by_hour(trips: str) -> str:
    """Build a subquery for the unweighted average of each zone's hourly mean tip percents."""
    return f"""(
    SELECT pulocationid, avg(hourly) AS avg_tip_pct, count(*) AS count
    FROM (SELECT pulocationid, avg(tip_pct) AS hourly FROM {trips} GROUP BY pulocationid, pickup_hour)
    GROUP BY 1)"""


def top_20(means: str) -> str:
    """Build a subquery for the top 20 rows of ``means`` by mean tip percent."""
    return (
        f"(SELECT * FROM {means} ORDER BY {ROUNDED_MEAN} DESC, pulocationid LIMIT 20)"
    )


def ranking(means: str, lookup: str = "zones") -> str:
    """Build a query that adds zone names to ``means`` and selects the ranking output columns."""
    return f"SELECT pulocationid, borough, zone, avg_tip_pct, count FROM {join_zone_names(means, lookup)}"


def both_rankings(trips: str, lookup: str) -> str:
    """Build a query that unions the trip-weighted and hour-weighted top 20 rankings."""
    return f"""
WITH counted AS {trips}, lookup AS (FROM {lookup})
SELECT 'trip' AS weighting, * FROM ({ranking(top_20(means_by_trip("counted")), "lookup")})
UNION ALL
SELECT 'hour', * FROM ({ranking(top_20(means_by_hour("counted")), "lookup")})"""


TIP_PCT = "if(fare_amount > 0 AND NOT isnan(fare_amount), (coalesce(tip_amount, 0) / fare_amount) * 100, 0)"
HOUR = "coalesce(hour(tpep_pickup_datetime), -1)::INT"
TEXT_HOUR = """if(
    length(tpep_pickup_datetime) > 12 AND regexp_full_match(trim(tpep_pickup_datetime[12:13], ' '), '[+-]?[0-9]+'),
    try_cast(tpep_pickup_datetime[12:13] AS INT), -1)"""
UTC_PICKUP = "make_timestamp(epoch_us(tpep_pickup_datetime))"
FLOAT_ID = "try_cast(trunc(pulocationid) AS BIGINT)"

PREPARED_TRIPS = f"(SELECT *, {HOUR} AS pickup_hour, {TIP_PCT} AS tip_pct FROM trips WHERE pulocationid >= 0)"
FINITE_TRIPS = f"(SELECT * FROM {PREPARED_TRIPS} WHERE isfinite(tip_pct))"
DATED_TRIPS = f"(SELECT *, tpep_pickup_datetime::DATE AS pickup_date FROM {FINITE_TRIPS} WHERE pickup_hour >= 0)"
PAID_TRIPS = f"""(
    SELECT *, coalesce(tip_amount, 0) AS tip FROM {PREPARED_TRIPS}
    WHERE isfinite(fare_amount) AND fare_amount > 0 AND isfinite(coalesce(tip_amount, 0)))"""

_SHARED_COLUMNS = "source_file, file_month, fare_amount, tip_amount, tpep_pickup_datetime IS NULL AS no_time"
# Union of all rows from the four layouts. Unparseable location IDs become null.
ALL_LAYOUTS = f"""(
    SELECT 'trips' AS layout, pulocationid, {HOUR} AS pickup_hour, {_SHARED_COLUMNS} FROM trips
    UNION ALL
    SELECT 'trips_recent', pulocationid, coalesce(hour({UTC_PICKUP}), -1)::INT, {_SHARED_COLUMNS} FROM trips_recent
    UNION ALL
    SELECT 'trips_text', {parse_text_id("pulocationid")}, {TEXT_HOUR}, {_SHARED_COLUMNS} FROM trips_text
    UNION ALL
    SELECT 'trips_export', {FLOAT_ID}, -1, {_SHARED_COLUMNS} FROM trips_export)"""
ALL_PREPARED_TRIPS = (
    f"(SELECT *, {TIP_PCT} AS tip_pct FROM {ALL_LAYOUTS} WHERE pulocationid >= 0)"
)

VALID_LINES = f"""(
    SELECT * FROM (
        SELECT {parse_text_id("locationid")} AS locationid, nullif(borough, '') AS borough,
               nullif(zone, '') AS zone, line_no
        FROM zone_lookup)
    WHERE locationid IS NOT NULL)"""
LATEST_LINES = f"""(
    SELECT *, count(*) OVER (PARTITION BY locationid) AS line_count FROM {VALID_LINES}
    QUALIFY line_no = max(line_no) OVER (PARTITION BY locationid))"""
