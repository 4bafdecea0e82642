"""Reference SQL for the queries in ``plans.deliveries``."""

from tipscope.plans.common_sql import (
    ALL_LAYOUTS,
    ALL_PREPARED_TRIPS,
    FINITE_TRIPS,
    LATEST_LINES,
    PREPARED_TRIPS,
    TIP_PCT,
    UTC_PICKUP,
    join_zone_names,
    parse_text_id,
)

RIDE_KEY = "(vendorid, pulocationid, dolocationid, tpep_pickup_datetime, tpep_dropoff_datetime)"


def net_of_reversals(trips: str, ride_key: str = RIDE_KEY) -> str:
    """Build a query for zone means net of reversals, matching each ride's n-th reversal to its n-th charge."""
    return f"""
WITH numbered AS (
    SELECT pulocationid, tip_pct, fare_amount AS fare, coalesce(tip_amount, 0) AS tip,
           {ride_key}::VARCHAR AS ride,
           row_number() OVER (PARTITION BY ride, fare, tip) AS nth
    FROM {trips}),
marked AS (
    SELECT a.*, b.nth IS NOT NULL AS paired
    FROM numbered a LEFT JOIN (FROM numbered WHERE fare <> 0 AND NOT isnan(fare)) b
      ON a.ride = b.ride AND a.nth = b.nth AND a.fare = -b.fare AND a.tip = -b.tip)
SELECT pulocationid, count(*) AS trips, count(*) FILTER (paired AND fare < 0) AS pairs,
       count(*) FILTER (NOT paired AND fare < 0) AS unpaired_reversals,
       avg(tip_pct) AS avg_tip_pct, avg(tip_pct) FILTER (NOT paired) AS net_tip_pct
FROM marked GROUP BY 1"""


CLEAN_LOCATION_IDS = f"""
SELECT raw_id, id AS pulocationid, id >= 0 AS kept, count(*) AS trips
FROM (SELECT pulocationid AS raw_id, coalesce({parse_text_id("pulocationid")}, -1) AS id FROM trips_text)
GROUP BY ALL"""

PICKUP_HOURS_BY_LAYOUT = f"""
SELECT layout, pickup_hour, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY layout) AS share
FROM {ALL_LAYOUTS} GROUP BY 1, 2"""

PROFILE_TRIP_FILES = f"""
SELECT layout, source_file, count(*) AS row_count,
       count(*) FILTER (coalesce(pulocationid, -1) < 0) AS dropped_rows,
       count(DISTINCT pulocationid) FILTER (pulocationid >= 0) AS zone_count,
       count(*) FILTER (no_time) AS null_times,
       count(*) - count(fare_amount) AS null_fares,
       count(*) - count(tip_amount) AS null_tips,
       min(fare_amount) FILTER (isfinite(fare_amount)) AS min_fare,
       max(fare_amount) FILTER (isfinite(fare_amount)) AS max_fare,
       max(tip_amount) FILTER (isfinite(tip_amount)) AS max_tip
FROM {ALL_LAYOUTS} GROUP BY 1, 2"""

LOOKUP_COVERAGE = """
WITH pickups AS (
    SELECT coalesce(pulocationid, -1) AS id, count(*) AS n,
           min(file_month) AS first_file_month, max(file_month) AS last_file_month
    FROM trips GROUP BY 1)
SELECT coalesce(id, z.locationid) AS locationid,
       CASE WHEN coalesce(id, z.locationid) < 0 THEN 'invalid' WHEN z.locationid IS NULL THEN 'unlisted'
            WHEN n IS NULL THEN 'unused' ELSE 'matched' END AS status,
       coalesce(n, 0) AS trips, first_file_month, last_file_month
FROM pickups FULL JOIN zones z ON id = z.locationid"""

QUARANTINE_BAD_TRIPS = """
SELECT source_file,
       CASE WHEN coalesce(pulocationid, -1) < 0 THEN 'bad_location'
            WHEN tpep_pickup_datetime IS NULL THEN 'no_time'
            WHEN (isfinite(fare_amount) AND fare_amount > 0) IS NOT TRUE THEN 'bad_fare'
            WHEN (isfinite(tip_amount) AND tip_amount >= 0) IS NOT TRUE THEN 'bad_tip'
            ELSE 'ok' END AS verdict,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS share
FROM trips GROUP BY 1, 2"""

DEDUPE_TRIPS = """
SELECT kept AS source_file, pulocationid, tpep_pickup_datetime, fare_amount, tip_amount, copies
FROM (
    SELECT * EXCLUDE (source_file, file_month), count(*) AS copies,
           first(source_file ORDER BY file_month, source_file) AS kept
    FROM trips GROUP BY ALL)"""

CANCEL_REVERSED_TRIPS = net_of_reversals(FINITE_TRIPS)

DIFF_REISSUED_FILES = """
WITH editions AS (
    SELECT *, false AS is_new FROM trips WHERE source_file IN (SELECT source_file FROM trips_reissued)
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM trips_reissued),
records AS (
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
    FROM editions GROUP BY ALL)
SELECT source_file, pulocationid, tpep_pickup_datetime, fare_amount, tip_amount, old_copies, new_copies
FROM records WHERE old_copies <> new_copies"""

REPLACE_REISSUED_FILES = f"""
WITH store AS (
    SELECT *, 'kept' AS action FROM trips WHERE source_file NOT IN (SELECT source_file FROM trips_reissued)
    UNION ALL BY NAME
    SELECT *, if(source_file IN (SELECT source_file FROM trips), 'replaced', 'added') AS action FROM trips_reissued)
SELECT source_file, coalesce(pulocationid, -1) AS pulocationid, action,
       count(*) AS trips, avg({TIP_PCT}) AS avg_tip_pct
FROM store GROUP BY 1, 2, 3"""

STORE_TRIPS_BY_MONTH = f"""
SELECT coalesce(strftime(pickup, '%Y-%m'), 'unknown') AS pickup_month, file_month, count(*) AS trips,
       min(pickup) AS first_pickup, max(pickup) AS last_pickup,
       date_diff('month', min(pickup)::DATE, file_month)::INT AS months_late
FROM (
    SELECT tpep_pickup_datetime AS pickup, file_month FROM trips
    UNION ALL
    SELECT {UTC_PICKUP}, file_month FROM trips_recent)
GROUP BY 1, 2"""

MERGE_MONTHLY_STATS = f"""
SELECT pulocationid, pickup_hour, count(*) AS trips, avg(tip_pct) AS avg_tip_pct, max(file_month) AS last_file_month
FROM {ALL_PREPARED_TRIPS} GROUP BY 1, 2"""

MERGE_ZONE_LOOKUP = f"""
SELECT locationid,
       if(u.line_no IS NULL, z.borough, u.borough) AS borough, if(u.line_no IS NULL, z.zone, u.zone) AS zone,
       z.borough AS old_borough, z.zone AS old_zone,
       CASE WHEN z.locationid IS NULL THEN 'inserted' WHEN u.line_no IS NULL THEN 'retained'
            WHEN z.borough IS NOT DISTINCT FROM u.borough AND z.zone IS NOT DISTINCT FROM u.zone THEN 'unchanged'
            ELSE 'updated' END AS action,
       coalesce(n, 0) AS trips
FROM zones z FULL JOIN {LATEST_LINES} u USING (locationid)
LEFT JOIN (SELECT pulocationid, count(*) AS n FROM trips GROUP BY 1) ON pulocationid = locationid"""

_TRIM_PATTERN = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
EXPORT_ZONE_DAYS_CSV = f"""
SELECT pulocationid, nullif(regexp_replace(borough, {_TRIM_PATTERN}, '', 'g'), '') AS borough,
       nullif(regexp_replace(zone, {_TRIM_PATTERN}, '', 'g'), '') AS zone,
       tpep_pickup_datetime::DATE AS pickup_date, pickup_hour, count(*) AS trips, avg(tip_pct) AS avg_tip_pct
FROM {join_zone_names(PREPARED_TRIPS)} GROUP BY 1, 2, 3, 4, 5"""

EXPORT_TRIPS_JSON = f"""
SELECT pulocationid, zone, tpep_pickup_datetime,
       coalesce(fare_amount, 0) AS fare_amount, coalesce(tip_amount, 0) AS tip_amount
FROM {join_zone_names("(SELECT * REPLACE (coalesce(pulocationid, -1) AS pulocationid) FROM trips)")}"""
