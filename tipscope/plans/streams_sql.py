"""SQL queries that reproduce the final results of ``plans.streams``."""

from tipscope.plans.common_sql import (
    ALL_PREPARED_TRIPS,
    DATED_TRIPS,
    FINITE_TRIPS,
    PREPARED_TRIPS,
    TIP_PCT,
    both_rankings,
    join_zone_names,
)
from tipscope.plans.distributions_sql import RANKED_TRIPS
from tipscope.plans.rankings_sql import ZONE_HOUR_STATS

STREAM_ENRICH_TRIPS = f"""
SELECT source_file, pulocationid, tpep_pickup_datetime, borough, zone, pickup_hour, tip_pct FROM {join_zone_names(PREPARED_TRIPS)}"""

STREAM_ZONE_HOUR_STATS = ZONE_HOUR_STATS

STREAM_TOP_ZONES = both_rankings(PREPARED_TRIPS, "zones")
STREAM_MIXED_TOP_ZONES = both_rankings(ALL_PREPARED_TRIPS, "zones")

STREAM_SLIDING_TIPS = f"""
SELECT borough, time_bucket(INTERVAL 15 MINUTES, tpep_pickup_datetime) - to_minutes(15 * back) AS window_start,
       count(*) AS trips, avg(tip_pct) AS avg_tip_pct, max(tip_pct) AS max_tip_pct
FROM (SELECT *, unnest(range(4)) AS back FROM {join_zone_names(DATED_TRIPS)}) GROUP BY 1, 2"""

STREAM_DAILY_CLOSE = f"""
SELECT pulocationid, pickup_date, count(*) FILTER (on_time) AS trips,
       avg(tip_pct) FILTER (on_time) AS avg_tip_pct, count(*) FILTER (NOT on_time) AS diverted_trips
FROM (SELECT *, date_diff('month', pickup_date, file_month) = 0 AS on_time FROM {DATED_TRIPS}) GROUP BY 1, 2"""

STREAM_PICKUP_SPELLS = f"""
WITH gaps AS (
    SELECT pulocationid, tpep_pickup_datetime AS pickup, tip_pct,
           pickup > lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup) + INTERVAL 30 MINUTES AS apart
    FROM {DATED_TRIPS}),
numbered AS (SELECT *, sum(if(apart, 1, 0)) OVER (PARTITION BY pulocationid ORDER BY pickup) AS spell FROM gaps)
SELECT pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup,
       count(*) AS trips, avg(tip_pct) AS avg_tip_pct
FROM numbered GROUP BY pulocationid, spell"""

STREAM_DEDUPE_TRIPS = """
SELECT pulocationid, dolocationid, tpep_pickup_datetime, fare_amount, tip_amount
FROM (SELECT DISTINCT * EXCLUDE (source_file, file_month) FROM trips)"""

STREAM_TIP_ALERTS = f"""
WITH own AS (SELECT pulocationid, tip_pct AS own_pct FROM {RANKED_TRIPS} WHERE n >= 100 AND place = (99 * n + 99) // 100),
city AS (
    SELECT tip_pct FROM {FINITE_TRIPS} QUALIFY row_number() OVER (ORDER BY tip_pct) = (99 * count(*) OVER () + 99) // 100),
checked AS (
    SELECT pulocationid::BIGINT AS pulocationid, tpep_pickup_datetime, fare_amount, tip_amount,
           {TIP_PCT} AS tip_pct, coalesce(own_pct, (FROM city)) AS threshold
    FROM trips_recent LEFT JOIN own USING (pulocationid))
SELECT * FROM checked WHERE pulocationid >= 0 AND isfinite(tip_pct) AND tip_pct - threshold > 1e-6"""
