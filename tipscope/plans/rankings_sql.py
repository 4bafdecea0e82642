"""SQL equivalents of the queries in ``plans.rankings``."""

from tipscope.plans.common_sql import (
    ALL_PREPARED_TRIPS,
    HOUR,
    LATEST_LINES,
    PREPARED_TRIPS,
    ROUNDED_MEAN,
    TIP_PCT,
    both_rankings,
    means_by_hour,
    means_by_trip,
    join_zone_names,
    position,
    ranking,
    top_20,
)


def top_ranked_zones(means: str) -> str:
    """Return SQL for the top 10 zones in ``means``, with NaN sorted last."""
    return f"""
SELECT row_number() OVER (ORDER BY isnan(avg_tip_pct), {ROUNDED_MEAN} DESC, pulocationid)::INT AS position, *
FROM ({ranking(means)}) QUALIFY position <= 10"""


def borough_means(means: str) -> str:
    """Return SQL that averages ``means`` per borough and ranks the boroughs."""
    return f"""
SELECT *, row_number() OVER (ORDER BY nullif({ROUNDED_MEAN}, 'NaN') DESC NULLS LAST, borough)::INT AS position
FROM (
    SELECT borough, avg(nullif(avg_tip_pct, 'NaN')) AS avg_tip_pct
    FROM {join_zone_names(means)} WHERE borough IS NOT NULL GROUP BY 1)"""


def mean_histogram(means: str) -> str:
    """Return SQL for a histogram of the finite ``means`` with 20 equal-width bins."""
    return f"""
WITH finite AS MATERIALIZED (SELECT avg_tip_pct AS mean FROM {means} WHERE isfinite(avg_tip_pct)),
span AS (
    SELECT if(min(mean) = max(mean), 0.5, 0) AS pad, min(mean) - pad AS lo, max(mean) + pad AS hi
    FROM finite HAVING count(*) > 0),
bins AS (
    SELECT n::INT AS bin, lo + n * ((hi - lo) / 20) AS lower, if(n = 19, hi, lo + (n + 1) * ((hi - lo) / 20)) AS upper
    FROM (SELECT *, unnest(range(20)) AS n FROM span))
SELECT *, (SELECT count(*) FROM finite WHERE mean >= lower AND (mean < upper OR bin = 19)) AS frequency
FROM bins"""


JOB_BY_TRIP = ranking(top_20(means_by_trip(ALL_PREPARED_TRIPS)), LATEST_LINES)
JOB_BY_HOUR = ranking(top_20(means_by_hour(ALL_PREPARED_TRIPS)), LATEST_LINES)
JOB_BOTH = both_rankings(ALL_PREPARED_TRIPS, LATEST_LINES)
JOB_SINGLE_FILE = both_rankings(
    f"(SELECT coalesce(pulocationid, -1) AS pulocationid, {HOUR} AS pickup_hour, {TIP_PCT} AS tip_pct FROM trips)",
    LATEST_LINES,
)

COMPARE_JOBS = f"""
WITH paired AS (
    SELECT pulocationid, t.avg_tip_pct AS a, h.avg_tip_pct AS b,
           a = b OR (isfinite(a) AND isfinite(b) AND abs(a - b) <= 1e-9 * greatest(abs(a), abs(b))) AS same
    FROM {top_20(means_by_trip(PREPARED_TRIPS))} t FULL JOIN {top_20(means_by_hour(PREPARED_TRIPS))} h USING (pulocationid))
SELECT pulocationid, a AS by_trip_pct, b AS by_hour_pct, if(same, 0, a - b) AS delta,
       CASE WHEN b IS NULL THEN 'left_only' WHEN a IS NULL THEN 'right_only'
            WHEN same THEN 'equal' ELSE 'different' END AS status
FROM paired"""

SCAN_TRIPS_DRIFTED = f"""
SELECT source_file, pulocationid, pickup_hour,
       coalesce(fare_amount, 0) AS fare_amount, coalesce(tip_amount, 0) AS tip_amount
FROM {ALL_PREPARED_TRIPS}"""

LOAD_ZONE_LOOKUP = f"SELECT * FROM {LATEST_LINES}"

ENRICH_ZONES = f"SELECT pulocationid, tpep_pickup_datetime, borough, zone, pickup_hour, tip_pct FROM {join_zone_names(PREPARED_TRIPS)}"

ZONE_HOUR_STATS = f"""
SELECT pulocationid, borough, zone, pickup_hour,
       sum(tip_pct) AS sum_tip_pct, count(*) AS trips, avg(tip_pct) AS avg_tip_pct
FROM {join_zone_names(PREPARED_TRIPS)} GROUP BY ALL"""

ZONE_AVG_BY_TRIP = f"SELECT {position()} AS position, * FROM ({ranking(means_by_trip(PREPARED_TRIPS))})"
ZONE_AVG_BY_HOUR = f"SELECT {position()} AS position, * FROM ({ranking(means_by_hour(PREPARED_TRIPS))})"

REPORT_TOP_ZONES = top_ranked_zones(top_20(means_by_hour(PREPARED_TRIPS)))
REPORT_BOROUGH_AVG = borough_means(top_20(means_by_hour(PREPARED_TRIPS)))
REPORT_TIP_HISTOGRAM = mean_histogram(top_20(means_by_hour(PREPARED_TRIPS)))
