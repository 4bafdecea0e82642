"""SQL equivalents of the queries in ``plans.distributions``."""

from tipscope.plans.common_sql import (
    FINITE_TRIPS,
    PAID_TRIPS,
    join_zone_names,
    position,
)

# Trips with their per-zone row number by ascending tip percent (place) and the zone's trip count (n).
RANKED_TRIPS = f"""(
    SELECT *, row_number() OVER (PARTITION BY pulocationid ORDER BY tip_pct) AS place,
           count(*) OVER (PARTITION BY pulocationid) AS n
    FROM {FINITE_TRIPS})"""

ZONE_TIP_QUANTILES = f"""
SELECT pulocationid, count(*) AS trips, avg(tip_pct) AS avg_tip_pct,
       quantile_cont(tip_pct, 0.25) AS p25, quantile_cont(tip_pct, 0.5) AS p50,
       quantile_cont(tip_pct, 0.75) AS p75, quantile_cont(tip_pct, 0.99) AS p99
FROM {FINITE_TRIPS} GROUP BY 1"""

ZONE_TRIMMED_MEAN = f"""
WITH trimmed AS (
    SELECT pulocationid, count(*) AS trips, count(*) FILTER (kept) AS kept_trips,
           avg(tip_pct) AS avg_tip_pct, avg(tip_pct) FILTER (kept) AS trimmed_tip_pct
    FROM (SELECT *, place > n // 20 AND place <= n - n // 20 AS kept FROM {RANKED_TRIPS}) GROUP BY 1)
SELECT {position("trimmed_tip_pct")} AS position, pulocationid, borough, zone,
       trips, kept_trips, avg_tip_pct, trimmed_tip_pct
FROM {join_zone_names("trimmed")}"""

ZONE_CONFIDENCE_RANKING = f"""
WITH intervals AS (
    SELECT pulocationid, count(*) AS trips, avg(tip_pct) AS avg_tip_pct, stddev_samp(tip_pct) AS sd_tip_pct,
           avg_tip_pct - 1.96 * sd_tip_pct / sqrt(count(*)) AS low_pct,
           avg_tip_pct + 1.96 * sd_tip_pct / sqrt(count(*)) AS high_pct
    FROM {FINITE_TRIPS} GROUP BY 1 HAVING count(*) >= 30)
SELECT {position("low_pct")} AS position, pulocationid, borough, zone,
       trips, avg_tip_pct, sd_tip_pct, low_pct, high_pct
FROM {join_zone_names("intervals")}"""

TIP_OUTLIER_TRIPS = f"""
WITH fences AS (
    SELECT pulocationid, n, max(tip_pct) FILTER (place = (n + 3) // 4) AS q1,
           max(tip_pct) FILTER (place = (3 * n + 3) // 4) AS q3, q3 + 3 * (q3 - q1) AS fence
    FROM {RANKED_TRIPS} GROUP BY 1, 2)
SELECT pulocationid, tpep_pickup_datetime, fare_amount, tip_amount, tip_pct, fence, tip_pct / n AS mean_points
FROM {FINITE_TRIPS} JOIN fences USING (pulocationid) WHERE tip_pct - fence > 1e-6"""

TRIP_TIP_PERCENTILE = f"""
SELECT pulocationid, tpep_pickup_datetime, tip_pct,
       cume_dist() OVER (PARTITION BY pulocationid ORDER BY tip_pct) AS zone_percentile,
       cume_dist() OVER (ORDER BY tip_pct) AS city_percentile
FROM {FINITE_TRIPS}"""

TRIP_TIP_HISTOGRAM = f"""
WITH filled AS (
    SELECT borough, least(greatest(floor(tip_pct), -1), 100)::INT AS bin, count(*) AS n
    FROM {join_zone_names(FINITE_TRIPS)} GROUP BY 1, 2),
grid AS (SELECT borough, unnest(range(-1, 101))::INT AS bin FROM (SELECT DISTINCT borough FROM filled))
SELECT g.borough, g.bin, coalesce(n, 0) AS frequency,
       sum(coalesce(n, 0)) OVER (PARTITION BY g.borough ORDER BY g.bin)
           / sum(n) OVER (PARTITION BY g.borough) AS cumulative_share
FROM grid g LEFT JOIN filled f ON g.borough IS NOT DISTINCT FROM f.borough AND g.bin = f.bin"""

TIP_DISTRIBUTION_DRIFT = f"""
WITH counted AS {FINITE_TRIPS},
pooled AS (
    SELECT pulocationid, file_month, tip_pct, 1 AS is_new FROM counted
    UNION ALL
    SELECT pulocationid, m.file_month, tip_pct, 0
    FROM counted c JOIN (SELECT DISTINCT file_month FROM counted) m
      ON c.file_month = m.file_month - INTERVAL 1 MONTH),
shares AS (
    SELECT *, sum(is_new) OVER so_far / sum(is_new) OVER pair
              - sum(1 - is_new) OVER so_far / sum(1 - is_new) OVER pair AS gap
    FROM pooled
    WINDOW pair AS (PARTITION BY pulocationid, file_month),
           so_far AS (PARTITION BY pulocationid, file_month ORDER BY tip_pct))
SELECT pulocationid, file_month, sum(is_new)::BIGINT AS trips, sum(1 - is_new)::BIGINT AS previous_trips,
       max(abs(gap)) AS distance
FROM shares GROUP BY 1, 2 HAVING min(is_new) < max(is_new)"""

TIPS_BY_FARE_DECILE = f"""
SELECT (1 + 10 * cheaper // n)::INT AS fare_decile, pickup_hour, count(*) AS trips,
       min(fare_amount) AS min_fare, max(fare_amount) AS max_fare,
       avg(tip_pct) AS avg_tip_pct, 100 * sum(tip) / sum(fare_amount) AS pooled_tip_pct
FROM (SELECT *, rank() OVER (ORDER BY fare_amount) - 1 AS cheaper, count(*) OVER () AS n FROM {PAID_TRIPS})
GROUP BY 1, 2"""

ZONE_TIP_FARE_FIT = f"""
WITH fits AS (
    SELECT pulocationid, count(*) AS trips, 100 * sum(tip) / sum(fare_amount) AS pooled_tip_pct,
           count(DISTINCT fare_amount) AS fares, count(DISTINCT tip) AS tips,
           CASE WHEN fares > 1 THEN if(tips > 1, regr_slope(tip, fare_amount), 0) END AS slope,
           CASE WHEN fares > 1 THEN if(tips > 1, regr_intercept(tip, fare_amount), min(tip)) END AS intercept,
           CASE WHEN fares > 1 AND tips > 1 THEN corr(tip, fare_amount) END AS correlation
    FROM {PAID_TRIPS} GROUP BY 1)
SELECT pulocationid, trips, pooled_tip_pct, if(abs(slope) <= 1e-9, 0, slope) AS slope,
       if(abs(intercept) <= 1e-9, 0, intercept) AS intercept,
       if(abs(correlation) <= 1e-9, 0, correlation) AS correlation
FROM fits"""
