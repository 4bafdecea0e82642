"""Reference SQL for the queries in ``plans.breakdowns``."""

from tipscope.plans.common_sql import (
    DATED_TRIPS,
    FINITE_TRIPS,
    join_zone_names,
    position,
)


def _grouped_means_sql(trips: str, group_keys: str) -> str:
    return f"(SELECT {group_keys}, count(*) AS trips, avg(tip_pct) AS avg_tip_pct FROM {trips} GROUP BY ALL)"


_DAILY_MEANS = _grouped_means_sql(DATED_TRIPS, "pulocationid, pickup_date")

TOP_ZONES_PER_HOUR = f"""
SELECT pickup_hour, {position(partition="pickup_hour")}::INT AS position,
       pulocationid, borough, zone, avg_tip_pct, trips
FROM {join_zone_names(_grouped_means_sql(FINITE_TRIPS, "pulocationid, pickup_hour"))} QUALIFY position <= 10"""

TOP_ZONES_PER_BOROUGH = f"""
SELECT borough, {position(partition="borough")}::INT AS position, pulocationid, zone, avg_tip_pct, trips,
       avg(avg_tip_pct) OVER (PARTITION BY borough) AS borough_tip_pct
FROM {join_zone_names(_grouped_means_sql(FINITE_TRIPS, "pulocationid"))} WHERE borough IS NOT NULL QUALIFY position <= 10"""

ZONE_BEST_WORST_HOUR = f"""
SELECT pulocationid, count(*)::INT AS hours,
       first(pickup_hour ORDER BY round(avg_tip_pct, 6) DESC, pickup_hour) AS best_hour,
       first(avg_tip_pct ORDER BY round(avg_tip_pct, 6) DESC, pickup_hour) AS best_tip_pct,
       first(pickup_hour ORDER BY round(avg_tip_pct, 6), pickup_hour) AS worst_hour,
       first(avg_tip_pct ORDER BY round(avg_tip_pct, 6), pickup_hour) AS worst_tip_pct,
       first(pickup_hour ORDER BY trips DESC, pickup_hour) AS busiest_hour
FROM {_grouped_means_sql(DATED_TRIPS, "pulocationid, pickup_hour")} GROUP BY 1"""

_HOUR_PIVOT_COLUMNS = ", ".join(
    f"avg(tip_pct) FILTER (pickup_hour = {hour}) AS h{hour:02d}" for hour in range(24)
)
ZONE_HOUR_MATRIX = f"""
SELECT pulocationid, borough, zone, count(*) AS trips, {_HOUR_PIVOT_COLUMNS},
       avg(tip_pct) FILTER (pickup_hour = -1) AS h_unknown
FROM {join_zone_names(FINITE_TRIPS)} GROUP BY 1, 2, 3"""

BOROUGH_TIME_CUBE = f"""
SELECT grouping(borough, weekday, pickup_hour)::INT AS level, borough, weekday, pickup_hour,
       count(*) AS trips, count(DISTINCT pulocationid) AS zone_count, avg(tip_pct) AS avg_tip_pct
FROM (SELECT *, coalesce(isodow(tpep_pickup_datetime), -1)::INT AS weekday FROM {join_zone_names(FINITE_TRIPS)})
GROUP BY CUBE (borough, weekday, pickup_hour) HAVING count(*) > 0"""

ROUTE_TIPS = f"""
WITH routes AS (FROM {_grouped_means_sql(FINITE_TRIPS, "pulocationid, dolocationid")} WHERE dolocationid >= 0)
SELECT a.pulocationid, a.dolocationid, a.zone AS pickup_zone,
       if(z.locationid IS NULL, 'Unknown', z.zone) AS dropoff_zone, a.trips, a.avg_tip_pct,
       coalesce(b.trips, 0) AS return_trips, b.avg_tip_pct AS return_tip_pct
FROM {join_zone_names("routes")} a
LEFT JOIN routes b ON a.pulocationid = b.dolocationid AND a.dolocationid = b.pulocationid
LEFT JOIN zones z ON a.dolocationid = z.locationid"""

TIPS_BY_PAYMENT_TYPE = f"""
SELECT pulocationid, coalesce(payment_type, -1) AS payment_type, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS zone_share,
       avg((tip_pct > 0)::INT) AS tipped_share, avg(tip_pct) AS avg_tip_pct,
       avg(tip_pct) FILTER (tip_pct > 0) AS tipped_avg_pct
FROM {FINITE_TRIPS} GROUP BY 1, 2"""

MONTHLY_TOP_ZONES = f"""
WITH ranked AS (
    SELECT *, {position(partition="pickup_month")}::INT AS position
    FROM {_grouped_means_sql(DATED_TRIPS, "date_trunc('month', pickup_date)::DATE AS pickup_month, pulocationid")})
SELECT a.pickup_month, a.position, a.pulocationid, a.zone, a.avg_tip_pct, a.trips,
       b.position AS previous_position, b.avg_tip_pct AS previous_tip_pct
FROM {join_zone_names("ranked")} a
LEFT JOIN ranked b ON a.pulocationid = b.pulocationid AND b.pickup_month = a.pickup_month - INTERVAL 1 MONTH
WHERE a.position <= 20"""

TOP_ZONE_STREAKS = f"""
WITH listed AS (FROM {_DAILY_MEANS} QUALIFY {position(partition="pickup_date")} <= 20),
numbered AS (
    SELECT *, pickup_date - row_number() OVER (PARTITION BY pulocationid ORDER BY pickup_date)::INT AS streak
    FROM listed),
runs AS (SELECT pulocationid, count(*) AS n, min(pickup_date) AS began FROM numbered GROUP BY pulocationid, streak)
SELECT pulocationid, sum(n)::BIGINT AS days_listed, count(*) AS streaks, max(n) AS longest_days,
       first(began ORDER BY n DESC, began) AS longest_start
FROM runs GROUP BY 1"""

ZONE_ROLLING_WEEK = f"""
SELECT pulocationid, pickup_date, trips, avg_tip_pct, (sum(trips) OVER recent)::BIGINT AS week_trips,
       sum(trips * avg_tip_pct) OVER recent / sum(trips) OVER recent AS week_tip_pct,
       sum(trips * avg_tip_pct) OVER so_far / sum(trips) OVER so_far AS running_tip_pct
FROM {_DAILY_MEANS}
WINDOW so_far AS (PARTITION BY pulocationid ORDER BY pickup_date),
       recent AS (PARTITION BY pulocationid ORDER BY pickup_date RANGE INTERVAL 6 DAYS PRECEDING)"""

ZONE_DAY_ANOMALIES = f"""
WITH compared AS (
    SELECT *, count(*) OVER earlier AS n, avg(avg_tip_pct) OVER earlier AS baseline_pct,
           stddev_samp(avg_tip_pct) OVER earlier AS baseline_sd
    FROM {_DAILY_MEANS}
    WINDOW earlier AS (PARTITION BY pulocationid ORDER BY pickup_date
                       RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT * EXCLUDE (n), (avg_tip_pct - baseline_pct) / baseline_sd AS z
FROM compared WHERE n >= 14 AND baseline_sd > 1e-6 AND abs(z) > 3"""
