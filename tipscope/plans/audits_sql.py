"""Reference SQL for the queries in ``plans.audits``."""

from tipscope.plans.common_sql import (
    ALL_PREPARED_TRIPS,
    FINITE_TRIPS,
    FLOAT_ID,
    TIP_PCT,
    UTC_PICKUP,
    means_by_trip,
    join_zone_names,
    position,
    parse_text_id,
)
from tipscope.plans.deliveries_sql import RIDE_KEY, net_of_reversals
from tipscope.schema import CHARGE_COLUMNS

WEIGHTING_GAP_BY_HOUR = f"""
WITH hours AS (
    SELECT pulocationid, pickup_hour, count(*) AS trips, avg(tip_pct) AS avg_tip_pct FROM {FINITE_TRIPS} GROUP BY 1, 2),
wholes AS (
    SELECT pulocationid, count(*) AS n, count(DISTINCT pickup_hour) AS h, avg(tip_pct) AS mean
    FROM {FINITE_TRIPS} GROUP BY 1)
SELECT hours.*, trips / n AS trip_weight, 1 / h AS hour_weight,
       (hour_weight - trip_weight) * (avg_tip_pct - mean) AS gap_points
FROM hours JOIN wholes USING (pulocationid)"""

ZONE_RANK_FRAGILITY = f"""
WITH means AS (
    SELECT pulocationid, count(*) AS trips, avg(tip_pct) AS avg_tip_pct, max(tip_pct) AS top_tip_pct,
           avg(tip_pct) FILTER (place > 1) AS rest_tip_pct
    FROM (SELECT *, row_number() OVER (PARTITION BY pulocationid ORDER BY tip_pct DESC) AS place FROM {FINITE_TRIPS})
    GROUP BY 1)
SELECT {position()} AS position, if(trips > 1, {position("rest_tip_pct")}, NULL) AS rest_position,
       pulocationid, borough, zone, trips, avg_tip_pct, top_tip_pct, rest_tip_pct
FROM {join_zone_names("means")}"""

_LATEST_VERSIONS = """(
    FROM trips WHERE source_file NOT IN (SELECT source_file FROM trips_reissued)
    UNION ALL BY NAME
    FROM trips_reissued)"""


def _corrected_stats_sql(
    relation: str, zone_id_expr: str = "pulocationid", ride_key: str = RIDE_KEY
) -> str:
    deduplicated = f"""(
    SELECT DISTINCT * EXCLUDE (source_file, file_month), {TIP_PCT} AS tip_pct
    FROM (SELECT * REPLACE ({zone_id_expr} AS pulocationid) FROM {relation})
    WHERE pulocationid >= 0 AND isfinite(tip_pct))"""
    return f"SELECT pulocationid, trips - 2 * pairs AS kept, net_tip_pct FROM ({net_of_reversals(deduplicated, ride_key)})"


CORRECTED_ZONE_RANKING = f"""
WITH layouts AS (
    {_corrected_stats_sql(_LATEST_VERSIONS)}
    UNION ALL {_corrected_stats_sql("trips_recent")}
    UNION ALL {_corrected_stats_sql("trips_text", parse_text_id("pulocationid"), RIDE_KEY.replace("vendorid, ", ""))}
    UNION ALL {_corrected_stats_sql("trips_export", FLOAT_ID, "(pulocationid, tpep_pickup_datetime)")}),
corrected AS (
    SELECT *, {position()} AS position
    FROM (SELECT pulocationid, sum(kept)::BIGINT AS trips, sum(kept * net_tip_pct) / sum(kept) AS avg_tip_pct
          FROM layouts WHERE kept > 0 GROUP BY 1)),
uncorrected AS (
    SELECT pulocationid, {position()} AS raw_position, count AS raw_trips, avg_tip_pct AS raw_tip_pct
    FROM {means_by_trip(ALL_PREPARED_TRIPS)})
SELECT position, pulocationid, borough, zone, trips, avg_tip_pct, raw_position, raw_trips, raw_tip_pct
FROM {join_zone_names("(FROM corrected FULL JOIN uncorrected USING (pulocationid))")}"""

_COMPONENT_SUM = " + ".join(
    f"coalesce({name}, 0)" for name in ("fare_amount", "tip_amount", *CHARGE_COLUMNS)
)
RECONCILE_TRIP_TOTALS = f"""
SELECT source_file, coalesce(vendorid, -1) AS vendorid, count(*) AS row_count,
       count(*) FILTER (isfinite(excess) IS NOT TRUE) AS unchecked_rows,
       count(*) FILTER (is_off) AS mismatched_rows,
       coalesce(sum(excess) FILTER (is_off), 0) AS net_excess,
       max(abs(excess)) FILTER (is_off) AS largest_mismatch
FROM (
    SELECT *, isfinite(excess) AND abs(excess) > 0.005 AS is_off
    FROM (SELECT source_file, vendorid, total_amount - ({_COMPONENT_SUM}) AS excess FROM trips
          UNION ALL
          SELECT source_file, vendorid, total_amount - ({_COMPONENT_SUM} + coalesce(cordon_fee, 0)) FROM trips_recent))
GROUP BY 1, 2"""

DELIVERY_DAY_COVERAGE = f"""
WITH pickups AS (
    SELECT file_month, tpep_pickup_datetime::DATE AS pickup_date FROM trips
    UNION ALL SELECT file_month, {UTC_PICKUP}::DATE FROM trips_recent
    UNION ALL SELECT file_month, tpep_pickup_datetime FROM trips_export
    UNION ALL
    SELECT file_month, if(regexp_full_match(tpep_pickup_datetime[:10], '[0-9/-]{{10}}'),
                          try_strptime(tpep_pickup_datetime[:10], ['%Y-%m-%d', '%m/%d/%Y'])::DATE, NULL)
    FROM trips_text),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(file_month)), max(file_month), INTERVAL 1 MONTH))::DATE
           AS file_month
    FROM pickups),
calendar AS (
    SELECT file_month, unnest(generate_series(file_month, last_day(file_month), INTERVAL 1 DAY))::DATE AS pickup_date
    FROM months),
counted AS (
    SELECT pickup_date, count(*) AS n FROM pickups WHERE date_diff('month', pickup_date, file_month) = 0 GROUP BY 1),
compared AS (
    SELECT file_month, pickup_date, coalesce(n, 0) AS trips,
           median(coalesce(n, 0)) OVER (PARTITION BY file_month, isodow(pickup_date)) AS usual_trips
    FROM calendar LEFT JOIN counted USING (pickup_date))
SELECT *, CASE WHEN trips = 0 THEN 'missing' WHEN trips < usual_trips / 1.5 THEN 'thin'
               WHEN trips > usual_trips * 1.5 THEN 'heavy' ELSE 'usual' END AS status
FROM compared"""

BACKTEST_RANKINGS = f"""
WITH counted AS (FROM {ALL_PREPARED_TRIPS} WHERE isfinite(tip_pct)),
hours AS (
    SELECT m.file_month, pulocationid, sum(tip_pct) AS total, count(*) AS n
    FROM (SELECT DISTINCT file_month FROM counted) m JOIN counted c ON c.file_month < m.file_month
    GROUP BY m.file_month, pulocationid, pickup_hour),
means AS (
    SELECT 'trip' AS weighting, file_month, pulocationid, sum(total) / sum(n) AS mean FROM hours GROUP BY 2, 3
    UNION ALL
    SELECT 'hour', file_month, pulocationid, avg(total / n) FROM hours GROUP BY 2, 3),
lists AS (
    SELECT weighting, file_month, list(pulocationid) AS ids
    FROM (FROM means QUALIFY {position("mean", "weighting, file_month")} <= 20) GROUP BY 1, 2)
SELECT weighting, file_month,
       count(*) FILTER (listed) AS listed_trips, avg(tip_pct) FILTER (listed) AS listed_tip_pct,
       median(tip_pct) FILTER (listed) AS listed_median_pct,
       count(*) FILTER (NOT listed) AS other_trips, avg(tip_pct) FILTER (NOT listed) AS other_tip_pct,
       median(tip_pct) FILTER (NOT listed) AS other_median_pct
FROM (SELECT *, list_contains(ids, pulocationid) AS listed FROM lists JOIN counted USING (file_month))
GROUP BY 1, 2"""

TIP_VARIANCE_EXPLAINED = f"""
WITH measured AS (
    SELECT pulocationid, pickup_hour, unnest(['tip_pct', 'tipped']) AS measure,
           unnest([tip_pct, (tip_pct > 0)::DOUBLE]) AS value
    FROM {ALL_PREPARED_TRIPS} WHERE isfinite(tip_pct)),
grouped AS (
    SELECT measure, value, unnest(['zone', 'hour', 'zone_hour']) AS factor,
           unnest([[pulocationid], [pickup_hour], [pulocationid, pickup_hour]]) AS member
    FROM measured)
SELECT measure, factor, count(*) AS trips, count(DISTINCT member) AS group_count,
       if(var_pop(value) < 1e-12, 0, var_pop(value)) AS total_variance,
       if(var_pop(mean) < 1e-12, 0, var_pop(mean)) AS between_variance,
       between_variance / nullif(total_variance, 0) AS explained_share
FROM (SELECT *, avg(value) OVER (PARTITION BY measure, factor, member) AS mean FROM grouped)
GROUP BY 1, 2"""
