"""SQL equivalents of the queries in ``plans.steps``."""

from tipscope.plans import common_sql as common
from tipscope.plans.rankings_sql import borough_means, top_ranked_zones, mean_histogram

_TEXT_ID = common.parse_text_id("t.pulocationid")
_FILLED_AMOUNTS = (
    "coalesce(fare_amount, 0) AS fare_amount, coalesce(tip_amount, 0) AS tip_amount"
)
_ZONE_MEANS = common.means_by_trip(common.PREPARED_TRIPS)

SCAN_TRIPS_PARQUET = "SELECT * FROM trips"

PROJECT_TRIPS = f"""
SELECT {common.FLOAT_ID} AS pulocationid, tpep_pickup_datetime, fare_amount, tip_amount FROM trips_export"""

CLEAN_LOCATION_ID = f"SELECT pulocationid AS raw_id, coalesce({_TEXT_ID}, -1) AS pulocationid FROM trips_text t"

FILTER_VALID_LOCATION = f"""
SELECT {_TEXT_ID} AS pulocationid, tpep_pickup_datetime, fare_amount, tip_amount
FROM trips_text t WHERE {_TEXT_ID} >= 0"""

FILL_NULL_AMOUNTS = (
    f"SELECT pulocationid, tpep_pickup_datetime, {_FILLED_AMOUNTS} FROM trips"
)
HOUR_FROM_TIMESTAMP = (
    f"SELECT tpep_pickup_datetime, {common.HOUR} AS pickup_hour FROM trips"
)
HOUR_FROM_STRING = (
    f"SELECT tpep_pickup_datetime, {common.TEXT_HOUR} AS pickup_hour FROM trips_text"
)
TIP_PCT = f"SELECT fare_amount, tip_amount, {common.TIP_PCT} AS tip_pct FROM trips"

UNION_TRIPS = f"""
SELECT coalesce(pulocationid, -1) AS pulocationid, pickup_hour, {_FILLED_AMOUNTS} FROM {common.ALL_LAYOUTS}"""

SCAN_ZONES_CSV = """
SELECT row_number() OVER (ORDER BY line_no) AS line_no, nullif(locationid, '') AS locationid,
       nullif(borough, '') AS borough, nullif(zone, '') AS zone, nullif(service_zone, '') AS service_zone
FROM zone_lookup"""

PROJECT_ZONES = f"SELECT locationid, borough, zone FROM {common.VALID_LINES}"
DEDUPE_ZONES = f"SELECT locationid, borough, zone FROM {common.LATEST_LINES}"

ENRICH_ZONES_BROADCAST = f"""
SELECT pulocationid, borough, zone, pickup_hour, tip_pct
FROM {common.join_zone_names(common.ALL_PREPARED_TRIPS, common.LATEST_LINES)}"""

SORT_ZONES = f"{common.ranking(_ZONE_MEANS)} ORDER BY avg_tip_pct DESC, pulocationid"
TOP_ZONES = common.ranking(common.top_20(_ZONE_MEANS))

SINK_CSV = f"SELECT * REPLACE (nullif(borough, '') AS borough, nullif(zone, '') AS zone) FROM ({TOP_ZONES})"
SINK_JSON = TOP_ZONES
SCAN_RESULTS_JSON = SORT_ZONES

TOP_SAVED_RESULTS = top_ranked_zones(_ZONE_MEANS)
BOROUGH_AVG = borough_means(_ZONE_MEANS)
TIP_HISTOGRAM = mean_histogram(_ZONE_MEANS)
