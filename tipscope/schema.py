"""Column names, code values and declared schemas of the trip records."""

ZONE_ID = "pulocationid"
DROPOFF_ID = "dolocationid"
PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
FARE = "fare_amount"
TIP = "tip_amount"
TOTAL_AMOUNT = "total_amount"
DISTANCE = "trip_distance"
PAYMENT_TYPE = "payment_type"
RATE_CODE = "ratecodeid"
VENDOR = "vendorid"
SOURCE_FILE = "source_file"
FILE_MONTH = "file_month"
LOOKUP_ID = "locationid"

# Derived columns.
HOUR = "pickup_hour"
DATE = "pickup_date"
MONTH = "pickup_month"
TIP_PCT = "tip_pct"
TRIPS = "trips"
SUM_PCT = "sum_tip_pct"
AVG_PCT = "avg_tip_pct"

# Columns that the rankings require in every trip file.
CORE_COLUMNS = (ZONE_ID, PICKUP_TIME, FARE, TIP)
# Delivery metadata columns (not trip attributes), in order of sort precedence.
DELIVERY_COLUMNS = (FILE_MONTH, SOURCE_FILE)
# Charges added on top of the fare.
CHARGE_COLUMNS = (
    "extra",
    "transit_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
# Charges present only in the recent layout.
RECENT_CHARGE_COLUMNS = ("cordon_fee",)

# Sentinel for a missing or unparseable zone id, hour or code.
MISSING = -1
# Default borough and zone name for ids not found in the lookup.
UNKNOWN_NAME = "Unknown"

# Values of payment_type.
PAYMENT_CARD = 1
PAYMENT_CASH = 2

HOURS_OF_DAY = range(24)

_AMOUNT_COLUMNS_DDL = """
    fare_amount double, extra double, transit_tax double, tip_amount double, tolls_amount double,
    improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee double"""
_SOURCE_METADATA_SCHEMA = "source_file string, file_month date"

TRIP_SCHEMA = f"""
    vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count double, trip_distance double, ratecodeid double, store_and_fwd_flag string,
    pulocationid bigint, dolocationid bigint, payment_type bigint, {_AMOUNT_COLUMNS_DDL}, {_SOURCE_METADATA_SCHEMA}"""

RECENT_TRIP_SCHEMA = f"""
    vendorid int, pulocationid int, dolocationid int,
    tpep_pickup_datetime timestamp_ltz, tpep_dropoff_datetime timestamp_ltz,
    passenger_count bigint, trip_distance double, ratecodeid bigint, store_and_fwd_flag string,
    payment_type bigint, {_AMOUNT_COLUMNS_DDL}, cordon_fee double, {_SOURCE_METADATA_SCHEMA}"""

TEXT_TRIP_SCHEMA = f"""
    tpep_pickup_datetime string, tpep_dropoff_datetime string,
    pulocationid string, dolocationid string, payment_type string,
    trip_distance double, fare_amount double, tip_amount double, total_amount double, {_SOURCE_METADATA_SCHEMA}"""

EXPORT_TRIP_SCHEMA = f"""
    pulocationid double, tpep_pickup_datetime date,
    trip_distance double, fare_amount double, tip_amount double, total_amount double, {_SOURCE_METADATA_SCHEMA}"""

ZONE_SCHEMA = "locationid bigint, borough string, zone string, service_zone string"
ZONE_LINE_SCHEMA = "line_no bigint, locationid string, borough string, zone string, service_zone string"
