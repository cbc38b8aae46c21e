"""Names of the request table and its side tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 52 fields of a service-request record, in the order of the raw export.
REQUEST_COLUMNS: tuple[str, ...] = (
    "unique_key", "created_date", "closed_date", "agency", "agency_name",
    "complaint_type", "descriptor", "location_type", "incident_zip",
    "incident_address", "street_name", "cross_street_1", "cross_street_2",
    "intersection_street_1", "intersection_street_2", "address_type", "city",
    "landmark", "facility_type", "status", "due_date", "resolution_action_date",
    "community_board", "borough", "state_plane_x", "state_plane_y",
    "park_facility_name", "park_borough", "school_name", "school_number",
    "school_region", "school_code", "school_phone_number", "school_address",
    "school_city", "school_state", "school_zip", "school_not_found",
    "school_or_citywide_complaint", "vehicle_type", "taxi_company_borough",
    "taxi_pickup_location", "bridge_highway_name", "bridge_highway_direction",
    "road_ramp", "bridge_highway_segment", "garage_lot_name", "ferry_direction",
    "ferry_terminal_name", "latitude", "longitude", "location",
)

REQUEST_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in REQUEST_COLUMNS])

# Table names as stored under a data directory, one Parquet file or folder each.
SERVICE_REQUESTS = "service_requests"
REQUEST_EXTRACT_LINES = "request_extract_lines"
COLLISIONS = "collisions"
VALUE_LISTS = "value_lists"
ZIP_CODES = "zip_codes"
WEATHER_DAILY = "weather_daily"
BOROUGH_RENT = "borough_rent"

EXTRACT_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("received_at", T.TimestampNTZType(), True),
    T.StructField("line", T.StringType(), True),
])
