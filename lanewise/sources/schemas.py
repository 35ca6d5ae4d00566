"""Explicit schemas for the source tables. Schema inference is never used."""

LEDGER = """
    batch_id string, request_id string, export_name string, object_key string, file_name string,
    checksum_sha256 string, period_from timestamp, period_to timestamp,
    aggregation_period string, aggregation_variant string, completeness_included boolean,
    batch_time timestamp, rows_read bigint, rows_loaded bigint, status string,
    error_message string, created_at timestamp, updated_at timestamp
"""

RECORDS = (
    "batch_id string, source_row_number bigint, payload string, ingested_at timestamp"
)

_UPLOAD = """
    object_key string, request_id string, field_delimiter string, size_bytes bigint,
    uploaded_at timestamp
"""

EXPORT_FILES = f"{_UPLOAD}, content binary"

# Upload metadata. ``file`` is the path within the landing folder and defaults to the object key.
UPLOADS = f"{_UPLOAD}, file string"

REQUESTS = """
    request_id string, export_name string, requested_at timestamp, period_from timestamp,
    period_to timestamp, aggregation_period string, aggregation_variant string,
    is_periodic boolean, completeness_included boolean, site_ids array<string>
"""

SITE_VERSIONS = """
    site_id string, site_version bigint, valid_from date, site_name string,
    predecessor_id string, successor_id string, latitude double, longitude double,
    road_number string, direction string, location_code bigint, lane_count int,
    equipment string, accuracy_pct double
"""

SITE_POSITIONS = """
    site_id string, position_version bigint, valid_from date, carriageway_id bigint, position_m bigint
"""

CORRIDOR_HOURS = """
    site_id string, site_index string, period_start timestamp_ntz, lane string, flow int, speed int
"""
