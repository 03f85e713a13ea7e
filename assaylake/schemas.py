"""Field names and explicit schemas. The library never infers a schema from JSON."""

# The nine activity fields, in the column order used by every layer.
ACTIVITY_FIELDS = (
    "activity_id",
    "molecule_id",
    "target_id",
    "assay_id",
    "standard_type",
    "standard_value",
    "standard_units",
    "potency_value",
    "document_id",
)
CONTENT_FIELDS = ACTIVITY_FIELDS[1:]
MEASUREMENT_FIELDS = ("standard_value", "potency_value")
REQUIRED_FIELDS = ("activity_id", "molecule_id", "target_id")

# The grain of the Gold table.
PAIR_KEYS = ("assay_id", "target_id")

# Keys that must match for measurements from two assays to be comparable.
SUBJECT_KEYS = ("molecule_id", "target_id", "standard_type")

TEXT_TYPES = {**dict.fromkeys(ACTIVITY_FIELDS, "string"), "activity_id": "bigint"}
SILVER_TYPES = {**TEXT_TYPES, **dict.fromkeys(MEASUREMENT_FIELDS, "double")}

TEXT_ACTIVITY_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in TEXT_TYPES.items()
)
SILVER_ACTIVITY_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in SILVER_TYPES.items()
)

DELIVERY_SCHEMA = f"delivery_id bigint, {TEXT_ACTIVITY_SCHEMA}, fetched_at timestamp, landed_at timestamp"
RECORDED_CALL_SCHEMA = (
    "feed_id bigint, page_offset bigint, attempt int, recorded_at timestamp, elapsed_ms int, "
    "network_error string, http_status int, body string"
)
RAW_FILE_SCHEMA = "feed_id bigint, file_name string, modified_at timestamp, body string"
SILVER_FILE_SCHEMA = "batch_id bigint, file_name string, body string"
CURSOR_SCHEMA = "feed_id bigint, page bigint, page_offset bigint, completed boolean"

TABLE_SCHEMAS = {
    "api_responses": RECORDED_CALL_SCHEMA,
    "assays": "assay_id string, description string",
    "ingest_state": CURSOR_SCHEMA,
    "raw_activities": f"{DELIVERY_SCHEMA}, standard_relation string",
    "raw_pages": RAW_FILE_SCHEMA,
    "silver_activities": SILVER_ACTIVITY_SCHEMA,
    "silver_pages": SILVER_FILE_SCHEMA,
    "targets": "target_id string, description string, target_family string",
}
