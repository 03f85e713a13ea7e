"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

from assaylake.schemas import ACTIVITY_FIELDS, CONTENT_FIELDS, MEASUREMENT_FIELDS

FIELDS = ", ".join(ACTIVITY_FIELDS)
IS_GOLD_ELIGIBLE = (
    "standard_type = 'IC50' AND standard_units = 'nM' AND standard_value IS NOT NULL"
)
IS_PLAUSIBLE_POTENCY = "potency_value BETWEEN 0 AND 14"
IS_FINITE_POSITIVE = "isfinite(standard_value) AND standard_value > 0"
VALUE_STATUS = "CASE WHEN standard_value IS NULL THEN 'missing' ELSE 'present' END"
IS_MISSING_ID = "(activity_id IS NULL OR molecule_id IS NULL OR target_id IS NULL)"
HAS_SUBJECT = (
    "molecule_id IS NOT NULL AND target_id IS NOT NULL AND standard_type IS NOT NULL"
)

IS_PAGE_FILE = "file_name GLOB 'page_*.json'"
PAGE_NUMBER = (
    r"TRY_CAST(regexp_extract(file_name, '^page_([1-9][0-9]*)\.json$', 1) AS BIGINT)"
)
BODY_JSON = "CASE WHEN json_valid(body) THEN body END"
RAW_RECORDS = f"""
    CASE WHEN json_type({BODY_JSON}, '$.activities') = 'ARRAY'
         THEN json_extract({BODY_JSON}, '$.activities[*]') END"""
RECORD_COUNT = f"len({RAW_RECORDS})::INTEGER"
SILVER_RECORDS = f"""
    CASE WHEN json_type({BODY_JSON}) = 'ARRAY'
          AND len(list_filter(json_type({BODY_JSON}, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
         THEN json_extract({BODY_JSON}, '$[*]') END"""


def invalid_number(column: str) -> str:
    pattern = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)"
    return f"coalesce(NOT regexp_full_match(lower(trim({column}, ' ')), '{pattern}'), false)"


def parse_number(column: str) -> str:
    return f"CASE WHEN NOT {invalid_number(column)} THEN TRY_CAST(trim({column}) AS DOUBLE) END"


HAS_INVALID_NUMBER = "(" + " OR ".join(map(invalid_number, MEASUREMENT_FIELDS)) + ")"
MEASUREMENT_CASTS = ", ".join(
    f"{parse_number(name)} AS {name}" for name in MEASUREMENT_FIELDS
)
UPPER_TYPE = "upper(standard_type) AS standard_type"

# Extract the nine activity fields from a JSON column named "record".
RECORD_FIELDS = (
    "TRY_CAST(record ->> 'activity_id' AS BIGINT) AS activity_id, "
    + ", ".join(f"record ->> '{name}' AS {name}" for name in CONTENT_FIELDS)
)

# Flatten all parseable raw pages to one row per record.
FLAT_RECORDS = f"""
    SELECT * REPLACE ({UPPER_TYPE}) FROM (
        SELECT feed_id, file_name, record_index::INTEGER AS record_index, {RECORD_FIELDS}
        FROM (SELECT feed_id, file_name, unnest(records) AS record,
                     unnest(range(len(records))) AS record_index
              FROM (SELECT *, {RAW_RECORDS} AS records FROM raw_pages WHERE {IS_PAGE_FILE})))"""

IS_LATEST = "row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC, delivery_id DESC) = 1"

# The latest valid delivery per activity, with measurements cast to double.
LATEST_VALID_DELIVERIES = f"""
    SELECT * REPLACE ({UPPER_TYPE}, {MEASUREMENT_CASTS}) FROM (
        SELECT * FROM raw_activities WHERE NOT {IS_MISSING_ID} AND NOT {HAS_INVALID_NUMBER}
        QUALIFY {IS_LATEST})"""

MOLECULE_LIST = "coalesce(list(molecule_id ORDER BY molecule_id) FILTER (molecule_id IS NOT NULL), [])"


def build_gold_sql(source_relation: str) -> str:
    return f"""
        SELECT assay_id, target_id, {MOLECULE_LIST} AS molecule_ids,
               count(DISTINCT molecule_id) AS count_distinct_mol_id,
               avg(standard_value) AS avg_standard_value
        FROM {source_relation} WHERE {IS_GOLD_ELIGIBLE} GROUP BY assay_id, target_id"""
