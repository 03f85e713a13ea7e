"""Queries that inventory and audit page files and transform raw pages into Silver Parquet."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.operators import pages
from assaylake.operators.gate import build_gate_report
from assaylake.plans.archive import (
    archive_pages,
    compute_file_checksums,
    write_inventory,
)
from assaylake.plans.flatten import combine_batches, export_pages, flatten_feeds
from assaylake.plans.silver import publish_silver
from assaylake.queries import sql_parts as sql
from assaylake.queries.workspace import load_raw_files
from assaylake.scratch import new_folder
from assaylake.sources.datasets import load_table

_SILVER_PAGES_SQL = f"""
    SELECT batch_id, file_name, {sql.SILVER_RECORDS} AS records
    FROM silver_pages WHERE {sql.IS_PAGE_FILE}"""

# Records from batches in which every page is readable.
_SILVER_RECORDS_SQL = f"""
    SELECT batch_id, file_name, place, {sql.RECORD_FIELDS}
    FROM (SELECT *, unnest(records) AS record, unnest(range(len(records))) AS place
          FROM (SELECT * FROM ({_SILVER_PAGES_SQL})
                QUALIFY bool_and(records IS NOT NULL) OVER (PARTITION BY batch_id)))"""


def page_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw file with its size, parse status and record count to catch silent data loss.

    ``file_status`` is 'ignored' (not a page file), 'malformed' (not JSON), 'no_activities' or 'ok'.
    Total page and record counts are logged.
    """
    return write_inventory(
        load_raw_files(spark, data_dir), new_folder(spark, "audit")
    ).rows


FILE_INVENTORY_SQL = f"""
    SELECT feed_id, file_name, {sql.PAGE_NUMBER} AS page, strlen(body) AS n_bytes,
           CASE WHEN NOT {sql.IS_PAGE_FILE} THEN 'ignored'
                WHEN NOT json_valid(body) THEN 'malformed'
                WHEN {sql.RECORD_COUNT} IS NULL THEN 'no_activities' ELSE 'ok' END AS file_status,
           CASE WHEN file_status = 'ok' THEN {sql.RECORD_COUNT} END AS n_records
    FROM raw_pages"""


def page_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page files, unreadable pages and records for each feed."""
    return pages.compute_feed_totals(load_raw_files(spark, data_dir))


FEED_TOTALS_SQL = f"""
    SELECT feed_id, count(*) FILTER (file_status <> 'ignored') AS n_page_files,
           count(*) FILTER (file_status NOT IN ('ignored', 'ok')) AS n_unreadable,
           coalesce(sum(n_records), 0)::BIGINT AS n_records
    FROM ({FILE_INVENTORY_SQL}) GROUP BY feed_id"""


def missing_page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each feed's page sequence as ranges to refetch.

    A gap is a contiguous range of missing or unreadable pages, up to the highest stored page.
    """
    return pages.find_missing_page_ranges(load_raw_files(spark, data_dir))


MISSING_RANGES_SQL = f"""
    WITH pages AS (
        SELECT feed_id, {sql.PAGE_NUMBER} AS page, {sql.RECORD_COUNT} AS n_records FROM raw_pages),
    holes AS (
        SELECT *, page - row_number() OVER (PARTITION BY feed_id ORDER BY page) AS run
        FROM (SELECT feed_id, unnest(range(1, max(page) + 1)) AS page FROM pages GROUP BY feed_id
              EXCEPT SELECT feed_id, page FROM pages WHERE n_records IS NOT NULL))
    SELECT feed_id, min(page) AS first_page, max(page) AS last_page, count(*) AS n_pages
    FROM holes GROUP BY feed_id, run"""


def overlapping_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activities duplicated across pages of a feed, a sign of pagination drift.

    These duplicates would cause the whole feed to fail the quality gate's id uniqueness check.
    """
    return pages.find_overlapping_records(load_raw_files(spark, data_dir))


OVERLAPPING_RECORDS_SQL = f"""
    SELECT feed_id, activity_id, count(DISTINCT page) AS n_pages, count(*) AS n_copies,
           min(page) AS first_page, max(page) AS last_page
    FROM (SELECT *, {sql.PAGE_NUMBER} AS page FROM ({sql.FLAT_RECORDS}))
    WHERE page IS NOT NULL AND activity_id IS NOT NULL
    GROUP BY feed_id, activity_id HAVING n_pages >= 2"""


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in raw records, including fields that Silver drops.

    Counts records and feeds per top-level key and JSON type. A new row in the output indicates
    schema drift in the API.
    """
    return pages.profile_json_fields(load_raw_files(spark, data_dir))


JSON_FIELD_PROFILE_SQL = f"""
    SELECT field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_kind,
           count(*) AS n_records, count(DISTINCT feed_id) AS n_feeds
    FROM (SELECT feed_id, unnest(json_keys(record)) AS field_name,
                 unnest(json_type(record, '$.*')) AS kind
          FROM (SELECT feed_id, unnest({sql.RAW_RECORDS}) AS record
                FROM raw_pages WHERE {sql.IS_PAGE_FILE}))
    GROUP BY field_name, json_kind"""


def compact_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the page files into a few large archive files and list the archived pages.

    Unreadable pages are included. ``n_bytes`` and the SHA-256 ``body_digest`` are computed from the
    archive after it has been verified against the source.
    """
    archived_df = archive_pages(
        load_raw_files(spark, data_dir), new_folder(spark, "archive")
    )
    return compute_file_checksums(archived_df)


ARCHIVED_FILES_SQL = f"""
    SELECT feed_id, file_name, modified_at, strlen(body) AS n_bytes, sha256(body) AS body_digest
    FROM raw_pages WHERE {sql.IS_PAGE_FILE}"""


def flatten_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver JSON for every fully readable feed and return the combined records.

    Selects the nine Silver fields and uppercases the measurement type. Measurements remain strings
    so the quality gate can detect invalid values. One unreadable page fails its whole feed.
    """
    return flatten_feeds(
        load_raw_files(spark, data_dir), new_folder(spark, "silver_json")
    ).records


FLATTENED_FEEDS_SQL = f"""
    SELECT * FROM ({sql.FLAT_RECORDS})
    WHERE feed_id NOT IN (
        SELECT feed_id FROM raw_pages WHERE {sql.IS_PAGE_FILE} AND {sql.RECORD_COUNT} IS NULL)"""


def export_silver_json_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each readable raw page as a Silver JSON array and return the JSON strings.

    Serialisation is deterministic: compact, in record order and with explicit nulls. Unreadable
    files are reported and skipped without affecting other pages.
    """
    export = export_pages(
        load_raw_files(spark, data_dir), new_folder(spark, "silver_json")
    )
    return export.rows.withColumnRenamed("body", "json_text")


SILVER_PAGE_TEXTS_SQL = f"""
    SELECT feed_id, file_name, n_records, coalesce(json_text, '[]') AS json_text
    FROM (SELECT * FROM ({FILE_INVENTORY_SQL}) WHERE file_status = 'ok')
    LEFT JOIN (
        SELECT feed_id, file_name,
               to_json(list(struct_pack({sql.FIELDS}) ORDER BY record_index))::VARCHAR AS json_text
        FROM ({sql.FLAT_RECORDS}) GROUP BY feed_id, file_name) USING (feed_id, file_name)"""


def combine_silver_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each batch's Silver pages as one numbered sequence of records and read it back.

    Records are ordered lexicographically by file name, then by position in the file. Duplicates
    are preserved. A batch with an unreadable page is reported and skipped.
    """
    files_df = load_table(spark, data_dir, "silver_pages")
    return combine_batches(files_df, new_folder(spark, "export")).rows


COMBINED_BATCHES_SQL = f"""
    SELECT batch_id,
           row_number() OVER (PARTITION BY batch_id ORDER BY file_name, place) AS record_no,
           {sql.FIELDS}
    FROM ({_SILVER_RECORDS_SQL})"""


def silver_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quality gate results for each batch without writing any data.

    Counts invalid values, invalid potencies, records missing a required id and duplicate ids.
    ``verdict`` is the first of these checks to fail, or 'no_files', 'unreadable' or 'passed'.
    """
    files_df = load_table(spark, data_dir, "silver_pages")
    return build_gate_report(pages.parse_silver_pages(files_df), files_df)


VALIDATION_REPORT_SQL = f"""
    WITH states AS (
        SELECT batch_id, bool_and(records IS NOT NULL) AS readable
        FROM ({_SILVER_PAGES_SQL}) GROUP BY batch_id),
    records AS (
        SELECT *, row_number() OVER (PARTITION BY batch_id, activity_id) AS copy_no
        FROM ({_SILVER_RECORDS_SQL})),
    counts AS (
        SELECT batch_id, count(place) AS n_records,
               count(place) FILTER ({sql.invalid_number("standard_value")})
                   AS invalid_standard_value,
               count(place) FILTER ({sql.invalid_number("potency_value")}) AS invalid_potency_value,
               count(place) FILTER ({sql.IS_MISSING_ID}) AS missing_required,
               count(place) FILTER (copy_no = 2) AS duplicate_ids
        FROM states LEFT JOIN records USING (batch_id) WHERE readable GROUP BY batch_id)
    SELECT * EXCLUDE (readable),
           CASE WHEN readable IS NULL THEN 'no_files' WHEN NOT readable THEN 'unreadable'
                WHEN invalid_standard_value > 0 THEN 'invalid_standard_value'
                WHEN invalid_potency_value > 0 THEN 'invalid_potency_value'
                WHEN missing_required > 0 THEN 'missing_required'
                WHEN duplicate_ids > 0 THEN 'duplicate_ids' ELSE 'passed' END AS verdict
    FROM (SELECT DISTINCT batch_id FROM silver_pages)
    LEFT JOIN states USING (batch_id) LEFT JOIN counts USING (batch_id)"""


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid batches as unpartitioned and partitioned Parquet; return the unpartitioned data.

    Each batch passes or fails the quality gate as a whole, so Silver never contains a partial run.
    Both measurement columns are cast to double.
    """
    files_df = load_table(spark, data_dir, "silver_pages")
    return publish_silver(files_df, new_folder(spark, "silver")).flat


VALIDATED_SILVER_SQL = f"""
    SELECT * EXCLUDE (file_name, place) REPLACE ({sql.MEASUREMENT_CASTS}) FROM ({_SILVER_RECORDS_SQL})
    WHERE batch_id IN (SELECT batch_id FROM ({VALIDATION_REPORT_SQL}) WHERE verdict = 'passed')"""
