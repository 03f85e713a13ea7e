"""Queries that run and audit ingestion from the live API or recorded ``api_responses``."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assaylake.operators.cursors import audit_cursors, get_pending_requests
from assaylake.operators.service_health import (
    compute_daily_health,
    simulate_retry_budgets,
)
from assaylake.plans.chain import run_pipeline
from assaylake.plans.ingest import ingest
from assaylake.plans.refetch import fetch_new_records, repair_pages
from assaylake.queries import sql_parts as sql
from assaylake.queries.workspace import load_raw_files, create_versioned_copy
from assaylake.scratch import new_folder, unique_name
from assaylake.sources.datasets import load_table
from assaylake.sources.http_client import PageClient
from assaylake.sources.landing import LandingZone
from assaylake.sources.service import LiveService, NullService, RecordedService

log = logging.getLogger(__name__)

SERVICE_URL_SETTING = "spark.assaylake.serviceUrl"

# The final request attempt for each recorded page under the retry policy.
_LAST_CALLS_SQL = """
    SELECT feed_id, page_offset, n::INTEGER AS calls, body,
           CASE WHEN NOT unanswered THEN http_status END AS http_status,
           CASE WHEN unanswered OR http_status BETWEEN 500 AND 599 THEN 'exhausted'
                WHEN http_status BETWEEN 400 AND 499 THEN 'client_error'
                WHEN json_valid(body) THEN 'ok' ELSE 'invalid_json' END AS outcome
    FROM (SELECT wanted.*, body, http_status,
                 attempt IS NULL OR network_error IS NOT NULL AS unanswered
          FROM (SELECT DISTINCT feed_id, page_offset, unnest([1, 2, 3]) AS n
                FROM api_responses) wanted
          LEFT JOIN api_responses got ON got.feed_id = wanted.feed_id
                AND got.page_offset = wanted.page_offset AND got.attempt = wanted.n)
    WHERE outcome <> 'exhausted' OR n = 3
    QUALIFY n = min(n) OVER (PARTITION BY feed_id, page_offset)"""

_VALID_PAGES_SQL = f"""
    SELECT feed_id, page_offset, calls, body, {sql.RECORD_COUNT} AS n_records
    FROM ({_LAST_CALLS_SQL}) WHERE outcome = 'ok' AND n_records IS NOT NULL"""

# A page is ingested only if every earlier page in its feed is valid and full.
_LANDED_SQL = f"""
    SELECT *, page_offset // 5 + 1 AS page FROM ({_VALID_PAGES_SQL})
    WHERE page_offset >= 0 AND page_offset % 5 = 0
    QUALIFY page_offset // 5 = count(*) FILTER (n_records >= 5) OVER (
        PARTITION BY feed_id ORDER BY page_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def _load_recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    return RecordedService(load_table(spark, data_dir, "api_responses"))


def _create_seeded_landing_zone(spark: SparkSession, data_dir: str) -> LandingZone:
    return LandingZone(
        spark,
        new_folder(spark, "raw"),
        earlier_files=load_raw_files(spark, data_dir),
        earlier_cursors=load_table(spark, data_dir, "ingest_state"),
    )


def ingest_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every feed from its first page and list the pages written to the landing zone.

    Pagination stops at the first page with fewer than five records (``is_last``), or just before
    the first failed page. ``calls`` is the number of request attempts for the page.
    """
    service = _load_recorded_service(spark, data_dir)
    zone = LandingZone(spark, new_folder(spark, "raw"))
    ingest(service, service.feeds(), zone)
    is_last = (col("n_records") < zone.page_size).alias("is_last")
    return zone.landed().select(
        "feed_id", "page", "page_offset", "n_records", "calls", is_last
    )


LANDED_PAGES_SQL = f"""
    SELECT feed_id, page, page_offset, n_records, calls, n_records < 5 AS is_last
    FROM ({_LANDED_SQL})"""


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingestion from saved cursors and stored files, and return each feed's final cursor.

    Stored pages are reused (``pages_reused``) and only missing pages are fetched
    (``pages_fetched``). Completed feeds are skipped. If a page cannot be retrieved, the feed's
    cursor stays at that page.
    """
    service = _load_recorded_service(spark, data_dir)
    zone = _create_seeded_landing_zone(spark, data_dir)
    return ingest(service, service.feeds(), zone).cursors.drop("stop_cause")


RESUMED_CURSORS_SQL = f"""
    WITH RECURSIVE
    fetchable AS MATERIALIZED (SELECT feed_id, page_offset, n_records FROM ({_VALID_PAGES_SQL})),
    files AS MATERIALIZED (
        SELECT feed_id, file_name, {sql.RECORD_COUNT} AS n_records FROM raw_pages),
    walk(feed_id, page, page_offset, completed, pages_reused, pages_fetched) AS (
        SELECT feed_id, coalesce(page, 1), coalesce(page_offset, 0), coalesce(completed, false),
               0::BIGINT, 0::BIGINT
        FROM (SELECT feed_id FROM api_responses UNION SELECT feed_id FROM raw_pages
              UNION SELECT feed_id FROM ingest_state) LEFT JOIN ingest_state USING (feed_id)
        UNION ALL
        SELECT feed_id, page + (n >= 5)::INTEGER, page_offset + 5 * (n >= 5)::INTEGER, n < 5,
               pages_reused + reused::INTEGER, pages_fetched + (NOT reused)::INTEGER
        FROM (SELECT w.*, s.file_name IS NOT NULL AS reused,
                     CASE WHEN reused THEN s.n_records ELSE f.n_records END AS n
              FROM walk w
              LEFT JOIN files s
                     ON s.feed_id = w.feed_id AND s.file_name = 'page_' || w.page || '.json'
              LEFT JOIN fetchable f ON f.feed_id = w.feed_id AND f.page_offset = w.page_offset)
        WHERE NOT completed AND n IS NOT NULL)
    SELECT * FROM walk
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY pages_reused + pages_fetched DESC) = 1
    """


def ingest_live_service(
    spark: SparkSession, data_dir: str, open_session: Callable | None = None
) -> DataFrame:
    """Resume all known feeds against the live API and return their cursors and stop causes.

    Executors call the URL template in ``spark.assaylake.serviceUrl``, substituting ``{feed_id}``.
    Each page gets up to three attempts, with a 30-second timeout and backoffs of 2 and 4 seconds.
    Without a URL, no requests are made and incomplete feeds stop after their stored pages with
    'no_service'. ``open_session`` is an optional factory for per-task HTTP sessions with custom
    headers or credentials.
    """
    url = spark.conf.get(SERVICE_URL_SETTING, "")
    if not url:
        log.warning("%s is not set, so no page can be fetched", SERVICE_URL_SETTING)
    zone = _create_seeded_landing_zone(spark, data_dir)
    service = (
        LiveService(PageClient(url, open_session=open_session))
        if url
        else NullService(spark)
    )
    return ingest(service, zone.cursors(), zone).cursors


def api_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from the API to Gold and return the saved Gold table.

    Each feed is ingested, flattened and validated independently. A feed that fails validation is
    excluded entirely; a partially ingested feed contributes the pages fetched so far.
    """
    service = _load_recorded_service(spark, data_dir)
    root = new_folder(spark, "lake")
    prefix = unique_name("activity")
    zone = LandingZone(spark, f"{root}/raw")
    return run_pipeline(service, service.feeds(), zone, root, prefix).gold.rows


GOLD_FROM_SERVICE_SQL = f"""
    WITH records AS (
        SELECT feed_id, {sql.RECORD_FIELDS}
        FROM (SELECT feed_id, unnest({sql.RAW_RECORDS}) AS record FROM ({_LANDED_SQL}))),
    typed AS (
        SELECT * REPLACE ({sql.UPPER_TYPE}, {sql.MEASUREMENT_CASTS}) FROM records
        WHERE feed_id IN (
            SELECT feed_id FROM records GROUP BY feed_id
            HAVING NOT bool_or({sql.IS_MISSING_ID} OR {sql.HAS_INVALID_NUMBER})
               AND count(DISTINCT activity_id) = count(*)))
    {sql.build_gold_sql("typed")}"""


def fetch_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request each recorded page independently and report its outcome under the retry policy.

    Network and server errors are retried, up to three attempts in total. ``outcome`` is 'ok',
    'invalid_json', 'client_error' or 'exhausted'. ``wait_seconds`` is the total scheduled backoff.
    """
    service = _load_recorded_service(spark, data_dir)
    return service.fetch(service.addresses()).drop("body", "n_records")


FETCH_OUTCOMES_SQL = f"""
    SELECT feed_id, page_offset, outcome, calls, [0, 2, 6][calls] AS wait_seconds, http_status
    FROM ({_LAST_CALLS_SQL})"""


def pending_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available API pages of incomplete feeds that have not been stored yet.

    These are the requests for the next fetch. A stored file counts as ingested even if invalid.
    """
    available_pages_df = _load_recorded_service(spark, data_dir).addresses()
    cursors_df = load_table(spark, data_dir, "ingest_state")
    return get_pending_requests(
        available_pages_df, load_raw_files(spark, data_dir), cursors_df
    )


PENDING_PAGES_SQL = """
    SELECT * FROM (
        SELECT DISTINCT feed_id, page_offset // 5 + 1 AS page, page_offset,
               'page_' || page || '.json' AS file_name
        FROM api_responses WHERE page_offset >= 0 AND page_offset % 5 = 0)
    ANTI JOIN raw_pages USING (feed_id, file_name)
    WHERE feed_id NOT IN (SELECT feed_id FROM ingest_state WHERE completed)"""


def audit_ingest_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each saved cursor against its feed's stored files before a restart.

    The expected cursor is the first missing, unreadable or partial page. ``verdict`` is
    'no_cursor', 'behind', 'ahead', 'flag_differs' or 'agrees'. A cursor that is ahead would cause
    a restart to skip pages.
    """
    cursors_df = load_table(spark, data_dir, "ingest_state")
    return audit_cursors(load_raw_files(spark, data_dir), cursors_df)


CURSOR_AUDIT_SQL = f"""
    WITH pages AS (
        SELECT feed_id, {sql.PAGE_NUMBER} AS page, {sql.RECORD_COUNT} AS n_records FROM raw_pages),
    numbers AS (
        SELECT feed_id, unnest(range(1, count(*) + 2)) AS page
        FROM (SELECT feed_id FROM raw_pages UNION ALL SELECT feed_id FROM ingest_state)
        GROUP BY feed_id),
    derived AS (
        SELECT feed_id, page AS derived_page, n_records IS NOT NULL AS derived_completed
        FROM numbers LEFT JOIN pages USING (feed_id, page) WHERE coalesce(n_records, 0) < 5
        QUALIFY page = min(page) OVER (PARTITION BY feed_id))
    SELECT derived.*, page AS saved_page, completed AS saved_completed,
           CASE WHEN page IS NULL THEN 'no_cursor' WHEN page < derived_page THEN 'behind'
                WHEN page > derived_page THEN 'ahead'
                WHEN completed <> derived_completed THEN 'flag_differs' ELSE 'agrees' END AS verdict
    FROM derived LEFT JOIN ingest_state USING (feed_id)"""


def service_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily API error counts and latency for tuning retries and timeouts.

    Dates are in UTC. ``p95_elapsed_ms`` is exact and includes failed requests.
    """
    return compute_daily_health(load_table(spark, data_dir, "api_responses"))


DAILY_HEALTH_SQL = """
    SELECT (recorded_at AT TIME ZONE 'UTC')::DATE AS call_date, count(*) AS n_calls,
           count(network_error) AS n_network_errors,
           count(*) FILTER (network_error IS NULL AND http_status // 100 = 5) AS n_server_errors,
           count(*) FILTER (network_error IS NULL AND http_status // 100 = 4) AS n_client_errors,
           list(elapsed_ms ORDER BY elapsed_ms)[(95 * count(*) + 99) // 100] AS p95_elapsed_ms
    FROM api_responses GROUP BY call_date"""


def retry_budget_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate limits of one to five attempts per page using the recorded responses.

    For each limit, counts valid pages, unusable responses, client errors and exhausted retries,
    plus total requests and backoff seconds, to show whether an extra retry is worth the load.
    """
    return simulate_retry_budgets(load_table(spark, data_dir, "api_responses"))


RETRY_BUDGETS_SQL = f"""
    SELECT max_calls, count(n_records) FILTER (NOT refused) AS n_pages,
           count(attempt) FILTER (NOT refused AND n_records IS NULL) AS n_unusable,
           count(*) FILTER (refused) AS n_refused, count(*) - count(attempt) AS n_exhausted,
           sum(calls)::BIGINT AS n_calls, sum(2 ** calls - 2)::BIGINT AS wait_seconds
    FROM (SELECT max_calls, attempt, coalesce(attempt, max_calls) AS calls,
                 coalesce(http_status // 100 = 4, false) AS refused, {sql.RECORD_COUNT} AS n_records
          FROM (SELECT DISTINCT feed_id, page_offset, unnest([1, 2, 3, 4, 5]) AS max_calls
                FROM api_responses) page
          LEFT JOIN api_responses answer
                 ON answer.feed_id = page.feed_id AND answer.page_offset = page.page_offset
                AND attempt BETWEEN 1 AND max_calls AND network_error IS NULL
                AND http_status // 100 IS DISTINCT FROM 5
          QUALIFY row_number() OVER (
              PARTITION BY page.feed_id, page.page_offset, max_calls ORDER BY attempt) = 1)
    GROUP BY max_calls"""


def repair_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refetch missing and unreadable pages into a copy of the raw files.

    Returns each page's ``fault`` and ``outcome``: 'repaired', 'failed' or 'other_page_size'
    (skipped because the feed was stored with a different page size).
    """
    raw_table = create_versioned_copy(spark, data_dir, "raw_pages")
    service = _load_recorded_service(spark, data_dir)
    return repair_pages(raw_table, service, new_folder(spark, "quarantine"))


REPAIRS_SQL = f"""
    WITH files AS (
        SELECT feed_id, {sql.PAGE_NUMBER} AS page, {sql.RECORD_COUNT} AS n, 'unreadable' AS fault
        FROM raw_pages WHERE page IS NOT NULL),
    faults AS (
        SELECT feed_id, page, 5 * (page - 1) AS page_offset, fault, skipped
        FROM (SELECT feed_id, unnest(range(1, highest + 1)) AS page, skipped
              FROM (SELECT feed_id, max(page) AS highest, coalesce(max(n), 0) > 5 AS skipped
                    FROM files GROUP BY feed_id))
        LEFT JOIN files USING (feed_id, page) WHERE n IS NULL)
    SELECT feed_id, page, coalesce(fault, 'missing') AS fault,
           CASE WHEN skipped THEN 'other_page_size'
                WHEN good.n_records IS NULL THEN 'failed' ELSE 'repaired' END AS outcome,
           CASE WHEN skipped THEN 0 ELSE coalesce(made.calls, 3) END AS calls,
           CASE WHEN NOT skipped THEN good.n_records END AS n_records
    FROM faults LEFT JOIN ({_LAST_CALLS_SQL}) made USING (feed_id, page_offset)
    LEFT JOIN ({_VALID_PAGES_SQL}) good USING (feed_id, page_offset)"""


def collect_new_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally fetch new records from completed feeds, starting at each feed's last page.

    A record is new if its id is not in any of its feed's stored pages. Fetched pages and updated
    cursors are written to copies of the source tables.
    """
    raw_table, cursor_table = (
        create_versioned_copy(spark, data_dir, name)
        for name in ("raw_pages", "ingest_state")
    )
    service = _load_recorded_service(spark, data_dir)
    return fetch_new_records(
        raw_table, cursor_table, service, new_folder(spark, "additions")
    )


NEW_RECORDS_SQL = f"""
    WITH tails AS (
        SELECT feed_id, (good.page_offset - saved.page_offset) // 5 AS step, page + step AS number,
               {sql.RAW_RECORDS} AS records
        FROM ingest_state saved JOIN ({_VALID_PAGES_SQL}) good USING (feed_id)
        WHERE completed AND good.page_offset >= saved.page_offset
          AND (good.page_offset - saved.page_offset) % 5 = 0
        QUALIFY step = count(*) FILTER (n_records >= 5) OVER (
            PARTITION BY feed_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT * REPLACE ({sql.UPPER_TYPE}) FROM (
        SELECT feed_id, number AS page, place::INTEGER AS record_index, {sql.RECORD_FIELDS}
        FROM (SELECT feed_id, number, unnest(records) AS record,
                     unnest(range(len(records))) AS place FROM tails))
    ANTI JOIN ({sql.FLAT_RECORDS}) USING (feed_id, activity_id)
    WHERE activity_id IS NOT NULL"""
