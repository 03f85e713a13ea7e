"""Streaming queries that run until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.queries import sql_parts as sql
from assaylake.scratch import new_folder
from assaylake.sources.datasets import load_table
from assaylake.streaming.deliveries import (
    CurrentGold,
    CurrentSilver,
    HourlyQuality,
    PotentHitAlerts,
)
from assaylake.streaming.pages import FeedProgress, PageFlattener
from assaylake.streaming.runner import stream_table


def stream_flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw pages as they arrive, cast their fields, and return the Silver dataset.

    A non-numeric measurement becomes null and sets ``bad_number``. Malformed files are quarantined
    without blocking their feed.
    """
    job = PageFlattener(spark, new_folder(spark, "flattened"))
    return job.catch_up(stream_table(spark, data_dir, "raw_pages"))


TYPED_RECORDS_SQL = f"""
    SELECT * REPLACE ({sql.MEASUREMENT_CASTS})
    FROM (SELECT *, {sql.HAS_INVALID_NUMBER} AS bad_number FROM ({sql.FLAT_RECORDS}))"""


def stream_feed_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the last contiguous page of each feed, allowing for out-of-order arrival.

    Pages 1 to ``contiguous_through`` are all parseable, and the feed is ``completed`` once one of
    them has less than a full page of records. A late page fills its gap regardless of the delay.
    """
    job = FeedProgress(spark, new_folder(spark, "progress"))
    return job.catch_up(stream_table(spark, data_dir, "raw_pages"))


FEED_PROGRESS_SQL = f"""
    SELECT feed_id, count(*) AS n_pages, sum(n)::BIGINT AS n_records, max(page) AS highest_page,
           count(*) FILTER (unbroken) AS contiguous_through,
           bool_or(unbroken AND n < 5) AS completed
    FROM (SELECT feed_id, {sql.PAGE_NUMBER} AS page, {sql.RECORD_COUNT} AS n,
                 page = row_number() OVER (PARTITION BY feed_id ORDER BY page) AS unbroken
          FROM raw_pages WHERE page IS NOT NULL AND n IS NOT NULL)
    GROUP BY feed_id"""


def stream_upsert_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming deliveries and corrections, maintaining one current row per activity.

    Keeps the latest valid delivery by fetch time, not arrival time. Invalid ones are quarantined.
    """
    job = CurrentSilver(spark, new_folder(spark, "current"))
    return job.catch_up(stream_table(spark, data_dir, "raw_activities"))


CURRENT_SILVER_SQL = f"""
    SELECT {sql.FIELDS}, {sql.VALUE_STATUS} AS activity_value_status, delivery_id, fetched_at
    FROM ({sql.LATEST_VALID_DELIVERIES})"""


def stream_gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update Gold from a stream in which corrections retract earlier values.

    Uses the latest valid delivery per activity. Assay-target pairs left with none are deleted.
    """
    job = CurrentGold(spark, new_folder(spark, "current"))
    return job.catch_up(stream_table(spark, data_dir, "raw_activities"))


CURRENT_GOLD_SQL = f"""
    SELECT assay_id, target_id, count(*) AS n_activities,
           count(DISTINCT molecule_id) AS count_distinct_mol_id,
           avg(standard_value) AS avg_standard_value
    FROM ({sql.LATEST_VALID_DELIVERIES}) WHERE {sql.IS_GOLD_ELIGIBLE} GROUP BY assay_id, target_id"""


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, replays, failed checks and late arrivals per hour of fetch time.

    A delivery always counts in its UTC fetch hour. It is late if it lands over an hour after fetch.
    """
    job = HourlyQuality(spark, new_folder(spark, "hourly"))
    return job.catch_up(stream_table(spark, data_dir, "raw_activities"))


HOURLY_QUALITY_SQL = f"""
    SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
           count(DISTINCT delivery_id) AS n_deliveries, count(*) - n_deliveries AS n_replays,
           count(DISTINCT delivery_id) FILTER ({sql.HAS_INVALID_NUMBER}) AS n_invalid_numbers,
           count(DISTINCT delivery_id) FILTER ({sql.IS_MISSING_ID}) AS n_missing_required,
           count(DISTINCT delivery_id) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS n_late
    FROM raw_activities GROUP BY hour_start"""


def stream_potent_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert, with the target's description, per delivered IC50 in the range (0, 100] nM.

    Replays do not produce duplicate alerts, and later corrections do not retract alerts.
    """
    targets = load_table(spark, data_dir, "targets")
    job = PotentHitAlerts(spark, new_folder(spark, "hits"), targets)
    return job.catch_up(stream_table(spark, data_dir, "raw_activities"))


POTENT_HITS_SQL = f"""
    SELECT DISTINCT delivery_id, activity_id, molecule_id, target_id, description, standard_value,
           fetched_at
    FROM (SELECT * REPLACE ({sql.UPPER_TYPE}, {sql.MEASUREMENT_CASTS}) FROM raw_activities)
    LEFT JOIN targets USING (target_id)
    WHERE {sql.HAS_SUBJECT} AND {sql.IS_GOLD_ELIGIBLE} AND standard_value > 0 AND standard_value <= 100"""
