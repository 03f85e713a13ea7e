"""Refetch missing or unreadable pages, and incrementally fetch new records for completed feeds.

Both jobs store raw files in a versioned table, so earlier versions of replaced pages stay readable.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    explode,
    least,
    lit,
    sequence,
    when,
)

from assaylake.functions.paging import PAGE_SIZE, page_file_name
from assaylake.operators.joins import lookup_join, repartition_for_fan_out
from assaylake.operators.pages import (
    count_page_records,
    parse_raw_pages,
    explode_records,
)
from assaylake.plans.ingest import ingest
from assaylake.plans.reporting import report_rows
from assaylake.schemas import ACTIVITY_FIELDS
from assaylake.scratch import Staged, new_folder
from assaylake.sources.datasets import save_parquet
from assaylake.sources.landing import LandingZone
from assaylake.sources.service import PageService
from assaylake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_FILE_KEY = ["feed_id", "file_name"]
_PAGES_PER_RANGE = 10_000


def repair_pages(
    raw: VersionedTable,
    service: PageService,
    quarantine_dir: str,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Refetch missing or unreadable pages up to each feed's highest page, and report the outcomes.

    Valid pages are never refetched or modified. Replaced files are saved under ``quarantine_dir``.
    Feeds with a page of more than ``page_size`` records are skipped, as their offsets are unknown.
    """
    files = raw.read()
    faulty_pages = Staged(_find_faulty_pages(files, page_size)).rows
    offset = (col("page") - 1) * page_size
    requests = faulty_pages.filter("is_addressable").withColumn("page_offset", offset)
    responses = Staged(service.fetch(requests, page_size)).rows

    is_repaired = col("n_records").isNotNull()
    file_metadata = {
        "file_name": page_file_name(col("page")),
        "modified_at": current_timestamp(),
    }
    repaired = responses.filter(is_repaired).withColumns(file_metadata)
    replaced = lookup_join(files, repaired.select(*_FILE_KEY), _FILE_KEY, "left_semi")
    save_parquet(replaced, f"{quarantine_dir}/version_no={raw.n_versions()}")
    raw.merge(repaired, _FILE_KEY)

    fetched = responses.withColumn(
        "outcome", when(is_repaired, "repaired").otherwise("failed")
    )
    skipped = faulty_pages.filter("NOT is_addressable").withColumns(
        {"outcome": lit("other_page_size"), "calls": lit(0)}
    )
    report = fetched.unionByName(skipped, allowMissingColumns=True)
    unrepaired_feeds = report.filter(~is_repaired).select("feed_id").distinct()
    report_rows(
        log, unrepaired_feeds.count(), "feeds still have faults", unrepaired_feeds
    )
    return report.select("feed_id", "page", "fault", "outcome", "calls", "n_records")


def fetch_new_records(
    raw: VersionedTable,
    cursors: VersionedTable,
    service: PageService,
    additions_dir: str,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Resume each completed feed from its last page and return the records new to that feed.

    Saves the new records under ``additions_dir``, upserts the pages into ``raw``, and only then
    advances the cursors. An interruption therefore loses no data, and a rerun adds no duplicates.
    """
    reopened_cursors = (
        cursors.read().filter("completed").withColumn("completed", lit(False))
    )
    zone = LandingZone(
        raw.spark, new_folder(raw.spark, "tails"), page_size, None, reopened_cursors
    )
    updated_cursors = ingest(service, reopened_cursors, zone).cursors.filter(
        col("pages_fetched") > 0
    )

    join_keys = ["feed_id", "activity_id"]
    stored_files = lookup_join(
        raw.read(), updated_cursors.select("feed_id"), ["feed_id"], "left_semi"
    )
    existing_keys = (
        explode_records(parse_raw_pages(stored_files)).select(*join_keys).distinct()
    )
    fetched = explode_records(parse_raw_pages(zone.landed(), carried=["page"])).dropna(
        subset=join_keys
    )
    new_records = fetched.join(existing_keys.hint("merge"), join_keys, "left_anti")
    records = new_records.select("feed_id", "page", "record_index", *ACTIVITY_FIELDS)
    saved = save_parquet(records, f"{additions_dir}/version_no={raw.n_versions()}")

    raw.merge(zone.landed(), _FILE_KEY)
    cursors.merge(updated_cursors, ["feed_id"])
    log.info("collected %d new records", saved.n_rows)
    return saved.rows


def _find_faulty_pages(files: DataFrame, page_size: int) -> DataFrame:
    """Return ``(feed_id, page, fault, is_addressable)``, enumerating long feeds' pages in ranges."""
    pages = Staged(
        count_page_records(files).withColumn("fault", lit("unreadable"))
    ).rows
    feeds = pages.groupBy("feed_id").agg(
        F.max("page").alias("highest"),
        (count_if(col("n_records") > page_size) == 0).alias("is_addressable"),
    )
    range_starts = sequence(lit(1), "highest", lit(_PAGES_PER_RANGE))
    ranges = feeds.withColumn("run", explode(range_starts))
    page_numbers = sequence("run", least(col("run") + _PAGES_PER_RANGE - 1, "highest"))
    expected = repartition_for_fan_out(ranges, ["feed_id", "run"]).withColumn(
        "page", explode(page_numbers)
    )
    joined = expected.join(pages.hint("merge"), ["feed_id", "page"], "left")
    fault = coalesce("fault", lit("missing")).alias("fault")
    return joined.filter("n_records IS NULL").select(
        "feed_id", "page", fault, "is_addressable"
    )
