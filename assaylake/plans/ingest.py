"""Resumable ingestion of the service's paginated feeds into the landing zone.

All feeds advance together in waves. Each wave fetches multiple pages per feed in parallel, lands
the contiguous valid pages, and only then checkpoints the cursors. An interruption therefore never
leaves a cursor ahead of its stored pages, and the next run reuses any pages already landed.
"""

import logging
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from assaylake.operators.cursors import filter_pages_from_cursor, find_stop_page
from assaylake.operators.joins import lookup_join
from assaylake.plans.reporting import report_rows
from assaylake.scratch import Staged
from assaylake.sources.landing import LandingZone
from assaylake.sources.service import PageService

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The final cursors, with this run's ``pages_reused``, ``pages_fetched`` and ``stop_cause``."""

    cursors: DataFrame
    n_stopped: int

    @property
    def stopped(self) -> DataFrame:
        """The feeds that stopped on a failed page, with the page number and cause."""
        stopped = self.cursors.filter(col("stop_cause").isNotNull())
        return stopped.select("feed_id", "page", "stop_cause")


def ingest(service: PageService, feeds: DataFrame, zone: LandingZone) -> IngestResult:
    """Ingest ``feeds`` and all feeds already in ``zone``, each to its last page or first failure.

    The last page is the first with fewer records than the page size. A failed feed keeps its
    earlier pages, does not affect other feeds, and is retried on the next run. Completed feeds
    are skipped.
    """
    zone.claim_page_size()
    n_stopped = 0
    # Cursors immediately advance past newly landed pages, so the index can be reused across waves.
    with (
        Staged(_initialise_cursors(feeds, zone)) as initial_cursors,
        Staged(
            zone.stored_ahead(initial_cursors.rows.filter(_is_feed_active()))
        ) as page_index,
    ):
        cursors = initial_cursors.rows
        stored_pages = initial_pages = (
            page_index.rows if page_index.n_rows else page_index.rows.limit(0)
        )
        for wave_no in count():
            cursors, stats = _run_wave(service, zone, cursors, stored_pages, wave_no)
            n_stopped += stats["n_stopped"]
            log.info(
                "wave %d: %d of %d feeds go on",
                wave_no,
                stats["n_open"],
                stats["n_rows"],
            )
            if not stats["n_open"]:
                break
            stored_pages = filter_pages_from_cursor(
                initial_pages, cursors.filter(_is_feed_active())
            )
    result = IngestResult(cursors, n_stopped)
    report_rows(log, n_stopped, "feeds stopped", result.stopped)
    return result


def _is_feed_active() -> Column:
    return ~col("completed") & col("stop_cause").isNull()


def _initialise_cursors(feeds: DataFrame, zone: LandingZone) -> DataFrame:
    """Return each feed's saved cursor, defaulting to the first page, with counters set to zero."""
    feed_ids = feeds.select("feed_id").unionByName(zone.files().select("feed_id"))
    all_feeds = zone.cursors().unionByName(feed_ids, allowMissingColumns=True)
    defaults = {"page": 1, "page_offset": 0, "completed": False}
    return all_feeds.groupBy("feed_id").agg(
        *(
            coalesce(F.max(name), lit(value)).alias(name)
            for name, value in defaults.items()
        ),
        lit(0).cast("bigint").alias("pages_reused"),
        lit(0).cast("bigint").alias("pages_fetched"),
        lit(None).cast("string").alias("stop_cause"),
    )


def _run_wave(
    service: PageService,
    zone: LandingZone,
    cursors: DataFrame,
    stored_pages: DataFrame,
    wave_no: int,
) -> tuple[DataFrame, dict[str, int]]:
    """Fetch, land and checkpoint one wave. Return the saved cursors and the wave's feed counts."""
    active_cursors = cursors.filter(_is_feed_active())
    next_pages = service.pages_ahead(active_cursors, zone.page_size, wave_no)
    requests = next_pages.join(stored_pages, ["feed_id", "page"], "left_anti")
    counts = {"n_open": count_if(_is_feed_active()), "n_stopped": F.count("stop_cause")}
    with (
        Staged(service.fetch(requests, zone.page_size, stop_early=True)) as responses,
        Staged(
            _find_stop_pages(
                service, zone, active_cursors, stored_pages, responses.rows
            ),
            **counts,
        ) as stop_pages,
    ):
        valid_pages = responses.rows.filter(col("n_records").isNotNull())
        pages_to_land = lookup_join(valid_pages, stop_pages.rows, ["feed_id"]).filter(
            col("page") <= col("stop")
        )
        zone.land(pages_to_land)
        updated_cursors = _advance(
            cursors, stop_pages.rows, pages_to_land, zone.page_size
        )
        return zone.save_cursors(updated_cursors), stop_pages.stats


def _find_stop_pages(
    service: PageService,
    zone: LandingZone,
    active_cursors: DataFrame,
    stored_pages: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Return each active feed's stop page, completion flag and failure cause, if any.

    A feed that has neither completed nor failed has reached a page that is not yet requested.
    """
    outcome = col("outcome")
    fetch_failure = when(outcome == "ok", "no_activities").otherwise(outcome)
    known_pages = stored_pages.withColumn(
        "failure", lit("unreadable_stored_page")
    ).unionByName(
        responses.select("feed_id", "page", "n_records", fetch_failure.alias("failure"))
    )
    stop_pages = find_stop_page(
        active_cursors, known_pages, col("n_records") >= zone.page_size
    )
    is_last_page = col("n_records").isNotNull()
    default_cause = lit(service.cause_if_unanswered)
    return stop_pages.select(
        "feed_id",
        col("page").alias("stop"),
        is_last_page.alias("completed"),
        when(~is_last_page, coalesce("failure", default_cause)).alias("stop_cause"),
    )


def _advance(
    cursors: DataFrame, stop_pages: DataFrame, landed_pages: DataFrame, page_size: int
) -> DataFrame:
    """Advance active cursors to their stop pages. Valid pages not landed this wave count as reused."""
    joined = (
        cursors.filter(_is_feed_active())
        .drop("completed", "stop_cause")
        .join(stop_pages, "feed_id")
        .join(landed_pages.groupBy("feed_id").count(), "feed_id", "left")
    )
    page_delta = col("stop") - col("page")
    n_valid = page_delta + col("completed").cast("int")
    n_landed = coalesce("count", lit(0))
    updated = joined.withColumns(
        {
            "page": col("stop"),
            "page_offset": col("page_offset") + page_delta * page_size,
            "pages_reused": col("pages_reused") + n_valid - n_landed,
            "pages_fetched": col("pages_fetched") + n_landed,
        }
    )
    return updated.select(*cursors.columns).unionByName(
        cursors.filter(~_is_feed_active())
    )
