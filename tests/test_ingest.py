"""Tests for pagination, landing and resuming ingestion against live and recorded services.

Malformed pages are synthetic.
"""

from functools import partial
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaylake.operators.pages import parse_raw_pages, explode_records
from assaylake.plans.ingest import ingest
from assaylake.queries.ingest import SERVICE_URL_SETTING, ingest_live_service
from assaylake.schemas import CURSOR_SCHEMA, RAW_FILE_SCHEMA, RECORDED_CALL_SCHEMA
from assaylake.scratch import new_folder
from assaylake.sources.http_client import PageClient
from assaylake.sources.landing import LandingZone
from assaylake.sources.service import LiveService, RecordedService
from tests.fake_service import URL, PaginatedSession
from tests.helpers import (
    Stop,
    make_api_call,
    make_df,
    page,
    make_raw_file,
    stop,
    collect_sorted_tuples,
    write_tables,
)

FULL_PAGE = page(1, 2, 3, 4, 5)


def make_feed_pages(feed_id, n_records, page_size=5):
    """Return a feed's page bodies keyed by (feed_id, offset), padded with empty pages."""
    return {
        (feed_id, offset): page(*range(offset, min(offset + page_size, n_records)))
        for offset in range(0, 200, page_size)
    }


def make_live_service(bodies, call_log):
    session_factory = partial(PaginatedSession, bodies, call_log)
    client = PageClient(URL, open_session=session_factory, sleep=lambda seconds: None)
    return LiveService(client, max_connections=2), session_factory()


def recorded(spark, *calls):
    return RecordedService(make_df(spark, RECORDED_CALL_SCHEMA, calls))


def feeds(spark, *feed_ids):
    return make_df(spark, "feed_id bigint", [(feed_id,) for feed_id in feed_ids])


def test_live_ingest_stops_on_failure_and_resumes_without_refetching(spark, tmp_path):
    bodies = (
        make_feed_pages(1, 57)
        | make_feed_pages(2, 10)
        | make_feed_pages(3, 0)
        | make_feed_pages(4, 17)
    )
    zone = LandingZone(spark, str(tmp_path / "raw"))

    incomplete_bodies = {
        page_key: body for page_key, body in bodies.items() if page_key != (4, 5)
    }
    service, session = make_live_service(incomplete_bodies, tmp_path / "first_calls")
    first_run = ingest(service, feeds(spark, 1, 2, 3, 4), zone)
    assert collect_sorted_tuples(first_run.cursors) == [
        (1, 12, 55, True, 0, 12, None),
        (2, 3, 10, True, 0, 3, None),
        (3, 1, 0, True, 0, 1, None),
        (4, 2, 5, False, 0, 1, "exhausted"),
    ]
    assert (first_run.n_stopped, collect_sorted_tuples(first_run.stopped)) == (
        1,
        [(4, 2, "exhausted")],
    )
    assert session.calls().count((4, 5)) == 3
    assert len(session.calls()) - 2 == len(set(session.calls()))

    service, session = make_live_service(bodies, tmp_path / "second_calls")
    second_run = ingest(service, feeds(spark), zone)
    assert second_run.n_stopped == 0
    assert sorted(session.calls()) == [(4, 5), (4, 10), (4, 15)]
    last_offsets = {1: 55, 2: 10, 3: 0, 4: 15}
    assert collect_sorted_tuples(
        zone.landed(), "feed_id", "page_offset", "file_name", "body"
    ) == [
        (feed_id, offset, f"page_{offset // 5 + 1}.json", body)
        for (feed_id, offset), body in sorted(bodies.items())
        if offset <= last_offsets[feed_id]
    ]


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.integers(1, 12))
def test_pagination_returns_every_record_once_for_any_page_size(spark, page_size):
    feed_sizes = range(25)
    calls = [
        make_api_call(*page_key, body=body)
        for size in feed_sizes
        for page_key, body in make_feed_pages(size, size, page_size).items()
    ]
    service = recorded(spark, *calls)
    zone = LandingZone(spark, new_folder(spark, "raw"), page_size)
    assert ingest(service, service.feeds(), zone).n_stopped == 0
    records = collect_sorted_tuples(
        explode_records(parse_raw_pages(zone.files())), "feed_id", "activity_id"
    )
    assert records == [(size, n) for size in feed_sizes for n in range(size)]


def test_live_and_recorded_responses_are_classified_identically(spark, tmp_path):
    bodies = {(1, 0): FULL_PAGE, (1, 5): "<html>", (1, 10): "[]", (1, 15): ""}
    requests_df = make_df(
        spark, "feed_id bigint, page_offset bigint", [*bodies, (1, 20)]
    )
    recorded_service = recorded(
        spark,
        *(make_api_call(*page_key, body=body) for page_key, body in bodies.items()),
    )
    for service in (make_live_service(bodies, tmp_path / "calls")[0], recorded_service):
        responses_df = service.fetch(requests_df)
        assert collect_sorted_tuples(
            responses_df, "page_offset", "outcome", "calls", "wait_seconds", "n_records"
        ) == [
            (0, "ok", 1, 0, 5),
            (5, "invalid_json", 1, 0, None),
            (10, "ok", 1, 0, None),
            (15, "invalid_json", 1, 0, None),
            (20, "exhausted", 3, 6, None),
        ]


def test_crash_before_saving_cursors_does_not_duplicate_pages(
    spark, folder, monkeypatch
):
    service = recorded(
        spark, make_api_call(1, 0, body=FULL_PAGE), make_api_call(1, 5, body=page(6))
    )
    zone = LandingZone(spark, folder)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(LandingZone, "save_cursors", stop)
        ingest(service, service.feeds(), zone)
    assert collect_sorted_tuples(zone.cursors()) == []

    assert collect_sorted_tuples(ingest(service, service.feeds(), zone).cursors) == [
        (1, 2, 5, True, 2, 0, None)
    ]
    assert collect_sorted_tuples(ingest(service, service.feeds(), zone).cursors) == [
        (1, 2, 5, True, 0, 0, None)
    ]
    assert collect_sorted_tuples(zone.landed(), "page") == [(1,), (2,)]


def test_stopped_feeds_report_failure_reason_and_invalid_pages_are_not_written(
    spark, folder
):
    service = recorded(
        spark,
        make_api_call(1, 0, status=404),
        make_api_call(2, 0, body="{"),
        make_api_call(3, 0, body="{}"),
        make_api_call(4, 0, error="timeout"),
        make_api_call(5, 0, body=page()),
        make_api_call(5, 5, body=page()),
    )
    zone = LandingZone(
        spark,
        folder,
        earlier_files=make_df(spark, RAW_FILE_SCHEMA, [make_raw_file(5, 1, "")]),
    )
    assert collect_sorted_tuples(ingest(service, service.feeds(), zone).stopped) == [
        (1, 1, "client_error"),
        (2, 1, "invalid_json"),
        (3, 1, "no_activities"),
        (4, 1, "exhausted"),
        (5, 1, "unreadable_stored_page"),
    ]
    assert zone.landed().isEmpty()


def test_resumed_feed_uses_saved_offset_and_writes_only_missing_pages(spark, folder):
    service = recorded(
        spark,
        make_api_call(1, 14, body=page(1, 2)),
        make_api_call(1, 16, body=page(1, 2)),
    )
    zone = LandingZone(
        spark,
        folder,
        page_size=2,
        earlier_files=make_df(
            spark,
            RAW_FILE_SCHEMA,
            [make_raw_file(1, 3, FULL_PAGE), make_raw_file(1, 5, page(9))],
        ),
        earlier_cursors=make_df(spark, CURSOR_SCHEMA, [(1, 3, 12, False)]),
    )
    assert collect_sorted_tuples(ingest(service, feeds(spark), zone).cursors) == [
        (1, 5, 16, True, 2, 1, None)
    ]
    assert collect_sorted_tuples(zone.landed(), "page", "page_offset") == [(4, 14)]


def test_stored_pages_are_indexed_once_and_reused_in_later_batches(spark, tmp_path):
    files_df = make_df(
        spark,
        RAW_FILE_SCHEMA,
        [make_raw_file(1, page_no, FULL_PAGE) for page_no in (1, 6, 7)],
    )
    zone = LandingZone(spark, str(tmp_path / "zone"), earlier_files=files_df)
    zone.stored_ahead = Mock(wraps=zone.stored_ahead)
    service, session = make_live_service(make_feed_pages(1, 42), tmp_path / "calls")
    assert collect_sorted_tuples(ingest(service, feeds(spark), zone).cursors) == [
        (1, 9, 40, True, 3, 6, None)
    ]
    assert zone.stored_ahead.call_count == 1
    assert not {(1, 0), (1, 25), (1, 30)} & set(session.calls())


def test_landing_zone_rejects_page_size_mismatch(spark, folder):
    LandingZone(spark, folder).claim_page_size()
    with pytest.raises(ValueError, match="pages of 5 records"):
        ingest(
            recorded(spark), feeds(spark, 1), LandingZone(spark, folder, page_size=10)
        )


def test_outage_fails_at_most_one_page_per_connection_regardless_of_batch_size(
    spark, tmp_path
):
    bodies = {(1, offset): FULL_PAGE for offset in range(0, 85, 5)}
    service, session = make_live_service(bodies, tmp_path / "calls")
    result = ingest(
        service, feeds(spark, 1), LandingZone(spark, str(tmp_path / "zone"))
    )
    assert collect_sorted_tuples(result.stopped) == [(1, 18, "exhausted")]
    assert (
        len([page_key for page_key in session.calls() if page_key not in bodies])
        <= 2 * 3
    )


def test_live_query_ingests_only_new_pages(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(SERVICE_URL_SETTING, URL)
    data_dir = write_tables(
        tmp_path / "data", {"raw_pages": [make_raw_file(1, 1, FULL_PAGE)]}
    )
    session_factory = partial(
        PaginatedSession, make_feed_pages(1, 12), tmp_path / "calls"
    )
    cursors_df = ingest_live_service(session, data_dir, session_factory)
    assert collect_sorted_tuples(cursors_df) == [(1, 3, 10, True, 1, 2, None)]
    assert sorted(session_factory().calls()) == [(1, 5), (1, 10)]
