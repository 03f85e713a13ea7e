"""Tests for repairs, incremental fetches, restores, mappings and reruns. Corrupt pages are synthetic."""

import pytest

from assaylake.plans.mappings import check_mappings, parse_mapping
from assaylake.plans.refetch import fetch_new_records, repair_pages
from assaylake.schemas import CURSOR_SCHEMA, RAW_FILE_SCHEMA, RECORDED_CALL_SCHEMA
from assaylake.scratch import unique_name
from assaylake.sources.catalog import NamedTable
from assaylake.sources.service import RecordedService
from assaylake.sources.versioned import UnknownVersionError, VersionedTable
from tests.helpers import (
    make_api_call,
    make_df,
    page,
    make_raw_file,
    collect_sorted_tuples,
)


def stored(spark, path, schema, rows):
    table = VersionedTable(spark, path)
    table.overwrite(make_df(spark, schema, rows))
    return table


def test_repair_replaces_only_bad_pages_and_is_idempotent(spark, folder):
    files = [
        make_raw_file(1, 2, "{"),
        make_raw_file(1, 3, page(3)),
        make_raw_file(2, 2, page(*range(6))),
    ]
    raw_table = stored(spark, f"{folder}/raw", RAW_FILE_SCHEMA, files)
    calls = [
        make_api_call(1, 0, status=404),
        make_api_call(1, 5, body=page(2)),
        make_api_call(1, 10, body=page()),
    ]
    service = RecordedService(make_df(spark, RECORDED_CALL_SCHEMA, calls))
    unrepaired = [
        (1, 1, "missing", "failed", 1, None),
        (2, 1, "missing", "other_page_size", 0, None),
    ]

    repaired = (1, 2, "unreadable", "repaired", 1, 1)
    assert collect_sorted_tuples(
        repair_pages(raw_table, service, f"{folder}/aside")
    ) == [unrepaired[0], repaired, unrepaired[1]]
    assert (
        collect_sorted_tuples(repair_pages(raw_table, service, f"{folder}/aside"))
        == unrepaired
    )
    assert collect_sorted_tuples(raw_table.read().filter("feed_id = 1"), "body") == [
        (page(2),),
        (page(3),),
    ]
    assert collect_sorted_tuples(spark.read.parquet(f"{folder}/aside"), "body") == [
        ("{",)
    ]


def test_incremental_fetch_is_idempotent_and_leaves_failed_feed_unchanged(
    spark, folder
):
    raw_table = stored(
        spark,
        f"{folder}/raw",
        RAW_FILE_SCHEMA,
        [make_raw_file(n, 1, page(1, 2)) for n in (1, 2)],
    )
    cursor_table = stored(
        spark, f"{folder}/cursors", CURSOR_SCHEMA, [(1, 1, 0, True), (2, 1, 0, True)]
    )
    calls = [
        make_api_call(1, 0, body=page(1, 2, 3, 4, 5)),
        make_api_call(1, 5, body=page(6)),
    ]
    service = RecordedService(make_df(spark, RECORDED_CALL_SCHEMA, calls))

    for expected in ([(1, 3), (1, 4), (1, 5), (2, 6)], []):
        new_records_df = fetch_new_records(
            raw_table, cursor_table, service, f"{folder}/new"
        )
        assert collect_sorted_tuples(new_records_df, "page", "activity_id") == expected
        assert collect_sorted_tuples(cursor_table.read()) == [
            (1, 2, 5, True),
            (2, 1, 0, True),
        ]
    assert raw_table.read().count() == 3


def test_restore_creates_new_version_visible_by_name_and_path(spark, folder):
    table = NamedTable(spark, unique_name("restored"), folder)
    table.overwrite(spark.range(1))
    table.versions.merge(spark.range(1, 2), ["id"])
    table.overwrite(spark.range(0))
    with pytest.raises(UnknownVersionError):
        table.versions.restore(3)
    assert table.versions.restore(1).version_no == 3
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(VersionedTable(spark, folder).read())
        == [(0,), (1,)]
    )
    assert [table.versions.read(n).count() for n in range(4)] == [1, 2, 0, 2]


def test_mapping_check_counts_null_valued_keys_and_preserves_numeric_literals(spark):
    body = (
        '{"activities":[{"c":1.50},{"c":null},{"c":[0]},{"c":"9"},{"inner":{"c":0}}]}'
    )
    files_df = make_df(spark, RAW_FILE_SCHEMA, [make_raw_file(1, 1, body)])
    report = check_mappings(files_df, {"own": parse_mapping("molecule_id=c\n\n")})
    assert collect_sorted_tuples(
        report.filter("field_name IN ('molecule_id', 'target_id')")
    ) == [
        ("own", 1, "molecule_id", "c", 5, 4, 3, "1.50", "found"),
        ("own", 1, "target_id", "target_id", 5, 0, 0, None, "required_absent"),
    ]
    with pytest.raises(ValueError, match="FIELD=KEY"):
        parse_mapping("colour=color")
