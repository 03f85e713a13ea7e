"""Tests for flattening, validating and archiving page files. Malformed pages are synthetic."""

import json

import pytest

from assaylake.operators.gate import get_rejected_batches
from assaylake.plans.archive import archive_pages, write_inventory
from assaylake.plans.flatten import flatten_feeds
from assaylake.plans.reporting import DataQualityError
from assaylake.plans.silver import publish_silver
from assaylake.schemas import ACTIVITY_FIELDS, RAW_FILE_SCHEMA, SILVER_FILE_SCHEMA
from tests.helpers import (
    make_df,
    page,
    make_raw_file,
    make_raw_record,
    make_silver_file,
    collect_sorted_tuples,
)


def test_flatten_rerun_removes_stale_pages_and_reports_failed_feeds(spark, tmp_path):
    flatten_feeds(
        make_df(spark, RAW_FILE_SCHEMA, [make_raw_file(9, 1, page(1))]), str(tmp_path)
    )
    files = [
        make_raw_file(1, 1, page({"activity_id": 4})),
        make_raw_file(1, 2, page()),
        make_raw_file(2, 1, page(5)),
        make_raw_file(2, 2, "{"),
    ]
    result = flatten_feeds(make_df(spark, RAW_FILE_SCHEMA, files), str(tmp_path))

    sparse_record = dict.fromkeys(ACTIVITY_FIELDS) | {"activity_id": 4}
    pages = collect_sorted_tuples(result.pages, "feed_id", "file_name", "body")
    assert [
        (feed_id, file_name, json.loads(body)) for feed_id, file_name, body in pages
    ] == [
        (1, "page_1.json", [sparse_record]),
        (1, "page_2.json", []),
    ]
    assert collect_sorted_tuples(result.unreadable) == [(2, "page_2.json")]
    combined_json = "".join(
        part_file.read_text() for part_file in tmp_path.glob("combined/*.json")
    )
    assert json.loads(combined_json).items() >= sparse_record.items()


def test_quality_gate_reports_first_failed_check_and_writes_only_passing_batches(
    spark, folder
):
    invalid_value = make_raw_record(1, standard_value=">1")
    invalid_potency = make_raw_record(2, potency_value="")
    missing_target = make_raw_record(3, target_id=None)
    duplicates = [make_raw_record(4)] * 3
    batches = {
        1: [invalid_value, invalid_value, invalid_potency, missing_target, *duplicates],
        2: [invalid_potency, missing_target, *duplicates],
        3: [missing_target, *duplicates],
        4: duplicates,
        5: [make_raw_record(4), make_raw_record(5, standard_type="T1/2")],
    }
    files = [
        make_silver_file(batch_id, 1, records) for batch_id, records in batches.items()
    ]
    result = publish_silver(make_df(spark, SILVER_FILE_SCHEMA, files), folder)

    assert collect_sorted_tuples(get_rejected_batches(result.report)) == [
        (1, "invalid_standard_value", 2),
        (2, "invalid_potency_value", 1),
        (3, "missing_required", 1),
        (4, "duplicate_ids", 1),
    ]
    assert (result.n_rows, result.n_rejected) == (2, 4)
    assert collect_sorted_tuples(result.flat, "batch_id", "standard_type") == [
        (5, "IC50"),
        (5, "T1/2"),
    ]
    assert collect_sorted_tuples(result.by_type) == collect_sorted_tuples(result.flat)


def test_strict_quality_gate_failure_preserves_existing_silver(spark, folder):
    first_run = publish_silver(
        make_df(
            spark, SILVER_FILE_SCHEMA, [make_silver_file(1, 1, [make_raw_record(1)])]
        ),
        folder,
    )
    files = [
        make_silver_file(1, 1, [make_raw_record(2)]),
        make_silver_file(2, 1, [make_raw_record(None)]),
    ]
    with pytest.raises(DataQualityError, match="missing_required"):
        publish_silver(make_df(spark, SILVER_FILE_SCHEMA, files), folder, strict=True)
    assert (
        collect_sorted_tuples(first_run.flat, "activity_id")
        == collect_sorted_tuples(first_run.by_type, "activity_id")
        == [(1,)]
    )


def test_inventory_counts_pages_and_records(spark, folder):
    files = [
        make_raw_file(1, 1, page(1, 2)),
        make_raw_file(1, 2, ""),
        make_raw_file(1, "notes.txt", page(3)),
    ]
    stats = write_inventory(make_df(spark, RAW_FILE_SCHEMA, files), folder).stats
    assert stats == {"n_rows": 3, "n_page_files": 2, "n_unreadable": 1, "n_records": 2}


def test_archive_compacts_pages_without_duplicates_and_detects_source_changes(
    spark, tmp_path
):
    files = [
        make_raw_file(feed_id, n, page(n)) for feed_id in range(20) for n in range(1, 6)
    ]
    archive_pages(
        make_df(spark, RAW_FILE_SCHEMA, files[:60]).repartition(16), str(tmp_path)
    )
    assert len(list(tmp_path.glob("*.parquet"))) == 1

    source_df = make_df(spark, RAW_FILE_SCHEMA, files)
    assert collect_sorted_tuples(
        archive_pages(source_df, str(tmp_path))
    ) == collect_sorted_tuples(source_df)
    with pytest.raises(DataQualityError, match="1 files differ"):
        archive_pages(
            make_df(spark, RAW_FILE_SCHEMA, [make_raw_file(0, 1, "other")]),
            str(tmp_path),
        )
