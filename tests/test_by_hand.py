"""Test audits and analyses on small synthetic datasets against hand-computed results."""

import math
from datetime import timedelta

import pytest

from assaylake.operators import assay_network, pages, potency, suspects
from assaylake.operators.cursors import audit_cursors
from assaylake.operators.deliveries import diff_snapshots, build_revision_history
from assaylake.operators.gold import find_censored_pairs
from assaylake.operators.profile import profile_columns
from assaylake.operators.service_health import simulate_retry_budgets
from assaylake.plans.deliveries import label_merge_actions, upsert
from assaylake.schemas import (
    CURSOR_SCHEMA,
    DELIVERY_SCHEMA,
    RAW_FILE_SCHEMA,
    RECORDED_CALL_SCHEMA,
    SILVER_ACTIVITY_SCHEMA,
)
from assaylake.sources.datasets import load_table
from assaylake.sources.service import RecordedService
from assaylake.sources.versioned import VersionedTable
from tests.helpers import (
    NAN,
    START,
    make_activity,
    make_api_call,
    make_delivery,
    make_df,
    page,
    make_raw_file,
    silver,
    collect_sorted_tuples,
)

FULL_PAGE = page(1, 2, 3, 4, 5)


def make_potency_df(spark, *measurements):
    """Build a Silver DataFrame from ``(molecule, target, assay, potency)`` tuples."""
    columns = ("molecule_id", "target_id", "assay_id", "potency_value")
    return silver(
        spark,
        [
            make_activity(n, **dict(zip(columns, row)))
            for n, row in enumerate(measurements)
        ],
    )


def test_cursor_audit_compares_against_first_incomplete_page(spark):
    files = [
        make_raw_file(feed_id, page_no, FULL_PAGE)
        for feed_id in (1, 2, 3)
        for page_no in (1, 2, 4)
    ]
    files += [make_raw_file(4, 1, page(1)), make_raw_file(5, 1, "{")]
    cursors = [(1, 3, 10, False), (2, 2, 5, False), (3, 5, 20, False), (4, 1, 0, False)]
    audit_df = audit_cursors(
        make_df(spark, RAW_FILE_SCHEMA, files), make_df(spark, CURSOR_SCHEMA, cursors)
    )
    assert collect_sorted_tuples(
        audit_df, "feed_id", "derived_page", "derived_completed", "verdict"
    ) == [
        (1, 3, False, "agrees"),
        (2, 3, False, "behind"),
        (3, 3, False, "ahead"),
        (4, 1, True, "flag_differs"),
        (5, 1, False, "no_cursor"),
    ]


def test_adjacent_malformed_and_missing_pages_form_one_range(spark):
    bodies = {3: FULL_PAGE, 5: "", 6: page(), 7: "{", "page_9_old.json": FULL_PAGE}
    files_df = make_df(
        spark,
        RAW_FILE_SCHEMA,
        [make_raw_file(1, name, body) for name, body in bodies.items()],
    )
    assert collect_sorted_tuples(pages.find_missing_page_ranges(files_df)) == [
        (1, 1, 2, 2),
        (1, 4, 5, 2),
        (1, 7, 7, 1),
    ]


def test_json_profile_counts_top_level_keys_regardless_of_nested_content(spark):
    irregular = (
        '{"activities":[{"id":1,"conditions":{"a":1,"a":2},"v":NaN},7,"{\\"id\\":1}"]}'
    )
    regular = page(
        {"id": "1", "Id": None, "v": -2.5}, {"id": 2, "ok": False, "v": ["x"], "": "{}"}
    )
    files = [
        make_raw_file(1, 1, irregular),
        make_raw_file(2, 1, regular),
        make_raw_file(2, "notes.txt", regular),
    ]
    assert collect_sorted_tuples(
        pages.profile_json_fields(make_df(spark, RAW_FILE_SCHEMA, files))
    ) == [
        ("", "string", 1, 1),
        ("Id", "null", 1, 1),
        ("conditions", "object", 1, 1),
        ("id", "number", 2, 2),
        ("id", "string", 1, 1),
        ("ok", "boolean", 1, 1),
        ("v", "array", 1, 1),
        ("v", "number", 2, 2),
    ]


def test_retry_with_malformed_response_yields_no_page(spark):
    calls = [
        make_api_call(1, 0, body=FULL_PAGE),
        *(
            make_api_call(1, 5, 1, status=503),
            make_api_call(1, 5, 2, body="<html>"),
            make_api_call(1, 5, 3, body=FULL_PAGE),
        ),
        *(make_api_call(2, 0, 1, error="timeout"), make_api_call(2, 0, 3, body=page())),
        make_api_call(3, 0, status=404, body=FULL_PAGE),
    ]
    budgets_df = simulate_retry_budgets(
        make_df(spark, RECORDED_CALL_SCHEMA, calls), most_calls=3
    )
    assert budgets_df.columns[1:5] == [
        "n_pages",
        "n_unusable",
        "n_refused",
        "n_exhausted",
    ]
    assert collect_sorted_tuples(budgets_df) == [
        (1, 1, 0, 1, 2, 4, 0),
        (2, 1, 1, 1, 1, 6, 4),
        (3, 2, 1, 1, 0, 7, 8),
    ]


def test_simulated_three_call_budget_matches_fetched_page_count(spark, data_dir):
    calls_df = load_table(spark, data_dir, "api_responses")
    service = RecordedService(calls_df)
    n_fetched = (
        service.fetch(service.addresses()).filter("n_records IS NOT NULL").count()
    )
    assert (3, n_fetched) in collect_sorted_tuples(
        simulate_retry_budgets(calls_df), "max_calls", "n_pages"
    )


def test_every_content_change_starts_a_revision_including_reverts(spark):
    values = ["10", "10", "20", "10"]
    rows = [
        make_delivery(n, minute=n, standard_value=value)
        for n, value in enumerate(values)
    ]
    history_df = build_revision_history(
        make_df(spark, DELIVERY_SCHEMA, [*rows, rows[0], make_delivery(9, None)])
    )
    assert collect_sorted_tuples(
        history_df, "revision_no", "delivery_id", "valid_to", "n_deliveries"
    ) == [
        (1, 0, START + timedelta(minutes=2), 2),
        (2, 2, START + timedelta(minutes=3), 1),
        (3, 3, None, 1),
    ]


def test_snapshot_diff_lists_changed_fields_and_is_null_and_nan_safe(spark):
    unchanged = make_activity(1, standard_value=NAN, assay_id=None)
    old_df = silver(spark, [unchanged, make_activity(2), make_activity(3)])
    new_df = silver(
        spark,
        [
            unchanged,
            make_activity(2, molecule_id="M2", document_id=None),
            make_activity(4),
        ],
    )
    assert collect_sorted_tuples(diff_snapshots(old_df, new_df)) == [
        (2, "changed", "molecule_id,document_id"),
        (3, "removed", None),
        (4, "added", None),
    ]


def test_upsert_replaces_all_matched_rows_and_keeps_unmatched_duplicates(spark, folder):
    table = VersionedTable(spark, f"{folder}/silver")
    table.overwrite(silver(spark, [make_activity(n) for n in (None, 1, 1, 2, 2)]))
    upsert(
        table,
        make_df(spark, DELIVERY_SCHEMA, [make_delivery(1, 2), make_delivery(2, 3)]),
        f"{folder}/aside",
    )
    actions = collect_sorted_tuples(
        label_merge_actions(table, 1), "activity_id", "merge_action"
    )
    assert actions == [
        (None, "kept"),
        (1, "kept"),
        (1, "kept"),
        (2, "updated"),
        (3, "inserted"),
    ]


def test_unit_error_requires_1000x_ratio_within_same_group(spark):
    rows = [
        make_activity(standard_value=value)
        for value in (2.0, 2.0, 2000.0, 2001.0, -2.0, -2000.0)
    ]
    rows.append(make_activity(standard_value=2e6, target_id="T2"))
    errors_df = suspects.find_unit_errors(silver(spark, rows))
    assert collect_sorted_tuples(
        errors_df, "low_value", "high_value", "low_rows", "high_rows"
    ) == [(2, 2000, 2, 1)]


def test_outlier_detection_uses_iqr_fences_and_skips_small_assays(spark):
    # The quartiles are 5 and 7, so the IQR fences are 2 and 10.
    large_assay = [
        ("M", "T", "large", value)
        for value in (2.0, 5.0, 5.0, 6.0, 6.0, 6.0, 7.0, 7.0, 10.5)
    ]
    small_assay = [("M", "T", "small", value) for value in (5.0,) * 6 + (13.0,)]
    outliers_df = suspects.find_outliers(
        make_potency_df(spark, *large_assay, *small_assay)
    )
    assert collect_sorted_tuples(
        outliers_df, "potency_value", "lower_quartile", "upper_quartile"
    ) == [(10.5, 5, 7)]


def test_promiscuous_molecule_exceeds_hit_rate_of_other_molecules(spark):
    potencies = {"sticky": 9.0, "a": 4.0, "b": 4.0}
    measurements = [
        (molecule, f"T{n}", "A", value)
        for molecule, value in potencies.items()
        for n in range(5)
    ]
    (result,) = collect_sorted_tuples(
        suspects.find_promiscuous_molecules(make_potency_df(spark, *measurements))
    )
    assert result == (
        "sticky",
        5,
        5,
        1.25,
        pytest.approx(3.75 / math.sqrt(5 * 0.25 * 0.75)),
    )


def test_selectivity_compares_top_two_targets_and_breaks_ties_by_name(spark):
    measurements = [("M", "T3", "A", 8.0), ("M", "T3", "A", 5.0), ("M", "T2", "A", 6.0)]
    measurements += [
        ("M", "T1", "A", 6.0),
        ("M", "T4", "A", 99.0),
        ("single", "T1", "A", 9.0),
    ]
    selectivity_df = potency.compute_selectivity(make_potency_df(spark, *measurements))
    assert collect_sorted_tuples(selectivity_df) == [
        ("M", 3, "T3", 8.0, "T1", 6.0, 100.0)
    ]


def test_assays_are_compared_by_mean_potency(spark):
    measurements = [
        ("M", "T", assay, value) for assay, value in zip("aabc", (4.0, 6.0, 6.0, 7.0))
    ]
    df = make_potency_df(spark, *measurements, ("alone", "T", "a", 9.0))
    expected_agreement = [("a", 1, 5, 6.5, 1), ("b", 1, 6, 6, 0), ("c", 1, 7, 5.5, 1)]
    assert (
        collect_sorted_tuples(assay_network.compute_agreement(df)) == expected_agreement
    )
    assert collect_sorted_tuples(assay_network.estimate_replicate_noise(df)) == [
        ("IC50", 2, 1, pytest.approx(1))
    ]


def test_family_totals_distinguish_null_family_from_grand_total(spark):
    df = make_potency_df(
        spark, ("M", "T1", "A", 6.0), ("M", "T1", "A", NAN), ("M", "T9", "A", 8.0)
    )
    targets_df = make_df(
        spark, "target_id string, target_family string", [("T1", "kinase")]
    )
    assert collect_sorted_tuples(potency.compute_family_totals(df, targets_df)) == [
        ("all", None, None, 3, 1, 7),
        ("family", None, None, 1, 1, 8),
        ("family", "kinase", None, 2, 1, 6),
        ("family_type", None, "IC50", 1, 1, 8),
        ("family_type", "kinase", "IC50", 2, 1, 6),
    ]


def test_column_profile_counts_nan_and_empty_string_as_non_null(spark):
    df = make_df(
        spark, "name string, value double", [("", NAN), ("a", NAN), (None, 1.0)]
    )
    expected = [("name", 1, "string", 3, 1, 2), ("value", 2, "double", 3, 0, 2)]
    assert collect_sorted_tuples(profile_columns(df)) == expected


def test_only_pairs_with_inequality_relation_are_censored(spark):
    measurements = [
        ("A1", "=", 10.0),
        ("A1", None, 20.0),
        ("A1", ">", 90.0),
        ("A2", "=", 5.0),
    ]
    rows = [
        make_activity(assay_id=a, standard_relation=r, standard_value=v)
        for a, r, v in measurements
    ]
    df = make_df(spark, f"{SILVER_ACTIVITY_SCHEMA}, standard_relation string", rows)
    assert collect_sorted_tuples(find_censored_pairs(df)) == [
        ("A1", "T1", 3, 1, 40, 15)
    ]
