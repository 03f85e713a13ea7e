"""Expected results for each built-in query, defined as reference SQL or a Python check."""

import bisect
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from assaylake.models.clusters import BANDS
from assaylake.operators.sketches import JOIN_KEYS
from assaylake.queries import (
    assays,
    gold,
    ingest,
    pages,
    potency,
    profile,
    quality,
    streams,
    tables,
)
from assaylake.schemas import SUBJECT_KEYS
from tests.helpers import assert_same_rows, run_sql, read_table_rows

REFERENCE_SQL = {
    "ingest_api_pages": ingest.LANDED_PAGES_SQL,
    "resume_ingest": ingest.RESUMED_CURSORS_SQL,
    "api_to_gold": ingest.GOLD_FROM_SERVICE_SQL,
    "fetch_with_retry": ingest.FETCH_OUTCOMES_SQL,
    "pending_page_requests": ingest.PENDING_PAGES_SQL,
    "audit_ingest_cursors": ingest.CURSOR_AUDIT_SQL,
    "service_health_by_day": ingest.DAILY_HEALTH_SQL,
    "retry_budget_tradeoff": ingest.RETRY_BUDGETS_SQL,
    "repair_raw_pages": ingest.REPAIRS_SQL,
    "collect_new_activities": ingest.NEW_RECORDS_SQL,
    "clean_stored_silver": quality.DISPOSITIONS_SQL,
    "page_file_inventory": pages.FILE_INVENTORY_SQL,
    "page_record_counts": pages.FEED_TOTALS_SQL,
    "missing_page_ranges": pages.MISSING_RANGES_SQL,
    "overlapping_page_records": pages.OVERLAPPING_RECORDS_SQL,
    "raw_schema_drift": pages.JSON_FIELD_PROFILE_SQL,
    "compact_raw_pages": pages.ARCHIVED_FILES_SQL,
    "flatten_raw_pages": pages.FLATTENED_FEEDS_SQL,
    "export_silver_json_pages": pages.SILVER_PAGE_TEXTS_SQL,
    "combine_silver_pages": pages.COMBINED_BATCHES_SQL,
    "silver_gate_report": pages.VALIDATION_REPORT_SQL,
    "build_silver": pages.VALIDATED_SILVER_SQL,
    "invalid_numeric_values": quality.INVALID_NUMBERS_SQL,
    "missing_required_fields": quality.MISSING_IDS_SQL,
    "duplicate_activity_ids": quality.DUPLICATE_IDS_SQL,
    "quarantine_bad_records": quality.QUARANTINED_SQL,
    "silver_quality_report": quality.SILVER_CHECKS_SQL,
    "orphan_lookup_keys": quality.ORPHAN_KEYS_SQL,
    "potency_value_mismatches": quality.POTENCY_MISMATCHES_SQL,
    "repeated_across_documents": quality.CROSS_DOCUMENT_DUPLICATES_SQL,
    "unit_slip_suspects": quality.UNIT_ERRORS_SQL,
    "assay_outliers": quality.OUTLIERS_SQL,
    "frequent_hitters": quality.PROMISCUOUS_MOLECULES_SQL,
    "table_profile": profile.COLUMN_PROFILE_SQL,
    "type_distribution": profile.TYPE_COUNTS_SQL,
    "status_distribution": profile.STATUS_COUNTS_SQL,
    "target_row_counts": profile.TARGET_SHARES_SQL,
    "preview_limit": profile.PREVIEW_SQL,
    "join_assay_descriptions": profile.ASSAY_DESCRIPTIONS_SQL,
    "join_target_descriptions": profile.TARGET_DESCRIPTIONS_SQL,
    "build_gold": gold.GOLD_SQL,
    "assay_target_summary": gold.GOLD_BY_POTENCY_SQL,
    "most_potent_pairs": gold.MOST_POTENT_SQL,
    "gold_molecules": gold.GOLD_MOLECULES_SQL,
    "gold_quality_report": gold.GOLD_CHECKS_SQL,
    "refresh_gold_incrementally": gold.REFRESHED_GOLD_SQL,
    "molecules_per_target": gold.TARGET_MOLECULES_SQL,
    "distinct_assay_target_pairs": gold.MEASURED_PAIRS_SQL,
    "gold_exclusion_reasons": gold.EXCLUSIONS_SQL,
    "gold_censored_values": gold.CENSORED_PAIRS_SQL,
    "filter_by_type": tables.KI_VALUES_SQL,
    "read_type_partition": tables.KI_VALUES_SQL,
    "publish_labelled_table": tables.LABELLED_SQL,
    "reconcile_saved_table": tables.RECONCILED_COUNTS_SQL,
    "create_table_if_absent": tables.VALUES_PER_TYPE_SQL,
    "read_table_version": tables.FEBRUARY_STATE_SQL,
    "diff_table_versions": tables.MARCH_CHANGES_SQL,
    "upsert_silver": tables.MERGED_SILVER_SQL,
    "activity_revision_history": tables.REVISIONS_SQL,
    "gold_across_units": potency.MOLAR_SUMMARY_SQL,
    "family_type_totals": potency.FAMILY_TOTALS_SQL,
    "top_molecules_per_target": potency.TOP_MOLECULES_SQL,
    "potency_by_type_matrix": potency.TYPE_MATRIX_SQL,
    "molecule_selectivity": potency.SELECTIVITY_SQL,
    "target_overlap": potency.TARGET_OVERLAP_SQL,
    "assay_agreement": assays.AGREEMENT_SQL,
    "replicate_noise_by_type": assays.REPLICATE_NOISE_SQL,
    "comparable_assay_groups": assays.ASSAY_GROUPS_SQL,
    "dense_potency_core": assays.DENSE_CORE_SQL,
    "approx_similar_assays": assays.SIMILAR_ASSAYS_SQL,
    "stream_flatten_pages": streams.TYPED_RECORDS_SQL,
    "stream_feed_progress": streams.FEED_PROGRESS_SQL,
    "stream_upsert_silver": streams.CURRENT_SILVER_SQL,
    "stream_gold_summary": streams.CURRENT_GOLD_SQL,
    "stream_hourly_quality": streams.HOURLY_QUALITY_SQL,
    "stream_potent_hits": streams.POTENT_HITS_SQL,
}


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def filter_valid_potency(activities, *required_columns):
    return [
        row
        for row in activities
        if all(row[name] is not None for name in (*required_columns, "potency_value"))
        if 0 <= row["potency_value"] <= 14
    ]


def filter_finite_values(activities):
    non_null_rows = [row for row in activities if row["standard_value"] is not None]
    return [row for row in non_null_rows if math.isfinite(row["standard_value"])]


def is_held_out(row):
    return row["activity_id"] is not None and row["activity_id"] % 5 == 0


def select_columns(rows, *columns):
    return [{name: row[name] for name in columns} for row in rows]


def check_sample(result, activities):
    columns = (
        "activity_id",
        "molecule_id",
        "target_id",
        "standard_value",
        "standard_units",
    )
    sample_by_type = group_rows(result, "standard_type")
    source_by_type = group_rows(activities, "standard_type")
    assert sample_by_type.keys() == source_by_type.keys()
    for standard_type, rows in source_by_type.items():
        numbering = sorted(
            (row["sample_no"], row["n_type_rows"])
            for row in sample_by_type[standard_type]
        )
        assert numbering == [(n + 1, len(rows)) for n in range(min(10, len(rows)))]
        assert Counter(
            map(str, select_columns(sample_by_type[standard_type], *columns))
        ) <= Counter(map(str, select_columns(rows, *columns)))


def check_molecule_estimates(result, activities):
    groups = {
        ("target", key): rows
        for key, rows in group_rows(activities, "target_id").items()
    }
    groups["all", None] = activities
    keys = [(row["total_level"], row["target_id"]) for row in result]
    assert Counter(keys) == Counter(list(groups))
    for row in result:
        rows = groups[row["total_level"], row["target_id"]]
        exact_count = len({activity["molecule_id"] for activity in rows} - {None})
        assert row["n_rows"] == len(rows)
        assert row["approx_molecules"] == pytest.approx(exact_count, rel=0.03)


def check_quantile_estimates(result, activities):
    groups = group_rows(
        filter_finite_values(activities), "standard_type", "standard_units"
    )
    assert len(result) == len(groups)
    for row in result:
        rows = groups[row["standard_type"], row["standard_units"]]
        values = sorted(activity["standard_value"] for activity in rows)
        assert row["n_values"] == len(values)
        assert row["p05"] <= row["p50"] <= row["p95"]
        rank_tolerance = 0.01 * len(values) + 1
        for name, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            min_rank = values.index(row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            assert (
                min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )


def check_hot_keys(result, activities):
    n_rows = len(activities)
    exact_counts = Counter(
        (name, row[name]) for row in activities for name in JOIN_KEYS
    )
    estimates = {
        (row["column_name"], row["key_value"]): row["approx_rows"] for row in result
    }
    assert len(estimates) == len(result)
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * n_rows
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.003 * n_rows
        assert abs(estimate - exact_counts[key]) <= 0.001 * n_rows + 1


def check_folders(result, activities):
    expected_counts = Counter(row["standard_type"] or None for row in activities)
    assert len(result) == len(expected_counts)
    assert {row["standard_type"]: row["n_rows"] for row in result} == expected_counts
    assert all(0 < row["n_files"] < row["n_bytes"] for row in result)


def check_partitions(result, activities):
    assert sorted(row["layout"] for row in result) == ["by_type", "flat"]
    for row in result:
        assert row["n_rows"] == len(activities)
        if activities:
            mean = row["n_rows"] / row["n_partitions"]
            assert row["smallest_partition"] <= mean <= row["largest_partition"]


def check_history(result, deliveries):
    history = sorted(result, key=lambda row: row["version_no"])
    commit_times = [row.pop("committed_at") for row in history]
    assert commit_times == sorted(commit_times)
    ids_per_snapshot = [
        {
            row["activity_id"]
            for row in deliveries
            if cutoff is None or row["landed_at"] < cutoff
        }
        for cutoff in tables.SNAPSHOT_CUTOFFS
    ]
    expected = [
        (n, "overwrite", len(ids - {None}), n == 2)
        for n, ids in enumerate(ids_per_snapshot)
    ]
    assert [tuple(row.values()) for row in history] == expected


def check_bias(result, activities):
    """Compare bias factors with a row-level alternating least squares fit run to convergence."""
    rows = filter_valid_potency(activities, "assay_id", *SUBJECT_KEYS)
    by_assay = group_rows(rows, "assay_id")
    by_subject = group_rows(rows, *SUBJECT_KEYS)
    assay_to_index = {key: n for n, key in enumerate(by_assay)}
    subject_to_index = {key: n for n, key in enumerate(by_subject)}
    assay_idx = np.array([assay_to_index[row["assay_id"]] for row in rows], int)
    subject_idx = np.array(
        [subject_to_index[tuple(row[key] for key in SUBJECT_KEYS)] for row in rows], int
    )
    values = np.array([row["potency_value"] for row in rows])
    offsets = np.zeros(len(by_assay))
    for _ in range(200):
        subject_means = np.bincount(
            subject_idx, values - offsets[assay_idx]
        ) / np.bincount(subject_idx)
        offsets = np.bincount(assay_idx, values - subject_means[subject_idx]) / (
            1.25 * np.bincount(assay_idx)
        )
    assert len(result) == len(by_assay)
    for row in result:
        assert row["n_rows"] == len(by_assay[row["assay_id"]])
        expected = 10 ** offsets[assay_to_index[row["assay_id"]]]
        assert row["bias_factor"] == pytest.approx(expected, rel=0.005)


def check_predictions(result, activities):
    input_columns = ("activity_id", "molecule_id", "target_id", "potency_value")
    valid_rows = filter_valid_potency(activities, "molecule_id", "target_id")
    assert_same_rows(
        select_columns(result, *input_columns),
        select_columns(valid_rows, *input_columns),
    )
    assert all(row["held_out"] == is_held_out(row) for row in result)
    assert all(0 <= row["predicted_potency"] <= 14 for row in result)


def check_unit_suggestions(result, activities):
    input_columns = (
        "activity_id",
        "assay_id",
        "standard_type",
        "standard_value",
        "standard_units",
    )
    assert_same_rows(
        select_columns(result, *input_columns),
        select_columns(filter_finite_values(activities), *input_columns),
    )
    training_units = {
        row["standard_units"] for row in result if row["row_role"] == "train"
    }
    for row in result:
        expected_role = (
            "fill"
            if row["standard_units"] is None
            else "test" if is_held_out(row) else "train"
        )
        assert row["row_role"] == expected_role
        assert row["predicted_units"] in training_units


def check_clusters(result, activities):
    expected = []
    for target, rows in group_rows(
        filter_valid_potency(activities, "target_id"), "target_id"
    ).items():
        band_counts = Counter(
            bisect.bisect_right([5, 6, 7], row["potency_value"]) for row in rows
        )
        band_fractions = {
            name: band_counts[band] / len(rows) for band, name in enumerate(BANDS)
        }
        expected += [{"target_id": target, "n_rows": len(rows), **band_fractions}] * (
            len(rows) >= 10
        )
    assert_same_rows(select_columns(result, "target_id", "n_rows", *BANDS), expected)

    def compute_inertia(rows):
        points = np.array([[row[name] for name in BANDS] for row in rows])
        return ((points - points.mean(axis=0)) ** 2).sum() if rows else 0

    clusters = group_rows(result, "cluster_no")
    assert clusters.keys() <= set(range(8))
    assert sum(map(compute_inertia, clusters.values())) <= 0.25 * compute_inertia(
        result
    )


def check_target_suggestions(result, activities):
    """Compare suggestions with brute-force scoring of each molecule's untested targets."""
    tested = defaultdict(set)
    active = defaultdict(set)
    for row in filter_valid_potency(activities, "molecule_id", "target_id"):
        tested[row["target_id"]].add(row["molecule_id"])
        active[row["target_id"]].update(
            [row["molecule_id"]] * (row["potency_value"] >= 6)
        )
    global_hit_rate = sum(map(len, active.values())) / max(
        1, sum(map(len, tested.values()))
    )
    hit_rates = {
        target: (len(active[target]) + 5 * global_hit_rate) / (len(tested[target]) + 5)
        for target in tested
    }
    conditional_rates = {
        (source, target): (len(overlap & active[target]) + 5 * hit_rates[target])
        / (len(overlap) + 5)
        for source in tested
        for target in tested
        if len(overlap := active[source] & tested[target]) >= 3
    }
    expected = []
    for molecule, rows in group_rows(activities, "molecule_id").items():
        measured_targets = {row["target_id"] for row in rows}
        active_targets = [
            target
            for target in measured_targets & tested.keys()
            if molecule in active[target]
        ]
        scores = {
            target: max(
                [
                    hit_rates[target],
                    *(
                        conditional_rates.get((source, target), 0)
                        for source in active_targets
                    ),
                ]
            )
            for target in tested.keys() - measured_targets
        }
        top_targets = sorted(scores, key=lambda target: (-scores[target], target))[:3]
        expected += [
            dict(
                molecule_id=molecule,
                suggestion_rank=rank,
                target_id=target,
                hit_chance=scores[target],
            )
            for rank, target in enumerate(top_targets, start=1)
            if molecule is not None
        ]
    columns = ("molecule_id", "suggestion_rank", "target_id", "hit_chance")
    assert_same_rows(select_columns(result, *columns), expected)


def check_offline_cursors(result, data_dir):
    """Compare cursors with those from a sequential scan of each feed's stored pages."""
    files = run_sql(data_dir, pages.FILE_INVENTORY_SQL)
    page_sizes = {(file["feed_id"], file["page"]): file["n_records"] for file in files}
    cursors = {file["feed_id"]: (1, 0, False) for file in files}
    for feed_id, *cursor in map(dict.values, read_table_rows(data_dir, "ingest_state")):
        cursors[feed_id] = cursor
    expected = []
    for feed_id, (page, offset, completed) in cursors.items():
        n_reused, stop_reason = 0, None
        while not completed and not stop_reason:
            if (size := page_sizes.get((feed_id, page))) is None:
                stop_reason = (
                    "unreadable_stored_page"
                    if (feed_id, page) in page_sizes
                    else "no_service"
                )
            elif size < 5:
                n_reused, completed = n_reused + 1, True
            else:
                n_reused = n_reused + 1
                page = page + 1
                offset = offset + 5
        expected.append((feed_id, page, offset, completed, n_reused, 0, stop_reason))
    assert sorted(tuple(row.values()) for row in result) == sorted(expected)


# Maps each query without reference SQL to its check function and input table.
CHECKS = {
    "review_sample_by_type": (check_sample, "silver_activities"),
    "approx_distinct_molecules": (check_molecule_estimates, "silver_activities"),
    "approx_value_quantiles": (check_quantile_estimates, "silver_activities"),
    "approx_hot_keys": (check_hot_keys, "silver_activities"),
    "partition_layout_profile": (check_folders, "silver_activities"),
    "partition_profile": (check_partitions, "silver_activities"),
    "table_version_history": (check_history, "raw_activities"),
    "calibrate_assay_offsets": (check_bias, "silver_activities"),
    "predict_potency": (check_predictions, "silver_activities"),
    "infer_missing_units": (check_unit_suggestions, "silver_activities"),
    "cluster_targets": (check_clusters, "silver_activities"),
    "suggest_new_targets": (check_target_suggestions, "silver_activities"),
}


def assert_expected_result(query_name, result, data_dir):
    if query_name == "ingest_live_service":
        check_offline_cursors(result, data_dir)
    elif query_name in REFERENCE_SQL:
        assert_same_rows(result, run_sql(data_dir, REFERENCE_SQL[query_name]))
    else:
        check, table_name = CHECKS[query_name]
        check(result, read_table_rows(data_dir, table_name))
