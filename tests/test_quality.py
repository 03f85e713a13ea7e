"""Tests for record type casting and data quality violation counts."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from assaylake.functions.activities import is_missing_required, row_checks
from assaylake.operators import quality
from assaylake.operators.records import conform_records, label, cast_validated_records
from assaylake.schemas import ACTIVITY_FIELDS, SILVER_TYPES, TEXT_ACTIVITY_SCHEMA
from tests.helpers import (
    NAN,
    make_activity,
    collect_dicts,
    make_df,
    make_raw_record,
    silver,
    collect_sorted_tuples,
)


def collect_violations(report):
    return dict(collect_sorted_tuples(report))


def test_conform_adds_missing_columns_and_drops_extras_without_trimming(spark):
    df = make_df(
        spark, "extra int, standard_type string, activity_id int", [(1, " Ki", 2)]
    )
    expected = dict.fromkeys(ACTIVITY_FIELDS) | {
        "activity_id": 2,
        "standard_type": " KI",
    }
    assert collect_dicts(conform_records(df)) == [expected]


def test_cast_converts_to_double_and_preserves_nulls(spark):
    raw_records = [
        make_raw_record(1, standard_value="31.25"),
        make_raw_record(2, standard_value=None, potency_value=None),
    ]
    typed_df = cast_validated_records(make_df(spark, TEXT_ACTIVITY_SCHEMA, raw_records))
    assert dict(typed_df.dtypes) == SILVER_TYPES
    assert collect_sorted_tuples(typed_df, "standard_value", "potency_value") == [
        (None, None),
        (31.25, 8.0),
    ]


def test_cast_rejects_missing_columns_and_non_numeric_strings(spark):
    df = make_df(spark, TEXT_ACTIVITY_SCHEMA, [make_raw_record(standard_value=">10")])
    with pytest.raises(ValueError, match="assay_id"):
        cast_validated_records(df.drop("assay_id"))
    with pytest.raises(PySparkException, match="not a number: >10"):
        cast_validated_records(df).collect()


def test_label_marks_only_null_values_as_missing(spark):
    rows = [
        make_activity(n, standard_value=value)
        for n, value in enumerate([None, 0.0, -1.0, NAN])
    ]
    statuses = collect_sorted_tuples(
        label(silver(spark, rows)), "activity_id", "activity_value_status"
    )
    assert statuses == [(0, "missing"), (1, "present"), (2, "present"), (3, "present")]


def test_row_checks_allow_null_numbers_and_empty_string_ids(spark):
    rows = [
        make_raw_record(standard_value=text, molecule_id="")
        for text in ("3.5", "n.d.", "40", None)
    ]
    report = quality.count_violations(
        make_df(spark, TEXT_ACTIVITY_SCHEMA, rows), row_checks()
    )
    assert collect_violations(report) == {
        "invalid_standard_value": 1,
        "invalid_potency_value": 0,
        "missing_required": 0,
    }


def test_missing_ids_count_once_per_row_regardless_of_type(spark):
    ids = [(5, 6, 7), (None, None, None), (8, None, 9)]
    df = make_df(spark, "activity_id int, molecule_id int, target_id int", ids)
    report = quality.count_violations(df, {"missing": is_missing_required()})
    assert collect_violations(report) == {"missing": 2}


def test_duplicates_count_once_per_key(spark):
    df = make_df(spark, "id int", [(n,) for n in (9, 9, 9, 9, 8, 7, 7, None, None)])
    assert collect_violations(quality.count_violations(df, {}, unique_key="id")) == {
        "duplicate_id": 3
    }


def test_silver_checks_handle_boundary_values(spark):
    values = [
        (0.0, 0.0),
        (NAN, 14.0),
        (1.0, None),
        (None, -0.1),
        (-0.1, 14.1),
        (1.0, NAN),
    ]
    rows = [
        make_activity(n, standard_value=value, potency_value=potency)
        for n, (value, potency) in enumerate(values)
    ]
    assert collect_violations(quality.check_silver(silver(spark, rows))) == {
        "null_activity_id": 0,
        "null_standard_type": 0,
        "null_standard_value": 1,
        "null_potency_value": 1,
        "duplicate_activity_id": 0,
        "null_or_negative_value": 2,
        "potency_out_of_range": 3,
    }


def test_gold_checks_detect_duplicate_keys_and_invalid_values(spark):
    schema = "assay_id string, target_id string, count_distinct_mol_id int, avg_standard_value double"
    rows = [
        (None, "T1", 0, NAN),
        (None, "T1", 1, 0.5),
        ("A1", None, -1, 0.0),
        ("A2", "T1", None, None),
        ("A3", "T1", 2, -4.0),
    ]
    assert collect_sorted_tuples(quality.check_gold(make_df(spark, schema, rows))) == [
        (5, 4, False, 2, 3)
    ]


def test_reconcile_counts_reports_missing_and_extra_rows(spark):
    source_df = make_df(spark, "kind string", [("a",), ("a",), ("",), (None,)])
    target_df = make_df(spark, "kind string", [("a",), ("b",), (None,)])
    assert collect_sorted_tuples(
        quality.reconcile_counts(source_df, target_df, ["kind"])
    ) == [
        (None, 1, 1, True),
        ("", 1, 0, False),
        ("a", 2, 1, False),
        ("b", 0, 1, False),
    ]


def test_compare_schemas_reports_differences(spark):
    df = make_df(spark, "a int, b int", [])
    assert quality.compare_schemas(df, df) == []
    assert "order" in quality.compare_schemas(df, df.select("b", "a"))[0]
    assert quality.compare_schemas(df, df.select(col("a").cast("string"))) == [
        "a was int and is string",
        "b was int and is absent",
    ]
