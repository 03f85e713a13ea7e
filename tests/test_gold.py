"""Gold in full, Gold kept current, and the whole chain that leads to it."""

import pytest
from pyspark.sql.functions import col

from assaylake.operators import molecule_lists
from assaylake.operators.gold import build_gold_summary, sort_by_potency
from assaylake.plans import chain
from assaylake.plans.deliveries import triage_deliveries, upsert
from assaylake.plans.gold import publish_gold, refresh_gold
from assaylake.plans.silver import publish_silver
from assaylake.schemas import DELIVERY_SCHEMA, RECORDED_CALL_SCHEMA
from assaylake.scratch import unique_name
from assaylake.sources.catalog import NamedTable
from assaylake.sources.landing import LandingZone
from assaylake.sources.service import RecordedService
from assaylake.sources.versioned import DELETED_COLUMN, VersionedTable
from tests.helpers import (
    NAN,
    Stop,
    make_activity,
    assert_same_rows,
    make_api_call,
    make_delivery,
    collect_dicts,
    make_df,
    page,
    make_raw_record,
    silver,
    stop,
    collect_sorted_tuples,
    work_of,
)


def test_gold_averages_rows_lists_repeats_and_keeps_unsound_pairs(spark, folder):
    rows = [
        make_activity(molecule_id="b", standard_value=1.0),
        make_activity(molecule_id="b", standard_value=1.0),
        make_activity(molecule_id="B", standard_value=4.0),
        make_activity(molecule_id=None, standard_value=6.0),
        make_activity(molecule_id=None, assay_id=None, standard_value=-2.0),
        make_activity(standard_value=None),
        make_activity(standard_units="nm"),
        make_activity(standard_type="IC50 "),
    ]
    tables = [
        NamedTable(spark, unique_name(n), f"{folder}/{n}") for n in ("labelled", "gold")
    ]
    result = publish_gold(silver(spark, rows), *tables)
    assert collect_sorted_tuples(result.rows) == [
        (None, "T1", [], 0, -2.0),
        ("A1", "T1", ["B", "b", "b"], 2, 3.0),
    ]
    assert (result.is_sound, result.checks.invalid_averages) == (False, 1)


def test_pairs_sort_by_mean_with_nan_last(spark):
    means = {"nan": NAN, "b": 5.0, "a": 5.0, None: 5.0, "negative": -1.0}
    rows = [
        make_activity(assay_id=assay, standard_value=value)
        for assay, value in means.items()
    ]
    ordered = sort_by_potency(build_gold_summary(silver(spark, rows))).collect()
    assert [pair.assay_id for pair in ordered] == ["negative", None, "a", "b", "nan"]


def test_triage_puts_each_delivery_in_one_table(spark, folder):
    bad = make_delivery(2, None, standard_value="", potency_value="?")
    result = triage_deliveries(
        make_df(spark, DELIVERY_SCHEMA, [make_delivery(1), make_delivery(1), bad, bad]),
        folder,
    )
    assert collect_sorted_tuples(result.accepted, "delivery_id", "standard_value") == [
        (1, 10.0)
    ]
    assert collect_sorted_tuples(result.quarantined, "delivery_id", "reasons") == [
        (2, "invalid_standard_value,invalid_potency_value,missing_required")
    ]


def test_a_refresh_writes_only_touched_pairs_and_can_be_repeated(spark, folder):
    stored = [
        make_activity(1, assay_id="untouched"),
        make_activity(2, assay_id="emptied"),
        make_activity(3, assay_id=None, standard_value=NAN),
        make_activity(4, assay_id=None, standard_value=20.0),
    ]
    corrections = [
        make_delivery(1, 2, assay_id="new"),
        make_delivery(2, 3, assay_id=None),
    ]
    invalid = make_delivery(3, 1, standard_value=">1")
    table = VersionedTable(spark, f"{folder}/silver")
    gold = VersionedTable(spark, f"{folder}/gold")
    table.overwrite(silver(spark, stored))

    for _ in range(2):
        merged = upsert(
            table,
            make_df(spark, DELIVERY_SCHEMA, [*corrections, invalid]),
            f"{folder}/aside",
        )
        assert collect_sorted_tuples(merged.quarantined, "delivery_id") == [(3,)]
        assert collect_sorted_tuples(refresh_gold(table, gold)) == [
            (None, "T1", 2, 1, 15.0),
            ("new", "T1", 1, 1, 10.0),
            ("untouched", "T1", 1, 1, 10.0),
        ]
    written = collect_sorted_tuples(gold.changes(1), "assay_id", DELETED_COLUMN)
    assert written == [(None, False), ("emptied", True), ("new", False)]


def test_a_large_merge_does_not_search_stored_silver_again_and_again(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    stored = [
        make_activity(
            n, assay_id=f"A{n % 2000}", standard_type="KI" if n % 11 else "IC50"
        )
        for n in range(40_000)
    ]
    table, gold = (
        VersionedTable(session, f"{folder}/{name}") for name in ("silver", "gold")
    )
    table.overwrite(silver(session, stored))
    refresh_gold(table, gold)
    corrected = [row | {"standard_value": 30.0} for row in stored[:2000]]
    table.merge(silver(session, corrected), ["activity_id"])

    with work_of(session) as work:
        refreshed = refresh_gold(table, gold).drop("n_activities")
    assert work.rows_read < 3 * len(stored)
    assert collect_sorted_tuples(refreshed) == collect_sorted_tuples(
        build_gold_summary(table.read(), list_molecules=False)
    )


@pytest.mark.parametrize("list_molecules", [False, True])
def test_large_merges_of_odd_rows_equal_a_rebuild(
    crowded_spark, folder, monkeypatch, list_molecules
):
    monkeypatch.setattr("assaylake.operators.joins._MAX_FILTER_VALUES", 0)
    stored = [
        *[make_activity(1, assay_id="untouched")] * 2,
        *(
            make_activity(2, assay_id=f"repeated {n % 2}", molecule_id=f"M{n}")
            for n in range(8)
        ),
        *(
            make_activity(None, assay_id="repeated 0", standard_value=float(n))
            for n in range(8)
        ),
        make_activity(3, assay_id=None, standard_value=NAN),
        make_activity(4, assay_id=None, molecule_id=None),
        make_activity(5, assay_id="deleted"),
        make_activity(6, assay_id="", target_id=None),
        make_activity(7, assay_id="entered", standard_units="uM"),
    ]
    first = [
        make_activity(2),
        make_activity(3, assay_id=None),
        make_activity(5),
        make_activity(7, assay_id="entered"),
    ]
    second = [
        make_activity(None),
        make_activity(2, standard_value=NAN),
        make_activity(6, standard_value=None),
    ]
    table, gold = (
        VersionedTable(crowded_spark, f"{folder}/{name}") for name in ("silver", "gold")
    )
    source = table.overwrite(silver(crowded_spark, stored))
    gold.overwrite(build_gold_summary(table.read(), list_molecules), source)

    for rows, touched in (
        (first, [None, "A1", "deleted", "entered", "repeated 0", "repeated 1"]),
        (second, ["", "A1", "repeated 0"]),
        ([make_activity(8, standard_type="KI")], []),
    ):
        changes = silver(crowded_spark, rows)
        is_deleted = col("activity_id").eqNullSafe(5)
        version = table.merge(
            changes.withColumn(DELETED_COLUMN, is_deleted), ["activity_id"]
        )
        rebuilt = build_gold_summary(
            silver(crowded_spark, collect_dicts(table.read())), list_molecules
        )
        assert_same_rows(
            collect_dicts(refresh_gold(table, gold)), collect_dicts(rebuilt)
        )
        assert collect_sorted_tuples(
            gold.changes(version.version_no), "assay_id"
        ) == list(zip(touched))


@pytest.mark.parametrize("n_publications", [1, 2])
def test_published_gold_can_be_refreshed_lists_included(spark, folder, n_publications):
    labelled, gold = (
        NamedTable(spark, unique_name(n), f"{folder}/{n}") for n in ("in", "out")
    )
    for _ in range(n_publications):
        publish_gold(
            silver(spark, [make_activity(1), make_activity(2, assay_id="A2")]),
            labelled,
            gold,
        )
    correction = make_delivery(1, 1, molecule_id="M9", standard_value="999")
    upsert(
        labelled.versions,
        make_df(spark, DELIVERY_SCHEMA, [correction]),
        f"{folder}/aside",
    )

    expected = [("A1", "T1", ["M9"], 1, 999.0), ("A2", "T1", ["M1"], 1, 10.0)]
    assert (
        collect_sorted_tuples(refresh_gold(labelled.versions, gold.versions))
        == collect_sorted_tuples(gold.read())
        == expected
    )
    assert gold.versions.version().operation == "merge"

    other = VersionedTable(spark, f"{folder}/other")
    other.overwrite(silver(spark, [make_activity(5, assay_id="A5")]))
    assert collect_sorted_tuples(refresh_gold(other, gold.versions)) == [
        ("A5", "T1", ["M1"], 1, 10.0)
    ]


def test_a_hot_list_is_whole_and_sorted_or_refused_by_name(crowded_spark, monkeypatch):
    molecules = [f"M{n * n % 37}" for n in range(200)]
    rows = silver(
        crowded_spark, [make_activity(molecule_id=name) for name in [*molecules, None]]
    )
    assert collect_sorted_tuples(build_gold_summary(rows)) == [
        ("A1", "T1", sorted(molecules), 19, 10.0)
    ]
    monkeypatch.setattr(molecule_lists, "MAX_LIST_BYTES", 200 * 16 - 1)
    with pytest.raises(molecule_lists.ListTooLongError, match="A1"):
        build_gold_summary(rows)


def test_the_chain_restarts_after_every_stage_without_the_service(
    spark, folder, monkeypatch
):
    calls = [
        make_api_call(
            1,
            0,
            body=page(1, make_raw_record(2, standard_type="ic50", standard_value="20")),
        ),
        make_api_call(2, 0, body=page(3, 3)),
        make_api_call(
            3, 0, body=page(*(make_raw_record(n, assay_id="A2") for n in range(5)))
        ),
    ]
    service = RecordedService(make_df(spark, RECORDED_CALL_SCHEMA, calls))
    feeds = service.feeds()
    zone = LandingZone(spark, f"{folder}/raw")
    prefix = unique_name("chain")
    for stage in ("flattening", "publish_parsed", "publish_gold"):
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(chain, stage, stop)
            chain.run_pipeline(service, feeds, zone, folder, prefix)
        service = RecordedService(make_df(spark, RECORDED_CALL_SCHEMA, []))

    result = chain.run_pipeline(
        service, feeds, zone, folder, prefix, list_molecules=False
    )
    assert collect_sorted_tuples(spark.table(f"{prefix}_gold")) == [
        ("A1", "T1", 1, 15.0),
        ("A2", "T1", 1, 10.0),
    ]
    assert collect_sorted_tuples(result.ingested.stopped) == [(3, 2, "exhausted")]
    assert (result.silver.n_rejected, result.is_complete) == (1, False)

    saved_json = result.flattened.pages.withColumnRenamed("feed_id", "batch_id")
    separately = publish_silver(saved_json, f"{folder}/from_json")
    assert collect_sorted_tuples(separately.flat) == collect_sorted_tuples(
        result.silver.flat
    )
    assert collect_sorted_tuples(separately.report) == collect_sorted_tuples(
        result.silver.report
    )
