"""Tests for datasets, versioned tables, named tables and scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from assaylake import filesystem
from assaylake.plans.labelled import publish_labelled, reconcile
from assaylake.plans.reporting import DataQualityError
from assaylake.scratch import SHARED_FOLDER_SETTING, Staged, shared_folder, unique_name
from assaylake.sources.catalog import NamedTable
from assaylake.sources.datasets import read_with_required_columns, save_partitioned
from assaylake.sources.versioned import (
    DELETED_COLUMN,
    UnknownVersionError,
    VersionedTable,
)
from tests.helpers import (
    Stop,
    make_activity,
    make_df,
    silver,
    stop,
    collect_sorted_tuples,
    write_file,
)


def make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value int", rows)


def test_partitioned_write_handles_special_values_and_removes_stale_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    save_partitioned(make_key_value_df(session, ("gone", 0)), str(tmp_path), "key")
    preserved_rows = [(None, 1), (" a:b ", 2), ("%F", 3), ("007", 4), ("T1/2", 5)]
    saved_df = save_partitioned(
        make_key_value_df(session, ("", 0), *preserved_rows), str(tmp_path), "key"
    )
    assert collect_sorted_tuples(saved_df) == [(None, 0), *preserved_rows]
    assert len(list(tmp_path.glob("key=*"))) == len(preserved_rows)


def test_skewed_partition_is_written_in_parallel_with_bounded_file_count(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 320, 1, 32).selectExpr("id", "'IC50' AS kind")
    assert save_partitioned(df, str(tmp_path), "kind").count() == 320
    assert 1 < len(list(tmp_path.glob("kind=IC50/*.parquet"))) <= 8


def test_external_dataset_read_validates_and_renames_columns(spark, folder):
    write_file(f"{folder}/part.parquet", "value int, code string", [(1, "a")])
    with pytest.raises(ValueError, match="lacks the columns"):
        read_with_required_columns(spark, folder, "key string, value int")
    renamed_df = read_with_required_columns(
        spark, folder, "key string, value int", {"key": "code"}
    )
    assert (renamed_df.columns, collect_sorted_tuples(renamed_df)) == (
        ["key", "value"],
        [("a", 1)],
    )


def test_overwritten_versions_are_readable_from_another_session(spark, folder):
    writer = VersionedTable(spark, folder)
    for rows in ([("a", 1), ("a", 1)], [], [("b", 2)]):
        writer.overwrite(make_key_value_df(spark, *rows))

    table = VersionedTable(spark.newSession(), folder)
    assert [collect_sorted_tuples(table.read(n)) for n in (0, 1, None)] == [
        [("a", 1)] * 2,
        [],
        [("b", 2)],
    ]
    history = collect_sorted_tuples(
        table.history(), "version_no", "n_rows", "is_current"
    )
    assert history == [(0, 2, False), (1, 0, False), (2, 1, True)]
    for unknown_version in (3, -1):
        with pytest.raises(UnknownVersionError):
            table.read(unknown_version)


def test_uncommitted_writes_are_not_visible(spark, folder, monkeypatch):
    table = VersionedTable(spark, folder)
    table.overwrite(make_key_value_df(spark, ("a", 1)))
    with monkeypatch.context() as patch:
        patch.setattr(filesystem, "publish_text", stop)
        with pytest.raises(Stop):
            table.overwrite(make_key_value_df(spark, ("b", 2)))
        with pytest.raises(Stop):
            table.merge(make_key_value_df(spark, ("a", 3)), ["key"])
    assert (table.history().count(), collect_sorted_tuples(table.read())) == (
        1,
        [("a", 1)],
    )
    assert table.overwrite(make_key_value_df(spark, ("c", 4))).version_no == 1


def test_merge_upserts_and_deletes_across_compactions(spark, folder):
    table = VersionedTable(spark, folder, max_patches=3)
    expected = [
        [(None, 0), (None, 0), ("a", 0), ("a", 1), *((f"k{n}", n) for n in range(20))]
    ]
    table.overwrite(make_key_value_df(spark, *expected[0]))
    merges = [
        {"a": 5, "b": 5},
        {"b": None, None: 6},
        {},
        {"b": 7, "k1": None},
        {None: None},
    ]
    for changes in merges:
        rows = make_key_value_df(spark, *changes.items())
        table.merge(rows.withColumn(DELETED_COLUMN, rows["value"].isNull()), ["key"])
        unchanged_rows = [row for row in expected[-1] if row[0] not in changes]
        expected.append(
            unchanged_rows + [row for row in changes.items() if row[1] is not None]
        )

    for version_no, rows in enumerate(expected):
        assert collect_sorted_tuples(table.read(version_no)) == collect_sorted_tuples(
            make_key_value_df(spark, *rows)
        )
    filtered_df = table.read(4, keep=lambda df: df.filter("value = 5"))
    assert collect_sorted_tuples(filtered_df) == [("a", 5), ("k5", 5)]

    expired_paths = table.retired_folders(keep_versions=1)
    assert len(expired_paths) == 4
    assert table.version().snapshot == table.version(0).snapshot
    for path in expired_paths:
        shutil.rmtree(urlparse(path).path)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        make_key_value_df(spark, *expected[-1])
    )


def test_snapshot_is_rewritten_when_change_ratio_is_high(spark, folder):
    table = VersionedTable(spark, folder)
    table.overwrite(make_key_value_df(spark, ("a", 0), ("b", 0)))
    snapshots = [
        table.merge(make_key_value_df(spark, (key, 1)), ["key"]).snapshot
        for key in "acd"
    ]
    assert snapshots[0] == snapshots[1] != snapshots[2]
    assert collect_sorted_tuples(table.read()) == [
        ("a", 1),
        ("b", 0),
        ("c", 1),
        ("d", 1),
    ]


def test_named_table_reflects_merges_by_name_or_path(spark, folder):
    path_table = VersionedTable(spark, folder)
    named_table = NamedTable(spark, unique_name("t"), folder)
    path_table.overwrite(make_key_value_df(spark, ("a", 0), ("b", 0)))
    path_table.merge(make_key_value_df(spark, ("a", 1)), ["key"])
    named_table.create_if_absent(make_key_value_df(spark))
    assert collect_sorted_tuples(named_table.read()) == [("a", 1), ("b", 0)]
    for value, table in ((2, named_table.versions), (3, path_table)):
        table.merge(make_key_value_df(spark, ("a", value)), ["key"])
        assert (
            collect_sorted_tuples(spark.table(named_table.name))
            == collect_sorted_tuples(table.read())
            == [("a", value), ("b", 0)]
        )


def test_merge_rejects_mismatched_keys_or_schema(spark, folder):
    table = VersionedTable(spark, folder)
    table.overwrite(make_key_value_df(spark, ("a", 1)))
    table.merge(make_key_value_df(spark, ("a", 2)), ["key"])
    with pytest.raises(ValueError, match="merged by"):
        table.merge(make_key_value_df(spark, ("a", 2)), ["value"])
    with pytest.raises(ValueError, match="types"):
        table.merge(make_df(spark, "key string, value string", []), ["key"])


def test_named_table_tracks_latest_version_across_schema_changes(spark, folder):
    table = NamedTable(spark, unique_name("named"), f"{folder}/it's here")
    for df in (
        make_key_value_df(spark, ("a", 1)),
        make_key_value_df(spark, ("b", 2)),
        spark.range(1),
    ):
        table.overwrite(df)
        assert collect_sorted_tuples(
            spark.sql(f"SELECT * FROM {table.name}")
        ) == collect_sorted_tuples(df)
    assert collect_sorted_tuples(
        NamedTable.existing(spark, table.name).versions.read(0)
    ) == [("a", 1)]


def test_create_if_absent_preserves_data_even_after_catalog_entry_is_dropped(
    spark, folder
):
    table = NamedTable(spark, unique_name("base"), folder)
    assert table.create_if_absent(make_key_value_df(spark, ("a", 1)))
    assert not table.create_if_absent(spark.range(3))
    spark.sql(f"DROP TABLE {table.name}")
    assert not table.create_if_absent(spark.range(3))
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_named_table_rejects_managed_tables_and_invalid_names(spark, folder):
    name = unique_name("managed")
    spark.range(2).write.saveAsTable(name)
    with pytest.raises(ValueError, match="owns its data"):
        NamedTable(spark, name, folder).overwrite(make_key_value_df(spark))
    assert spark.table(name).count() == 2
    with pytest.raises(ValueError, match="not a versioned table"):
        NamedTable.existing(spark, name)
    with pytest.raises(ValueError, match="not a table name"):
        NamedTable(spark, "two words", folder)


def test_republish_overwrites_labelled_table_but_not_base(spark, folder):
    base_copy = VersionedTable(spark, f"{folder}/copy")
    base, labelled = (
        NamedTable(spark, unique_name(n), f"{folder}/{n}") for n in ("base", "label")
    )
    publish_labelled(silver(spark, [make_activity(1)]), base_copy, base, labelled)
    df = silver(
        spark,
        [make_activity(2), make_activity(2), make_activity(None, standard_value=None)],
    )
    result = publish_labelled(df, base_copy, base, labelled)

    assert (result.version_no, result.status_counts) == (
        1,
        {"present": 2, "missing": 1},
    )
    assert {"n_rows": 3, "duplicate_activity_id": 1}.items() <= result.checks.items()
    assert (
        collect_sorted_tuples(result.rows, *df.columns)
        == collect_sorted_tuples(base_copy.read())
        == collect_sorted_tuples(df)
    )
    for first_run_df in (base.read(), labelled.versions.read(0)):
        assert collect_sorted_tuples(first_run_df, "activity_id") == [(1,)]
    with pytest.raises(DataQualityError, match="activity_value_status was absent"):
        reconcile(df, labelled, "standard_type")


def test_staged_result_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with Staged(spark.range(5)) as staged:
        part_file = Path(urlparse(staged.rows.inputFiles()[0]).path)
        assert part_file.is_relative_to(urlparse(shared_folder(spark)).path)
        assert staged.n_rows == staged.rows.count() == 5
    assert not part_file.parent.exists()


def test_cluster_requires_shared_folder_setting():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
