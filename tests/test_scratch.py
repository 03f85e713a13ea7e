"""Tests for staging tables in the shared folder and per-scope cleanup."""

from types import SimpleNamespace

import pytest

from assaylake.operators.profile import rank_value_counts
from assaylake.scratch import (
    SHARED_FOLDER_SETTING,
    Staged,
    run_concurrently,
    scratch_scope,
    shared_folder,
)
from tests.helpers import Stop


@pytest.fixture
def shared(tmp_path, monkeypatch):
    monkeypatch.setattr("assaylake.scratch.shared_folder", lambda _: str(tmp_path))
    return tmp_path


def test_scope_cleans_up_only_its_own_staged_tables(spark, shared):
    staged_outside_scope = Staged(spark.range(3))
    paths_before = set(shared.rglob("*"))
    with scratch_scope(spark):
        run_concurrently(
            spark, lambda: Staged(spark.range(2)), lambda: Staged(spark.range(1))
        )
        assert rank_value_counts(spark.range(5), "id").count() == 5
        assert set(shared.rglob("*")) > paths_before
    assert set(shared.rglob("*")) == paths_before
    assert staged_outside_scope.rows.count() == 3


def test_scope_cleans_up_on_failure(spark, shared):
    with pytest.raises(Stop), scratch_scope(spark):
        Staged(spark.range(2))
        raise Stop
    assert not list(shared.rglob("*.parquet"))


def test_shared_folder_is_optional_only_in_local_mode():
    def make_stub_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_stub_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///s/"}))
        == "hdfs:///s"
    )
    assert shared_folder(make_stub_session("local[2]", {})).startswith("file://")
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_stub_session("yarn", {}))
