"""Test the CLI end to end, from individual JSON files and recorded API calls through to Gold."""

import json

import pytest

from assaylake import cli
from assaylake.queries.catalogue import discover_queries
from assaylake.schemas import (
    DELIVERY_SCHEMA,
    RECORDED_CALL_SCHEMA,
    SILVER_ACTIVITY_SCHEMA,
    SILVER_FILE_SCHEMA,
)
from assaylake.scratch import unique_name
from assaylake.sources.catalog import NamedTable
from assaylake.sources.versioned import VersionedTable
from tests.helpers import (
    make_activity,
    make_api_call,
    make_delivery,
    page,
    make_raw_record,
    make_silver_file,
    collect_sorted_tuples,
    write_file,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a CLI runner that expands @ to the test's temp directory and returns the exit code."""
    monkeypatch.setattr(cli, "create_session", lambda: spark)
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def write_text(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_individual_jobs_build_gold_from_json_files(spark, tmp_path, run):
    raw_records = [
        make_raw_record(n, compound=f"C{n}", standard_type="ic50") for n in (1, 2)
    ]
    write_text(tmp_path / "raw/page_1.json", page(*raw_records))
    commands = [
        "flatten --input @raw --layout files --output @json --source-key molecule_id=compound",
        "unpack --input @json/pages --output @files",
        "combine --input @json/pages --output @export",
        "silver --input @files --layout files --output @silver",
        "labelled --input @silver/flat --output @lake",
        "gold --input @silver/by_type --output @lake",
        "read @lake/labelled --version 0 --save @first",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)

    flattened = json.loads((tmp_path / "files/1/page_1.json").read_text())
    assert flattened == [make_raw_record(n, molecule_id=f"C{n}") for n in (1, 2)]
    assert collect_sorted_tuples(spark.table("activity_gold")) == [
        ("A1", "T1", ["C1", "C2"], 2, 10.0)
    ]
    assert spark.read.parquet(f"{tmp_path}/first/result").count() == 2


def test_failures_return_nonzero_exit_code(tmp_path, run):
    write_file(
        tmp_path / "calls.parquet",
        RECORDED_CALL_SCHEMA,
        [make_api_call(1, 0, status=404)],
    )
    write_text(tmp_path / "pages/page_1.json", json.dumps([make_raw_record()]))
    write_text(tmp_path / "pages/page_2.json", "")
    assert run("ingest --recorded @calls.parquet --output @raw") == 1
    assert run("silver --input @pages --layout files --output @silver") == 1
    assert run("silver --input @absent --layout files --output @silver") == 1
    assert run("gold --input @absent --output @lake") == 1
    assert run("read @absent --version 3") == 1
    assert not (tmp_path / "silver/flat").exists()


def test_non_strict_mode_writes_only_valid_batches(spark, tmp_path, run):
    files = [
        make_silver_file(1, 1, [make_raw_record()]),
        make_silver_file(2, 1, [make_raw_record(None)]),
    ]
    write_file(tmp_path / "pages.parquet", SILVER_FILE_SCHEMA, files)
    assert run("silver --input @pages.parquet --output @silver --no-strict") == 1
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/silver/flat"), "batch_id"
    ) == [(1,)]


def test_chain_resumes_from_external_ingest_files(spark, tmp_path, run):
    write_text(tmp_path / "old/raw/page_1.json", page(1, 2))
    write_text(
        tmp_path / "old/state.json", '{"page": 2, "offset": 2, "completed": false}'
    )
    write_file(
        tmp_path / "calls.parquet",
        RECORDED_CALL_SCHEMA,
        [make_api_call(1, 2, body=page(3))],
    )
    resume_args = (
        "--earlier-pages @old/raw --earlier-cursors @old --layout files --page-size 2"
    )
    assert (
        run(
            f"chain --recorded @calls.parquet --output @lake --table-prefix c {resume_args}"
        )
        == 0
    )
    assert collect_sorted_tuples(spark.table("c_gold")) == [
        ("A1", "T1", ["M1"] * 3, 1, 10.0)
    ]

    assert (
        run("flatten --input @old/raw --layout files --landed @lake/raw --output @json")
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/json/pages").count() == 2


def test_deliveries_update_gold_in_batch_and_streaming_modes(
    spark, tmp_path, run, capsys
):
    write_file(
        tmp_path / "stored.parquet",
        SILVER_ACTIVITY_SCHEMA,
        [make_activity(1), make_activity(2)],
    )
    write_file(
        tmp_path / "inbox/0.parquet",
        DELIVERY_SCHEMA,
        [make_delivery(1, 2, standard_value="30")],
    )
    assert (
        run("upsert --input @inbox --initial-silver @stored.parquet --output @batch")
        == 0
    )
    assert run("stream gold --input @inbox --output @stream") == 0
    for mode, expected_mean in (("batch", 20.0), ("stream", 30.0)):
        gold_df = VersionedTable(spark, f"{tmp_path}/{mode}/gold").read()
        assert collect_sorted_tuples(gold_df, "avg_standard_value") == [
            (expected_mean,)
        ]

    assert run("history @batch/silver") == 0
    assert "merge" in capsys.readouterr().out


def test_queries_are_listed_and_run(data_dir, run, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    assert set(discover_queries()) <= set(capsys.readouterr().out.splitlines())
    assert run(f"query status_distribution --data {data_dir}") == 0
    assert "present" in capsys.readouterr().out


def test_source_keys_load_from_file_and_rerun_overwrites_page_files(
    tmp_path, run, caplog
):
    raw_records = [
        make_raw_record(record_id, molecule_id=None, compound="C1")
        for record_id in (1, 7.0, "x9")
    ]
    write_text(tmp_path / "raw/page_1.json", page(*raw_records))
    write_text(tmp_path / "keys.txt", "molecule_id=compound\n\n")
    command = "flatten --input @raw --layout files --output @json --page-files @files"

    assert run(command) == 0
    assert "no record has molecule_id" in caplog.text
    assert all(
        part in caplog.text for part in ("2 ids are no integers", "id=7.0", "id=x9")
    )
    assert run(f"{command} --source-keys @keys.txt") == 0
    flattened = json.loads((tmp_path / "files/1/page_1.json").read_text())
    assert [record["molecule_id"] for record in flattened] == ["C1"] * 3
    assert run("mapping --input @raw --layout files --source-keys @keys.txt") == 0


def test_stale_page_files_are_reported_and_left_in_place(spark, tmp_path, run, caplog):
    write_text(tmp_path / "raw/1/page_1.json", page(1))
    existing_files = [
        "1/page_2.json",
        "1/notes.txt",
        "2/page_1.json",
        "old/page_1.json",
    ]
    for name in existing_files:
        write_text(tmp_path / "files" / name, "[]")

    assert (
        run("flatten --input @raw --layout files --output @json --page-files @files")
        == 1
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/json/stale")) == [
        (1, "page_2.json")
    ]
    assert "are stale: feed_id=1 file_name=page_2.json" in caplog.text
    assert all(
        (tmp_path / "files" / name).read_text() == "[]" for name in existing_files
    )


def test_clean_is_idempotent(spark, tmp_path, run):
    write_file(
        tmp_path / "in.parquet",
        SILVER_ACTIVITY_SCHEMA,
        [make_activity(n) for n in (1, 1, None)],
    )
    assert [run("clean --input @in.parquet --output @out") for _ in range(2)] == [0, 0]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/cleaned"), "n_copies"
    ) == [(2,)]


def test_history_read_and_restore_accept_table_name(spark, tmp_path, run):
    table = NamedTable(spark, unique_name("counts"), f"{tmp_path}/table")
    for n_rows in (3, 5):
        table.overwrite(spark.range(n_rows))
    assert run(f"history {table.name} --save @history") == 0
    assert run(f"read {table.name} --version 0 --save @first") == 0
    saved_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}/result") for name in ("history", "first")
    ]
    assert [df.count() for df in saved_dfs] == [2, 3]
    assert (run(f"restore {table.name} 7"), table.read().count()) == (1, 5)
    assert (run(f"restore {table.name} 0"), table.read().count()) == (0, 3)
