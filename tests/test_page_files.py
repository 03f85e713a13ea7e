"""Tests for reading and writing directories of individual page and cursor files."""

import pytest
from pyspark.errors import PySparkException

from assaylake.schemas import RAW_FILE_SCHEMA
from assaylake.sources.page_files import read_cursor_files, read_files, write_files
from tests.helpers import make_df, page, make_raw_file, collect_sorted_tuples

CONTENT_COLUMNS = ("feed_id", "file_name", "body")


def test_files_round_trip_exactly_including_empty_files(spark, tmp_path):
    root = str(tmp_path / "with space+plus%")
    files = [
        make_raw_file(1, 1, page(1)),
        make_raw_file(1, 2, ""),
        make_raw_file(1, "page_a b+%20.json", ""),
        make_raw_file(20, "page_a b+%20.json", " é\r\n\n"),
    ]
    files_df = make_df(spark, RAW_FILE_SCHEMA, files)
    assert write_files(files_df, root) == 4
    assert collect_sorted_tuples(
        read_files(spark, root), *CONTENT_COLUMNS
    ) == collect_sorted_tuples(files_df, *CONTENT_COLUMNS)


def test_write_files_rejects_overwrite_and_path_traversal(spark, folder):
    with pytest.raises(FileExistsError):
        write_files(make_df(spark, RAW_FILE_SCHEMA, [make_raw_file(1, 1, "")]), folder)
    with pytest.raises(PySparkException, match="not a plain file name"):
        write_files(
            make_df(spark, RAW_FILE_SCHEMA, [make_raw_file(1, "../page_1.json", "")]),
            f"{folder}/new",
        )


def test_flat_directory_is_read_as_one_feed_ignoring_non_page_files(spark, tmp_path):
    for name in ("page_1.json", "combined.json", "Page_2.JSON"):
        (tmp_path / name).write_text("[]")
    assert collect_sorted_tuples(
        read_files(spark, str(tmp_path)), *CONTENT_COLUMNS
    ) == [(1, "page_1.json", "[]")]


def test_directory_without_pages_raises_unless_allow_empty(spark, folder):
    for root in (folder, f"{folder}/absent"):
        with pytest.raises(FileNotFoundError):
            read_files(spark, root)
    assert read_files(spark, folder, allow_empty=True).isEmpty()


def test_read_cursor_files(spark, tmp_path):
    (tmp_path / "7").mkdir()
    (tmp_path / "7" / "state.json").write_text(
        '{"page": 3, "offset": 10, "completed": false}'
    )
    assert collect_sorted_tuples(read_cursor_files(spark, str(tmp_path))) == [
        (7, 3, 10, False)
    ]
