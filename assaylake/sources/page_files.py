"""Convert between directories of page files and DataFrames with one row per file.

Jobs operate on these DataFrames rather than on individual files to avoid the small files problem:
a page holds only a few records, and file systems scale poorly to billions of files. Listing,
reading and writing run on the executors through Arrow's file system API.
"""

import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    raise_error,
    regexp_extract,
    substring_index,
    timestamp_micros,
    when,
)

from assaylake import filesystem
from assaylake.functions.paging import PAGE_FILE_GLOB
from assaylake.operators.joins import lookup_join, repartition_for_fan_out
from assaylake.scratch import Staged

# ID assigned to files directly under the root rather than in a numbered subdirectory.
DEFAULT_FOLDER_ID = 1

_LISTING_SCHEMA = "path string, is_file boolean, modified_micros long"
_FILES_PER_BATCH = 64


def read_files(
    spark: SparkSession,
    root: str,
    id_column: str = "feed_id",
    name_glob: str = PAGE_FILE_GLOB,
    allow_empty: bool = False,
) -> DataFrame:
    """Read matching UTF-8 files as ``(id_column, file_name, modified_at, body)`` rows.

    ``root`` contains either the files of a single feed or batch, or one numbered subdirectory for
    each. Zero-byte files have an empty body, and names starting with ``.`` or ``_`` are skipped.
    Raises ``FileNotFoundError`` if no files match, unless ``allow_empty`` is set.
    """
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(f"{root} does not exist")
    uri = _arrow_uri(spark, root)
    listing = Staged(_list_files(spark, uri, name_glob))
    if not listing.n_rows and not allow_empty:
        raise FileNotFoundError(f"{root} holds no {name_glob}")

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                chunk = batch.slice(start, _FILES_PER_BATCH)
                bodies = []
                for path in chunk["path"].to_pylist():
                    with fs.open_input_stream(
                        f"{base_path}/{path}", compression=None
                    ) as stream:
                        bodies.append(stream.readall())
                yield chunk.append_column("body", pa.array(bodies, pa.binary()))

    files_df = repartition_for_fan_out(listing.rows, ["path"]).mapInArrow(
        read_batches, f"{_LISTING_SCHEMA}, body binary"
    )
    return files_df.select(
        _folder_id(col("path")).alias(id_column),
        substring_index("path", "/", -1).alias("file_name"),
        timestamp_micros("modified_micros").alias("modified_at"),
        col("body").cast("string"),
    )


def read_cursor_files(
    spark: SparkSession, root: str, name_glob: str = "*state.json"
) -> DataFrame:
    """Read one cursor per feed from JSON files with ``page``, ``offset`` and ``completed``."""
    cursor_schema = "page bigint, offset bigint, completed boolean"
    cursor = from_json("body", cursor_schema, {"mode": "FAILFAST"})
    return read_files(spark, root, name_glob=name_glob).select(
        "feed_id",
        cursor["page"].alias("page"),
        cursor["offset"].alias("page_offset"),
        cursor["completed"].alias("completed"),
    )


def write_files(
    files_df: DataFrame, root: str, id_column: str = "feed_id", replace: bool = False
) -> int:
    """Write each row's body to ``root/<id>/<file_name>``, for tools that need individual files.

    ``root`` must not exist, so stale pages cannot mix with new ones. With ``replace`` it may exist;
    files with the same name are overwritten and others are kept. Each file is published atomically
    by a rename, and task retries are idempotent. Returns the number of files written.
    """
    spark = files_df.sparkSession
    if not replace and filesystem.exists(spark, root):
        raise FileExistsError(f"{root} already exists")
    uri = _arrow_uri(spark, root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        temp_name = f".draft_{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for folder_id, name, body in zip(*batch.to_pydict().values()):
                if "/" in name:
                    raise ValueError(f"not a plain file name: {name!r}")
                output_dir = f"{base_path}/{folder_id:d}"
                fs.create_dir(output_dir)
                with fs.open_output_stream(f"{output_dir}/{temp_name}") as stream:
                    stream.write(body)
                fs.move(f"{output_dir}/{temp_name}", f"{output_dir}/{name}")
            yield batch.select(["file_name"])

    contents_df = files_df.select(id_column, "file_name", col("body").cast("binary"))
    return contents_df.mapInArrow(write_batches, "file_name string").count()


def find_stale_files(
    files_df: DataFrame, root: str, id_column: str = "feed_id"
) -> DataFrame:
    """Return ``(id_column, file_name)`` for page files under ``root`` but not in ``files_df``.

    Only directories whose ID appears in ``files_df`` are checked. No files are modified.
    """
    spark = files_df.sparkSession
    current_df = files_df.select(id_column, "file_name")
    if not filesystem.exists(spark, root):
        return current_df.limit(0)
    existing_df = _list_files(spark, _arrow_uri(spark, root), PAGE_FILE_GLOB).select(
        regexp_extract("path", r"\A(.*)/", 1).alias("folder"),
        substring_index("path", "/", -1).alias("file_name"),
    )
    folders_df = current_df.select(
        id_column, col(id_column).cast("string").alias("folder")
    ).distinct()
    candidates_df = lookup_join(
        Staged(existing_df).rows, folders_df, ["folder"]
    ).select(*current_df.columns)
    return candidates_df.join(current_df, current_df.columns, "left_anti")


def _list_files(spark: SparkSession, uri: str, name_glob: str) -> DataFrame:
    """List matching files, with paths relative to ``uri``.

    A single task lists the root, then its subdirectories are listed in parallel.
    """

    def expand_dirs(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            yield batch.filter(batch["is_file"])
            for folder in (
                entry["path"] for entry in batch.to_pylist() if not entry["is_file"]
            ):
                file_infos = fs.get_file_info(
                    FileSelector(f"{base_path}/{folder}", recursive=recursive)
                )
                entries = [
                    (
                        entry.path[len(base_path) :].lstrip("/"),
                        entry.is_file,
                        entry.mtime_ns or 0,
                    )
                    for entry in file_infos
                    if (
                        fnmatchcase(entry.base_name, name_glob)
                        if entry.is_file
                        else not recursive
                    )
                ]
                visible_entries = [
                    {
                        "path": path,
                        "is_file": is_file,
                        "modified_micros": mtime_ns // 1000,
                    }
                    for path, is_file, mtime_ns in entries
                    if not re.search(r"(^|/)[._]", path)
                ]
                yield pa.RecordBatch.from_pylist(visible_entries, batch.schema)

    root_df = spark.range(0, 1, 1, 1).select(lit(""), lit(False), "id")
    root_df = root_df.toDF("path", "is_file", "modified_micros")
    children_df = root_df.mapInArrow(
        partial(expand_dirs, recursive=False), _LISTING_SCHEMA
    )
    return repartition_for_fan_out(children_df, ["path"]).mapInArrow(
        partial(expand_dirs, recursive=True), _LISTING_SCHEMA
    )


def _arrow_uri(spark: SparkSession, path: str) -> str:
    return re.sub(r"^s3[an]:", "s3:", filesystem.to_uri(spark, path))


def _folder_id(path: Column) -> Column:
    folder = regexp_extract(path, r"\A(.*)/", 1)
    non_numeric_error = raise_error(concat(lit("not in a numbered folder: "), path))
    parsed_id = coalesce(folder.try_cast("bigint"), non_numeric_error)
    return when(folder == "", DEFAULT_FOLDER_ID).otherwise(parsed_id)
