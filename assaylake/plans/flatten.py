"""Flatten raw pages into per-page and combined Silver JSON, with nine fields per record."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, exists, explode, isnull, when

from assaylake.functions.page_json import to_silver_page, extract_invalid_ids
from assaylake.operators import pages
from assaylake.operators.joins import lookup_join
from assaylake.plans.reporting import (
    report_absent_fields,
    report_rows,
    required_field_counts,
)
from assaylake.scratch import Staged, run_concurrently
from assaylake.sources import datasets
from assaylake.sources.page_files import find_stale_files, write_files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportResult:
    """The exported rows, read back from storage, and the unreadable input files."""

    rows: DataFrame
    unreadable: DataFrame
    n_unreadable: int


@dataclass(frozen=True)
class FlattenResult:
    """Silver pages and combined records, read back from storage, and the unreadable input files."""

    pages: DataFrame
    records: DataFrame
    unreadable: DataFrame
    n_unreadable: int


def flatten_feeds(
    files: DataFrame, output: str, source_keys: Mapping[str, str] | None = None
) -> FlattenResult:
    """Flatten raw pages, skipping any feed that has an unreadable page file.

    Overwrites three datasets under ``output``: ``pages`` (one row per page, holding a JSON array),
    ``combined`` (JSON Lines) and ``unreadable``. The raw JSON is parsed once for all three.
    Logs non-integer ids that were parsed as null, and required keys missing from every record.
    """
    with flattening(files, output, source_keys) as (result, _):
        return result


@contextmanager
def flattening(
    files: DataFrame, output: str, source_keys: Mapping[str, str] | None = None
) -> Iterator[tuple[FlattenResult, DataFrame]]:
    """Yield the ``flatten_feeds`` result and its parsed pages, which stay staged until exit."""
    with _parse_and_audit(files, source_keys) as audited:
        parsed = audited.rows.drop("unreadable_ids")
        unreadable, n_unreadable = _save_unreadable_report(
            _filter_unreadable_files(parsed), output
        )
        valid_pages = (
            _exclude_failed_folders(unreadable, parsed, "feed_id")
            if n_unreadable
            else parsed
        )
        silver_pages, records = run_concurrently(
            files.sparkSession,
            lambda: _save_pages(valid_pages, output),
            lambda: _save_combined(pages.explode_records(valid_pages), output),
        )
        yield FlattenResult(
            silver_pages, records, unreadable, n_unreadable
        ), valid_pages


def write_page_files(result: FlattenResult, pages_dir: str, output: str) -> int:
    """Write one file per Silver page to ``pages_dir``, overwriting files with the same name.

    Stale files from earlier runs, whose raw page no longer exists, would still reach the quality
    gate. They are listed in ``stale`` under ``output`` but not deleted. Returns their count.
    """
    log.info("wrote %d files", write_files(result.pages, pages_dir, replace=True))
    stale = datasets.save_parquet(
        find_stale_files(result.pages, pages_dir), f"{output}/stale"
    )
    report_rows(log, stale.n_rows, f"page files in {pages_dir} are stale", stale.rows)
    return stale.n_rows


def export_pages(
    files: DataFrame, output: str, source_keys: Mapping[str, str] | None = None
) -> ExportResult:
    """Export each readable raw page as a Silver JSON array, even if its feed has unreadable files."""
    readable = pages.parse_raw_pages(files, source_keys).filter(
        col("records").isNotNull()
    )
    saved = _save_pages(readable, output)
    file_keys = pages.page_files(files).select("feed_id", "file_name")
    return ExportResult(
        saved,
        *_save_unreadable_report(
            file_keys.join(saved, file_keys.columns, "left_anti"), output
        ),
    )


def combine_batches(
    files: DataFrame, output: str, source_keys: Mapping[str, str] | None = None
) -> ExportResult:
    """Export each fully readable batch of Silver pages as numbered records in JSON Lines."""
    with Staged(pages.parse_silver_pages(files, source_keys)) as parsed:
        unreadable, n_unreadable = _save_unreadable_report(
            _filter_unreadable_files(parsed.rows), output
        )
        valid_pages = _exclude_failed_folders(unreadable, parsed.rows, "batch_id")
        records = _save_combined(pages.concatenate_pages(valid_pages), output)
    return ExportResult(records, unreadable, n_unreadable)


def _parse_and_audit(files: DataFrame, source_keys: Mapping[str, str] | None) -> Staged:
    """Stage parsed pages, logging invalid ids and missing fields. Reparse only pages with null ids."""
    parsed = pages.parse_raw_pages(files, source_keys, carried=["body"])
    has_null_id = exists("records.activity_id", isnull)
    invalid_ids = when(has_null_id, extract_invalid_ids(col("body"), source_keys))
    staged = Staged(
        parsed.withColumn("unreadable_ids", invalid_ids).drop("body"),
        n_ids=F.sum(array_size("unreadable_ids")),
        **required_field_counts(),
    )
    examples = staged.rows.select(
        "feed_id", "file_name", explode("unreadable_ids").alias("id")
    )
    report_rows(
        log, staged.stats["n_ids"], "ids are no integers and became null", examples
    )
    report_absent_fields(log, staged.stats)
    return staged


def _filter_unreadable_files(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("records").isNull()).drop("records")


def _exclude_failed_folders(
    unreadable: DataFrame, parsed: DataFrame, join_key: str
) -> DataFrame:
    return lookup_join(
        parsed, unreadable.select(join_key).distinct(), [join_key], "left_anti"
    )


def _save_unreadable_report(
    unreadable: DataFrame, output: str
) -> tuple[DataFrame, int]:
    saved = datasets.save_parquet(unreadable, f"{output}/unreadable")
    report_rows(log, saved.n_rows, "page files are unreadable", saved.rows)
    return saved.rows, saved.n_rows


def _save_pages(parsed: DataFrame, output: str) -> DataFrame:
    encoded = parsed.select(
        "feed_id",
        "file_name",
        array_size("records").alias("n_records"),
        to_silver_page(col("records")).alias("body"),
    )
    saved = datasets.save_parquet(encoded, f"{output}/pages")
    log.info("wrote %d Silver pages", saved.n_rows)
    return saved.rows


def _save_combined(records: DataFrame, output: str) -> DataFrame:
    saved = datasets.save_json_lines(records, f"{output}/combined")
    log.info("wrote %d combined records", saved.n_rows)
    return saved.rows
