"""Raw file maintenance: write an inventory and compact small files into an archive."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, sha2

from assaylake.operators.joins import equi_join
from assaylake.operators.pages import (
    build_file_inventory,
    inventory_aggregates,
    page_files,
)
from assaylake.plans.reporting import DataQualityError, describe_rows
from assaylake.schemas import RAW_FILE_SCHEMA
from assaylake.sources.datasets import (
    SavedDataset,
    read_parquet,
    read_parquet_or_empty,
    save_parquet,
)

log = logging.getLogger(__name__)

_FILE_KEY = ["feed_id", "file_name"]


def write_inventory(files: DataFrame, output_dir: str) -> SavedDataset:
    """Overwrite ``inventory`` under ``output_dir`` and log its page and record totals."""
    saved = save_parquet(
        build_file_inventory(files), f"{output_dir}/inventory", **inventory_aggregates()
    )
    level = logging.WARNING if saved.stats["n_unreadable"] else logging.INFO
    log.log(level, "inventory of raw files: %s", saved.stats)
    return saved


def archive_pages(files: DataFrame, archive_path: str) -> DataFrame:
    """Append new page files, including unreadable ones, then verify and return the archive.

    The rebalance hint sizes output files by bytes. The source is not modified. Raises
    ``DataQualityError`` if a source file differs from its archived copy.
    """
    spark = files.sparkSession
    source = page_files(files).select(*_FILE_KEY, "modified_at", "body")
    new_files = source.join(
        read_parquet_or_empty(spark, archive_path, RAW_FILE_SCHEMA),
        _FILE_KEY,
        "left_anti",
    )
    new_files.hint("rebalance", *_FILE_KEY).write.parquet(
        archive_path, mode="append", compression="zstd"
    )

    archived = read_parquet(spark, archive_path, RAW_FILE_SCHEMA)
    expected = compute_file_checksums(source)
    actual = compute_file_checksums(archived)
    mismatched = equi_join(
        expected, actual, expected.columns, "left_anti", null_safe=True
    )
    if n_mismatched := mismatched.count():
        raise DataQualityError(
            describe_rows(n_mismatched, "files differ from the archive", mismatched)
        )
    log.info("every page file is in %s, byte for byte", archive_path)
    return archived


def compute_file_checksums(files: DataFrame) -> DataFrame:
    """Replace each file's body with its UTF-8 byte length and SHA-256 checksum."""
    return files.select(
        *_FILE_KEY,
        "modified_at",
        octet_length("body").cast("bigint").alias("n_bytes"),
        sha2("body", 256).alias("body_digest"),
    )
