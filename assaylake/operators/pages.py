"""Parsing and auditing tables of page files: ``(feed_id or batch_id, file_name, body)``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    octet_length,
    posexplode,
    when,
)

from assaylake.functions import page_json
from assaylake.functions.paging import is_page_file, page_number
from assaylake.operators.ordered import GroupWindows, apply_group_windows
from assaylake.operators.skew import HotKeys
from assaylake.schemas import ACTIVITY_FIELDS


def page_files(files: DataFrame) -> DataFrame:
    return files.filter(is_page_file(col("file_name")))


def parse_raw_pages(
    files: DataFrame,
    source_keys: Mapping[str, str] | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Parse raw pages into ``(feed_id, file_name, records)``; ``records`` is null if unreadable."""
    records = prevent_inlining(
        page_json.raw_records(col("body"), source_keys), "records"
    )
    return page_files(files).select("feed_id", "file_name", *carried, records)


def parse_silver_pages(
    files: DataFrame, source_keys: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse Silver pages into ``(batch_id, file_name, records)``; unreadable records are null."""
    records = page_json.silver_records(col("body"), source_keys)
    return page_files(files).select(
        "batch_id", "file_name", prevent_inlining(records, "records")
    )


def explode_records(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per record, with a zero-based ``record_index`` per file."""
    page_columns = [name for name in pages.columns if name != "records"]
    records = pages.select(
        *page_columns, posexplode("records").alias("record_index", "record")
    )
    return records.select(*page_columns, "record_index", "record.*")


def filter_numbered_files(files: DataFrame) -> DataFrame:
    """Keep files named exactly ``page_<n>.json`` and add n as ``page``."""
    numbered_files = page_files(files).withColumn("page", page_number(col("file_name")))
    return numbered_files.filter(col("page").isNotNull())


def count_page_records(files: DataFrame) -> DataFrame:
    """Return ``(feed_id, page, n_records)`` per numbered file; the count is null if unreadable."""
    n_records = prevent_inlining(page_json.count_records(col("body")), "n_records")
    return filter_numbered_files(files).select("feed_id", "page", n_records)


def prevent_inlining(expr: Column, name: str) -> Column:
    """Wrap ``expr`` in a generator so the optimiser cannot inline it into a later filter.

    With a plain projection, filtering on a parsed column would run the parse twice.
    """
    return explode(array(expr)).alias(name)


def build_file_inventory(files: DataFrame) -> DataFrame:
    """List every raw file with its page number, size, status and record count."""
    file_name = col("file_name")
    body = col("body")
    n_records = when(is_page_file(file_name), page_json.count_records(body))
    status = (
        when(col("n_records").isNotNull(), "ok")
        .when(~is_page_file(file_name), "ignored")
        .when(page_json.is_json(body), "no_activities")
        .otherwise("malformed")
    )
    return files.withColumn("n_records", n_records).select(
        "feed_id",
        "file_name",
        page_number(file_name).alias("page"),
        octet_length(body).cast("bigint").alias("n_bytes"),
        status.alias("file_status"),
        "n_records",
    )


def inventory_aggregates() -> dict[str, Column]:
    """Return aggregates that count an inventory's page files, unreadable files and records."""
    status = col("file_status")
    return {
        "n_page_files": count_if(status != "ignored"),
        "n_unreadable": count_if(status.isin("malformed", "no_activities")),
        "n_records": coalesce(F.sum("n_records"), lit(0)),
    }


def compute_feed_totals(files: DataFrame) -> DataFrame:
    """Compute the ``inventory_aggregates`` for each feed."""
    aggregates = [expr.alias(name) for name, expr in inventory_aggregates().items()]
    return build_file_inventory(files).groupBy("feed_id").agg(*aggregates)


def find_missing_page_ranges(files: DataFrame) -> DataFrame:
    """Find ranges of missing or unreadable pages, up to each feed's highest page number.

    A gap ends just before a readable page, or before a sentinel one past the highest page number.
    """
    numbered_files = filter_numbered_files(files)
    readable_pages = count_page_records(files).filter(col("n_records").isNotNull())
    gap_ends = readable_pages.select(
        "feed_id", (col("page") - 1).alias("last_page")
    ).unionByName(
        numbered_files.groupBy("feed_id").agg(F.max("page").alias("last_page"))
    )

    def find_gaps(df: DataFrame, windows: GroupWindows) -> DataFrame:
        df = windows.previous(df, col("last_page"), "previous_end")
        n_pages = col("last_page") - coalesce(col("previous_end") + 1, lit(0))
        return df.filter(n_pages > 0).select(
            "feed_id",
            (col("last_page") - n_pages + 1).alias("first_page"),
            "last_page",
            n_pages.alias("n_pages"),
        )

    return apply_group_windows(
        gap_ends,
        ["feed_id"],
        ["last_page"],
        find_gaps,
        HotKeys(numbered_files, ["feed_id"]),
    )


def find_overlapping_records(files: DataFrame) -> DataFrame:
    """Find activities duplicated across a feed's pages, e.g. when offsets shift mid-ingest."""
    activity_ids = page_json.raw_records(col("body"))["activity_id"]
    records = filter_numbered_files(files).select(
        "feed_id", "page", explode(activity_ids).alias("activity_id")
    )
    occurrences = (
        records.filter(col("activity_id").isNotNull())
        .groupBy("feed_id", "activity_id")
        .agg(
            count_distinct("page").alias("n_pages"),
            count("*").alias("n_copies"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
        )
    )
    return occurrences.filter(col("n_pages") > 1)


def profile_json_fields(files: DataFrame) -> DataFrame:
    """Count the records and feeds that contain each top-level key, by JSON value type."""
    fields = page_files(files).select(
        "feed_id", inline(page_json.extract_field_kinds(col("body")))
    )
    return fields.groupBy("field_name", "json_kind").agg(
        count("*").alias("n_records"), count_distinct("feed_id").alias("n_feeds")
    )


def concatenate_pages(pages: DataFrame, key: str = "batch_id") -> DataFrame:
    """Return the records of readable pages, numbered per ``key`` by file name and record index.

    Only page names and sizes are sorted, so a large batch's records stay distributed across all
    tasks. A record's number is its page's offset plus its position within the page.
    """
    page_keys = [key, "file_name"]

    def compute_offsets(df: DataFrame, windows: GroupWindows) -> DataFrame:
        cumulative_df = windows.running_sum(df, col("size"), "through")
        return cumulative_df.select(
            *page_keys, (col("through") - col("size")).alias("before")
        )

    page_sizes = pages.select(*page_keys, array_size("records").alias("size"))
    pages_with_offsets = pages.join(
        apply_group_windows(page_sizes, [key], ["file_name"], compute_offsets),
        page_keys,
        "left",
    )
    record_no = (col("before") + col("record_index") + 1).alias("record_no")
    return explode_records(pages_with_offsets).select(key, record_no, *ACTIVITY_FIELDS)
