"""Parse mappings from the nine activity fields to source keys and validate them against raw pages."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    col,
    count_if,
    inline,
    lit,
    struct,
    transform,
    when,
)

from assaylake.functions.page_json import parse_untyped_records, probe_key
from assaylake.operators.pages import prevent_inlining, page_files
from assaylake.plans.reporting import report_rows
from assaylake.schemas import ACTIVITY_FIELDS, REQUIRED_FIELDS
from assaylake.scratch import Staged

log = logging.getLogger(__name__)

_MAPPING_COLUMNS = ("mapping_name", "field_name", "source_key")
_COUNT_COLUMNS = ("n_records", "n_with_key", "n_filled")


def parse_mapping(text: str) -> dict[str, str]:
    """Parse the contents of a mapping file with one ``FIELD=KEY`` entry per line."""
    pairs = [
        line.strip().partition("=")[::2] for line in text.splitlines() if line.strip()
    ]
    if any(field not in ACTIVITY_FIELDS or not key for field, key in pairs):
        raise ValueError(
            f"expected FIELD=KEY, with a FIELD among {', '.join(ACTIVITY_FIELDS)}"
        )
    return dict(pairs)


def check_mappings(
    files: DataFrame, mappings: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Count records with the source key and find its minimum value, per mapping, feed and field.

    Pages are parsed once for all mappings, and each is pre-aggregated to one summary per key
    before grouping. Feeds that lack a required key are logged.
    """
    entries = [
        (name, field, source_keys.get(field, field))
        for name, source_keys in mappings.items()
        for field in ACTIVITY_FIELDS
    ]
    records = prevent_inlining(parse_untyped_records(col("body")), "records")
    pages = (
        page_files(files).select("feed_id", records).filter(array_size("records") > 0)
    )
    summaries = transform(lit(sorted({key for *_, key in entries})), _page_summary)
    by_key = pages.select("feed_id", inline(summaries)).groupBy("feed_id", "key")
    totals = by_key.agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.min("example_value").alias("example_value"),
    )
    exploded_entries = inline(
        array(*(struct(*map(lit, entry)) for entry in entries))
    ).alias(*_MAPPING_COLUMNS)
    counts = (
        totals.select("*", exploded_entries)
        .filter(col("source_key") == col("key"))
        .select(
            "mapping_name",
            "feed_id",
            "field_name",
            "source_key",
            *_COUNT_COLUMNS,
            "example_value",
        )
    )
    verdict = (
        when(col("n_with_key") > 0, "found")
        .when(col("field_name").isin(*REQUIRED_FIELDS), "required_absent")
        .otherwise("optional_absent")
    )
    is_fatal = col("verdict") == "required_absent"
    report = Staged(counts.withColumn("verdict", verdict), n_fatal=count_if(is_fatal))
    missing_keys = report.rows.filter(is_fatal).select("feed_id", *_MAPPING_COLUMNS)
    report_rows(
        log,
        report.stats["n_fatal"],
        "required keys occur nowhere in their feed",
        missing_keys,
    )
    return report.rows


def _page_summary(key: Column) -> Column:
    """Count a page's ``records`` that contain ``key`` and find the key's minimum value."""

    def make_probe(field_name: str) -> Callable[[Column], Column]:
        return lambda record: probe_key(record, key)[field_name]

    return struct(
        key.alias("key"),
        array_size("records").alias("n_records"),
        array_size(F.filter("records", make_probe("has_key"))).alias("n_with_key"),
        array_size(F.filter("records", make_probe("is_filled"))).alias("n_filled"),
        array_min(transform("records", make_probe("text"))).alias("example_value"),
    )
