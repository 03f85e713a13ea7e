"""Conversions between page numbers, record offsets and file names."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, lit, regexp_extract, when

# Default number of records per request.
PAGE_SIZE = 5

PAGE_FILE_GLOB = "page_*.json"


def is_page_file(file_name: Column) -> Column:
    """Whether the name matches ``page_*.json``, which also takes strays like page_3_old.json."""
    return file_name.startswith("page_") & file_name.endswith(".json")


def page_number(file_name: Column) -> Column:
    """Extract n from ``page_<n>.json`` (1-based, no leading zeros), or null for other names."""
    return regexp_extract(file_name, r"\Apage_([1-9][0-9]*)\.json\z", 1).try_cast(
        "bigint"
    )


def page_file_name(page: Column) -> Column:
    return concat(lit("page_"), page.cast("string"), lit(".json"))


def count_full_pages(n_records: Column, page_size: int) -> Column:
    """Return the page count, or null unless ``n_records`` is a non-negative page-size multiple."""
    is_page_aligned = (n_records >= 0) & (n_records % page_size == 0)
    return when(is_page_aligned, call_function("div", n_records, lit(page_size)))
