"""Track each feed's pagination cursor with set-based operations instead of iterating over pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    try_add,
    when,
)

from assaylake.functions.paging import PAGE_SIZE, page_file_name, count_full_pages
from assaylake.operators.joins import lookup_join
from assaylake.operators.pages import count_page_records


def filter_pages_from_cursor(pages: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the ``pages`` at or after the cursor's ``page`` for each feed in ``cursors``."""
    start_pages = cursors.select("feed_id", col("page").alias("start"))
    joined = lookup_join(pages, start_pages, ["feed_id"])
    return joined.filter(col("page") >= col("start")).drop("start")


def find_stop_page(
    start_pages: DataFrame, pages: DataFrame, can_advance: Column
) -> DataFrame:
    """Find each feed's first page that is missing or does not satisfy ``can_advance``.

    ``start_pages`` holds the starting ``(feed_id, page)``, and ``pages`` the known pages from there
    on. Returns one row per feed: the stop page's row from ``pages``, or nulls with ``found`` set to
    false if that page is missing.

    Each page that satisfies ``can_advance`` emits the next as a candidate, so the stop page is the
    lowest candidate that does not satisfy it. This takes two aggregations and no per-feed sort.
    """
    value_cols = [name for name in pages.columns if name not in ("feed_id", "page")]
    steps = sequence(lit(0), when(can_advance, 1).otherwise(0))
    is_source_page = col("step") == 0
    candidates = pages.withColumn("step", explode(steps)).select(
        "feed_id",
        try_add("page", "step").alias("page"),
        is_source_page.alias("found"),
        *(when(is_source_page, col(name)).alias(name) for name in value_cols),
    )
    start_candidates = start_pages.select("feed_id", "page", lit(False).alias("found"))
    merged_candidates = (
        candidates.unionByName(start_candidates, allowMissingColumns=True)
        .groupBy("feed_id", "page")
        .agg(*(F.max(name).alias(name) for name in ("found", *value_cols)))
    )
    stop_pages = merged_candidates.filter(
        ~coalesce(col("found") & can_advance, lit(False))
    )
    first_stop = min_by(struct("page", "found", *value_cols), "page").alias("stop")
    return stop_pages.groupBy("feed_id").agg(first_stop).select("feed_id", "stop.*")


def derive_cursors(
    files: DataFrame, feeds: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Derive ``(feed_id, page, completed)`` from ``files``, including ``feeds`` with no files."""
    feed_ids = files.select("feed_id").unionByName(feeds.select("feed_id"))
    start_pages = feed_ids.withColumn("page", lit(1).cast("bigint"))
    stop_pages = find_stop_page(
        start_pages, count_page_records(files), col("n_records") >= page_size
    )
    return stop_pages.select(
        "feed_id", "page", col("n_records").isNotNull().alias("completed")
    )


def audit_cursors(
    files: DataFrame, cursors: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Compare each saved cursor with the one derived from the files.

    A cursor that is 'ahead' would make a restart skip pages; one that is 'behind' only costs time.
    """

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        renamed = [
            col(name).alias(f"{prefix}_{name}") for name in ("page", "completed")
        ]
        return df.select("feed_id", *renamed)

    derived = prefix_columns(derive_cursors(files, cursors, page_size), "derived")
    verdict = (
        when(col("saved_page").isNull(), "no_cursor")
        .when(col("saved_page") < col("derived_page"), "behind")
        .when(col("saved_page") > col("derived_page"), "ahead")
        .when(col("saved_completed") != col("derived_completed"), "flag_differs")
        .otherwise("agrees")
    )
    joined = derived.join(prefix_columns(cursors, "saved"), "feed_id", "left")
    return joined.withColumn("verdict", verdict)


def get_pending_requests(
    requests: DataFrame,
    files: DataFrame,
    cursors: DataFrame,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return requests of incomplete feeds with no file yet, adding ``page`` and ``file_name``."""
    page_requests = (
        requests.withColumn("page", count_full_pages(col("page_offset"), page_size) + 1)
        .filter(col("page").isNotNull())
        .withColumn("file_name", page_file_name(col("page")))
    )
    completed_feeds = cursors.filter("completed").select("feed_id")
    active_requests = lookup_join(
        page_requests, completed_feeds, ["feed_id"], "left_anti"
    )
    pending = active_requests.join(files, ["feed_id", "file_name"], "left_anti")
    return pending.select("feed_id", "page", "page_offset", "file_name")
