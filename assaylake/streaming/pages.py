"""Streaming jobs over raw page files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from assaylake.functions.paging import PAGE_SIZE
from assaylake.operators.cursors import find_stop_page
from assaylake.operators.joins import build_pushdown_filter, lookup_join
from assaylake.operators.pages import (
    count_page_records,
    parse_raw_pages,
    explode_records,
)
from assaylake.operators.records import cast_unvalidated_records
from assaylake.schemas import RAW_FILE_SCHEMA, SILVER_ACTIVITY_SCHEMA
from assaylake.scratch import Staged, run_concurrently
from assaylake.sources.versioned import Layout
from assaylake.streaming.runner import AppendOnlyTable, StreamJob, VersionedStateTable

_RECORD_SCHEMA = f"feed_id bigint, file_name string, record_index int, {SILVER_ACTIVITY_SCHEMA}, bad_number boolean"
_PAGE_SCHEMA = "feed_id bigint, page bigint, n_records int"
_PROGRESS_SCHEMA = (
    "feed_id bigint, n_pages bigint, n_records bigint, highest_page bigint, "
    "contiguous_through bigint, completed boolean, first_short_page bigint"
)


class PageFlattener(StreamJob):
    """Appends each page's typed records to ``silver``, and unparseable files to ``quarantine``."""

    input_schema = RAW_FILE_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source_keys: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, root)
        self.silver = AppendOnlyTable(spark, f"{root}/silver", _RECORD_SCHEMA)
        self.quarantine = AppendOnlyTable(spark, f"{root}/quarantine", RAW_FILE_SCHEMA)
        self._source_keys = source_keys

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        pages_df = parse_raw_pages(
            stream_df, self._source_keys, carried=("modified_at", "body")
        )
        return pages_df.withColumn("body", when(col("records").isNull(), col("body")))

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.silver.append(
                cast_unvalidated_records(explode_records(batch_df)), batch_no
            ),
            lambda: self.quarantine.append(
                batch_df.filter(col("records").isNull()), batch_no
            ),
        )

    def result(self) -> DataFrame:
        return self.silver.read()


class FeedProgress(StreamJob):
    """Tracks each feed's page and record counts and last contiguous valid page in ``progress``.

    Each feed in a batch resumes from its last contiguous page, so earlier pages are never
    reshuffled, and files containing only earlier pages or other feeds are skipped.
    """

    input_schema = RAW_FILE_SCHEMA

    def __init__(self, spark: SparkSession, root: str, page_size: int = PAGE_SIZE):
        super().__init__(spark, root)
        feed_layout = Layout("feed_id", "feed_id")
        self.progress = VersionedStateTable(
            spark, f"{root}/progress", _PROGRESS_SCHEMA, ["feed_id"], feed_layout
        )
        self._pages = AppendOnlyTable(spark, f"{root}/pages", _PAGE_SCHEMA)
        self._page_size = page_size

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return count_page_records(stream_df).filter(col("n_records").isNotNull())

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        self.progress.update(batch_no, lambda: self._advance(batch_df, batch_no))

    def result(self) -> DataFrame:
        return self.progress.read().drop("first_short_page")

    def _advance(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        staged = Staged(
            self.progress.touched_by(batch_df), shortest_run=F.min("contiguous_through")
        )
        progress_df = staged.rows
        contiguous_df = progress_df.select("feed_id", "contiguous_through")

        def filter_pending_pages(pages_df: DataFrame, how: str) -> DataFrame:
            is_pending = col("page") > _last_contiguous_page()
            return (
                lookup_join(pages_df, contiguous_df, ["feed_id"], how)
                .filter(is_pending)
                .select(*pages_df.columns)
            )

        pushdown_filter = build_pushdown_filter(contiguous_df, "feed_id") & (
            col("page") > staged.stats["shortest_run"]
        )
        pending_df = filter_pending_pages(
            self._pages.read(before=batch_no).filter(pushdown_filter), "inner"
        )
        unseen_df = filter_pending_pages(batch_df, "left").join(
            pending_df, ["feed_id", "page"], "left_anti"
        )
        deduplicated_df = unseen_df.groupBy("feed_id", "page").agg(
            F.max("n_records").alias("n_records")
        )
        new_pages_df = self._pages.append(deduplicated_df, batch_no)

        totals_df = self._add_up(progress_df, new_pages_df)
        start_pages_df = totals_df.select(
            "feed_id", (_last_contiguous_page() + 1).alias("page")
        )
        gaps_df = find_stop_page(
            start_pages_df,
            pending_df.unionByName(new_pages_df).drop("n_records"),
            lit(True),
        )
        contiguous_through = col("page") - 1
        return totals_df.join(gaps_df, "feed_id").withColumns(
            {
                "contiguous_through": contiguous_through,
                "completed": coalesce(
                    col("first_short_page") <= contiguous_through, lit(False)
                ),
            }
        )

    def _add_up(self, progress_df: DataFrame, new_pages_df: DataFrame) -> DataFrame:
        is_short = col("n_records") < self._page_size
        increments_df = new_pages_df.select(
            "feed_id",
            "n_records",
            lit(1).alias("n_pages"),
            col("page").alias("highest_page"),
            when(is_short, col("page")).alias("first_short_page"),
        )
        aggregations = {
            "n_pages": F.sum,
            "n_records": F.sum,
            "highest_page": F.max,
            "contiguous_through": F.max,
            "first_short_page": F.min,
        }
        combined_df = progress_df.unionByName(increments_df, allowMissingColumns=True)
        return combined_df.groupBy("feed_id").agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
        )


def _last_contiguous_page() -> Column:
    return coalesce("contiguous_through", lit(0))
