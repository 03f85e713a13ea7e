"""Landing zone storage for raw pages and ingestion cursors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp

from assaylake import filesystem
from assaylake.functions.page_json import count_records
from assaylake.functions.paging import PAGE_SIZE, page_file_name, page_number
from assaylake.operators.cursors import filter_pages_from_cursor
from assaylake.schemas import CURSOR_SCHEMA, RAW_FILE_SCHEMA
from assaylake.sources.datasets import empty_dataframe, read_parquet_or_empty
from assaylake.sources.versioned import VersionedTable

LANDED_PAGE_SCHEMA = (
    f"{RAW_FILE_SCHEMA}, page bigint, page_offset bigint, n_records int, calls int"
)


class LandingZone:
    """Stores raw pages in a Parquet table under ``root``, along with one cursor per feed.

    ``earlier_files`` and ``earlier_cursors`` come from a previous ingestion job. They are treated
    as part of the landing zone, but are read in place and never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        page_size: int = PAGE_SIZE,
        earlier_files: DataFrame | None = None,
        earlier_cursors: DataFrame | None = None,
    ):
        if page_size < 1:
            raise ValueError("page_size must be at least 1")
        self.spark = spark
        self.root = root
        self.page_size = page_size
        self._earlier_files = (
            empty_dataframe(spark, RAW_FILE_SCHEMA)
            if earlier_files is None
            else earlier_files
        )
        self._earlier_cursors = (
            empty_dataframe(spark, CURSOR_SCHEMA)
            if earlier_cursors is None
            else earlier_cursors
        )
        self._cursors = VersionedTable(spark, f"{root}/cursors")

    def claim_page_size(self) -> None:
        """Record the page size on first use, and raise if it differs on later runs.

        With a different page size, a stored full page could be mistaken for the last page.
        """
        marker_path = f"{self.root}/page_size"
        if not filesystem.exists(self.spark, marker_path):
            filesystem.publish_text(self.spark, marker_path, str(self.page_size))
        elif (
            stored_size := int(filesystem.read_text(self.spark, marker_path))
        ) != self.page_size:
            raise ValueError(
                f"{self.root} holds pages of {stored_size} records, not {self.page_size}"
            )

    def landed(self) -> DataFrame:
        """Return the pages fetched into this landing zone."""
        return read_parquet_or_empty(
            self.spark, f"{self.root}/pages", LANDED_PAGE_SCHEMA
        )

    def files(self) -> DataFrame:
        """Return all raw files: the union of the landed pages and ``earlier_files``."""
        columns = ("feed_id", "file_name", "modified_at", "body")
        return (
            self.landed()
            .select(*columns)
            .unionByName(self._earlier_files.select(*columns))
        )

    def stored_ahead(self, cursors_df: DataFrame) -> DataFrame:
        """Return ``(feed_id, page, n_records)`` for stored pages at or after each cursor.

        ``n_records`` is null for unparseable pages. Only ``earlier_files`` need parsing to get it.
        """
        earlier_df = self._earlier_files.withColumn(
            "page", page_number(col("file_name"))
        )
        landed_df = self.landed().select("feed_id", "page", "n_records")
        unparsed_df = earlier_df.select("feed_id", "page", "body")
        stored_df = landed_df.unionByName(unparsed_df, allowMissingColumns=True)
        n_records = coalesce("n_records", count_records(col("body"))).alias("n_records")
        return filter_pages_from_cursor(stored_df, cursors_df).select(
            "feed_id", "page", n_records
        )

    def land(self, responses_df: DataFrame) -> None:
        """Append raw response bodies to the pages table, including unused fields."""
        pages_df = responses_df.select(
            "feed_id",
            page_file_name(col("page")).alias("file_name"),
            current_timestamp().alias("modified_at"),
            "body",
            "page",
            "page_offset",
            "n_records",
            "calls",
        )
        pages_df.write.mode("append").parquet(f"{self.root}/pages")

    def cursors(self) -> DataFrame:
        """Return each feed's cursor: its next page, or its last page once ``completed``."""
        return (
            self._cursors.read()
            if self._cursors.n_versions()
            else self._earlier_cursors
        )

    def save_cursors(self, cursors_df: DataFrame) -> DataFrame:
        """Atomically overwrite all cursors and read them back."""
        return self._cursors.read(self._cursors.overwrite(cursors_df).version_no)
