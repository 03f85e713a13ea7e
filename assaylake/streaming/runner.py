"""Run streaming jobs with exactly-once results across restarts.

These jobs accept arbitrarily late data, so a watermark could never evict their state. State is
therefore stored in the output tables rather than in executor memory. Micro-batch n depends only on
its own rows and the output of earlier batches, and its output is stored under batch number n.
Spark replays an uncommitted batch with the same rows, so retries are idempotent.

The checkpoint is stored alongside the tables, since neither is usable without the other.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from assaylake.operators.joins import build_pushdown_filter, equi_join
from assaylake.schemas import TABLE_SCHEMAS
from assaylake.scratch import scratch_scope
from assaylake.sources.datasets import (
    empty_dataframe,
    read_parquet_or_empty,
    save_parquet,
)
from assaylake.sources.versioned import Layout, VersionedTable

MAX_BYTES_PER_BATCH = 256 * 2**30


def read_stream(
    spark: SparkSession, path: str, schema: str, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files at ``path``, reading each once, in size-limited micro-batches."""
    # By default Spark ignores files that are a week older than the newest it has seen.
    reader = spark.readStream.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")
    return reader.schema(schema).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table as a stream. The glob matches either a single file or a directory."""
    return read_stream(
        spark, f"{data_dir}/{{{table_name}.parquet}}", TABLE_SCHEMAS[table_name]
    )


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch to tables under ``root``."""

    input_schema: str

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateless transformations. Predicate pushdown and column pruning only work here."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        """Apply a prepared micro-batch to the tables. Idempotent for the latest batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process available data and stop, or keep running at an interval such as '5 minutes'."""
        writer = self.prepare(stream_df).writeStream.foreachBatch(self._apply_cached)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.root}/checkpoint"
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _apply_cached(self, batch_df: DataFrame, batch_no: int) -> None:
        try:
            with scratch_scope(self.spark):
                self.apply(batch_df.persist(), batch_no)
        finally:
            batch_df.unpersist()


class AppendOnlyTable:
    """An append-only Parquet dataset with one ``batch_no=<n>`` partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def append(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Write the batch's partition, overwriting any interrupted attempt, and read it back."""
        columns = empty_dataframe(self._spark, self._schema).columns
        return save_parquet(
            df.select(*columns), f"{self._path}/batch_no={batch_no}"
        ).rows

    def read(self, before: int | None = None) -> DataFrame:
        df = read_parquet_or_empty(
            self._spark, self._path, f"{self._schema}, batch_no bigint"
        )
        if before is not None:
            df = df.filter(col("batch_no") < before)
        return df.drop("batch_no")


class VersionedStateTable:
    """A keyed table whose version n is its state after micro-batch n."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        layout: Layout | None = None,
    ):
        self.versions = VersionedTable(spark, path, layout=layout)
        self._empty = empty_dataframe(spark, schema)
        self._keys = keys

    def update(self, batch_no: int, build_updates: Callable[[], DataFrame]) -> None:
        """Upsert the rows from ``build_updates()``, unless this batch was already committed."""
        n_versions = self.versions.n_versions()
        if n_versions == batch_no + 1:
            return
        if n_versions != batch_no:
            raise ValueError(
                f"{self.versions.root} does not belong to this stream's checkpoint"
            )
        updates_df = build_updates().select(*self._empty.columns)
        if n_versions:
            self.versions.merge(updates_df, self._keys)
        else:
            self.versions.overwrite(updates_df)

    def read(self) -> DataFrame:
        return self.versions.read() if self.versions.n_versions() else self._empty

    def touched_by(self, batch_df: DataFrame) -> DataFrame:
        """Return stored rows whose keys are in ``batch_df``. Small batches skip most other data."""
        if not self.versions.n_versions():
            return self._empty
        keys_df = batch_df.select(*self._keys).distinct()
        matched_df = self.versions.read(
            keep=lambda df: equi_join(df, keys_df, self._keys, "left_semi")
        )
        return matched_df.filter(build_pushdown_filter(keys_df, self._keys[0]))
