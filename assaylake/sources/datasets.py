"""Read and write Parquet and JSON Lines datasets. Saving overwrites a dataset and reads it back."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, inline, lit, spark_partition_id
from pyspark.sql.types import ArrayType, StructField, StructType

from assaylake import filesystem
from assaylake.schemas import TABLE_SCHEMAS

Schema = StructType | str

_WRITERS_PER_FOLDER = 8

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES_PER_TASK = 8


@dataclass(frozen=True)
class SavedDataset:
    """A dataset read back from storage, with the metrics observed during the write."""

    rows: DataFrame
    stats: dict[str, Any]

    @property
    def n_rows(self) -> int:
        return self.stats["n_rows"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard table from ``data_dir`` using its schema in ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a partitioned or unpartitioned dataset, returning columns in schema order.

    Spark moves partition columns last and, without a schema, infers their types from the paths.
    """
    return spark.read.schema(schema).parquet(path).select(*_as_struct(schema).names)


def read_with_required_columns(
    spark: SparkSession,
    path: str,
    schema: Schema,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an external dataset, raising on missing columns instead of reading them as null.

    ``column_mapping`` maps schema column names to source column names where they differ.
    """
    target_schema = _as_struct(schema)
    source_names = column_mapping or {}
    source_schema = StructType(
        [
            StructField(source_names.get(field.name, field.name), field.dataType)
            for field in target_schema
        ]
    )
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    actual_columns = spark.read.parquet(path).columns
    if missing_columns := [
        name for name in source_schema.names if name not in actual_columns
    ]:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    return read_parquet(spark, path, source_schema).toDF(*target_schema.names)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a dataset, or return an empty DataFrame if the path does not exist."""
    if filesystem.exists(spark, path):
        return read_parquet(spark, path, schema)
    return empty_dataframe(spark, schema)


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so it can eliminate joins with it."""
    return (
        spark.range(0)
        .select(inline(lit(None).cast(ArrayType(_as_struct(schema)))))
        .limit(0)
    )


def save_parquet(
    rows: DataFrame,
    path: str,
    options: Mapping[str, Any] | None = None,
    **metrics: Column,
) -> SavedDataset:
    """Overwrite an unpartitioned dataset. ``metrics`` are aggregates observed during the write."""
    observed_df, observation = _observe_metrics(rows, metrics)
    observed_df.write.options(**(options or {})).parquet(path, mode="overwrite")
    return SavedDataset(
        rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get
    )


def save_partitioned(rows: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Overwrite a dataset partitioned by ``partition_column`` and read it back.

    Each partition value is salted across at most eight writers, so rare values produce few files
    and skewed values do not bottleneck on one task. Rebalancing splits any shuffle partition that
    is still too large. Nulls and empty strings share a partition, and both read back as null.
    Static overwrite mode removes stale partitions.
    """
    salted_df = rows.withColumn("_writer", spark_partition_id() % _WRITERS_PER_FOLDER)
    rebalanced_df = salted_df.hint("rebalance", partition_column, "_writer").drop(
        "_writer"
    )
    writer = rebalanced_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_column)
    return read_parquet(rows.sparkSession, path, rows.schema)


def save_partitioned_without_shuffle(
    rows: DataFrame, path: str, partition_column: str, **metrics: Column
) -> SavedDataset:
    """Like ``save_parquet``, but partitioned by a low-cardinality ``partition_column``.

    Each task keeps one file open per partition, avoiding a shuffle or sort. Spark exposes this
    only as a session config, so the previous value is restored after the write.
    """
    spark = rows.sparkSession
    observed_df, observation = _observe_metrics(rows, metrics)
    writer = observed_df.write.option("partitionOverwriteMode", "static")
    previous_max_writers = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES_PER_TASK)
    try:
        writer.parquet(path, mode="overwrite", partitionBy=partition_column)
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_max_writers)
    return SavedDataset(read_parquet(spark, path, rows.schema), observation.get)


def save_json_lines(rows: DataFrame, path: str) -> SavedDataset:
    """Overwrite a JSON Lines dataset, writing null fields explicitly."""
    observed_df, observation = _observe_metrics(rows, {})
    observed_df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return SavedDataset(
        rows.sparkSession.read.json(path, rows.schema, mode="FAILFAST"), observation.get
    )


def _observe_metrics(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    agg_exprs = [
        expr.alias(name) for name, expr in {"n_rows": count("*"), **metrics}.items()
    ]
    return rows.observe(observation, *agg_exprs), observation


def _as_struct(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
