"""Table profiling: column statistics, value distributions and partition layout."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    spark_partition_id,
    stack,
    struct,
    when,
)

from assaylake.operators.joins import repartition_by_row_count
from assaylake.operators.ordered import add_row_numbers
from assaylake.operators.skew import HotKeys, task_rows
from assaylake.scratch import Staged


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, null count and exact distinct count.

    Low-cardinality columns are aggregated together, map-side. Each high-cardinality column is
    repartitioned by value first, so per-task memory stays bounded as the table grows.
    """
    high_cardinality = _find_high_cardinality_columns(df)
    count_dfs = [
        _count_high_cardinality_values(df, name, n_distinct)
        for name, n_distinct in high_cardinality.items()
    ]
    if low_cardinality := [name for name in df.columns if name not in high_cardinality]:
        unpivoted_df = _unpivot_columns(df, low_cardinality)
        count_dfs.append(
            unpivoted_df.groupBy(*unpivoted_df.columns)
            .count()
            .select("column_no", "is_null", "count")
        )
    counts = reduce(DataFrame.unionByName, count_dfs)

    def build_column_stats(position: int, name: str, dtype: str) -> Column:
        matches_column = col("column_no") == position
        is_null = col("is_null")
        return struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(dtype).alias("data_type"),
            coalesce(F.sum(when(matches_column, col("count"))), lit(0)).alias("n_rows"),
            coalesce(F.sum(when(matches_column & is_null, col("count"))), lit(0)).alias(
                "n_nulls"
            ),
            count_if(matches_column & ~is_null).alias("n_distinct"),
        )

    # Aggregate without a grouping key so that an empty table still yields zero counts per column.
    column_stats = [
        build_column_stats(position, *column)
        for position, column in enumerate(df.dtypes, start=1)
    ]
    return counts.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per value, including null. Map-side aggregation handles skewed values."""
    return df.groupBy(column).agg(count("*").alias("n_rows"))


def rank_value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return ``value_counts`` with a ``frequency_rank``, by descending count and then by value."""
    counts = Staged(value_counts(df, column)).rows.withColumn("rarity", -col("n_rows"))
    ranked_df = add_row_numbers(counts, [], ["rarity", column], "frequency_rank")
    rank = col("frequency_rank").cast("int")
    return ranked_df.select(column, "n_rows", rank).orderBy("frequency_rank")


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Return ``value_counts`` with each value's fraction of all rows as ``row_share``."""
    total_rows = df.agg(count("*")).scalar()
    return value_counts(df, column).withColumn("row_share", col("n_rows") / total_rows)


def profile_partition_folders(dataset: DataFrame, column: str) -> DataFrame:
    """Count rows, files and bytes per folder of a dataset partitioned by ``column``."""
    files = dataset.groupBy(
        column, "_metadata.file_path", "_metadata.file_size"
    ).count()
    return files.groupBy(column).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_files"),
        F.sum("file_size").alias("n_bytes"),
    )


def profile_spark_partitions(df: DataFrame) -> DataFrame:
    """Summarise non-empty Spark partitions in one row: their count and total, min and max rows."""
    partition_sizes = (
        df.select(spark_partition_id().alias("partition")).groupBy("partition").count()
    )
    return partition_sizes.agg(
        count("*").alias("n_partitions"),
        coalesce(F.sum("count"), lit(0)).alias("n_rows"),
        F.min("count").alias("smallest_partition"),
        F.max("count").alias("largest_partition"),
    )


def _find_high_cardinality_columns(df: DataFrame) -> dict[str, int]:
    """Return approximate distinct counts for columns that exceed their share of a task's rows."""
    estimates = df.agg(
        *(approx_count_distinct(df[name]) for name in df.columns)
    ).first()
    threshold = task_rows(df.sparkSession) / len(df.columns)
    return {
        name: n_distinct
        for name, n_distinct in zip(df.columns, estimates)
        if n_distinct > threshold
    }


def _count_high_cardinality_values(
    df: DataFrame, column: str, n_distinct: int
) -> DataFrame:
    """Return ``(column_no, is_null, count)`` per value. Only hot values are counted map-side."""
    values = df.select(df[column].alias("value"))
    hot = HotKeys(values, ["value"])
    regular_df, hot_df = hot.separate(values)
    counts = (
        repartition_by_row_count(regular_df, ["value"], n_distinct)
        .groupBy("value")
        .count()
    )
    if hot:
        counts = counts.unionByName(hot_df.groupBy("value").count())
    column_no = lit(df.columns.index(column) + 1).alias("column_no")
    return counts.select(column_no, col("value").isNull().alias("is_null"), "count")


def _unpivot_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Unpivot ``columns`` into ``column_no``, ``is_null`` and one value column per data type."""
    dtypes = sorted({dtype for name, dtype in df.dtypes if name in columns})
    stack_args = []
    for position, (name, column_dtype) in enumerate(df.dtypes, start=1):
        if name in columns:
            typed_values = [
                df[name] if dtype == column_dtype else lit(None).cast(dtype)
                for dtype in dtypes
            ]
            stack_args += [lit(position), df[name].isNull(), *typed_values]
    output_columns = [
        "column_no",
        "is_null",
        *(f"slot_{n}" for n in range(len(dtypes))),
    ]
    return df.select(stack(lit(len(columns)), *stack_args).alias(*output_columns))
