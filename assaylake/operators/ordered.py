"""Skew-resistant window functions over groups of any size.

A window processes each group in one task, so it is used directly only for regular groups. Hot
groups are range-partitioned into slices, each with its own window, and a one-row summary per slice
propagates values across slice boundaries. Both paths give the same exact result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from assaylake.operators.joins import equi_join, repartition_by_row_count
from assaylake.operators.skew import HotKeys
from assaylake.scratch import Staged

_FIRST = Window.unboundedPreceding
_CURRENT = Window.currentRow
_LAST = Window.unboundedFollowing


class GroupWindows:
    """Window functions over groups that fit in one task. Each adds ``output_column`` to ``df``."""

    def __init__(self, keys: Sequence[str], order_by: Sequence[str]):
        self._window = Window.partitionBy(*keys).orderBy(*order_by)

    def previous(self, df: DataFrame, value: Column, output_column: str) -> DataFrame:
        return df.withColumn(output_column, lag(value).over(self._window))

    def following(self, df: DataFrame, value: Column, output_column: str) -> DataFrame:
        return df.withColumn(output_column, lead(value).over(self._window))

    def running_sum(
        self, df: DataFrame, value: Column, output_column: str
    ) -> DataFrame:
        """Add the cumulative sum of a non-null ``value``, including the current row."""
        return df.withColumn(
            output_column, F.sum(value).over(self._window.rowsBetween(_FIRST, _CURRENT))
        )

    def total(self, df: DataFrame, value: Column, output_column: str) -> DataFrame:
        return df.withColumn(
            output_column, F.sum(value).over(self._window.rowsBetween(_FIRST, _LAST))
        )


class _SlicedGroupWindows(GroupWindows):
    """Window functions over groups that are split by a ``_slice`` column."""

    def __init__(self, keys: Sequence[str], order_by: Sequence[str]):
        self._slice = [*keys, "_slice"]
        self._position = struct(*order_by)
        self._slices = Window.partitionBy(*keys).orderBy("_slice")
        super().__init__(self._slice, order_by)

    def previous(self, df: DataFrame, value: Column, output_column: str) -> DataFrame:
        return self._neighbour(df, value, output_column, lag, max_by)

    def following(self, df: DataFrame, value: Column, output_column: str) -> DataFrame:
        return self._neighbour(df, value, output_column, lead, min_by)

    def running_sum(
        self, df: DataFrame, value: Column, output_column: str
    ) -> DataFrame:
        preceding_sum = F.sum("_summary").over(self._slices.rowsBetween(_FIRST, -1))
        with_carry_df = self._carry(df, F.sum(value), coalesce(preceding_sum, lit(0)))
        summed_df = super().running_sum(with_carry_df, value, output_column)
        return summed_df.withColumn(
            output_column, col(output_column) + col("_carry")
        ).drop("_carry")

    def total(self, df: DataFrame, value: Column, output_column: str) -> DataFrame:
        group_total = F.sum("_summary").over(self._slices.rowsBetween(_FIRST, _LAST))
        return self._carry(df, F.sum(value), group_total).withColumnRenamed(
            "_carry", output_column
        )

    def _neighbour(
        self,
        df: DataFrame,
        value: Column,
        output_column: str,
        offset_fn: Callable,
        boundary_fn: Callable,
    ) -> DataFrame:
        adjacent_slice_value = offset_fn("_summary").over(self._slices)
        with_carry_df = self._carry(
            df, boundary_fn(value, self._position), adjacent_slice_value
        )
        in_slice = offset_fn("_slice").over(self._window).isNotNull()
        neighbour = when(in_slice, offset_fn(value).over(self._window)).otherwise(
            col("_carry")
        )
        return with_carry_df.withColumn(output_column, neighbour).drop("_carry")

    def _carry(
        self, df: DataFrame, summary_expr: Column, carry_expr: Column
    ) -> DataFrame:
        summaries = df.groupBy(*self._slice).agg(summary_expr.alias("_summary"))
        carry_df = summaries.select(*self._slice, carry_expr.alias("_carry"))
        return equi_join(df, carry_df, self._slice, null_safe=True)


def apply_group_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame, GroupWindows], DataFrame],
    hot: HotKeys | None = None,
    merge_ties: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform(df, windows)`` to regular and hot groups separately and union the results.

    ``order_by`` is ascending. Tied rows cannot be split across slices, so if there may be many,
    ``merge_ties`` must reduce each set of ties in the hot groups to one row. ``transform`` may
    filter rows and add columns between calls to ``windows``, but drop columns only after the last.
    """
    hot = HotKeys(df, keys) if hot is None else hot
    if not hot:
        return transform(df, GroupWindows(keys, order_by))
    regular_df, hot_df = hot.separate(df)
    sliced_df = assign_slices(merge_ties(hot_df), keys, order_by, hot)
    regular_result = transform(regular_df, GroupWindows(keys, order_by))
    return regular_result.unionByName(
        transform(sliced_df, _SlicedGroupWindows(keys, order_by)).drop("_slice")
    )


def assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Range-partition hot groups into task-sized slices, numbered in sort order as ``_slice``."""
    partitioned_df = df.repartitionByRange(hot.n_tasks(), *keys, *order_by)
    # Spark resamples range bounds on every execution, so materialise to keep the slices stable.
    return Staged(partitioned_df.withColumn("_slice", spark_partition_id())).rows


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Number all rows of each group from 1. Without keys, the whole table is one group."""
    hot = HotKeys(df, keys) if hot is None else hot

    def number_rows(subset_df: DataFrame, windows: GroupWindows) -> DataFrame:
        if keys and not isinstance(windows, _SlicedGroupWindows):
            subset_df = repartition_by_row_count(subset_df, keys, hot.n_rows)
        return windows.running_sum(subset_df, lit(1), output_column)

    return apply_group_windows(df, keys, order_by, number_rows, hot)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``output_column``.

    For ``n`` up to 1000 Spark also applies the limit map-side, so a hot group shuffles at most
    ``n`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_column, row_number).filter(col(output_column) <= n)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")
