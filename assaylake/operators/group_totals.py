"""Add group-level aggregates to each row, with skew handling for large groups."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast

from assaylake.operators.joins import equi_join, repartition_by_row_count, salted_join
from assaylake.operators.skew import HotKeys


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    pre_aggregate: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a column for each of ``aggs``, which are plain aggregates such as ``F.min("x")``.

    Regular groups use a window function with one shuffle. Hot keys are aggregated map-side and
    joined back with a broadcast join, or a salted join if there are too many hot keys to list.

    ``pre_aggregate`` first reduces the rows by a grouping that includes ``keys``, such as a
    ``distinct``. Applying it here lets it reuse the same shuffle.
    """
    hot = HotKeys(rows, keys) if hot is None else hot
    regular_df, hot_df = hot.separate(rows) if hot else (rows, None)
    window = Window.partitionBy(*keys)
    window_cols = {name: agg.over(window) for name, agg in aggs.items()}
    shuffled = repartition_by_row_count(regular_df, keys, hot.n_rows, hot.n_partitions)
    windowed = pre_aggregate(shuffled).withColumns(window_cols)
    if not hot:
        return windowed
    hot_df = pre_aggregate(hot_df)
    hot_totals = hot_df.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    if hot.are_listed:
        return windowed.unionByName(
            equi_join(hot_df, broadcast(hot_totals), keys, null_safe=True)
        )
    return windowed.unionByName(
        salted_join(hot_df, hot_totals, keys, null_safe=True, hot=hot)
    )
