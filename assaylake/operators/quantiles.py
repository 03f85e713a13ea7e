"""Exact quantiles per group, without holding a group's values in memory."""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, when

from assaylake.operators.ordered import GroupWindows, apply_group_windows
from assaylake.operators.skew import HotKeys

# Builds an aggregate expression over a group's histogram from the name of its value column.
Quantile = Callable[[str], Column]


def nearest_rank(probability: Fraction) -> Quantile:
    """Build a nearest-rank quantile: the smallest value with empirical CDF >= ``probability``."""

    def aggregate(value_col: str) -> Column:
        reaches_rank = (
            col("_through") * probability.denominator
            >= col("_size") * probability.numerator
        )
        return F.min(when(reaches_rank, col(value_col)))

    return aggregate


def interpolated(probability: float) -> Quantile:
    """Build a linearly interpolated quantile at zero-based position ``probability * (n - 1)``."""

    def aggregate(value_col: str) -> Column:
        position = (col("_size") - 1) * probability
        low = F.min(when(col("_through") > floor(position), col(value_col)))
        high = F.min(when(col("_through") > ceil(position), col(value_col)))
        weight = F.max(position - floor(position))
        return when(low == high, low).otherwise(low * (1 - weight) + high * weight)

    return aggregate


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Quantile],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return each group's keys, ``n_rows`` and the named quantiles of its non-null values.

    Quantiles are derived from a cumulative row count ordered by value. For hot keys, equal
    values are pre-aggregated before the shuffle and the cumulative count is computed in slices.
    """

    def build_histogram(bins: DataFrame) -> DataFrame:
        return bins.groupBy(*keys, value_col).agg(F.sum("_count").alias("_count"))

    def compute_quantiles(bins: DataFrame, windows: GroupWindows) -> DataFrame:
        bins = windows.running_sum(bins, col("_count"), "_through")
        bins = windows.total(bins, col("_count"), "_size")
        quantile_exprs = [
            quantile(value_col).alias(name) for name, quantile in quantiles.items()
        ]
        return bins.groupBy(*keys).agg(F.sum("_count").alias("n_rows"), *quantile_exprs)

    non_null = df.filter(col(value_col).isNotNull()).select(
        *keys, value_col, lit(1).alias("_count")
    )
    return apply_group_windows(
        non_null,
        keys,
        [value_col],
        compute_quantiles,
        hot_keys,
        merge_ties=build_histogram,
    )
