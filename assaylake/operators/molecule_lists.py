"""Sorted molecule lists per group, including duplicates, built without collecting raw rows.

Duplicates are counted before the shuffle. A hot group is range-partitioned into slices, which are
sorted and concatenated. The final list is still a single value, which Spark limits to 2 GB.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
)

from assaylake.operators.ordered import assign_slices
from assaylake.operators.skew import HotKeys

MAX_LIST_BYTES = 2_000_000_000

_SUM_COLUMNS = ("n_rows", "n_listed", "value_sum")


class ListTooLongError(ValueError):
    """Raised when a group's molecule list would exceed ``MAX_LIST_BYTES``."""


def molecule_lists(measurements: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build each group's sorted ``molecule_ids`` list, excluding nulls.

    Also returns ``n_different``, ``n_rows``, ``n_listed`` and ``value_sum``. Raises
    ``ListTooLongError`` before building an oversized list; lists are never truncated.
    """
    hot = HotKeys(measurements, keys)
    regular_df, hot_df = hot.separate(measurements) if hot else (measurements, None)
    groups = _collect_sorted_runs(_aggregate_by_molecule(regular_df, keys), keys)
    if hot:
        sliced_df = assign_slices(
            _aggregate_by_molecule(hot_df, keys), keys, ["molecule_id"], hot
        )
        _check_list_sizes(sliced_df, keys)
        sorted_runs = sort_array(collect_list(struct("_slice", "runs")))["runs"]
        grouped_slices = _collect_sorted_runs(sliced_df, [*keys, "_slice"]).groupBy(
            *keys
        )
        groups = groups.unionByName(
            grouped_slices.agg(flatten(sorted_runs).alias("runs"), *_sum_aggregates())
        )
    expanded_runs = transform(
        "runs", lambda run: array_repeat(run["molecule_id"], run["length"])
    )
    return groups.withColumns(
        {
            "molecule_ids": flatten(expanded_runs),
            "n_different": array_size("runs").cast("bigint"),
        }
    ).drop("runs")


def _aggregate_by_molecule(measurements: DataFrame, keys: Sequence[str]) -> DataFrame:
    return measurements.groupBy(*keys, "molecule_id").agg(
        count("*").alias("n_rows"),
        count("molecule_id").alias("n_listed"),
        F.sum("standard_value").alias("value_sum"),
    )


def _collect_sorted_runs(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    run = struct("molecule_id", col("n_listed").cast("int").alias("length"))
    runs = sort_array(collect_list(when(col("n_listed") > 0, run)))
    return counts.groupBy(*keys).agg(runs.alias("runs"), *_sum_aggregates())


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_COLUMNS]


def _check_list_sizes(counts: DataFrame, keys: Sequence[str]) -> None:
    # Spark pads each entry to a multiple of eight bytes, and adds eight for its offset and length.
    entry_bytes = 8 * (ceil(octet_length("molecule_id") / 8) + 1)
    sizes = counts.groupBy(*keys).agg(
        F.sum(col("n_listed") * entry_bytes).alias("n_bytes")
    )
    for group in sizes.filter(col("n_bytes") > MAX_LIST_BYTES).take(1):
        raise ListTooLongError(
            f"the molecules of {group.asDict()} do not fit in one list"
        )
