"""Skew-resistant equi-joins between a large DataFrame and a lookup table.

``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. With ``null_safe``, a null key matches a
null key. The result has the columns of ``df``, followed by the lookup's non-key columns.

Spark chooses broadcasts by file size, but repeated text can decode to thousands of times that.
So a lookup is broadcast here only once its decoded size is known, and shuffled otherwise.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampType,
)

from assaylake.functions.names import column_named
from assaylake.operators.skew import HotKeys, compute_task_count
from assaylake.scratch import Staged

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_BROADCAST_KEYS = 250_000

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType)
_BYTES_PER_CELL = 16
_ROWS_PER_BLOCK = 128
_MAX_BLOCKS = 4096
_MAX_FILTER_VALUES = 1000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    hot: HotKeys | None = None,
    lookup_rows: int | None = None,
    n_rows: float = 0,
) -> DataFrame:
    """Use a salted join unless the decoded lookup is within the session's broadcast threshold.

    Pass ``lookup_rows``, an upper bound on its row count, to skip measuring a fixed-width lookup.
    """
    threshold = (
        lookup_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if (
        _estimate_size_bytes(lookup_df) <= threshold
        and _measure_decoded_bytes(lookup_df, lookup_rows) <= threshold
    ):
        return equi_join(df, broadcast(lookup_df), keys, how, null_safe=null_safe)
    return salted_join(
        df, lookup_df, keys, how, null_safe=null_safe, hot=hot, n_rows=n_rows
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    hot: HotKeys | None = None,
    n_rows: float = 0,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``df`` and replicating their lookup rows.

    Pass ``hot`` if the keys are already counted or can be counted more cheaply than on ``df``.
    The salt hashes a row's values, to spread co-located rows, and its input partition ID, to
    spread duplicate rows. Unlike a random salt, it is deterministic across task retries.
    ``n_rows``, the estimated row count, sizes the partitions of a join that is not ``null_safe``.
    """

    def sort_merge_join(
        left: DataFrame, right: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        if n_rows and not null_safe:
            left, right = (
                repartition_by_row_count(side, on, n_rows) for side in (left, right)
            )
        return equi_join(left, right.hint("merge"), on, how, null_safe=null_safe)

    hot = HotKeys(df, keys) if hot is None else hot
    if not hot:
        return sort_merge_join(df, lookup_df, keys)
    n_salts = col("_salt")
    row_hash = xxhash64(
        spark_partition_id(),
        *_select_columns_by_type(df, _FIXED_WIDTH_TYPES + _VARIABLE_WIDTH_TYPES),
    )
    salted_df = hot.with_splits(df, "_salt").withColumn(
        "_salt", pmod(row_hash, n_salts)
    )
    salt_values = explode(sequence(lit(0).cast("long"), n_salts - 1))
    replicated_df = hot.with_splits(lookup_df, "_salt").withColumn("_salt", salt_values)
    return sort_merge_join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")


def broadcast_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast the lookup if it decodes to at most ``max_bytes``; otherwise use a salted join."""
    if _measure_decoded_bytes(lookup_df) <= max_bytes:
        return equi_join(df, broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, how)


def blocked_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    key_count_column: str,
    salt_column: str,
    n_rows: float = 0,
) -> DataFrame:
    """Run a many-to-many inner join on ``key``, distributing its output across tasks.

    On both sides, ``key_count_column`` must hold the same upper bound on the key's row count. A
    frequent key's left rows are hashed into blocks by ``salt_column``, and its right rows are
    replicated to each block. The partition count is explicit so that Spark does not coalesce the
    small inputs. It scales with ``n_rows``, the estimated row count of both sides.
    """
    n_blocks = least(ceil(col(key_count_column) / _ROWS_PER_BLOCK), lit(_MAX_BLOCKS))
    salted_df = left.withColumn("_block", pmod(xxhash64(salt_column), n_blocks))
    replicated_df = right.withColumn("_block", explode(sequence(lit(0), n_blocks - 1)))
    join_keys = [key, "_block"]
    salted_df, replicated_df = (
        repartition_for_fan_out(side, join_keys, n_rows)
        for side in (salted_df, replicated_df.drop(key_count_column))
    )
    return equi_join(salted_df, replicated_df.hint("merge"), join_keys).drop("_block")


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, salt_column: str
) -> DataFrame:
    """Count the rows per key in ``left``, then run a ``blocked_join``."""
    key_counts = Staged(left.groupBy(key).agg(count("*").alias("_key_rows"))).rows
    sides = (lookup_join(side, key_counts, [key]) for side in (left, right))
    return blocked_join(*sides, key, "_key_rows", salt_column).drop("_key_rows")


def build_pushdown_filter(wanted: DataFrame, column: str) -> Column:
    """Build a predicate that keeps at least the rows whose ``column`` value is in ``wanted``.

    Unlike a join, it is pushed down to the scan, where sorted Parquet data is skipped using its
    statistics. It keeps all rows if there are too many values or they are not integers or strings.
    """
    if not isinstance(wanted.schema[column].dataType, (IntegralType, StringType)):
        return lit(True)
    values = [
        value
        for (value,) in wanted.select(column).distinct().take(_MAX_FILTER_VALUES + 1)
    ]
    if len(values) > _MAX_FILTER_VALUES:
        return lit(True)
    in_values = col(column).isin([value for value in values if value is not None])
    return in_values | col(column).isNull() if None in values else in_values


def needs_full_shuffle(wanted: DataFrame, n_keys: int) -> bool:
    """Return whether ``n_keys`` distinct keys exceed both the pushdown and broadcast limits."""
    threshold = (
        wanted.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        n_keys > _MAX_FILTER_VALUES
        and _measure_decoded_bytes(wanted, n_keys) > threshold
    )


def repartition_for_fan_out(
    df: DataFrame, keys: Sequence[str], n_rows: float = 0
) -> DataFrame:
    """Repartition by ``keys`` before a fan-out, with an explicit count to prevent coalescing."""
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(min_partitions, compute_task_count(df.sparkSession, n_rows)), *keys
    )


def repartition_by_row_count(
    df: DataFrame,
    keys: Sequence[str],
    n_rows: float,
    n_input_partitions: float = math.inf,
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``n_rows``.

    Spark's own count is capped at the session's shuffle partitions and based on compressed size, a
    poor predictor of the memory needed to sort or aggregate. Pass ``n_input_partitions``, the
    estimated partition count of ``df``, to account for map-side memory too.
    """
    n_tasks = compute_task_count(df.sparkSession, n_rows, n_input_partitions)
    return df.repartition(n_tasks, *keys) if n_tasks > 1 else df.repartition(*keys)


def equi_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join on ``keys`` without skew handling. Use for keys that cannot be hot."""
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) if null_safe else col(key) == col(alias)
        for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, based on file sizes. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _measure_decoded_bytes(df: DataFrame, max_rows: int | None = None) -> int:
    fixed_row_bytes = _BYTES_PER_CELL * len(df.columns)
    variable_width_columns = _select_columns_by_type(
        df, _FIXED_WIDTH_TYPES, wanted=False
    )
    if max_rows is not None and not (variable_width_columns and max_rows):
        return max_rows * fixed_row_bytes
    text = concat_ws("", *(column.cast("string") for column in variable_width_columns))
    return df.agg(F.sum(octet_length(text) + fixed_row_bytes)).first()[0] or 0


def _select_columns_by_type(
    df: DataFrame, types: tuple[type, ...], wanted: bool = True
) -> list[Column]:
    fields = (
        field for field in df.schema if isinstance(field.dataType, types) == wanted
    )
    return [column_named(field.name) for field in fields]
