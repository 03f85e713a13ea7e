"""Helpers for keying rows by content hash and tracking duplicates as counts.

Ids can be null or duplicated, so per-document results are joined back on ``key``, a hash of the
whole row. The original columns are nested in the ``row`` struct to avoid name collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    first,
    least,
    lit,
    lpad,
    sequence,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType

from assaylake.functions.names import column_named
from assaylake.operators.joins import repartition_for_fan_out

COPIES_PER_RUN = 4096

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
_TIME_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def digest(*values: Column) -> Column:
    """Compute a 16-byte hash that, unlike Spark's built-ins, depends on which values are null."""
    parts = [part for value in values for part in (value, value.isNull())]
    hex_hashes = (
        lpad(F.hex(xxhash64(lit(seed), *parts)), 16, "0") for seed in range(2)
    )
    return unhex(concat(*hex_hashes))


def pack_with_key(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Return ``(key, row)`` for each row, plus ``extra_cols`` computed from its columns."""
    return df.select(
        digest(*map(_to_hashable, df.schema)).alias("key"),
        struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return ``(key, row, n_rows)`` per distinct row. Duplicates are counted before the shuffle."""
    return (
        pack_with_key(df)
        .groupBy("key")
        .agg(first("row").alias("row"), count("*").alias("n_rows"))
    )


def unpack(packed: DataFrame, **extra_cols: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``extra_cols``, replacing columns of the same name."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    # Use a separate select, or Spark could resolve the expressions' inputs to the row's columns.
    computed = packed.select(
        "row", *(value.alias(name) for name, value in extra_cols.items())
    )
    cols = {name: col("row")[name] for name in names} | {
        name: col(name) for name in extra_cols
    }
    return computed.select(*(value.alias(name) for name, value in cols.items()))


def replicate_rows(df: DataFrame, count_col: str, max_copies: int) -> DataFrame:
    """Repeat each row ``count_col`` times, adding a zero-based ``copy`` index.

    ``max_copies`` is an upper bound on the counts. When it is large, the copies of one ``key`` are
    distributed across multiple tasks.
    """
    n_copies = col(count_col)
    run_starts = sequence(lit(0), n_copies - 1, lit(COPIES_PER_RUN))
    runs = df.filter(n_copies > 0).withColumn("copy", explode(run_starts))
    if max_copies > COPIES_PER_RUN:
        runs = repartition_for_fan_out(runs, ["key", "copy"])
    run_end = least(col("copy") + COPIES_PER_RUN, n_copies) - 1
    return runs.withColumn("copy", explode(sequence("copy", run_end)))


def _to_hashable(field: StructField) -> Column:
    # Spark's hash functions reject maps and skip nulls inside arrays and structs.
    value = column_named(field.name)
    return (
        to_json(value, _TIME_FORMAT_OPTIONS)
        if isinstance(field.dataType, _NESTED_TYPES)
        else value
    )
