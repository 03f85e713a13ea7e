"""Deterministic previews and samples, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    count,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from assaylake.operators.joins import equi_join, lookup_join
from assaylake.operators.ordered import top_n_per_group
from assaylake.scratch import Staged

_BUCKETS_PER_GROUP = 2048


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows ordered by all columns, nulls last."""
    return df.orderBy(*(asc_nulls_last(name) for name in df.columns)).limit(n)


def sample_per_group(df: DataFrame, key: str, n: int = 10, seed: int = 0) -> DataFrame:
    """Sample ``n`` rows per value of ``key``, uniformly and without replacement.

    Adds ``sample_no`` and the group size, ``n_group_rows``. Duplicate rows hash identically, so
    they must be counted to keep the sample unbiased. To avoid a full shuffle, rows are hashed into
    buckets: one scan samples buckets weighted by size, and a second samples within those buckets.
    """
    bucket_keys = [key, "_bucket"]
    bucketed = df.withColumn(
        "_bucket", _row_hash(df.columns, seed) % _BUCKETS_PER_GROUP
    )

    group_size = F.sum("_copies").over(Window.partitionBy(key))
    bucket_sizes = _count_duplicates(bucketed.select(*bucket_keys)).withColumn(
        "n_group_rows", group_size
    )
    sampled_buckets = Staged(
        _sample_without_replacement(bucket_sizes, [key], n, seed, "sample_no")
    ).rows

    candidates = lookup_join(
        bucketed, sampled_buckets, bucket_keys, "left_semi", null_safe=True
    )
    sampled = _sample_without_replacement(
        _count_duplicates(candidates), bucket_keys, n, seed, "_turn"
    ).drop("_copy")
    bucket_draws = sampled_buckets.withColumnRenamed("_copy", "_turn")
    return equi_join(
        sampled, bucket_draws, [*bucket_keys, "_turn"], null_safe=True
    ).drop("_bucket", "_turn")


def _count_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows, adding the occurrence count as ``_copies`` and the JSON as ``_text``."""
    # Group floats as strings because Spark normalizes -0.0 to 0.0 in grouping keys.
    float_types = {
        name: dtype for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    return (
        df.withColumns({name: col(name).cast("string") for name in float_types})
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumns(
            {name: col(name).cast(dtype) for name, dtype in float_types.items()}
        )
        .withColumn("_text", to_json(struct(*df.columns), {"timeZone": "UTC"}))
    )


def _sample_without_replacement(
    counts: DataFrame, keys: Sequence[str], n: int, seed: int, rank_col: str
) -> DataFrame:
    """Sample ``n`` row copies per group, ranked in ``rank_col``; ``_copy`` indexes a row's copies.

    Each copy is assigned an exponential arrival time, and the earliest are selected. A row's times
    are generated in ascending order, so only the first ``n`` copies of the ``n`` earliest rows
    are needed.
    """
    n_copies = col("_copies")

    def interarrival_time(copy_index: Column) -> Column:
        # Cast to bigint: hashes depend on integer width, and both rankings need the same first time.
        hash_bits = xxhash64(lit(seed), "_text", copy_index.cast("bigint"))
        uniform = (shiftrightunsigned(hash_bits, 11) + 0.5) / 2**53
        return -log(uniform) / (n_copies - copy_index + 1)

    top_rows = top_n_per_group(
        counts, keys, [interarrival_time(lit(1)), "_text"], n, rank_col
    )
    exploded = top_rows.withColumn(
        "_copy", explode(_sequence_from_one(least(n_copies, lit(n))))
    )
    arrival_time = aggregate(
        _sequence_from_one(col("_copy")),
        lit(0.0),
        lambda acc, i: acc + interarrival_time(i),
    )
    sampled = top_n_per_group(exploded, keys, [arrival_time, "_text"], n, rank_col)
    return sampled.drop("_text", "_copies")


def _sequence_from_one(stop: Column) -> Column:
    return sequence(lit(1), stop)


def _row_hash(columns: Sequence[str], seed: int) -> Column:
    """Return a non-negative row hash. Null flags are included because Spark's hash skips nulls."""
    hash_inputs = [expr for name in columns for expr in (col(name), col(name).isNull())]
    return shiftrightunsigned(xxhash64(lit(seed), *hash_inputs), 1)
