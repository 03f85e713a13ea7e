"""Shuffle a table into equal-sized shards in two passes.

The first pass uses a seeded hash to partition rows into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random
permutation of the table (Rao, "Generation of random permutations of given number of elements",
1961), which is split into equal contiguous shards. No shard ever has to fit in one task.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from assaylake.functions.names import column_named
from assaylake.llm.randomness import fisher_yates
from assaylake.llm.rows import (
    deduplicate_with_counts,
    pack_with_key,
    replicate_rows,
    unpack,
)
from assaylake.operators.ordered import GroupWindows, apply_group_windows
from assaylake.operators.skew import MAX_TASKS, HotKeys
from assaylake.scratch import Staged

BUCKET_BYTES = 16 * 2**20

_MIN_BUCKETS = 64
_BYTES_PER_ROW = 64


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` in ``[0, n_shards)`` and a consecutive 0-based ``slot`` in it.

    Shard row counts differ by at most one; with fewer rows than shards, some are empty. The order
    depends only on the data and the arguments, not on files, partitioning or the cluster.

    Any schema is supported, and nulls are treated as ordinary values. Duplicate rows are preserved
    and shuffled independently, which costs an extra shuffle to number them. A row larger than
    ``bucket_bytes`` just makes its bucket larger.
    """
    if n_shards < 1 or bucket_bytes < 1:
        raise ValueError("n_shards and bucket_bytes must be at least 1")
    sizes_by_key = pack_with_key(df, size=_estimate_row_bytes(df)).groupBy("key")
    key_stats = Staged(
        sizes_by_key.agg(count("*").alias("n_rows"), F.sum("size").alias("size")),
        total=F.sum("n_rows"),
        most=F.max("n_rows"),
        size=F.sum("size"),
    )
    n_rows, max_copies, n_bytes = (
        key_stats.stats[name] or 0 for name in ("total", "most", "size")
    )
    n_buckets = max(_MIN_BUCKETS, math.ceil(n_bytes / bucket_bytes))

    def assign_buckets(counted: DataFrame) -> DataFrame:
        bucket = pmod(xxhash64(lit(seed), "key", "copy"), lit(n_buckets)).cast("int")
        return (
            replicate_rows(counted, "n_rows", max_copies)
            .withColumn("bucket", bucket)
            .drop("n_rows")
        )

    def shuffle_bucket(bucket: pa.Table, bounds: pa.Table) -> pa.Table:
        (bucket_id,), (end,) = bounds["bucket"].to_pylist(), bounds["end"].to_pylist()
        # Input order is nondeterministic, so sort first to make the shuffle reproducible.
        by_key = pc.sort_indices(bucket, [("key", "ascending"), ("copy", "ascending")])
        shuffled = bucket["row"].take(
            by_key.take(fisher_yates(len(bucket), seed, bucket_id))
        )
        positions = np.arange(end - len(bucket), end)
        shards = positions * n_shards // n_rows
        slots = positions - (shards * n_rows + n_shards - 1) // n_shards
        return pa.table(
            {"row": shuffled, "slot": slots, "shard": shards.astype(np.int32)}
        )

    unit_count = lit(1).cast("long")
    records = assign_buckets(
        deduplicate_with_counts(df)
        if max_copies > 1
        else pack_with_key(df, n_rows=unit_count)
    )
    bucket_ends = _compute_bucket_ends(assign_buckets(key_stats.rows), n_buckets)
    schema = StructType().add("row", records.schema["row"].dataType)
    buckets = _distribute_round_robin(records, n_bytes // bucket_bytes).cogroup(
        _distribute_round_robin(bucket_ends, n_bytes // bucket_bytes)
    )
    sharded = buckets.applyInArrow(
        shuffle_bucket, schema.add("slot", "long").add("shard", "integer")
    )
    return unpack(sharded, slot=col("slot"), shard=col("shard"))


def save_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new ``path`` and read it back.

    Rows within each file are sorted by slot.
    """
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def _distribute_round_robin(bucketed: DataFrame, n_full_buckets: int) -> GroupedData:
    """Assign buckets to tasks round-robin, since hash partitioning would skew the load."""
    default_partitions = int(
        bucketed.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = max(default_partitions, min(n_full_buckets + 1, MAX_TASKS))
    return bucketed.repartitionById(n_tasks, "bucket").groupBy("bucket")


def _estimate_row_bytes(df: DataFrame) -> Column:
    lengths = (octet_length(column_named(name).cast("string")) for name in df.columns)
    return sum(
        (coalesce(length, lit(0)).cast("long") for length in lengths), _BYTES_PER_ROW
    )


def _compute_bucket_ends(bucketed: DataFrame, n_buckets: int) -> DataFrame:
    """Return the exclusive ``end`` offset (cumulative row count) of each ``bucket``."""

    def add_running_total(counts: DataFrame, windows: GroupWindows) -> DataFrame:
        return windows.running_sum(counts, col("count"), "end")

    counts = bucketed.groupBy("bucket").count()
    return apply_group_windows(
        counts, [], ["bucket"], add_running_total, HotKeys(counts, [], n_buckets)
    )
