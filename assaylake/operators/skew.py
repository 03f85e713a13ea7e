"""Detect data skew: hot keys with too many rows for a single task.

Joins, windows and group totals each have a default path and a skew path that splits hot keys.
``HotKeys`` determines which rows need the skew path.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    log,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from assaylake.scratch import Staged

HOT_KEY_SETTING = "spark.assaylake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

TASK_ROWS_SETTING = "spark.assaylake.taskRows"
DEFAULT_TASK_ROWS = 500_000

MAX_LISTED_KEYS = 10_000
MAX_TASKS = 20_000

_HASH_BUCKETS = 2**19
_PROBES_PER_HOT_KEY = 200
_SPLIT_BASE = 8.0

_BYPASS_MERGE_THRESHOLD_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
_DEFAULT_BYPASS_MERGE_THRESHOLD = 200
# Approximate memory cost of grouping and then sorting a row, relative to just buffering it.
_GROUPING_COST = 4


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot in this session."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def task_rows(spark: SparkSession) -> int:
    """Return the session's target row count per sort or aggregation task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def compute_task_count(
    spark: SparkSession, n_rows: float, n_senders: float = math.inf
) -> int:
    """Return the task count for ``n_rows``: 1, or a multiple of the core count up to ``MAX_TASKS``.

    Above the shuffle bypass merge threshold, map tasks buffer their rows instead of streaming them.
    If the ``n_senders`` map tasks are so few that buffering would make them the largest tasks, the
    count is capped at that threshold.
    """
    n_tasks = n_rows / task_rows(spark)
    cores = spark.sparkContext.defaultParallelism
    target_tasks = (
        min(math.ceil(n_tasks / cores) * cores, MAX_TASKS) if n_tasks > 1 else 1
    )
    bypass_threshold = int(
        spark.conf.get(
            _BYPASS_MERGE_THRESHOLD_SETTING, str(_DEFAULT_BYPASS_MERGE_THRESHOLD)
        )
    )
    return (
        min(target_tasks, bypass_threshold)
        if n_senders * _GROUPING_COST < bypass_threshold
        else target_tasks
    )


class HotKeys:
    """The values of ``keys`` whose row count exceeds ``get_hot_key_threshold``. Falsy if empty.

    Both execution paths give exact results, so an estimate is sufficient and hash collisions are
    harmless. The estimate is computed lazily with one scan of the key columns. The scan is skipped
    if ``max_rows``, a known upper bound on the row count, rules out any hot key.

    Up to ``MAX_LISTED_KEYS`` keys are inlined in the query plan. Beyond that, keys are hashed into
    a lookup table with a fixed number of buckets and joined to the rows; no hot key is dropped.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], max_rows: float = math.inf
    ):
        self._rows_per_task = get_hot_key_threshold(rows.sparkSession)
        self._rows = rows
        self._keys = keys
        self._max_rows = max_rows

    def __bool__(self) -> bool:
        return bool(self._listed)

    @property
    def are_listed(self) -> bool:
        """Whether there are at most ``MAX_LISTED_KEYS`` hot keys."""
        return len(self._listed) <= MAX_LISTED_KEYS

    @property
    def n_rows(self) -> float:
        """Estimated row count across all keys; 0 if there are too few rows for a hot key."""
        return sum(key.size for key in self._largest if key.fingerprint is None)

    @property
    def n_partitions(self) -> float:
        """Estimated number of input partitions; infinite if ``n_rows`` is 0."""
        return max((key.last_partition + 1 for key in self._largest), default=math.inf)

    def with_splits(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each key's split count as column ``name``: 1, or a power of 8 based on its size.

        Works on any DataFrame that has the key columns.
        """
        if not self.are_listed:
            buckets = broadcast(
                self._table.rows.select("_cell", col("splits").alias(name))
            )
            joined = rows.join(
                buckets, _hash_bucket(self._fingerprint) == col("_cell"), "left"
            )
            return joined.withColumn(name, coalesce(name, lit(1))).drop("_cell")
        keys_by_splits = defaultdict(list)
        for key in self._listed:
            keys_by_splits[key.splits].append(key.fingerprint)
        cases = [
            when(self._fingerprint.isin(keys), splits)
            for splits, keys in keys_by_splits.items()
        ]
        return rows.withColumn(name, coalesce(*cases, lit(1)))

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into two DataFrames: rows with regular keys and rows with hot keys."""
        tagged = self.with_splits(rows, "_splits")
        is_hot = col("_splits") > 1
        return tagged.filter(~is_hot).drop("_splits"), tagged.filter(is_hot).drop(
            "_splits"
        )

    def n_tasks(self) -> int:
        """Return the total number of tasks to distribute the hot keys across."""
        if self.are_listed:
            n_rows = sum(key.size for key in self._listed)
        else:
            n_rows = self._table.stats["size"]
        cores = self._rows.sparkSession.sparkContext.defaultParallelism
        return min(max(math.ceil(n_rows / self._rows_per_task), cores), MAX_TASKS)

    @cached_property
    def _fingerprint(self) -> Column:
        # Cast to the source key types, since equal numbers of different widths hash differently.
        typed_keys = [
            col(key).try_cast(self._rows.schema[key].dataType) for key in self._keys
        ]
        return xxhash64(lit(0), *typed_keys)

    @cached_property
    def _listed(self) -> list[Row]:
        return [key for key in self._largest if key.fingerprint is not None]

    @cached_property
    def _largest(self) -> list[Row]:
        if self._max_rows <= self._rows_per_task:
            return []
        return self._estimates().orderBy(desc("size")).take(MAX_LISTED_KEYS + 2)

    @cached_property
    def _table(self) -> Staged:
        hot_keys = self._estimates().filter(col("fingerprint").isNotNull())
        by_bucket = hot_keys.groupBy(_hash_bucket(col("fingerprint")).alias("_cell"))
        buckets = by_bucket.agg(
            F.max("splits").alias("splits"), F.sum("size").alias("size")
        )
        return Staged(buckets, size=F.sum("size"))

    def _estimates(self) -> DataFrame:
        """Estimate ``(fingerprint, size, last_partition, splits)`` per hot key from a sample.

        The row with a null fingerprint is the grand total.
        """
        fraction = min(1.0, _PROBES_PER_HOT_KEY / self._rows_per_task)
        sampled_keys = self._rows.select(*self._keys).sample(fraction, seed=0)
        fingerprints = sampled_keys.select(
            self._fingerprint.alias("fingerprint"),
            spark_partition_id().alias("partition"),
        )
        sizes = fingerprints.rollup("fingerprint").agg(
            (count("*") / fraction).alias("size"),
            F.max("partition").alias("last_partition"),
        )
        exponent = ceil(log(_SPLIT_BASE, col("size") / self._rows_per_task))
        splits = least(F.pow(_SPLIT_BASE, exponent), lit(MAX_TASKS)).cast("int")
        return sizes.filter(col("size") > self._rows_per_task).withColumn(
            "splits", splits
        )


def _hash_bucket(fingerprint: Column) -> Column:
    return pmod(fingerprint, lit(_HASH_BUCKETS))
