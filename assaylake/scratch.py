"""Scratch space for intermediate results on the cluster's shared storage.

A staged result is a Parquet table under ``spark.checkpoint.dir``. It truncates lineage, survives
executor loss, and gives the optimiser accurate size statistics for downstream joins.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from assaylake import filesystem
from assaylake.sources.datasets import save_parquet, save_partitioned_without_shuffle

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file://{_create_temp_folder()}"


@cache
def _create_temp_folder() -> str:
    """Create a temporary folder that is deleted when the process exits."""
    folder = tempfile.mkdtemp(prefix="assaylake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def unique_name(prefix: str) -> str:
    """Generate a folder or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    parent = _scope_folder.get() or f"{shared_folder(spark)}/assaylake"
    return f"{parent}/{unique_name(prefix)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Stage the block's intermediate results in a new folder that is deleted on exit.

    Operators return DataFrames that read staged tables, so save or collect them inside the block.
    """
    folder = new_folder(spark, "run")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _delete_scratch_folder(spark, folder)


def _delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    fs, path = filesystem.resolve(spark, folder)
    fs.delete(path, True)


class Staged:
    """Materialize ``rows`` to a new scratch folder and read them back.

    ``metrics`` are aggregates computed during the write and exposed in ``stats``, alongside
    ``n_rows``. When used as a context manager, it deletes the folder on exit.

    ``split_by`` is a low-cardinality partition column. Filters on it use partition pruning.
    """

    def __init__(self, rows: DataFrame, split_by: str | None = None, **metrics: Column):
        self._spark = rows.sparkSession
        self._folder = new_folder(self._spark, "staged")
        if split_by:
            result = save_partitioned_without_shuffle(
                rows, self._folder, split_by, **metrics
            )
        else:
            result = save_parquet(rows, self._folder, **metrics)
        self.rows = result.rows
        self.stats = result.stats
        self.n_rows = result.n_rows

    def discard(self) -> None:
        """Delete this object's scratch folder. ``rows`` cannot be read afterwards."""
        _delete_scratch_folder(self._spark, self._folder)

    def __enter__(self) -> "Staged":
        return self

    def __exit__(self, *_) -> None:
        self.discard()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores.

    Waits for all actions to finish before raising the first exception, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
