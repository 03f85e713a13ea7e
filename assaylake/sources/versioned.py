"""A versioned Parquet table with time travel.

Each write goes to a new directory under ``data/`` and becomes visible when a single-line JSON
commit record is published under ``history/``. Uncommitted writes are never visible to readers.
Concurrent writers are not supported.
"""

import json
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_micros
from pyspark.sql.types import StructType

from assaylake import filesystem
from assaylake.operators.joins import equi_join, lookup_join
from assaylake.scratch import unique_name
from assaylake.sources.datasets import empty_dataframe, save_parquet
from assaylake.sources.names import get_table_location, set_table_location

# Optional tombstone flag in a merge's input: true for keys to delete.
DELETED_COLUMN = "_deleted"

# Flag added by ``read_marked``: true for rows written by the version being read.
WRITTEN_COLUMN = "_written"

_HISTORY_SCHEMA = (
    "version_no bigint, operation string, n_rows bigint, committed_micros bigint, "
    "restored_from bigint"
)
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}

RowFilter = Callable[[DataFrame], DataFrame]


class UnknownVersionError(LookupError):
    """The requested version is not in the table's history."""


@dataclass(frozen=True)
class Layout:
    """Files range-partitioned by ``files_by``, with small Parquet pages sorted by ``rows_by``.

    Parquet min/max statistics then enable data skipping for filters on either column.
    """

    files_by: str
    rows_by: str

    def arrange(self, df: DataFrame) -> DataFrame:
        repartitioned_df = df.repartitionByRange(self.files_by, self.rows_by)
        return repartitioned_df.sortWithinPartitions(self.rows_by)


@dataclass(frozen=True)
class Version:
    """Commit metadata: a base snapshot directory and later patch directories, oldest first.

    For tables with a catalog ``name``, each merged version is also materialised in ``folded``.
    ``source`` is the ``identity`` of the upstream table version this one was derived from.
    """

    version_no: int
    operation: str
    n_rows: int
    written: str
    schema: dict
    snapshot: str
    snapshot_rows: int
    keys: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    patch_rows: int = 0
    committed_micros: int = 0
    name: str | None = None
    folded: str | None = None
    folded_rows: int = 0
    source: dict | None = None
    restored_from: int | None = None

    @property
    def identity(self) -> dict:
        """An identifier for this version that is unique across tables."""
        return {"version_no": self.version_no, "written": self.written}

    @property
    def whole(self) -> str | None:
        """The directory where this version is fully materialised, if any."""
        return self.folded if self.patches else self.snapshot


class VersionedTable:
    """A merge-on-read table stored at ``root``. Versions are numbered from 0.

    A merge writes only its changes, as a patch that readers apply. Existing patches are compacted
    into a new snapshot once they exceed half the snapshot's row count; until then, they are
    compacted into a single patch whenever there are ``max_patches`` of them.

    The catalog table ``name`` is updated on every write, even when the table is opened by path.
    Catalog readers cannot apply patches, so each merge into a named table also rewrites it in full.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_patches: int = 64,
        *,
        layout: Layout | None = None,
        name: str | None = None,
    ):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self._max_patches = max_patches
        self._layout = layout
        self._name = name

    def n_versions(self) -> int:
        return filesystem.count_files(self.spark, f"{self.root}/history", "*.json")

    def version(self, version_no: int | None = None) -> Version:
        """Return a version's metadata (latest by default), or raise ``UnknownVersionError``."""
        version_no = max(self.n_versions() - 1, 0) if version_no is None else version_no
        commit_path = self._record_path(version_no)
        if not filesystem.exists(self.spark, commit_path):
            raise UnknownVersionError(f"{self.root} has no version {version_no}")
        return Version(**json.loads(filesystem.read_text(self.spark, commit_path)))

    def history(self) -> DataFrame:
        """Return one row per version, latest first. For a merge, ``n_rows`` counts the changes."""
        n_versions = self.n_versions()
        reader = self.spark.read.schema(_HISTORY_SCHEMA).option(
            "pathGlobFilter", "*.json"
        )
        history_dir = f"{self.root}/history"
        commits_df = (
            reader.json(history_dir)
            if n_versions
            else empty_dataframe(self.spark, _HISTORY_SCHEMA)
        )
        return commits_df.select(
            "version_no",
            "operation",
            "n_rows",
            (col("version_no") == n_versions - 1).alias("is_current"),
            timestamp_micros("committed_micros").alias("committed_at"),
            "restored_from",
        ).orderBy(desc("version_no"))

    def read(
        self, version_no: int | None = None, keep: RowFilter = lambda df: df
    ) -> DataFrame:
        """Read a version (latest by default). The result is isolated from later writes.

        ``keep`` filters rows, for example with a semi join. It runs before patches are applied,
        so excluded rows are never shuffled.
        """
        return self.read_marked(version_no, keep).drop(WRITTEN_COLUMN)

    def read_marked(
        self, version_no: int | None = None, keep: RowFilter = lambda df: df
    ) -> DataFrame:
        """Like ``read``, but include the ``WRITTEN_COLUMN`` flag."""
        return self._read(self.version(version_no), keep)

    def _read(self, version: Version, keep: RowFilter = lambda df: df) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        keys = version.keys
        snapshot_df = keep(
            self.spark.read.schema(schema).parquet(self.folder(version.snapshot))
        )
        if not version.patches:
            return snapshot_df.withColumn(
                WRITTEN_COLUMN, lit(version.operation != "merge")
            )

        patches_df = self._read_patches(version, version.patches)
        changed_keys_df = patches_df.select(*keys)
        n_changed = version.patch_rows
        unchanged_df = lookup_join(
            snapshot_df,
            changed_keys_df,
            keys,
            "left_anti",
            null_safe=True,
            lookup_rows=n_changed,
        )
        upserts_df = keep(patches_df.filter(~col(DELETED_COLUMN)))
        if len(version.patches) > 1:
            upserts_df = _drop_superseded_rows(upserts_df, patches_df, keys)
        is_written = (col("_version") == version.version_no).alias(WRITTEN_COLUMN)
        return unchanged_df.withColumn(WRITTEN_COLUMN, lit(False)).unionByName(
            upserts_df.select(*schema.names, is_written)
        )

    def changes(self, version_no: int) -> DataFrame:
        """Return the rows written by a version, including ``DELETED_COLUMN`` for a merge."""
        version = self.version(version_no)
        if version.operation != "merge":
            return self.read(version_no)
        return self._read_patches(version, [version.written]).drop("_version")

    def retired_folders(self, keep_versions: int) -> list[str]:
        """Return directories referenced only by versions older than the latest ``keep_versions``.

        The table never deletes them. Doing so frees storage but makes those versions unreadable.
        """
        if keep_versions < 1:
            raise ValueError("the newest version must be kept")
        dirs_per_version = [
            {version.snapshot, version.written, version.folded, *version.patches}
            - {None}
            for version in map(self.version, range(self.n_versions()))
        ]
        expired_dirs = (
            set()
            .union(*dirs_per_version[:-keep_versions])
            .difference(*dirs_per_version[-keep_versions:])
        )
        return sorted(map(self.folder, expired_dirs))

    def folder(self, name: str) -> str:
        return f"{self.root}/data/{name}"

    def overwrite(self, df: DataFrame, source: Version | None = None) -> Version:
        dir_name, n_rows = self._write(df)
        version_no = self.n_versions()
        version = Version(
            version_no=version_no,
            operation="overwrite",
            n_rows=n_rows,
            written=dir_name,
            schema=df.schema.jsonValue(),
            snapshot=dir_name,
            snapshot_rows=n_rows,
            name=self._name
            or (self.version(version_no - 1).name if version_no else None),
            source=source and source.identity,
        )
        return self._commit(version)

    def merge(
        self, changes_df: DataFrame, keys: Sequence[str], source: Version | None = None
    ) -> Version:
        """Upsert or delete rows by key.

        ``changes_df`` must have one row per key, which replaces or deletes all existing rows with
        that key. Key matching is null-safe.
        """
        previous = self.version()
        if previous.patches and previous.keys != list(keys):
            raise ValueError(
                f"{self.root} is merged by {previous.keys}, not by {list(keys)}"
            )
        table_schema = StructType.fromJson(previous.schema)
        if (
            changes_df.select(*table_schema.names).schema.simpleString()
            != table_schema.simpleString()
        ):
            raise ValueError(
                f"the changes do not have the types of {table_schema.simpleString()}"
            )

        previous = self._compacted(previous)
        version_no = previous.version_no + 1
        is_deleted = (
            col(DELETED_COLUMN)
            if DELETED_COLUMN in changes_df.columns
            else lit(False).alias(DELETED_COLUMN)
        )
        dir_name, n_rows = self._write(
            changes_df.select(
                *table_schema.names, is_deleted, lit(version_no).alias("_version")
            )
        )
        version = replace(
            previous,
            version_no=version_no,
            operation="merge",
            n_rows=n_rows,
            written=dir_name,
            keys=list(keys),
            patches=[*previous.patches, dir_name] if n_rows else previous.patches,
            patch_rows=previous.patch_rows + n_rows,
            name=self._name or previous.name,
            source=source and source.identity,
        )
        return self._commit(self._folded(version) if version.name else version)

    def restore(self, version_no: int) -> Version:
        """Restore an earlier version as a new commit. Restoring an overwrite copies no data."""
        current = self.version()
        target = self._as_snapshot(self.version(version_no))
        version = replace(
            target,
            version_no=current.version_no + 1,
            operation="restore",
            n_rows=target.snapshot_rows,
            written=target.snapshot,
            name=self._name or current.name,
            restored_from=version_no,
        )
        return self._commit(version)

    def show(self, version: Version, name: str) -> None:
        """Point the catalog table ``name`` at a fully materialised version (``version.whole``)."""
        schema = StructType.fromJson(version.schema).toNullable()
        set_table_location(self.spark, name, self.folder(version.whole), schema)

    def _folded(self, version: Version) -> Version:
        if version.whole:
            return version
        dir_name, n_rows = self._write(self._read(version).drop(WRITTEN_COLUMN))
        return replace(version, folded=dir_name, folded_rows=n_rows)

    def _as_snapshot(self, version: Version) -> Version:
        if not version.patches:
            return version
        materialised = self._folded(version)
        rebased = replace(
            materialised,
            snapshot=materialised.folded,
            snapshot_rows=materialised.folded_rows,
        )
        return replace(rebased, patches=[], patch_rows=0, folded=None, folded_rows=0)

    def _compacted(self, version: Version) -> Version:
        if version.folded or 2 * version.patch_rows > version.snapshot_rows:
            return self._as_snapshot(version)
        if len(version.patches) < self._max_patches:
            return version
        patches_df = self._read_patches(version, version.patches)
        dir_name, n_rows = self._write(
            _drop_superseded_rows(patches_df, patches_df, version.keys)
        )
        return replace(version, patches=[dir_name], patch_rows=n_rows)

    def _read_patches(self, version: Version, dir_names: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        schema.add(DELETED_COLUMN, "boolean").add("_version", "integer")
        return self.spark.read.schema(schema).parquet(*map(self.folder, dir_names))

    def _write(self, df: DataFrame) -> tuple[str, int]:
        dir_name = unique_name("part")
        if not self._layout:
            return dir_name, save_parquet(df, self.folder(dir_name)).n_rows
        clustered_df = self._layout.arrange(df)
        return (
            dir_name,
            save_parquet(
                clustered_df, self.folder(dir_name), _SMALL_PAGE_OPTIONS
            ).n_rows,
        )

    def _commit(self, version: Version) -> Version:
        commit_micros = time.time_ns() // 1000
        if version.version_no:
            commit_micros = max(
                commit_micros, self.version(version.version_no - 1).committed_micros
            )
        version = replace(version, committed_micros=commit_micros)
        commit_json = json.dumps(asdict(version))
        filesystem.publish_text(
            self.spark, self._record_path(version.version_no), commit_json
        )
        name = version.name
        if (
            self._name
            or name
            and get_table_location(self.spark, name).startswith(self.folder(""))
        ):
            self.show(version, name)
        return version

    def _record_path(self, version_no: int) -> str:
        return f"{self.root}/history/{version_no:010d}.json"


def _drop_superseded_rows(
    df: DataFrame, patches_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    latest_versions_df = patches_df.groupBy(*keys).agg(
        F.max("_version").alias("_version")
    )
    return equi_join(
        df, latest_versions_df, latest_versions_df.columns, "left_semi", null_safe=True
    )
