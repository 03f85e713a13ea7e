"""Build the Gold table in full, or refresh it incrementally from Silver changes."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from assaylake.functions.activities import is_measured_as
from assaylake.operators.gold import (
    select_gold_measurements,
    build_gold_summary,
    summarise_pairs,
)
from assaylake.operators.joins import (
    build_pushdown_filter,
    equi_join,
    lookup_join,
    needs_full_shuffle,
)
from assaylake.operators.quality import check_gold
from assaylake.operators.records import label
from assaylake.schemas import PAIR_KEYS
from assaylake.scratch import Staged
from assaylake.sources.catalog import NamedTable
from assaylake.sources.versioned import (
    DELETED_COLUMN,
    Layout,
    RowFilter,
    Version,
    VersionedTable,
)

log = logging.getLogger(__name__)

# An incremental refresh looks up Silver rows by activity, then by those activities' assays.
SILVER_LAYOUT = Layout(files_by="assay_id", rows_by="activity_id")


@dataclass(frozen=True)
class GoldResult:
    """The Gold table, read back from the catalog, and its ``check_gold`` result row."""

    rows: DataFrame
    checks: Row

    @property
    def is_sound(self) -> bool:
        checks = self.checks
        return (
            checks.pairs_unique
            and not checks.invalid_counts
            and not checks.invalid_averages
        )


def publish_gold(
    silver: DataFrame,
    labelled: NamedTable,
    gold: NamedTable,
    list_molecules: bool = True,
) -> GoldResult:
    """Save labelled Silver, build and save Gold from that table, and validate the saved result.

    Gold rows that fail validation are reported but not removed.
    """
    source_version = labelled.overwrite(label(silver))
    gold.overwrite(build_gold_summary(labelled.read(), list_molecules), source_version)
    saved = gold.read()
    result = GoldResult(saved, check_gold(saved).first())
    level = logging.INFO if result.is_sound else logging.WARNING
    log.log(level, "checks on %s: %s", gold.name, result.checks.asDict())
    return result


def refresh_gold(silver: VersionedTable, gold: VersionedTable) -> DataFrame:
    """Refresh ``gold`` to the latest version of ``silver``, preserving its columns, and return it.

    Each Gold version records its source Silver table and version, which makes the refresh
    resumable and idempotent. For a merge on ``activity_id``, only the affected pairs are
    recomputed. Gold is rebuilt in full after an overwrite, or if it was built from a
    different source.
    """
    latest_version = silver.version()
    last_processed = -1
    if gold.n_versions():
        source = gold.version().source
        last_processed = min(
            source["version_no"] if source else 0, latest_version.version_no
        )
        if source != silver.version(last_processed).identity:
            _rebuild_gold(silver, gold, latest_version)
            return gold.read()
    for version in map(
        silver.version, range(last_processed + 1, latest_version.version_no + 1)
    ):
        is_activity_merge = version.operation == "merge" and version.keys == [
            "activity_id"
        ]
        (_refresh_changed_pairs if is_activity_merge else _rebuild_gold)(
            silver, gold, version
        )
    return gold.read()


def _summarise_with_gold_schema(
    gold: VersionedTable, measurements: DataFrame
) -> DataFrame:
    if not gold.n_versions():
        return summarise_pairs(measurements)
    columns = [field["name"] for field in gold.version().schema["fields"]]
    return summarise_pairs(measurements, "molecule_ids" in columns).select(*columns)


def _rebuild_gold(
    silver: VersionedTable, gold: VersionedTable, version: Version
) -> None:
    measurements = select_gold_measurements(silver.read(version.version_no))
    gold.overwrite(_summarise_with_gold_schema(gold, measurements), version)


def _refresh_changed_pairs(
    silver: VersionedTable, gold: VersionedTable, version: Version
) -> None:
    """Recompute the Gold pairs affected by a Silver merge.

    Small merges look up Silver rows by activity, then by pair. For large merges each lookup would
    shuffle all measurements, so the measurements are scanned and joined to the changes only once.
    """
    version_no = version.version_no
    changes = silver.changes(version_no)
    changed_ids = changes.select("activity_id")
    if needs_full_shuffle(changed_ids, version.n_rows):
        previous = silver.read(version_no - 1, lambda df: df.filter(is_measured_as()))
        with Staged(_diff_measurements(previous, changes)) as diff:
            changed, current = diff.rows.filter("is_changed"), diff.rows.filter(
                "is_current"
            )
            _recompute_pairs(
                gold, version, changed, lambda pairs: _build_row_filter(pairs)(current)
            )
    else:
        replaced = _read_matching_measurements(changed_ids, silver, version_no - 1)
        changed = replaced.select(*PAIR_KEYS).unionByName(
            select_gold_measurements(changes).select(*PAIR_KEYS)
        )
        _recompute_pairs(
            gold,
            version,
            changed,
            lambda pairs: _read_matching_measurements(pairs, silver, version_no),
        )


def _diff_measurements(previous: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the measurements from before and after a merge.

    ``is_changed`` flags removed or added rows, and ``is_current`` flags rows present after the merge.
    """
    changed_ids = changes.select("activity_id", lit(True).alias("is_changed"))
    old = lookup_join(
        select_gold_measurements(previous),
        changed_ids,
        ["activity_id"],
        "left",
        null_safe=True,
    )
    old = old.fillna({"is_changed": False}).withColumn("is_current", ~col("is_changed"))
    new = changes.filter(is_measured_as()).withColumns(
        {"is_changed": lit(True), "is_current": ~col(DELETED_COLUMN)}
    )
    return old.unionByName(new.select(*old.columns)).drop("activity_id")


def _recompute_pairs(
    gold: VersionedTable,
    version: Version,
    changed: DataFrame,
    get_measurements: Callable[[DataFrame], DataFrame],
) -> None:
    """Re-aggregate the pairs in ``changed`` using ``get_measurements`` and merge them into Gold.

    Deltas cannot be applied: neither a distinct count nor a sum containing NaN is reversible.
    """
    with Staged(changed.select(*PAIR_KEYS).distinct()) as affected_pairs:
        recomputed = _summarise_with_gold_schema(
            gold, get_measurements(affected_pairs.rows)
        )
        updates = equi_join(
            affected_pairs.rows,
            recomputed.hint("merge"),
            PAIR_KEYS,
            "left",
            null_safe=True,
        )
        is_deleted = col("count_distinct_mol_id").isNull()
        gold.merge(updates.withColumn(DELETED_COLUMN, is_deleted), PAIR_KEYS, version)
    log.info(
        "Silver version %d changed %d pairs of Gold",
        version.version_no,
        affected_pairs.n_rows,
    )


def _read_matching_measurements(
    keys_df: DataFrame, silver: VersionedTable, version_no: int
) -> DataFrame:
    """Read the rows of a Silver version that qualify for Gold and match a row of ``keys_df``."""
    row_filter = _build_row_filter(keys_df)
    return silver.read(version_no, lambda df: row_filter(df.filter(is_measured_as())))


def _build_row_filter(keys_df: DataFrame) -> RowFilter:
    pushdown_filter = build_pushdown_filter(keys_df, keys_df.columns[0])

    def filter_rows(df: DataFrame) -> DataFrame:
        return lookup_join(
            df.filter(pushdown_filter),
            keys_df,
            keys_df.columns,
            "left_semi",
            null_safe=True,
        )

    return filter_rows
