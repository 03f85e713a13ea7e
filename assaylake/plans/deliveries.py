"""Delivery jobs: quarantine invalid deliveries, upsert valid ones into Silver, write snapshots."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from assaylake.operators.deliveries import (
    accepted,
    get_latest_per_activity,
    get_rejected_deliveries,
    get_state_as_of,
)
from assaylake.operators.joins import lookup_join
from assaylake.operators.ordered import first_row_per_group
from assaylake.operators.quality import reconcile_counts
from assaylake.operators.records import label
from assaylake.plans.reporting import DataQualityError, describe_rows
from assaylake.scratch import run_concurrently
from assaylake.sources.datasets import save_parquet
from assaylake.sources.versioned import WRITTEN_COLUMN, VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TriageResult:
    """The accepted and quarantined deliveries, read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame


@dataclass(frozen=True)
class UpsertResult:
    """The table version created by the upsert, and the quarantined deliveries."""

    version_no: int
    quarantined: DataFrame


def triage_deliveries(deliveries: DataFrame, output: str) -> TriageResult:
    """Deduplicate ``deliveries`` and overwrite ``accepted`` and ``quarantine`` under ``output``.

    Raises ``DataQualityError`` unless every delivery appears in exactly one of the saved tables.
    """
    deduplicated = first_row_per_group(
        accepted(deliveries), ["delivery_id"], ["fetched_at"]
    )
    valid, invalid = run_concurrently(
        deliveries.sparkSession,
        lambda: save_parquet(deduplicated, f"{output}/accepted"),
        lambda: save_parquet(
            get_rejected_deliveries(deliveries), f"{output}/quarantine"
        ),
    )
    saved_ids = valid.rows.select("delivery_id").unionByName(
        invalid.rows.select("delivery_id")
    )
    counts = reconcile_counts(deliveries, saved_ids, ["delivery_id"])
    mismatches = counts.filter((col("rows_after") != 1) | (col("rows_before") == 0))
    if n_mismatches := mismatches.count():
        raise DataQualityError(
            describe_rows(n_mismatches, "deliveries are misplaced", mismatches)
        )
    log.info("accepted %d deliveries and quarantined %d", valid.n_rows, invalid.n_rows)
    return TriageResult(valid.rows, invalid.rows)


def upsert(
    silver: VersionedTable, deliveries: DataFrame, quarantine_dir: str
) -> UpsertResult:
    """Upsert each activity's latest valid delivery into ``silver``, replacing its existing rows.

    The merge commits a single version, so an interrupted run leaves the previous version current.
    Invalid deliveries are written to a partition of ``quarantine_dir`` named after the new version.
    """
    partition_dir = f"{quarantine_dir}/version_no={silver.n_versions()}"
    invalid = save_parquet(get_rejected_deliveries(deliveries), partition_dir)
    version = silver.merge(
        label(get_latest_per_activity(accepted(deliveries))), ["activity_id"]
    )
    log.info(
        "merged %d activities and set %d deliveries aside",
        version.n_rows,
        invalid.n_rows,
    )
    return UpsertResult(version.version_no, invalid.rows)


def label_merge_actions(silver: VersionedTable, version_no: int) -> DataFrame:
    """Return a merged version's rows with a ``merge_action`` of 'kept', 'updated' or 'inserted'."""
    join_keys = ["activity_id"]
    snapshot = silver.read_marked(version_no)
    upserted = snapshot.filter(col(WRITTEN_COLUMN))
    unchanged = snapshot.filter(~col(WRITTEN_COLUMN))
    previous_ids = silver.read(version_no - 1).select(*join_keys)
    updated_ids = lookup_join(
        previous_ids, upserted.select(*join_keys), join_keys, "left_semi"
    ).distinct()
    labelled = upserted.join(
        updated_ids.withColumn("merge_action", lit("updated")), join_keys, "left"
    )
    return (
        unchanged.withColumn("merge_action", lit("kept"))
        .unionByName(labelled.fillna({"merge_action": "inserted"}))
        .drop(WRITTEN_COLUMN)
    )


def write_snapshots(
    deliveries: DataFrame, table: VersionedTable, cutoffs: Iterable[datetime | None]
) -> None:
    """Overwrite ``table`` with a snapshot as of each cutoff; ``None`` means the current state."""
    for cutoff in cutoffs:
        version = table.overwrite(get_state_as_of(deliveries, cutoff))
        log.info("version %d holds %d activities", version.version_no, version.n_rows)
