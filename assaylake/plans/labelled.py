"""Publish Silver as versioned catalog tables: a base copy and a copy labelled by value status."""

import logging
from collections import Counter
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from assaylake.operators import quality
from assaylake.operators.records import label
from assaylake.plans.reporting import DataQualityError
from assaylake.scratch import run_concurrently
from assaylake.sources.catalog import NamedTable
from assaylake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LabelledResult:
    """The labelled table read from the catalog, source check results, and row counts per status."""

    rows: DataFrame
    version_no: int
    checks: dict[str, int]
    status_counts: dict[str, int]


def publish_labelled(
    silver: DataFrame, base_copy: VersionedTable, base: NamedTable, labelled: NamedTable
) -> LabelledResult:
    """Write new versions of ``base_copy`` and ``labelled``, and create ``base`` if it is missing.

    Silver checks are report-only and drop no rows. Raises ``DataQualityError`` if the saved
    labelled table does not match the source's schema and status counts.
    """
    is_missing = col("standard_value").isNull()
    predicates = {"n_rows": lit(True), "missing": is_missing, **quality.silver_checks()}
    checks = dict(
        quality.count_violations(silver, predicates, unique_key="activity_id").collect()
    )
    n_missing = checks.pop("missing")
    log.info("Silver before writing: %s", checks)

    snapshot = base_copy.read(base_copy.overwrite(silver).version_no)
    _, version = run_concurrently(
        silver.sparkSession,
        lambda: base.create_if_absent(snapshot),
        lambda: labelled.overwrite(label(snapshot)),
    )
    saved = _read_with_schema_check(label(silver), labelled)
    status_counts = dict(saved.groupBy("activity_value_status").count().collect())
    expected = {"present": checks["n_rows"] - n_missing, "missing": n_missing}
    if Counter(status_counts) != Counter(expected):
        raise DataQualityError(
            f"{labelled.name} holds {status_counts}, its source {expected}"
        )
    log.info(
        "%s is at version %d: %s", labelled.name, version.version_no, status_counts
    )
    return LabelledResult(labelled.read(), version.version_no, checks, status_counts)


def compute_version_counts(labelled: VersionedTable) -> DataFrame:
    """Return the table history with row, missing-value and distinct activity counts per version."""
    is_missing = col("activity_value_status") == "missing"
    counts = [
        labelled.read(version_no).agg(
            lit(version_no).alias("version_no"),
            count("*").alias("n_rows"),
            count_if(is_missing).alias("n_missing"),
            count_distinct("activity_id").alias("n_activities"),
        )
        for version_no in range(labelled.version().version_no + 1)
    ]
    history = labelled.history().select(
        "version_no", "operation", "restored_from", "is_current"
    )
    return history.join(reduce(lambda acc, df: acc.union(df), counts), "version_no")


def reconcile(source: DataFrame, table: NamedTable, *keys: str) -> DataFrame:
    """Compare row counts per group in ``source`` and ``table``. Raises if their schemas differ."""
    return quality.reconcile_counts(
        source, _read_with_schema_check(source, table), keys
    )


def _read_with_schema_check(source: DataFrame, table: NamedTable) -> DataFrame:
    saved = table.read()
    if differences := quality.compare_schemas(source, saved):
        raise DataQualityError(f"in {table.name}, " + "; ".join(differences))
    return saved
