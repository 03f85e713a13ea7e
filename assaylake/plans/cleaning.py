"""Clean stored Silver data to pass the quality gate, accounting for every source row."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from assaylake.functions.activities import is_missing_required
from assaylake.operators.group_totals import with_group_totals
from assaylake.operators.quality import count_violations
from assaylake.operators.skew import HotKeys
from assaylake.plans.reporting import DataQualityError
from assaylake.schemas import ACTIVITY_FIELDS
from assaylake.scratch import Staged, run_concurrently
from assaylake.sources.datasets import save_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningResult:
    """Both output tables, read back from storage. ``n_copies`` counts a row's source occurrences."""

    kept: DataFrame
    quarantined: DataFrame


def clean_silver(silver: DataFrame, output: str) -> CleaningResult:
    """Deduplicate ``silver`` and overwrite ``cleaned`` and ``quarantine`` under ``output``.

    Raises ``DataQualityError`` if ``cleaned`` fails the quality gate's id checks, or if the two
    tables do not account for every row of ``silver``.
    """
    is_kept = col("disposition") == "kept"
    n_copies = F.sum("n_copies")
    observation = Observation()
    with Staged(
        _classify_rows(silver, observation), split_by="disposition"
    ) as classified:
        valid = classified.rows.filter(is_kept).drop("disposition")
        invalid = classified.rows.filter(~is_kept)
        cleaned, quarantined = run_concurrently(
            silver.sparkSession,
            lambda: save_parquet(valid, f"{output}/cleaned", n_copies=n_copies),
            lambda: save_parquet(invalid, f"{output}/quarantine", n_copies=n_copies),
        )
    checks = {"missing_required": is_missing_required()}
    violations = dict(
        count_violations(cleaned.rows, checks, unique_key="activity_id").collect()
    )
    n_saved = sum(table.stats["n_copies"] or 0 for table in (cleaned, quarantined))
    # An empty scan reports no metric and a retried task double-counts, so recount on zero or mismatch.
    counts_match = n_saved > 0 and n_saved == observation.get["n_rows"]
    violations["unaccounted_rows"] = 0 if counts_match else silver.count() - n_saved
    if any(violations.values()):
        raise DataQualityError(f"the cleaned table is not sound: {violations}")
    log.info("kept %d rows and set %d aside", cleaned.n_rows, quarantined.n_rows)
    return CleaningResult(cleaned.rows, quarantined.rows)


def _classify_rows(silver: DataFrame, source: Observation) -> DataFrame:
    """Assign each distinct row a disposition, rejecting all complete rows that conflict on an id.

    Duplicate counts do not resolve conflicts. ``source`` observes ``n_rows`` as ``silver`` is scanned.
    """
    with_counts = with_group_totals(
        silver.select(*ACTIVITY_FIELDS).observe(source, count("*").alias("n_rows")),
        ["activity_id"],
        {"n_versions": count_if(~is_missing_required())},
        lambda df: df.groupBy(*ACTIVITY_FIELDS).agg(count("*").alias("n_copies")),
        hot=HotKeys(silver, ["activity_id"]),
    )
    disposition = (
        when(is_missing_required(), "missing_required")
        .when(col("n_versions") > 1, "conflicting_id")
        .otherwise("kept")
    )
    return with_counts.select(
        *ACTIVITY_FIELDS, "n_copies", disposition.alias("disposition")
    )
