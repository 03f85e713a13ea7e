"""Data quality gate that accepts or rejects each batch of Silver pages as a whole."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode_outer, lit, when

from assaylake.functions.activities import row_checks

# Quality checks, in order of precedence.
GATE_CHECKS = (
    "invalid_standard_value",
    "invalid_potency_value",
    "missing_required",
    "duplicate_ids",
)
PASSED = "passed"


def build_gate_report(pages: DataFrame, batches: DataFrame) -> DataFrame:
    """Return each batch's record count, violation count per check and ``verdict``.

    ``pages`` holds parsed Silver pages, and ``batches`` lists every ``batch_id``, with or without
    pages. The verdict is 'no_files', 'unreadable', the first failed check, or 'passed'.

    All checks share one scan. Grouping by activity first detects duplicate IDs and distributes a
    large batch across all tasks.
    """
    checks = row_checks()
    has_record = col("record").isNotNull()
    records = pages.select(
        "batch_id",
        col("records").isNotNull().alias("readable"),
        explode_outer("records").alias("record"),
    ).select("*", "record.*")
    activity_stats = records.groupBy("batch_id", "activity_id").agg(
        F.min("readable").alias("readable"),
        count_if(has_record).alias("n_records"),
        *(count_if(has_record & failed).alias(name) for name, failed in checks.items()),
    )
    batch_stats = (
        activity_stats.unionByName(batches.select("batch_id"), allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            F.min("readable").alias("readable"),
            count_if(col("n_records") > 1).alias("duplicate_ids"),
            *(F.sum(name).alias(name) for name in ("n_records", *checks)),
        )
    )
    is_readable = col("readable")
    verdict = coalesce(
        when(is_readable.isNull(), "no_files").when(~is_readable, "unreadable"),
        *(when(col(check) > 0, check) for check in GATE_CHECKS),
        lit(PASSED),
    )
    counts = [
        when(is_readable, col(name)).alias(name) for name in ("n_records", *GATE_CHECKS)
    ]
    return batch_stats.select("batch_id", *counts, verdict.alias("verdict"))


def get_rejected_batches(report: DataFrame) -> DataFrame:
    """Return each rejected batch with its ``verdict`` and that check's ``violations`` count."""
    verdict = col("verdict")
    violations = coalesce(
        *(when(verdict == check, col(check)) for check in GATE_CHECKS)
    )
    failed_batches = report.filter(verdict != PASSED)
    return failed_batches.select("batch_id", "verdict", violations.alias("violations"))
