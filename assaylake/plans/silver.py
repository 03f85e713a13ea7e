"""Validate Silver JSON with the quality gate and publish it as Silver Parquet."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from assaylake.operators.gate import PASSED, build_gate_report, get_rejected_batches
from assaylake.operators.joins import lookup_join
from assaylake.operators.pages import parse_silver_pages, explode_records
from assaylake.operators.records import cast_validated_records
from assaylake.plans.reporting import (
    DataQualityError,
    describe_rows,
    report_absent_fields,
    report_rows,
    required_field_counts,
)
from assaylake.schemas import ACTIVITY_FIELDS
from assaylake.scratch import Staged, run_concurrently
from assaylake.sources.datasets import save_parquet, save_partitioned

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverResult:
    """Both Silver layouts, read back from storage, and the per-batch quality gate report."""

    flat: DataFrame
    by_type: DataFrame
    report: DataFrame
    n_rows: int
    n_rejected: int


def publish_silver(
    files: DataFrame,
    output: str,
    strict: bool = False,
    source_keys: Mapping[str, str] | None = None,
) -> SilverResult:
    """Cast batches that pass the gate, and overwrite ``flat`` and ``by_type`` under ``output``.

    Rejected batches are excluded entirely, with reasons in the ``gate_report`` dataset. If
    ``strict``, a rejected batch raises ``DataQualityError`` and both layouts are left unchanged.
    """
    with Staged(
        parse_silver_pages(files, source_keys), **required_field_counts()
    ) as parsed:
        report_absent_fields(log, parsed.stats)
        return publish_parsed(parsed.rows, files, output, strict)


def publish_parsed(
    pages: DataFrame, batches: DataFrame, output: str, strict: bool = False
) -> SilverResult:
    """Like ``publish_silver``, but for parsed ``pages``, which should be cheap to scan repeatedly.

    ``batches`` lists every ``batch_id``, including those with no pages.
    """
    report = save_parquet(
        build_gate_report(pages, batches),
        f"{output}/gate_report",
        n_rejected=count_if(col("verdict") != PASSED),
    )
    rejected = get_rejected_batches(report.rows)
    n_rejected = report.stats["n_rejected"]
    if strict and n_rejected:
        raise DataQualityError(
            describe_rows(n_rejected, "batches failed the gate", rejected)
        )
    report_rows(log, n_rejected, "batches failed the gate", rejected)

    rejected_ids = rejected.select("batch_id")
    valid_pages = lookup_join(
        pages, rejected_ids, ["batch_id"], "left_anti", lookup_rows=n_rejected
    )
    typed = cast_validated_records(
        explode_records(valid_pages).select("batch_id", *ACTIVITY_FIELDS)
    )
    flat, by_type = run_concurrently(
        pages.sparkSession,
        lambda: save_parquet(typed, f"{output}/flat"),
        lambda: save_partitioned(typed, f"{output}/by_type", "standard_type"),
    )
    run_concurrently(
        pages.sparkSession,
        lambda: _verify_row_count("flat", flat.rows, flat.n_rows),
        lambda: _verify_row_count("by_type", by_type, flat.n_rows),
    )
    return SilverResult(flat.rows, by_type, report.rows, flat.n_rows, n_rejected)


def _verify_row_count(layout: str, saved: DataFrame, n_written: int) -> None:
    n_read = saved.count()
    log.info("%s Silver has %d rows of %s", layout, n_read, saved.schema.simpleString())
    if n_read != n_written:
        raise DataQualityError(
            f"{layout} Silver has {n_read} rows, but {n_written} were written"
        )
