"""Data quality reporting. Full reports are tables; logs contain a count and a few sample rows."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_size, col

from assaylake.schemas import REQUIRED_FIELDS

_MAX_EXAMPLES = 5


class DataQualityError(ValueError):
    """Raised when data fails a mandatory or explicitly enabled quality check."""


def describe_rows(n_rows: int, description: str, df: DataFrame) -> str:
    examples = "; ".join(
        " ".join(f"{name}={value}" for name, value in row.asDict().items())
        for row in df.take(_MAX_EXAMPLES)
    )
    return f"{n_rows} {description}{', among them' if n_rows > _MAX_EXAMPLES else ''}: {examples}"


def report_rows(
    log: logging.Logger, n_rows: int, description: str, df: DataFrame
) -> None:
    """Log a warning with a saved report's row count and sample rows, unless it is empty."""
    if n_rows:
        log.warning(describe_rows(n_rows, description, df))


def required_field_counts() -> dict[str, Column]:
    """Build aggregates over parsed pages that count the ``records`` with each required field."""
    arrays = {name: array_compact(f"records.{name}") for name in REQUIRED_FIELDS}
    arrays["n_records"] = col("records")
    return {name: F.sum(array_size(values)) for name, values in arrays.items()}


def report_absent_fields(log: logging.Logger, counts: Mapping[str, int | None]) -> None:
    """Warn about required fields missing from every record. The source may use other key names."""
    if counts["n_records"] and (
        missing := [name for name in REQUIRED_FIELDS if not counts[name]]
    ):
        log.warning(
            "no record has %s; give the source's own keys for them", ", ".join(missing)
        )
