"""Row-level transformations from delivered records to labelled Silver. None requires a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, upper

from assaylake.functions.activities import has_invalid_number, value_status
from assaylake.functions.numbers import cast_validated_number, to_number
from assaylake.schemas import ACTIVITY_FIELDS, MEASUREMENT_FIELDS, TEXT_TYPES


def conform_records(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select and cast the nine activity fields, followed by ``passthrough_cols``.

    Missing fields become null, extra columns are dropped and ``standard_type`` is uppercased.
    Values are not trimmed and no rows are removed.
    """
    fields = {
        name: (col(name) if name in records.columns else lit(None)).cast(dtype)
        for name, dtype in TEXT_TYPES.items()
    }
    fields["standard_type"] = upper(fields["standard_type"])
    return records.select(
        *(expr.alias(name) for name, expr in fields.items()), *passthrough_cols
    )


def cast_validated_records(records: DataFrame) -> DataFrame:
    """Cast the measurement columns of validated records to double.

    Unlike ``conform_records``, this requires all nine activity fields.
    """
    if missing_fields := [
        name for name in ACTIVITY_FIELDS if name not in records.columns
    ]:
        raise ValueError(f"the records lack {missing_fields}")
    return records.withColumns(
        {name: cast_validated_number(col(name)) for name in MEASUREMENT_FIELDS}
    )


def cast_unvalidated_records(records: DataFrame) -> DataFrame:
    """Cast measurements to double. Invalid values become null and set the ``bad_number`` flag."""
    numeric_cols = {name: to_number(col(name)) for name in MEASUREMENT_FIELDS}
    return records.withColumns({**numeric_cols, "bad_number": has_invalid_number()})


def label(activities: DataFrame) -> DataFrame:
    """Add ``activity_value_status``: whether the value is 'present' or 'missing'."""
    return activities.withColumn("activity_value_status", value_status())


def select_values_by_type(activities: DataFrame, standard_type: str) -> DataFrame:
    """Select ids and values for one measurement type, with predicate pushdown and column pruning."""
    filtered = activities.filter(col("standard_type") == standard_type)
    return filtered.select("activity_id", "standard_value")
