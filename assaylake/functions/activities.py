"""Row-level validation and business rules for activities."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit, try_element_at, when

from assaylake.functions.numbers import is_invalid_number
from assaylake.schemas import MEASUREMENT_FIELDS, REQUIRED_FIELDS

# Measurement type and units aggregated in the Gold layer.
GOLD_TYPE = "IC50"
GOLD_UNITS = "nM"

# Potency is -log10 of a molar concentration. Values outside these bounds are implausible.
MIN_POTENCY = 0
MAX_POTENCY = 14

# Minimum potency for a molecule to count as active on a target (1 micromolar).
ACTIVE_POTENCY = 6

# Conversion factors from molar units to nM. Micro may be written as u, the micro sign or Greek mu.
NANOMOLAR_FACTORS = {
    "pM": 1e-3,
    "nM": 1.0,
    "uM": 1e3,
    "\N{MICRO SIGN}M": 1e3,
    "\N{GREEK SMALL LETTER MU}M": 1e3,
    "mM": 1e6,
    "M": 1e9,
}


def all_present(*columns: str) -> Column:
    return reduce(and_, (col(name).isNotNull() for name in columns))


def is_missing_required(required_fields: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """Return whether any required ID is null. Empty strings count as present."""
    return ~all_present(*required_fields)


def has_invalid_number(columns: Sequence[str] = MEASUREMENT_FIELDS) -> Column:
    return reduce(or_, (is_invalid_number(col(name)) for name in columns))


def row_checks() -> dict[str, Column]:
    """Return the validation checks for an untyped record, in reporting order."""
    checks = {
        f"invalid_{name}": is_invalid_number(col(name)) for name in MEASUREMENT_FIELDS
    }
    return {**checks, "missing_required": is_missing_required()}


def value_status() -> Column:
    """Label null values 'missing' and all others 'present', including zero, NaN and infinity."""
    status = when(col("standard_value").isNotNull(), "present").otherwise("missing")
    return status.alias("activity_value_status")


def is_measured_as(standard_type: str = GOLD_TYPE, units: str = GOLD_UNITS) -> Column:
    """Return whether the row has a value of exactly this type and units, without conversion."""
    return (
        (col("standard_type") == standard_type)
        & (col("standard_units") == units)
        & all_present("standard_value")
    )


def has_plausible_potency() -> Column:
    return col("potency_value").between(MIN_POTENCY, MAX_POTENCY)


def is_active() -> Column:
    return col("potency_value").between(ACTIVE_POTENCY, MAX_POTENCY)


def nanomolar_value() -> Column:
    """Convert the value to nM, returning null for non-molar units."""
    factors = create_map(
        *(lit(item) for entry in NANOMOLAR_FACTORS.items() for item in entry)
    )
    return col("standard_value") * try_element_at(factors, col("standard_units"))
