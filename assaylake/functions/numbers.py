"""Validation and parsing of numeric strings."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when

# Matches decimal or scientific notation, NaN or infinity, with an optional sign and surrounding
# spaces. Spark's cast also accepts Java literals, so it would parse "5d" (five days) as 5.
NUMBER_PATTERN = (
    r"(?i)\A *+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan|inf(?:inity)?) *+\z"
)


def is_invalid_number(text: Column) -> Column:
    """Return whether ``text`` is non-null and non-numeric. Never returns null."""
    return text.isNotNull() & ~text.rlike(NUMBER_PATTERN)


def to_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is invalid."""
    return when(text.rlike(NUMBER_PATTERN), cast_validated_number(text))


def cast_validated_number(text: Column) -> Column:
    """Cast a validated numeric string to double. Fails the job if it cannot be cast."""
    # A signed "nan" is the only valid input that Spark's cast does not support.
    signed_nan = when(text.rlike(NUMBER_PATTERN), float("nan"))
    cast_error = when(
        text.isNotNull(), raise_error(concat(lit("not a number: "), text))
    )
    return coalesce(text.try_cast("double"), signed_nan, cast_error)


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite.

    Uses range predicates so Parquet can skip row groups. NaN is excluded because Spark orders it
    above infinity.
    """
    return (value > float("-inf")) & (value < float("inf"))


def is_finite_positive(value: Column) -> Column:
    return (value > 0) & (value < float("inf"))
