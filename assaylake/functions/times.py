"""Timestamp truncation in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_hour(timestamp: Column) -> Column:
    return timestamp_micros(_period_start(timestamp, MICROS_PER_HOUR))


def utc_date(timestamp: Column) -> Column:
    epoch_days = _period_start(timestamp, MICROS_PER_DAY) / MICROS_PER_DAY
    return date_from_unix_date(epoch_days.cast("int"))


def _period_start(timestamp: Column, period_micros: int) -> Column:
    epoch_micros = unix_micros(timestamp)
    return epoch_micros - pmod(epoch_micros, lit(period_micros))
