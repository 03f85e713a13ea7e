"""Escaping for column names derived from data."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def column_named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
