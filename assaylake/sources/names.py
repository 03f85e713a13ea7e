"""Catalog helpers for external tables backed by a directory of Parquet files."""

import json
import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from assaylake import filesystem


def is_table_name(text: str) -> bool:
    return bool(re.fullmatch(r"\w+(\.\w+){0,2}", text))


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return the table's storage location, or an empty string for a view or missing table."""
    if not spark.catalog.tableExists(name):
        return ""
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    )
    return (
        filesystem.qualify_path(spark, metadata["location"])
        if "location" in metadata
        else ""
    )


def set_table_location(
    spark: SparkSession, name: str, location: str, schema: StructType
) -> None:
    """Create or repoint an external table at ``location``, leaving its previous data intact."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a view or owns its data; choose another name")
        if spark.table(name).schema.simpleString() == schema.simpleString():
            escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{escaped_location}'")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, location, "parquet", schema)
