"""Spark session setup for the CLI. Library functions always use the caller's session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # A row can hold a whole page. At 1000 records each, the default 4096-row batch takes gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` by default."""
    builder = SparkSession.builder.appName("assaylake")
    return builder.config(map={**SETTINGS, **(overrides or {})}).getOrCreate()
