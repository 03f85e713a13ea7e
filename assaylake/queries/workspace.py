"""Helpers for loading query inputs and creating scratch output tables."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.scratch import new_folder, unique_name
from assaylake.sources.catalog import NamedTable
from assaylake.sources.datasets import load_table
from assaylake.sources.versioned import Layout, VersionedTable


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "silver_activities")


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_activities")


def load_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_pages")


def new_named_table(spark: SparkSession, prefix: str) -> NamedTable:
    return NamedTable(spark, unique_name(prefix), new_folder(spark, prefix))


def new_versioned_table(
    spark: SparkSession, prefix: str, layout: Layout | None = None
) -> VersionedTable:
    return VersionedTable(spark, new_folder(spark, prefix), layout=layout)


def create_versioned_copy(
    spark: SparkSession, data_dir: str, table_name: str
) -> VersionedTable:
    table = new_versioned_table(spark, table_name)
    table.overwrite(load_table(spark, data_dir, table_name))
    return table
