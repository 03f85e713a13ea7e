"""Silver storage queries: partition layouts, catalog tables, versioning and upserts."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from assaylake.operators.deliveries import diff_snapshots, build_revision_history
from assaylake.operators.profile import (
    profile_partition_folders,
    profile_spark_partitions,
)
from assaylake.operators.records import label, select_values_by_type
from assaylake.plans.deliveries import label_merge_actions, upsert, write_snapshots
from assaylake.plans.labelled import publish_labelled, reconcile
from assaylake.queries import sql_parts as sql
from assaylake.queries.workspace import (
    load_deliveries,
    load_silver,
    new_named_table,
    new_versioned_table,
)
from assaylake.schemas import CONTENT_FIELDS
from assaylake.scratch import new_folder
from assaylake.sources.datasets import save_parquet, save_partitioned
from assaylake.sources.versioned import VersionedTable

# Exclusive landed_at cutoffs for versions 0 and 1. Version 2 has no cutoff.
SNAPSHOT_CUTOFFS = (
    datetime(2025, 2, 1, tzinfo=timezone.utc),
    datetime(2025, 3, 1, tzinfo=timezone.utc),
    None,
)


def _create_snapshot_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    table = new_versioned_table(spark, "snapshots")
    write_snapshots(load_deliveries(spark, data_dir), table, SNAPSHOT_CUTOFFS)
    return table


def _snapshot_sql(version_no: int) -> str:
    return f"""
        SELECT {sql.FIELDS}, delivery_id FROM raw_activities
        WHERE activity_id IS NOT NULL
          AND landed_at < TIMESTAMPTZ '{SNAPSHOT_CUTOFFS[version_no] or "infinity"}'
        QUALIFY {sql.IS_LATEST}"""


def _partition_silver_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_folder(spark, "silver_by_type")
    return save_partitioned(load_silver(spark, data_dir), folder, "standard_type")


def filter_by_type(
    spark: SparkSession, data_dir: str, standard_type: str = "KI"
) -> DataFrame:
    """Read one measurement type's IDs and values from unpartitioned Silver with filter pushdown."""
    return select_values_by_type(load_silver(spark, data_dir), standard_type)


def read_type_partition(
    spark: SparkSession, data_dir: str, standard_type: str = "KI"
) -> DataFrame:
    """Write Silver partitioned by type, then read one type's values using partition pruning.

    Returns the same rows as ``filter_by_type`` without opening other types' files. An empty type
    is rejected because it shares a partition with null.
    """
    if not standard_type:
        raise ValueError("the empty type has no folder of its own; use filter_by_type")
    return select_values_by_type(
        _partition_silver_by_type(spark, data_dir), standard_type
    )


KI_VALUES_SQL = """
    SELECT activity_id, standard_value FROM silver_activities WHERE standard_type = 'KI'"""


def partition_layout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver partitioned by type and profile each partition for skew and small files.

    Null and empty types share a partition, which is reported with a null type.
    """
    return profile_partition_folders(
        _partition_silver_by_type(spark, data_dir), "standard_type"
    )


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare task counts and skew for scans of unpartitioned and partitioned Silver."""

    def profile_layout(layout: str, df: DataFrame) -> DataFrame:
        return profile_spark_partitions(df).select(lit(layout).alias("layout"), "*")

    flat_stats = profile_layout("flat", load_silver(spark, data_dir))
    return flat_stats.unionByName(
        profile_layout("by_type", _partition_silver_by_type(spark, data_dir))
    )


def publish_labelled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Silver as base and labelled tables, then read the labelled one from the catalog.

    ``activity_value_status`` marks each value as 'present' or 'missing'. All rows are retained,
    and the saved table is reconciled with its source.
    """
    return publish_labelled(
        load_silver(spark, data_dir),
        base_copy=new_versioned_table(spark, "base_copy"),
        base=new_named_table(spark, "base"),
        labelled=new_named_table(spark, "labelled"),
    ).rows


LABELLED_SQL = (
    f"SELECT *, {sql.VALUE_STATUS} AS activity_value_status FROM silver_activities"
)


def reconcile_saved_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save labelled Silver as a catalog table and reconcile row counts by type and status.

    ``counts_match`` is true for every group unless the write lost or altered rows.
    """
    labelled_df = label(load_silver(spark, data_dir))
    table = new_named_table(spark, "labelled")
    table.overwrite(labelled_df)
    return reconcile(labelled_df, table, "standard_type", "activity_value_status")


RECONCILED_COUNTS_SQL = f"""
    SELECT standard_type, activity_value_status, count(*) AS rows_before, count(*) AS rows_after,
           true AS counts_match
    FROM ({LABELLED_SQL}) GROUP BY standard_type, activity_value_status"""


def create_table_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a catalog table from Silver, try again from deliveries, and return counts per type.

    The second call is a no-op because table registration is idempotent.
    """
    table = new_named_table(spark, "base")
    table.create_if_absent(load_silver(spark, data_dir))
    table.create_if_absent(load_deliveries(spark, data_dir))
    count_exprs = count("*").alias("n_rows"), count("standard_value").alias("n_values")
    return table.read().groupBy("standard_type").agg(*count_exprs)


VALUES_PER_TYPE_SQL = """
    SELECT standard_type, count(*) AS n_rows, count(standard_value) AS n_values
    FROM silver_activities GROUP BY standard_type"""


def table_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table with three monthly delivery snapshots and return its version history.

    Each snapshot holds the latest delivery per activity among those that landed before its cutoff.
    """
    return _create_snapshot_table(spark, data_dir).history().drop("restored_from")


def read_table_version(
    spark: SparkSession, data_dir: str, version_no: int = 1
) -> DataFrame:
    """Write three monthly delivery snapshots, then time travel to the requested version.

    Version 1 is the table as of the end of February and excludes later arrivals.
    """
    return _create_snapshot_table(spark, data_dir).read(version_no)


FEBRUARY_STATE_SQL = _snapshot_sql(1)


def diff_table_versions(
    spark: SparkSession, data_dir: str, old: int = 1, new: int = 2
) -> DataFrame:
    """Write three monthly delivery snapshots, then diff two of the versions.

    ``change_kind`` is 'added', 'changed' or 'removed', and ``changed_fields`` lists the fields that
    differ. A new delivery with identical content does not count as a change.
    """
    table = _create_snapshot_table(spark, data_dir)
    return diff_snapshots(table.read(old), table.read(new))


_CHANGED_FIELDS_SQL = ", ".join(
    f"CASE WHEN earlier.{name} IS DISTINCT FROM later.{name} THEN '{name}' END"
    for name in CONTENT_FIELDS
)
MARCH_CHANGES_SQL = f"""
    SELECT later.activity_id,
           CASE WHEN earlier.activity_id IS NULL THEN 'added' ELSE 'changed' END AS change_kind,
           CASE WHEN change_kind = 'changed' THEN concat_ws(',', {_CHANGED_FIELDS_SQL}) END
               AS changed_fields
    FROM ({_snapshot_sql(2)}) later
    LEFT JOIN ({_snapshot_sql(1)}) earlier ON earlier.activity_id = later.activity_id
    WHERE changed_fields IS DISTINCT FROM ''"""


def upsert_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into a saved copy of Silver and return each row with its merge action.

    An activity's latest valid delivery replaces all its existing rows ('updated') or is added
    ('inserted'). Other rows are 'kept', and invalid deliveries are quarantined.
    """
    table = new_versioned_table(spark, "silver")
    table.overwrite(load_silver(spark, data_dir))
    merge_result = upsert(
        table, load_deliveries(spark, data_dir), new_folder(spark, "quarantine")
    )
    return label_merge_actions(table, merge_result.version_no)


MERGED_SILVER_SQL = f"""
    WITH winners AS (SELECT {sql.FIELDS} FROM ({sql.LATEST_VALID_DELIVERIES}))
    SELECT *, 'kept' AS merge_action FROM silver_activities ANTI JOIN winners USING (activity_id)
    UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN silver_activities USING (activity_id)
    UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN silver_activities USING (activity_id)"""


def activity_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each activity's revision history with validity intervals (SCD Type 2).

    A revision starts whenever a delivery differs from the one fetched before it. The current
    revision has a null ``valid_to``.
    """
    history_df = build_revision_history(load_deliveries(spark, data_dir))
    return save_parquet(history_df, new_folder(spark, "revisions")).rows


REVISIONS_SQL = f"""
    WITH deliveries AS (
        SELECT DISTINCT activity_id, delivery_id, fetched_at, standard_value,
               struct_pack({sql.FIELDS}) AS content
        FROM (SELECT * REPLACE ({sql.UPPER_TYPE}) FROM raw_activities)
        WHERE activity_id IS NOT NULL),
    flagged AS (
        SELECT *, content IS DISTINCT FROM lag(content) OVER in_order AS opens FROM deliveries
        WINDOW in_order AS (PARTITION BY activity_id ORDER BY fetched_at, delivery_id)),
    numbered AS (
        SELECT *, (count(*) FILTER (opens) OVER so_far)::INTEGER AS revision_no FROM flagged
        WINDOW so_far AS (PARTITION BY activity_id ORDER BY fetched_at, delivery_id)),
    sized AS (
        SELECT *, count(*) OVER (PARTITION BY activity_id, revision_no) AS n_deliveries
        FROM numbered)
    SELECT activity_id, revision_no, delivery_id, standard_value, fetched_at AS valid_from,
           lead(fetched_at) OVER (PARTITION BY activity_id ORDER BY revision_no) AS valid_to,
           n_deliveries
    FROM sized WHERE opens"""
