"""Silver profiling queries: column stats, distributions, samples, estimates and lookup joins."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.operators import profile, sampling, sketches
from assaylake.operators.joins import broadcast_join, lookup_join
from assaylake.operators.records import label
from assaylake.queries import sql_parts as sql
from assaylake.queries.workspace import load_silver
from assaylake.schemas import SILVER_TYPES
from assaylake.scratch import new_folder
from assaylake.sources.datasets import load_table, save_parquet

_ACTIVITY_COLUMNS = ("activity_id", "molecule_id", "standard_value")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver's row count and each column's type, null count and distinct count.

    The counts are exact. Empty strings and NaN count as values, not nulls.
    """
    return profile.profile_columns(load_silver(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS column_no, '{dtype}' AS data_type, count(*) AS n_rows,
           count(*) - count({name}) AS n_nulls, count(DISTINCT {name}) AS n_distinct
    FROM silver_activities"""
    for position, (name, dtype) in enumerate(SILVER_TYPES.items(), start=1)
)


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per measurement type, ranked by descending frequency.

    Types are not normalized, so null, empty and whitespace-padded values form separate groups.
    """
    return profile.rank_value_counts(load_silver(spark, data_dir), "standard_type")


TYPE_COUNTS_SQL = """
    SELECT standard_type, count(*) AS n_rows,
           (row_number() OVER (ORDER BY n_rows DESC, standard_type NULLS FIRST))::INTEGER
               AS frequency_rank
    FROM silver_activities GROUP BY standard_type"""


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measurements with present and missing values."""
    return profile.value_counts(
        label(load_silver(spark, data_dir)), "activity_value_status"
    )


STATUS_COUNTS_SQL = f"""
    SELECT {sql.VALUE_STATUS} AS activity_value_status, count(*) AS n_rows
    FROM silver_activities GROUP BY ALL"""


def target_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's row count and share of the table to measure key skew."""
    return profile.value_shares(load_silver(spark, data_dir), "target_id")


TARGET_SHARES_SQL = """
    SELECT target_id, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share
    FROM silver_activities GROUP BY target_id"""


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the ten Silver rows with the lowest IDs."""
    return sampling.preview(load_silver(spark, data_dir))


PREVIEW_SQL = "SELECT * FROM silver_activities ORDER BY ALL NULLS LAST LIMIT 10"


def review_sample_by_type(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample ten rows per measurement type for manual review, reproducibly for a given seed.

    Sampling is uniform within each type, regardless of row order or file layout.
    """
    sample_df = sampling.sample_per_group(
        load_silver(spark, data_dir), "standard_type", seed=seed
    )
    columns = (
        "activity_id",
        "molecule_id",
        "target_id",
        "standard_value",
        "standard_units",
    )
    renamed_df = sample_df.withColumnRenamed("n_group_rows", "n_type_rows")
    return renamed_df.select("standard_type", "sample_no", "n_type_rows", *columns)


def approx_distinct_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a mergeable sketch per target and use the sketches to estimate distinct molecules.

    Returns one row per target, plus a total with ``total_level`` 'all'. The standard error is below
    1%, and later loads can be merged in without rescanning this one.
    """
    sketch_df = sketches.molecule_sketches(load_silver(spark, data_dir))
    return sketches.estimate_distinct_molecules(
        save_parquet(sketch_df, new_folder(spark, "sketches")).rows
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the values for each type and unit.

    Only finite values are used. Each estimate is an observed value within 0.1% of the target rank.
    """
    return sketches.estimate_value_quantiles(load_silver(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that could skew a join or aggregation.

    Lists the molecules, targets, assays and documents with about 0.4% of the rows or more, using
    sketches instead of an exact count per ID.
    """
    return sketches.estimate_frequent_values(load_silver(spark, data_dir))


def join_assay_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join activities to assay descriptions. The lookup table grows, so hot keys are salted.

    Rows with a null or unmatched assay are dropped; ``orphan_lookup_keys`` reports unmatched keys.
    """
    activities = load_silver(spark, data_dir).select("assay_id", *_ACTIVITY_COLUMNS)
    return lookup_join(activities, load_table(spark, data_dir, "assays"), ["assay_id"])


ASSAY_DESCRIPTIONS_SQL = """
    SELECT assay_id, activity_id, molecule_id, standard_value, description
    FROM silver_activities JOIN assays USING (assay_id)"""


def join_target_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join activities to target descriptions and families, broadcasting the lookup if it is small.

    Rows with a null or unmatched target are dropped; ``orphan_lookup_keys`` reports unmatched keys.
    """
    activities = load_silver(spark, data_dir).select("target_id", *_ACTIVITY_COLUMNS)
    return broadcast_join(
        activities, load_table(spark, data_dir, "targets"), ["target_id"]
    )


TARGET_DESCRIPTIONS_SQL = """
    SELECT target_id, activity_id, molecule_id, standard_value, description, target_family
    FROM silver_activities JOIN targets USING (target_id)"""
