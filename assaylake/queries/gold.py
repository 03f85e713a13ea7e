"""Queries that build, validate and refresh the Gold table and inspect its inputs."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.operators import gold
from assaylake.operators.deliveries import accepted, get_latest_per_activity
from assaylake.operators.quality import check_gold
from assaylake.plans.deliveries import upsert
from assaylake.plans.gold import SILVER_LAYOUT, publish_gold, refresh_gold
from assaylake.queries import sql_parts as sql
from assaylake.queries.tables import MERGED_SILVER_SQL
from assaylake.queries.workspace import (
    load_deliveries,
    load_silver,
    new_named_table,
    new_versioned_table,
)
from assaylake.scratch import new_folder


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labelled Silver, then build, write and validate Gold and read it from the catalog.

    Gold has one row per assay-target pair with IC50 values in nM, containing the sorted molecule
    ids, the distinct molecule count and the mean value. Units are not converted.
    """
    tables = new_named_table(spark, "labelled"), new_named_table(spark, "gold")
    return publish_gold(load_silver(spark, data_dir), *tables).rows


GOLD_SQL = sql.build_gold_sql("silver_activities")


def assay_target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gold directly from Silver, without molecule lists, sorted most potent first."""
    summary_df = gold.build_gold_summary(
        load_silver(spark, data_dir), list_molecules=False
    )
    return gold.sort_by_potency(summary_df)


GOLD_BY_POTENCY_SQL = f"""
    SELECT * EXCLUDE (molecule_ids) FROM ({GOLD_SQL})
    ORDER BY avg_standard_value, assay_id NULLS FIRST, target_id NULLS FIRST"""


def most_potent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten assay-target pairs with the lowest mean IC50.

    Non-positive means are not filtered out and rank first. Ties are broken by assay, then target.
    """
    return gold.get_most_potent(
        gold.build_gold_summary(load_silver(spark, data_dir), list_molecules=False)
    )


MOST_POTENT_SQL = f"""
    SELECT (row_number() OVER (
               ORDER BY avg_standard_value, assay_id NULLS FIRST, target_id NULLS FIRST
           ))::INTEGER AS potency_rank, *
    FROM ({GOLD_BY_POTENCY_SQL}) QUALIFY potency_rank <= 10"""


def gold_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per Gold assay-target pair and molecule, avoiding the array size limit."""
    return gold.aggregate_molecule_totals(
        gold.select_gold_measurements(load_silver(spark, data_dir))
    )


GOLD_MOLECULES_SQL = f"""
    SELECT assay_id, target_id, molecule_id, count(*) AS n_activities,
           sum(standard_value) AS sum_standard_value
    FROM silver_activities WHERE {sql.IS_GOLD_ELIGIBLE} GROUP BY ALL"""


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold, read it back and validate its grain, counts and means.

    Returns one row. A molecule count is invalid if null or negative, and a mean if null or <= 0.
    """
    table = new_named_table(spark, "gold")
    table.overwrite(
        gold.build_gold_summary(load_silver(spark, data_dir), list_molecules=False)
    )
    return check_gold(table.read())


GOLD_CHECKS_SQL = f"""
    SELECT count(*) AS n_rows, count(DISTINCT (assay_id, target_id)) AS n_pairs,
           n_rows = n_pairs AS pairs_unique,
           count(*) FILTER (coalesce(count_distinct_mol_id < 0, true)) AS invalid_counts,
           count(*) FILTER (coalesce(avg_standard_value <= 0, true)) AS invalid_averages
    FROM ({GOLD_SQL})"""


def refresh_gold_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold, upsert the deliveries into Silver and recompute only the affected pairs.

    The result matches a full rebuild: a corrected activity is removed from its previous
    assay-target pair, and pairs with no remaining rows are deleted.
    """
    silver_table = new_versioned_table(spark, "silver", SILVER_LAYOUT)
    gold_table = new_versioned_table(spark, "gold")
    silver_table.overwrite(load_silver(spark, data_dir))
    refresh_gold(silver_table, gold_table)
    upsert(
        silver_table, load_deliveries(spark, data_dir), new_folder(spark, "quarantine")
    )
    return refresh_gold(silver_table, gold_table).drop("n_activities")


REFRESHED_GOLD_SQL = f"""
    WITH merged AS ({MERGED_SILVER_SQL})
    SELECT * EXCLUDE (molecule_ids) FROM ({sql.build_gold_sql("merged")})"""


def molecules_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the molecules with an IC50 in nM for each target, one entry per measurement.

    Each list is a single array value, which Spark limits to 2 GB. If a target exceeds that limit,
    use ``gold_molecules``, which returns the same data as rows.
    """
    return gold.list_target_molecules(
        gold.select_gold_measurements(load_silver(spark, data_dir))
    )


TARGET_MOLECULES_SQL = f"""
    SELECT target_id, {sql.MOLECULE_LIST} AS molecule_ids, count(molecule_id) AS count_mol_id
    FROM silver_activities WHERE {sql.IS_GOLD_ELIGIBLE} GROUP BY target_id"""


def distinct_assay_target_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct assay-target pairs in Silver, flagging those included in Gold."""
    return gold.get_measured_pairs(load_silver(spark, data_dir))


MEASURED_PAIRS_SQL = f"""
    SELECT assay_id, target_id, coalesce(bool_or({sql.IS_GOLD_ELIGIBLE}), false) AS in_gold
    FROM silver_activities GROUP BY ALL"""


def gold_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each target's Gold-eligible rows and its excluded rows by reason.

    Each row is counted once, in the first matching category: other type, missing value, missing
    units, other units or kept.
    """
    return gold.count_exclusion_reasons(load_silver(spark, data_dir))


EXCLUSIONS_SQL = f"""
    SELECT target_id, count(*) AS n_rows,
           count(*) FILTER (standard_type IS DISTINCT FROM 'IC50') AS other_type,
           count(*) FILTER (standard_type = 'IC50' AND standard_value IS NULL) AS missing_value,
           count(standard_value) FILTER (standard_type = 'IC50' AND standard_units IS NULL)
               AS missing_units,
           count(standard_value) FILTER (standard_type = 'IC50' AND standard_units <> 'nM')
               AS other_units,
           count(*) FILTER ({sql.IS_GOLD_ELIGIBLE}) AS kept
    FROM silver_activities GROUP BY target_id"""


def gold_censored_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assay-target pairs whose mean IC50 includes censored values.

    Silver drops ``standard_relation``, so Gold averages a result such as "> 10000 nM" as if it were
    exact. This query uses each activity's latest valid delivery to report the affected pairs and
    their means excluding censored values.
    """
    valid_df = accepted(load_deliveries(spark, data_dir), "standard_relation")
    return gold.find_censored_pairs(get_latest_per_activity(valid_df))


CENSORED_PAIRS_SQL = f"""
    SELECT assay_id, target_id, count(*) AS n_activities,
           count(*) FILTER (standard_relation <> '=') AS n_censored,
           avg(standard_value) AS avg_standard_value,
           avg(standard_value) FILTER (coalesce(standard_relation, '=') = '=') AS avg_exact_value
    FROM ({sql.LATEST_VALID_DELIVERIES}) WHERE {sql.IS_GOLD_ELIGIBLE} GROUP BY assay_id, target_id HAVING n_censored > 0"""
