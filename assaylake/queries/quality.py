"""Data quality reports for deliveries and Silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from assaylake.operators import quality, suspects
from assaylake.plans.cleaning import clean_silver
from assaylake.plans.deliveries import triage_deliveries
from assaylake.queries import sql_parts as sql
from assaylake.queries.workspace import load_deliveries, load_silver
from assaylake.scratch import new_folder
from assaylake.sources.datasets import load_table


def invalid_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each non-numeric measurement string in the deliveries.

    The quality gate only reports counts. This lists the values, such as '>10' or '5,5', so they
    can be fixed upstream.
    """
    return quality.find_invalid_numbers(load_deliveries(spark, data_dir))


INVALID_NUMBERS_SQL = f"""
    SELECT column_name, invalid_text, count(*) AS n_rows
    FROM (SELECT 'standard_value' AS column_name, standard_value AS invalid_text FROM raw_activities
          UNION ALL SELECT 'potency_value', potency_value FROM raw_activities)
    WHERE {sql.invalid_number("invalid_text")} GROUP BY ALL"""


def missing_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered rows with a null required ID, grouped by which IDs are missing.

    Activity, molecule and target IDs are required. An empty string counts as present.
    """
    return quality.count_missing_id_patterns(load_deliveries(spark, data_dir))


MISSING_IDS_SQL = f"""
    SELECT activity_id IS NULL AS no_activity_id, molecule_id IS NULL AS no_molecule_id,
           target_id IS NULL AS no_target_id, count(*) AS n_rows
    FROM raw_activities WHERE {sql.IS_MISSING_ID} GROUP BY ALL"""


def duplicate_activity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate activity IDs in the deliveries and report whether their contents conflict.

    Replays increase only ``n_rows``; redeliveries also increase ``n_deliveries``. Only a correction
    or an ID collision makes ``n_variants`` exceed 1.
    """
    return quality.find_duplicate_ids(load_deliveries(spark, data_dir))


DUPLICATE_IDS_SQL = f"""
    SELECT activity_id, count(*) AS n_rows, count(DISTINCT delivery_id) AS n_deliveries,
           count(DISTINCT struct_pack({sql.FIELDS})) AS n_variants
    FROM raw_activities GROUP BY activity_id HAVING n_rows > 1"""


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split deliveries into accepted and quarantine tables, and return the quarantined rows.

    Unlike the quality gate, this does not let invalid records block valid ones. ``reasons`` lists
    every check that a delivery failed.
    """
    return triage_deliveries(
        load_deliveries(spark, data_dir), new_folder(spark, "triage")
    ).quarantined


QUARANTINED_SQL = f"""
    SELECT DISTINCT delivery_id, {sql.FIELDS}, concat_ws(',',
        CASE WHEN {sql.invalid_number("standard_value")} THEN 'invalid_standard_value' END,
        CASE WHEN {sql.invalid_number("potency_value")} THEN 'invalid_potency_value' END,
        CASE WHEN {sql.IS_MISSING_ID} THEN 'missing_required' END) AS reasons
    FROM raw_activities WHERE reasons <> ''"""


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicate IDs, negative values and out-of-range potencies in Silver.

    Returns one row per check. The checks are informational and never fail a job or drop a row.
    """
    return quality.check_silver(load_silver(spark, data_dir))


SILVER_CHECKS_SQL = """
    UNPIVOT (
        SELECT count(*) - count(activity_id) AS null_activity_id,
               count(*) - count(standard_type) AS null_standard_type,
               count(*) - count(standard_value) AS null_standard_value,
               count(*) - count(potency_value) AS null_potency_value,
               count(*) FILTER (copy_no = 2) AS duplicate_activity_id,
               count(*) FILTER (standard_value IS NULL OR standard_value < 0)
                   AS null_or_negative_value,
               count(*) FILTER (potency_value < 0 OR potency_value > 14 OR isnan(potency_value))
                   AS potency_out_of_range
        FROM (SELECT *, row_number() OVER (PARTITION BY activity_id) AS copy_no
              FROM silver_activities))
    ON COLUMNS(*) INTO NAME check_name VALUE violations"""


def orphan_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target and assay IDs that have no match in their lookup tables.

    ``n_rows`` is the number of activities an inner join would drop for each missing key.
    """
    lookups = {
        "target_id": load_table(spark, data_dir, "targets"),
        "assay_id": load_table(spark, data_dir, "assays"),
    }
    return quality.find_orphan_keys(load_silver(spark, data_dir), lookups)


ORPHAN_KEYS_SQL = """
    SELECT column_name, missing_id, count(*) AS n_rows
    FROM (SELECT 'target_id' AS column_name, target_id AS missing_id
          FROM silver_activities ANTI JOIN targets USING (target_id)
          UNION ALL
          SELECT 'assay_id', assay_id FROM silver_activities ANTI JOIN assays USING (assay_id))
    WHERE missing_id IS NOT NULL GROUP BY ALL"""


def potency_value_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Silver rows whose reported potency is inconsistent with their concentration.

    A value in nM implies a potency of 9 - log10(value). A difference above 0.015 exceeds rounding
    error, so one of the two numbers is wrong.
    """
    return suspects.find_potency_mismatches(load_silver(spark, data_dir))


POTENCY_MISMATCHES_SQL = f"""
    SELECT activity_id, assay_id, standard_type, standard_value, potency_value,
           9 - log10(CASE WHEN {sql.IS_FINITE_POSITIVE} THEN standard_value END) AS expected_potency
    FROM silver_activities
    WHERE standard_units = 'nM' AND isfinite(potency_value)
      AND abs(potency_value - expected_potency) > 0.015"""


def repeated_across_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurements duplicated across documents, which are double-counted in averages.

    They share a molecule, target, type, units and value but have different activity IDs, so the
    duplicate ID check misses them.
    """
    return suspects.find_cross_document_duplicates(load_silver(spark, data_dir))


CROSS_DOCUMENT_DUPLICATES_SQL = f"""
    SELECT molecule_id, target_id, standard_type, standard_units, standard_value,
           count(DISTINCT document_id) AS n_documents, count(*) AS n_rows,
           min(document_id) AS first_document_id
    FROM silver_activities
    WHERE isfinite(standard_value) AND {sql.HAS_SUBJECT} AND document_id IS NOT NULL
    GROUP BY ALL HAVING n_documents >= 2"""


def unit_slip_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely unit errors: values of the same measurement that differ by a factor of 1000.

    Compares nM values within each molecule, target and type. ``low_rows`` and ``high_rows`` suggest
    which of the two values is wrong.
    """
    return suspects.find_unit_errors(load_silver(spark, data_dir))


UNIT_ERRORS_SQL = f"""
    WITH counted AS (
        SELECT molecule_id, target_id, standard_type, standard_value, count(*) AS n
        FROM silver_activities WHERE standard_units = 'nM' AND {sql.IS_FINITE_POSITIVE} GROUP BY ALL)
    SELECT molecule_id, target_id, standard_type, low.standard_value AS low_value,
           high.standard_value AS high_value, low.n AS low_rows, high.n AS high_rows
    FROM counted low JOIN counted high USING (molecule_id, target_id, standard_type)
    WHERE abs(high_value / low_value - 1000) <= 0.001"""


def assay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers among the in-range potencies of each assay.

    An outlier is more than 1.5 interquartile ranges outside the quartiles. Assays with fewer than
    eight potencies are skipped.
    """
    return suspects.find_outliers(load_silver(spark, data_dir))


OUTLIERS_SQL = f"""
    SELECT activity_id, assay_id, molecule_id, potency_value,
           quantile_cont(potency_value, 0.25) OVER assay AS lower_quartile,
           quantile_cont(potency_value, 0.75) OVER assay AS upper_quartile
    FROM silver_activities WHERE assay_id IS NOT NULL AND {sql.IS_PLAUSIBLE_POTENCY}
    WINDOW assay AS (PARTITION BY assay_id)
    QUALIFY count(*) OVER assay >= 8 AND (
        potency_value < lower_quartile - 1.5 * (upper_quartile - lower_quartile) - 1e-9 OR
        potency_value > upper_quartile + 1.5 * (upper_quartile - lower_quartile) + 1e-9)"""


def frequent_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promiscuous molecules, which are active on unusually many of their tested targets.

    These often interfere with the assay instead of binding the target. A molecule is flagged if it
    was tested on at least five targets and its hit count is at least two standard deviations above
    the count expected from those targets' hit rates.
    """
    return suspects.find_promiscuous_molecules(load_silver(spark, data_dir))


PROMISCUOUS_MOLECULES_SQL = f"""
    WITH outcomes AS (
        SELECT molecule_id, target_id, (max(potency_value) >= 6)::INTEGER AS hit
        FROM silver_activities
        WHERE molecule_id IS NOT NULL AND target_id IS NOT NULL AND {sql.IS_PLAUSIBLE_POTENCY} GROUP BY ALL),
    chances AS (
        SELECT *, (coalesce(sum(hit) OVER peers, 0) + 1) / (count(*) OVER peers + 2) AS chance
        FROM outcomes
        WINDOW peers AS (PARTITION BY target_id ROWS BETWEEN UNBOUNDED PRECEDING
                         AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
    SELECT molecule_id, count(*) AS n_targets, sum(hit)::BIGINT AS n_active,
           sum(chance) AS expected_active,
           (n_active - expected_active) / sqrt(sum(chance * (1 - chance))) AS z_score
    FROM chances GROUP BY molecule_id HAVING n_targets >= 5 AND z_score >= 2"""


def clean_stored_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a copy of Silver that passes the quality gate; return each distinct row's disposition.

    Identical rows are deduplicated. ``disposition`` is 'missing_required' if a required ID is null,
    'conflicting_id' if complete rows with the same activity ID differ, and 'kept' otherwise.
    """
    result = clean_silver(load_silver(spark, data_dir), new_folder(spark, "cleaned"))
    return result.kept.withColumn("disposition", lit("kept")).unionByName(
        result.quarantined
    )


DISPOSITIONS_SQL = f"""
    SELECT *, CASE WHEN {sql.IS_MISSING_ID} THEN 'missing_required'
                   WHEN count(*) FILTER (NOT {sql.IS_MISSING_ID}) OVER (PARTITION BY activity_id) > 1
                   THEN 'conflicting_id' ELSE 'kept' END AS disposition
    FROM (SELECT {sql.FIELDS}, count(*) AS n_copies FROM silver_activities GROUP BY ALL)"""
