"""Potency and selectivity queries for molecules and targets."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.operators import potency
from assaylake.operators.overlap import compute_target_overlap
from assaylake.queries import sql_parts as sql
from assaylake.queries.workspace import load_silver
from assaylake.sources.datasets import load_table

_HAS_IDS_AND_POTENCY_SQL = (
    f"molecule_id IS NOT NULL AND target_id IS NOT NULL AND {sql.IS_PLAUSIBLE_POTENCY}"
)


def gold_across_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert molar IC50 values to nM and compute the geometric mean and median per assay-target pair.

    Unlike Gold, this summary includes results in other molar units and avoids the arithmetic mean,
    which is dominated by the least potent result.
    """
    return potency.summarise_across_units(load_silver(spark, data_dir))


MOLAR_SUMMARY_SQL = f"""
    SELECT assay_id, target_id, count(*) AS n_rows, count(*) FILTER (factor <> 1) AS n_converted,
           count(DISTINCT molecule_id) AS count_distinct_mol_id,
           exp(avg(ln(standard_value * factor))) AS geometric_mean_nm,
           median(standard_value * factor) AS median_nm
    FROM silver_activities
    JOIN (VALUES ('pM', 1e-3), ('nM', 1e0), ('uM', 1e3), (chr(181) || 'M', 1e3),
                 (chr(956) || 'M', 1e3), ('mM', 1e6), ('M', 1e9)) molar(standard_units, factor)
         USING (standard_units)
    WHERE standard_type = 'IC50' AND {sql.IS_FINITE_POSITIVE} GROUP BY assay_id, target_id"""


def family_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up row counts, molecule counts and mean potency by target family and measurement type.

    ``total_level`` is 'family_type', 'family' or 'all'. Distinct counts are exact at every level.
    """
    targets_df = load_table(spark, data_dir, "targets")
    return potency.compute_family_totals(load_silver(spark, data_dir), targets_df)


FAMILY_TOTALS_SQL = f"""
    SELECT CASE grouping(target_family, standard_type)
               WHEN 0 THEN 'family_type' WHEN 1 THEN 'family' ELSE 'all' END AS total_level,
           target_family, standard_type, count(*) AS n_rows,
           count(DISTINCT molecule_id) AS n_molecules,
           avg(potency_value) FILTER ({sql.IS_PLAUSIBLE_POTENCY}) AS mean_potency
    FROM silver_activities LEFT JOIN targets USING (target_id)
    GROUP BY ROLLUP (target_family, standard_type)"""


def top_molecules_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most potent molecules for each target, ranked by median IC50.

    Only positive, finite values in nM are included. The median keeps a single outlier from
    determining the rank.
    """
    return potency.rank_top_molecules(load_silver(spark, data_dir))


TOP_MOLECULES_SQL = f"""
    SELECT target_id,
           (row_number() OVER (PARTITION BY target_id ORDER BY median_nm, molecule_id))::INTEGER
               AS potency_rank,
           molecule_id, median_nm, n_rows
    FROM (SELECT target_id, molecule_id, count(*) AS n_rows,
                 list_sort(list(standard_value))[(count(*) + 1) // 2] AS median_nm
          FROM silver_activities WHERE {sql.IS_GOLD_ELIGIBLE} AND {sql.IS_FINITE_POSITIVE} AND {sql.HAS_SUBJECT}
          GROUP BY target_id, molecule_id)
    QUALIFY potency_rank <= 10"""


def potency_by_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean potency per molecule-target pair into IC50, Ki, Kd and EC50 columns."""
    return potency.pivot_potency_by_type(load_silver(spark, data_dir))


TYPE_MATRIX_SQL = f"""
    SELECT molecule_id, target_id,
           avg(potency_value) FILTER (standard_type = 'IC50') AS ic50_potency,
           avg(potency_value) FILTER (standard_type = 'KI') AS ki_potency,
           avg(potency_value) FILTER (standard_type = 'KD') AS kd_potency,
           avg(potency_value) FILTER (standard_type = 'EC50') AS ec50_potency, count(*) AS n_rows
    FROM silver_activities
    WHERE {_HAS_IDS_AND_POTENCY_SQL} AND standard_type IN ('IC50', 'KI', 'KD', 'EC50') GROUP BY ALL"""


def molecule_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each molecule's selectivity for its best target over its second-best target.

    Targets are ranked by the molecule's maximum potency on each. ``fold_selectivity`` is the ratio
    of the two concentrations, so 1 means no selectivity.
    """
    return potency.compute_selectivity(load_silver(spark, data_dir))


SELECTIVITY_SQL = f"""
    SELECT molecule_id, len(names) AS n_targets, names[1] AS best_target_id,
           scores[1] AS best_potency, names[2] AS second_target_id, scores[2] AS second_potency,
           pow(10, scores[1] - scores[2]) AS fold_selectivity
    FROM (SELECT molecule_id, list(target_id ORDER BY score DESC, target_id) AS names,
                 list(score ORDER BY score DESC) AS scores
          FROM (SELECT molecule_id, target_id, max(potency_value) AS score
                FROM silver_activities WHERE {_HAS_IDS_AND_POTENCY_SQL} GROUP BY ALL)
          GROUP BY molecule_id)
    WHERE n_targets >= 2"""


def target_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target pairs that share active molecules, a sign of cross-reactivity.

    Active means a potency of 6 or more, and a pair must share at least three active molecules.
    ``jaccard`` is the shared count divided by the number of molecules active on either target.
    """
    return compute_target_overlap(load_silver(spark, data_dir))


TARGET_OVERLAP_SQL = f"""
    WITH actives AS (
        SELECT target_id, molecule_id, count(*) OVER (PARTITION BY target_id) AS n
        FROM silver_activities WHERE {_HAS_IDS_AND_POTENCY_SQL} AND potency_value >= 6
        GROUP BY target_id, molecule_id)
    SELECT a.target_id AS target_a, b.target_id AS target_b, count(*) AS n_shared, a.n AS n_a,
           b.n AS n_b, count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM actives a JOIN actives b ON a.molecule_id = b.molecule_id AND a.target_id < b.target_id
    GROUP BY target_a, target_b, n_a, n_b HAVING n_shared >= 3"""
