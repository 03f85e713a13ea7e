"""Queries for assay comparability and cross-assay agreement."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.operators.assay_network import (
    compute_agreement,
    find_comparable_groups,
    estimate_replicate_noise,
)
from assaylake.operators.calibration import estimate_assay_bias
from assaylake.operators.dense_core import dense_core
from assaylake.operators.similarity import find_similar_assays
from assaylake.queries import sql_parts as sql
from assaylake.queries.workspace import load_silver

_READINGS_SQL = f"""
    SELECT assay_id, (molecule_id, target_id, standard_type) AS subject,
           avg(potency_value) AS reading
    FROM silver_activities WHERE assay_id IS NOT NULL AND {sql.HAS_SUBJECT} AND {sql.IS_PLAUSIBLE_POTENCY}
    GROUP BY assay_id, subject"""


def assay_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each assay's potencies with those of other assays for the same subjects.

    A subject is a (molecule, target, measurement type) combination. ``n_discordant`` counts the
    subjects where the assay differs more than tenfold from the mean of the other assays.
    """
    return compute_agreement(load_silver(spark, data_dir))


AGREEMENT_SQL = f"""
    WITH readings AS ({_READINGS_SQL})
    SELECT assay_id, count(*) AS n_shared, avg(reading) AS own_mean, avg(peers) AS peer_mean,
           count(*) FILTER (abs(reading - peers) > 1.000001) AS n_discordant
    FROM (SELECT own.assay_id, own.subject, own.reading, avg(peer.reading) AS peers
          FROM readings own
          JOIN readings peer ON peer.subject = own.subject AND peer.assay_id <> own.assay_id
          GROUP BY ALL)
    GROUP BY assay_id"""


def replicate_noise_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pooled between-assay standard deviation for each measurement type.

    ``between_assay_sd`` is the noise floor of the data, in log units. Smaller differences between
    results are within noise, and models cannot be expected to achieve a lower error.
    """
    return estimate_replicate_noise(load_silver(spark, data_dir))


REPLICATE_NOISE_SQL = f"""
    SELECT subject[3] AS standard_type, count(DISTINCT subject) AS n_subjects,
           count(DISTINCT subject) FILTER (n_assays > 1) AS n_replicated,
           sqrt(sum(deviation * deviation) / nullif(count(*) - n_subjects, 0)) AS between_assay_sd
    FROM (SELECT subject, reading - avg(reading) OVER (PARTITION BY subject) AS deviation,
                 count(*) OVER (PARTITION BY subject) AS n_assays
          FROM ({_READINGS_SQL}))
    GROUP BY standard_type"""


def comparable_assay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group comparable assays into connected components linked by shared subjects.

    ``group_id`` is the group's lowest assay id. An assay with no shared subjects is its own group.
    """
    return find_comparable_groups(load_silver(spark, data_dir))


ASSAY_GROUPS_SQL = f"""
    WITH RECURSIVE readings AS MATERIALIZED ({_READINGS_SQL}),
    links AS MATERIALIZED (
        SELECT DISTINCT a.assay_id AS reached, b.assay_id AS onward
        FROM readings a JOIN readings b USING (subject)),
    reach(assay_id, reached) AS (
        SELECT assay_id, assay_id FROM readings
        UNION SELECT assay_id, onward FROM reach JOIN links USING (reached))
    SELECT assay_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY assay_id
    """


def calibrate_assay_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each assay's multiplicative bias relative to assays with shared subjects.

    Offsets are fitted jointly across all assays by ridge-regularised least squares. Each
    ``bias_factor`` is within 0.5% of the optimum.
    """
    return estimate_assay_bias(load_silver(spark, data_dir))


def dense_potency_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs in the dense core of the bipartite molecule-assay graph.

    Each molecule has at least 3 assays and each assay at least 5 molecules, counting only pairs
    within the core. This subset is suitable for comparing or modelling molecules and assays.
    """
    return dense_core(load_silver(spark, data_dir))


DENSE_CORE_SQL = f"""
    WITH RECURSIVE peeled(molecule_id, assay_id, molecule_assays, assay_molecules, settled) AS (
        SELECT DISTINCT molecule_id, assay_id, 0::BIGINT, 0::BIGINT, false FROM silver_activities
        WHERE molecule_id IS NOT NULL AND assay_id IS NOT NULL AND {sql.IS_PLAUSIBLE_POTENCY}
        UNION ALL
        SELECT *, bool_and(n_assays >= 3 AND n_molecules >= 5) OVER ()
        FROM (SELECT molecule_id, assay_id, count(*) OVER (PARTITION BY molecule_id) AS n_assays,
                     count(*) OVER (PARTITION BY assay_id) AS n_molecules
              FROM peeled WHERE NOT settled)
        QUALIFY n_assays >= 3 AND n_molecules >= 5)
    SELECT * EXCLUDE (settled) FROM peeled WHERE settled"""


def approx_similar_assays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assays with similar molecule sets, such as counter-screens and duplicate submissions.

    Returns all pairs of assays with at least ten molecules each and a Jaccard similarity of at
    least 0.7, without an all-pairs comparison.
    """
    return find_similar_assays(load_silver(spark, data_dir))


SIMILAR_ASSAYS_SQL = """
    WITH members AS (
        SELECT assay_id, molecule_id, count(*) OVER (PARTITION BY assay_id) AS n
        FROM silver_activities WHERE assay_id IS NOT NULL AND molecule_id IS NOT NULL
        GROUP BY assay_id, molecule_id QUALIFY n >= 10)
    SELECT a.assay_id AS assay_a, b.assay_id AS assay_b, count(*) AS n_shared,
           count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM members a JOIN members b ON a.molecule_id = b.molecule_id AND a.assay_id < b.assay_id
    GROUP BY assay_a, assay_b, a.n, b.n HAVING jaccard >= 0.7"""
