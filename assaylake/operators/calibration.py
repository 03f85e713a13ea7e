"""Estimate each assay's systematic bias from the subjects it shares with other assays.

Ridge regression fits a level per subject and an offset per assay, minimising the sum over rows of

    (potency - level - offset)^2 + ridge * offset^2.

The optimal level is the subject's mean potency minus its mean offset. Substituting it gives a
sparse linear system with one equation per assay, involving only shared subjects:

    weight * offset = excess + coupling,    weight = shared rows + ridge * all rows

``excess`` sums the deviations of the assay's rows from their subject means, and ``coupling`` sums
those subjects' mean offsets. One Jacobi sweep over the shared readings evaluates the right side.
"""

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, to_json, when

from assaylake.operators.assay_network import (
    filter_comparable_rows,
    get_shared_readings,
)
from assaylake.operators.joins import repartition_by_row_count, salted_join
from assaylake.operators.skew import HotKeys
from assaylake.schemas import SUBJECT_KEYS
from assaylake.scratch import Staged

_MAX_SWEEPS_PER_PLAN = 12


def estimate_assay_bias(
    activities: DataFrame, ridge: float = 0.25, tolerance: float = 0.005
) -> DataFrame:
    """Return ``(assay_id, n_rows, bias_factor)``, where ``bias_factor`` is ``10 ** offset``.

    Iterates until every factor is guaranteed to be within relative ``tolerance`` of the optimum.
    An assay with no shared subjects has a factor of 1.
    """
    if ridge <= 0 or tolerance <= 0:
        raise ValueError("ridge and tolerance must be positive")
    row_counts = (
        filter_comparable_rows(activities)
        .groupBy("assay_id")
        .agg(count("*").alias("n_rows"))
    )
    with (
        Staged(_compute_deviations(activities)) as deviations,
        Staged(_links(deviations.rows, row_counts, ridge)) as links,
    ):
        offsets = _solve_offsets(links.rows, ridge, math.log10(1 + tolerance))
    bias_factor = F.pow(10.0, coalesce("solved", lit(0.0)))
    calibrated = row_counts.join(offsets, "assay_id", "left")
    return calibrated.select("assay_id", "n_rows", bias_factor.alias("bias_factor"))


def _compute_deviations(activities: DataFrame) -> DataFrame:
    """Count rows and sum their deviations from the subject mean, per shared subject and assay."""
    potency_sum = col("n_rows") * col("reading")
    readings = get_shared_readings(
        activities, all_rows=F.sum("n_rows"), all_potency=F.sum(potency_sum)
    )
    expected_sum = col("n_rows") * col("all_potency") / col("all_rows")
    subject_key = to_json(array(*SUBJECT_KEYS)).alias("subject")
    return readings.select(
        subject_key, "assay_id", "n_rows", (potency_sum - expected_sum).alias("excess")
    )


def _links(readings: DataFrame, row_counts: DataFrame, ridge: float) -> DataFrame:
    """Return the assay-subject links, plus one self-link per assay via a synthetic subject.

    The self-link stores the assay's ``weight`` and ``excess`` and carries its current estimate
    through a sweep. Each sweep therefore reads the estimates only once, so successive sweeps form
    a linear query plan in which Spark reuses the shuffled links.
    """
    assay_totals = readings.groupBy("assay_id").agg(
        F.sum("n_rows").alias("n_shared"), F.sum("excess").alias("excess")
    )
    self_links = assay_totals.join(row_counts, "assay_id").select(
        to_json(array("assay_id")).alias("subject"),
        "assay_id",
        lit(1).alias("n_rows"),
        "excess",
        (col("n_shared") + ridge * col("n_rows")).alias("weight"),
    )
    return self_links.unionByName(readings.drop("excess"), allowMissingColumns=True)


def _solve_offsets(links: DataFrame, ridge: float, max_error: float) -> DataFrame:
    """Return ``(assay_id, solved)`` with every offset within ``max_error`` of the optimum."""
    hot_assays = HotKeys(links, ["assay_id"])
    hot_subjects = HotKeys(links, ["subject"])
    estimate = col("guess")
    delta = col("solved") - col("guess")
    # A sweep divides the max error by at least 1 + ridge, so its max delta bounds the error left.
    error_bound = coalesce(F.max(F.abs(delta)), lit(0.0)) / ridge

    state = links.filter(col("weight").isNotNull()).select(
        "assay_id",
        lit(0.0).alias("guess"),
        (col("excess") / col("weight")).alias("solved"),
    )
    staged = Staged(state, error=error_bound)
    while (error := staged.stats["error"]) > max_error:
        with staged as previous:
            state = previous.rows
            for step_size in _chebyshev_steps(ridge, error / max_error):
                estimates = state.select(
                    "assay_id", (estimate + step_size * delta).alias("guess")
                )
                state = _sweep(links, estimates, hot_assays, hot_subjects)
            staged = Staged(state, error=error_bound)
    return staged.rows.select("assay_id", "solved")


def _sweep(
    links: DataFrame, estimates: DataFrame, hot_assays: HotKeys, hot_subjects: HotKeys
) -> DataFrame:
    """Run one Jacobi iteration from ``estimates`` and return ``(assay_id, guess, solved)``."""
    n_links = hot_assays.n_rows

    def group_by_key(df: DataFrame, key: str, hot_keys: HotKeys) -> GroupedData:
        # Hot keys need map-side aggregation. Without any, the next join reuses this shuffle.
        return (
            df if hot_keys else repartition_by_row_count(df, [key], n_links)
        ).groupBy(key)

    with_estimates = salted_join(
        links, estimates, ["assay_id"], hot=hot_assays, n_rows=n_links
    )
    subject_means = group_by_key(with_estimates, "subject", hot_subjects).agg(
        _weighted_mean("guess").alias("mean")
    )
    with_means = salted_join(
        links, subject_means, ["subject"], hot=hot_subjects, n_rows=n_links
    )
    is_self_link = col("weight").isNotNull()
    mean = col("mean")
    terms = with_means.select(
        "assay_id",
        "weight",
        when(is_self_link, mean).alias("guess"),
        when(is_self_link, col("excess")).otherwise(col("n_rows") * mean).alias("term"),
    )
    return group_by_key(terms, "assay_id", hot_assays).agg(
        F.max("guess").alias("guess"), (F.sum("term") / F.max("weight")).alias("solved")
    )


def _chebyshev_steps(ridge: float, reduction: float) -> list[float]:
    """Return step sizes that cut the error by a factor of ``reduction`` in the fewest sweeps.

    These are the reciprocals of the Chebyshev nodes on the interval containing the system's
    eigenvalues. They need about a quarter as many sweeps as a fixed step size of 1.
    """
    min_eigenvalue = ridge / (1 + ridge)
    centre = (1 + min_eigenvalue) / 2
    radius = (1 - min_eigenvalue) / 2
    n_steps = min(
        math.ceil(math.acosh(reduction) / math.acosh(centre / radius)),
        _MAX_SWEEPS_PER_PLAN,
    )
    return [
        1 / (centre + radius * math.cos(math.pi * (i + 0.5) / n_steps))
        for i in range(n_steps)
    ]


def _weighted_mean(column: str) -> Column:
    return F.sum(col("n_rows") * col(column)) / F.sum("n_rows")
