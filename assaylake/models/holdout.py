"""Deterministic train/holdout split."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

HOLD_OUT_EVERY = 5


def is_held_out() -> Column:
    """Return true for every fifth activity id. Rows with a null id go to the training set.

    Splitting by id keeps all duplicates of an activity in the same set.
    """
    return coalesce(col("activity_id") % HOLD_OUT_EVERY == 0, lit(False))
