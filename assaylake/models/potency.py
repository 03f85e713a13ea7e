"""Predict potency as a global mean plus additive target, molecule and assay effects.

The model is stored as one table per factor, with one row per id. It grows with the data, so it is
fitted with aggregations and applied with joins.
"""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from assaylake import filesystem
from assaylake.functions.activities import MAX_POTENCY, MIN_POTENCY
from assaylake.models.holdout import is_held_out
from assaylake.operators.joins import lookup_join
from assaylake.operators.potency import filter_valid_potency
from assaylake.operators.skew import HotKeys
from assaylake.sources.datasets import SavedDataset, read_parquet, save_parquet

log = logging.getLogger(__name__)

# Shrinkage strength per factor, in fitting order: the row count at which an id's observations
# carry the same weight as the zero-effect prior.
SHRINKAGE = {"target_id": 3.0, "molecule_id": 1.0, "assay_id": 2.0}


@dataclass(frozen=True)
class PotencyModel:
    """``effects`` maps each factor to a table of ``(id, effect, n_rows, mean_potency)``."""

    mean: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        model_dir: str,
        shrinkage: Mapping[str, float] = SHRINKAGE,
    ) -> "PotencyModel":
        """Fit each factor to the residuals of the previous ones and save to a new ``model_dir``."""
        spark = train_df.sparkSession
        if filesystem.exists(spark, f"{model_dir}/model.json"):
            raise FileExistsError(f"{model_dir} already holds a model")
        midpoint = lit((MIN_POTENCY + MAX_POTENCY) / 2)
        mean = train_df.agg(coalesce(avg("potency_value"), midpoint)).first()[0]
        effects: dict[str, DataFrame] = {}
        for factor, prior_weight in shrinkage.items():
            scored = cls(mean, effects)._score(train_df.filter(col(factor).isNotNull()))
            residual = col("potency_value") - col("predicted_potency")
            factor_effects = scored.groupBy(factor).agg(
                (F.sum(residual) / (count("*") + prior_weight)).alias("effect"),
                count("*").alias("n_rows"),
                avg("potency_value").alias("mean_potency"),
            )
            effects[factor] = save_parquet(factor_effects, f"{model_dir}/{factor}").rows
        manifest = json.dumps({"mean": mean, "factors": list(effects)})
        filesystem.publish_text(spark, f"{model_dir}/model.json", manifest)
        return cls.load(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "PotencyModel":
        manifest = json.loads(filesystem.read_text(spark, f"{model_dir}/model.json"))
        columns = "effect double, n_rows bigint, mean_potency double"
        effects = {
            factor: read_parquet(
                spark, f"{model_dir}/{factor}", f"{factor} string, {columns}"
            )
            for factor in manifest["factors"]
        }
        return cls(manifest["mean"], effects)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_potency``. An id that is null or unseen in training has no effect."""
        clamped = least(
            greatest("predicted_potency", lit(MIN_POTENCY)), lit(MAX_POTENCY)
        )
        return self._score(df).withColumn("predicted_potency", clamped)

    def with_baseline(self, df: DataFrame) -> DataFrame:
        """Add ``baseline_potency``: the target's training mean, falling back to the global mean."""
        means = self.effects["target_id"].select("target_id", "mean_potency")
        baseline = coalesce("mean_potency", lit(self.mean)).alias("baseline_potency")
        return lookup_join(df, means, ["target_id"], "left").select(
            *df.columns, baseline
        )

    def _score(self, df: DataFrame) -> DataFrame:
        scored = df.withColumn("predicted_potency", lit(self.mean))
        prediction = col("predicted_potency") + coalesce("effect", lit(0.0))
        for factor, table in self.effects.items():
            effects = table.select(factor, "effect")
            hot_keys = HotKeys(df, [factor])
            joined = lookup_join(scored, effects, [factor], "left", hot=hot_keys)
            scored = joined.withColumn("predicted_potency", prediction).drop("effect")
        return scored


def train_and_score(activities: DataFrame, output_dir: str) -> SavedDataset:
    """Save a ``model`` and its ``predictions`` for all valid rows under a new ``output_dir``.

    The result's ``stats`` contain the holdout RMSE of the model and the baseline.
    """
    valid_df = filter_valid_potency(activities, "molecule_id", "target_id")
    df = valid_df.withColumn("held_out", is_held_out())
    model = PotencyModel.fit(df.filter(~col("held_out")), f"{output_dir}/model")
    predictions = model.predict(model.with_baseline(df)).select(
        "activity_id",
        "molecule_id",
        "target_id",
        "potency_value",
        "held_out",
        "predicted_potency",
        "baseline_potency",
    )
    saved = save_parquet(
        predictions,
        f"{output_dir}/predictions",
        model_error=_held_out_rmse("predicted_potency"),
        baseline_error=_held_out_rmse("baseline_potency"),
    )
    log.info("potency model: %s", saved.stats)
    return saved


def _held_out_rmse(prediction_col: str) -> Column:
    error = when(col("held_out"), col(prediction_col) - col("potency_value"))
    return sqrt(avg(error * error))
