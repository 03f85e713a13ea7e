"""Predict measurement units from the most informative context seen in training."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    desc,
    floor,
    grouping_id,
    lit,
    log10,
    rint,
    when,
)

from assaylake.functions.numbers import is_finite
from assaylake.models.holdout import is_held_out
from assaylake.operators.joins import lookup_join
from assaylake.operators.ordered import first_row_per_group
from assaylake.operators.skew import HotKeys
from assaylake.scratch import Staged
from assaylake.sources.datasets import SavedDataset, save_parquet

log = logging.getLogger(__name__)

# Feature sets, from most to least informative. An assay uses one unit spelling per type. ``scale``
# is the power of ten relating value to potency (9 for nM); ``magnitude`` is floor(log10(value)).
CONTEXTS = {
    "assay_and_scale": ("assay_id", "scale"),
    "scale": ("scale",),
    "assay_and_type": ("assay_id", "standard_type"),
    "type_and_magnitude": ("standard_type", "magnitude"),
    "type": ("standard_type",),
}

_GENERAL_CONTEXTS = [
    label for label, context in CONTEXTS.items() if "assay_id" not in context
]

# A null type is a valid category, but a null assay or scale carries no information.
_NON_NULL_FEATURES = {"assay_id", "scale"}

_SCALE_TOLERANCE = 0.05


@dataclass(frozen=True)
class UnitModel:
    """Unit classifier whose ``choices`` hold the most frequent ``units`` per context value."""

    choices: DataFrame
    commonest: str | None

    @classmethod
    def fit(cls, train_df: DataFrame, model_path: str) -> "UnitModel":
        """Count units for all contexts in one scan and save the most frequent to ``model_path``."""
        features = sorted(
            {feature for context in CONTEXTS.values() for feature in context}
        )
        context_label = coalesce(
            *(
                when(grouping_id() == _grouping_id(features, context), label)
                for label, context in CONTEXTS.items()
            )
        )
        grouping_sets = [["units", *context] for context in (*CONTEXTS.values(), ())]
        unit_counts = (
            _with_features(train_df)
            .groupBy(col("standard_units").alias("units"), *features)
            .count()
            .groupingSets(grouping_sets, "units", *features)
            .agg(context_label.alias("context"), F.sum("count").alias("votes"))
        )
        modes = first_row_per_group(
            unit_counts, ["context", *features], [desc("votes"), "units"]
        )
        global_mode = F.max(when(col("context").isNull(), col("units")))
        saved = save_parquet(modes, model_path, commonest=global_mode)
        return cls(saved.rows, saved.stats["commonest"])

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_units`` and ``baseline_units`` (the most frequent for the row's type)."""
        # Contexts that do not include the assay are small enough to broadcast.
        general_choices = Staged(
            self.choices.filter(col("context").isin(_GENERAL_CONTEXTS))
        ).rows
        predictions = _with_features(df)
        for label in _GENERAL_CONTEXTS:
            context = CONTEXTS[label]
            lookup = _filter_informative_choices(general_choices, label).select(
                *context, col("units").alias(f"by_{label}")
            )
            predictions = lookup_join(
                predictions, lookup, context, "left", null_safe=True
            )
        predictions = self._by_assay(predictions, HotKeys(df, ["assay_id"]))
        fallback_units = lit(self.commonest).cast("string")
        candidate_cols = ["by_assay", *(f"by_{label}" for label in _GENERAL_CONTEXTS)]
        return predictions.select(
            *df.columns,
            coalesce(*candidate_cols, fallback_units).alias("predicted_units"),
            coalesce("by_type", fallback_units).alias("baseline_units"),
        )

    def _by_assay(self, df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Add ``by_assay``: the assay's units for the row's scale, or for its type if unseen.

        A scale seen in training takes precedence over the type, and no assay has an entry for an
        unseen scale. Each row therefore needs only one join key and one shuffle.
        """

        def build_join_key(scale: Column) -> Column:
            type_key = concat(lit("="), "standard_type")
            return coalesce(scale.cast("string"), type_key, lit("")).alias("question")

        lookup = _filter_informative_choices(
            self.choices, "assay_and_scale"
        ).unionByName(_filter_informative_choices(self.choices, "assay_and_type"))
        return lookup_join(
            df.select(
                "*", build_join_key(when(col("by_scale").isNotNull(), col("scale")))
            ),
            lookup.select(
                "assay_id", build_join_key(col("scale")), col("units").alias("by_assay")
            ),
            ["assay_id", "question"],
            "left",
            hot=hot_keys,
            n_rows=hot_keys.n_rows,
        )


def suggest_units(activities: DataFrame, output_path: str) -> SavedDataset:
    """Overwrite ``model`` and ``suggestions`` under ``output_path``. Silver is not modified.

    Every row with a finite value gets a suggestion and a ``row_role``: 'fill' if it has no units,
    otherwise 'test' or 'train'. The result's ``stats`` hold the accuracy on the test rows.
    """
    role = when(col("standard_units").isNull(), "fill").when(is_held_out(), "test")
    finite_df = activities.filter(is_finite(col("standard_value")))
    split_df = finite_df.withColumn("row_role", role.otherwise("train"))
    model = UnitModel.fit(
        split_df.filter(col("row_role") == "train"), f"{output_path}/model"
    )
    suggestions = model.predict(split_df).select(
        "activity_id",
        "assay_id",
        "standard_type",
        "standard_value",
        "standard_units",
        "row_role",
        "predicted_units",
        "baseline_units",
    )
    saved = save_parquet(
        suggestions,
        f"{output_path}/suggestions",
        model_accuracy=_test_accuracy("predicted_units"),
        baseline_accuracy=_test_accuracy("baseline_units"),
    )
    log.info("unit model: %s", saved.stats)
    return saved


def _filter_informative_choices(choices: DataFrame, label: str) -> DataFrame:
    """Return the choices for one context, excluding rows where a required feature is null."""
    filtered = choices.filter(col("context") == label)
    for feature in _NON_NULL_FEATURES.intersection(CONTEXTS[label]):
        filtered = filtered.filter(col(feature).isNotNull())
    return filtered


def _with_features(df: DataFrame) -> DataFrame:
    log_value = log10("standard_value")
    raw_scale = log_value + col("potency_value")
    si_exponent = 3 * rint(raw_scale / 3)
    scale = when(
        F.abs(raw_scale - si_exponent) < _SCALE_TOLERANCE, si_exponent.try_cast("int")
    )
    return df.withColumns({"scale": scale, "magnitude": floor(log_value)})


def _grouping_id(features: list[str], context: tuple[str, ...]) -> int:
    """Return Spark's grouping ID for ``context``, with one bit set per excluded feature."""
    return sum(
        1 << bit
        for bit, feature in enumerate(reversed(features))
        if feature not in context
    )


def _test_accuracy(prediction_col: str) -> Column:
    is_correct = (col(prediction_col) == col("standard_units")).cast("int")
    return avg(when(col("row_role") == "test", is_correct))
