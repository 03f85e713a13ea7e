"""Non-blocking data quality checks. Each check scans its input table once."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from assaylake.functions.activities import has_plausible_potency, is_missing_required
from assaylake.functions.numbers import is_invalid_number
from assaylake.schemas import (
    CONTENT_FIELDS,
    MEASUREMENT_FIELDS,
    PAIR_KEYS,
    REQUIRED_FIELDS,
)


def count_violations(
    df: DataFrame, checks: Mapping[str, Column], unique_key: str | None = None
) -> DataFrame:
    """Count the rows matching each violation condition, as ``(check_name, violations)``.

    If ``unique_key`` is given, an additional ``duplicate_<key>`` check counts the key values,
    including null, that occur more than once.
    """
    counts = [count_if(condition).alias(name) for name, condition in checks.items()]
    if unique_key is None:
        totals = df.agg(*counts)
    else:
        per_key = df.groupBy(unique_key).agg(F.count("*").alias("_copies"), *counts)
        totals = per_key.agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in checks),
            count_if(col("_copies") > 1).alias(f"duplicate_{unique_key}"),
        )
    return totals.unpivot([], totals.columns, "check_name", "violations")


def null_checks(*columns: str) -> dict[str, Column]:
    return {f"null_{name}": col(name).isNull() for name in columns}


def silver_checks() -> dict[str, Column]:
    """Return the row-level checks for typed Silver. Zero values pass; NaN potency is out of range."""
    value = col("standard_value")
    return {
        **null_checks("activity_id", "standard_type", *MEASUREMENT_FIELDS),
        "null_or_negative_value": value.isNull() | (value < 0),
        "potency_out_of_range": ~has_plausible_potency(),
    }


def check_silver(activities: DataFrame) -> DataFrame:
    return count_violations(activities, silver_checks(), unique_key="activity_id")


def check_gold(gold: DataFrame) -> DataFrame:
    """Return a one-row summary of pair key uniqueness and invalid counts and averages.

    A molecule count of zero is valid; an average of zero is not.
    """
    count = col("count_distinct_mol_id")
    mean = col("avg_standard_value")
    per_pair = gold.groupBy(*PAIR_KEYS).agg(
        F.count("*").alias("rows"),
        count_if(count.isNull() | (count < 0)).alias("bad_counts"),
        count_if(mean.isNull() | (mean <= 0)).alias("bad_means"),
    )

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    return per_pair.agg(
        sum_or_zero("rows").alias("n_rows"),
        F.count("*").alias("n_pairs"),
        (sum_or_zero("rows") == F.count("*")).alias("pairs_unique"),
        sum_or_zero("bad_counts").alias("invalid_counts"),
        sum_or_zero("bad_means").alias("invalid_averages"),
    )


def find_invalid_numbers(
    records: DataFrame, columns: Sequence[str] = MEASUREMENT_FIELDS
) -> DataFrame:
    """Return each non-numeric string, exactly as stored, with its column name and row count."""
    unpivoted = records.unpivot([], list(columns), "column_name", "invalid_text")
    invalid = unpivoted.filter(is_invalid_number(col("invalid_text")))
    return invalid.groupBy("column_name", "invalid_text").agg(
        F.count("*").alias("n_rows")
    )


def count_missing_id_patterns(
    records: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Count rows with missing required ids, grouped by which ids are null."""
    null_flags = [col(name).isNull().alias(f"no_{name}") for name in required]
    incomplete = records.filter(is_missing_required(required))
    return incomplete.groupBy(*null_flags).agg(F.count("*").alias("n_rows"))


def find_duplicate_ids(deliveries: DataFrame) -> DataFrame:
    """Return duplicate activity ids with their row, delivery and content variant counts.

    One variant indicates harmless exact duplicates; more indicate corrections or conflicts.
    Aggregation runs in stages, so no single task receives all the rows of a skewed id.
    """
    variant_keys = ["activity_id", *CONTENT_FIELDS]
    per_delivery = deliveries.groupBy("delivery_id", *variant_keys).agg(
        F.count("*").alias("n_rows")
    )
    per_variant = per_delivery.groupBy(*variant_keys).agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_deliveries")
    )
    per_id = per_variant.groupBy("activity_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_deliveries").alias("n_deliveries"),
        F.count("*").alias("n_variants"),
    )
    return per_id.filter(col("n_rows") > 1)


def find_orphan_keys(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Return non-null foreign keys missing from their lookup tables, with their row counts."""

    def find_column_orphans(column: str) -> DataFrame:
        key_counts = df.filter(col(column).isNotNull()).groupBy(column).count()
        return key_counts.join(lookups[column], column, "left_anti").select(
            lit(column).alias("column_name"),
            col(column).alias("missing_id"),
            col("count").alias("n_rows"),
        )

    return reduce(
        lambda acc, orphans: acc.unionByName(orphans), map(find_column_orphans, lookups)
    )


def reconcile_counts(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare row counts per group before and after a write. Key matching is null-safe."""
    tagged = before.select(*keys, lit(False).alias("_saved")).unionByName(
        after.select(*keys, lit(True).alias("_saved"))
    )
    counts = tagged.groupBy(*keys).agg(
        count_if(~col("_saved")).alias("rows_before"),
        count_if("_saved").alias("rows_after"),
    )
    return counts.withColumn("counts_match", col("rows_before") == col("rows_after"))


def compare_schemas(before: DataFrame, after: DataFrame) -> list[str]:
    """Return a message for each difference in column names, types or order."""
    old_types = dict(before.dtypes)
    new_types = dict(after.dtypes)
    differences = [
        f"{name} was {old_types.get(name, 'absent')} and is {new_types.get(name, 'absent')}"
        for name in old_types | new_types
        if old_types.get(name) != new_types.get(name)
    ]
    if not differences and list(old_types) != list(new_types):
        return [f"the columns are now in the order {list(new_types)}"]
    return differences
