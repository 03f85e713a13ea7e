"""Process deliveries: individual incoming records, including replays, corrections and late data.

Rows with the same ``delivery_id`` are duplicates. An activity's latest delivery is the one with the
greatest ``fetched_at``, with ties broken by ``delivery_id``. Arrival order is ignored.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, desc, lit, struct, when

from assaylake.functions.activities import (
    has_invalid_number,
    is_missing_required,
    row_checks,
)
from assaylake.operators.ordered import (
    GroupWindows,
    first_row_per_group,
    apply_group_windows,
)
from assaylake.operators.records import conform_records, cast_validated_records
from assaylake.schemas import ACTIVITY_FIELDS, CONTENT_FIELDS

RECENCY_COLUMNS = ("fetched_at", "delivery_id")


def is_valid() -> Column:
    """Return whether a delivery passes the quality gate's row-level checks. Never null."""
    return ~is_missing_required() & ~has_invalid_number()


def accepted(deliveries: DataFrame, *extra_cols: str) -> DataFrame:
    """Cast valid rows to the Silver schema, keeping ``delivery_id``, ``fetched_at`` and replays."""
    valid_df = deliveries.filter(is_valid())
    return cast_validated_records(
        conform_records(valid_df, "delivery_id", "fetched_at", *extra_cols)
    )


def get_rejected_deliveries(deliveries: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated invalid deliveries with raw values and comma-separated ``reasons``."""
    reasons = concat_ws(
        ",", *(when(failed, name) for name, failed in row_checks().items())
    )
    invalid_df = deliveries.filter(~is_valid()).select(
        "delivery_id", *ACTIVITY_FIELDS, *extra_cols
    )
    return invalid_df.distinct().withColumn("reasons", reasons)


def get_latest_per_activity(deliveries: DataFrame) -> DataFrame:
    keyed_df = deliveries.filter(col("activity_id").isNotNull())
    return first_row_per_group(
        keyed_df, ["activity_id"], [desc(name) for name in RECENCY_COLUMNS]
    )


def get_state_as_of(
    deliveries: DataFrame, landed_before: datetime | None = None
) -> DataFrame:
    """Return each activity's latest raw delivery that landed before the cutoff, unvalidated."""
    if landed_before is not None:
        deliveries = deliveries.filter(col("landed_at") < lit(landed_before))
    return get_latest_per_activity(deliveries).select(*ACTIVITY_FIELDS, "delivery_id")


def build_revision_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per activity revision.

    A revision is a run of consecutive deliveries with identical content. It is valid from its
    first delivery's ``fetched_at`` until the next revision starts.
    """
    keyed_df = deliveries.filter(col("activity_id").isNotNull())
    content = struct(*CONTENT_FIELDS)
    is_new_delivery = (~col("delivery_id").eqNullSafe(col("earlier.delivery_id"))).cast(
        "int"
    )

    def build_revisions(df: DataFrame, windows: GroupWindows) -> DataFrame:
        delivery = struct("delivery_id", content.alias("content"))
        df = windows.previous(df, delivery, "earlier")
        df = windows.running_sum(df, is_new_delivery, "place")
        df = windows.total(df, is_new_delivery, "n_places")
        revisions = df.filter(~content.eqNullSafe(col("earlier.content")))
        revisions = windows.running_sum(revisions, lit(1), "revision_no")
        revisions = windows.following(revisions, struct("fetched_at", "place"), "next")
        end_position = coalesce(col("next.place"), col("n_places") + 1)
        return revisions.select(
            "activity_id",
            col("revision_no").cast("int"),
            "delivery_id",
            "standard_value",
            col("fetched_at").alias("valid_from"),
            col("next.fetched_at").alias("valid_to"),
            (end_position - col("place")).alias("n_deliveries"),
        )

    conformed = conform_records(keyed_df, *RECENCY_COLUMNS)
    return apply_group_windows(
        conformed,
        ["activity_id"],
        RECENCY_COLUMNS,
        build_revisions,
        merge_ties=lambda df: df.distinct(),
    )


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str = "activity_id",
    fields: Sequence[str] = CONTENT_FIELDS,
) -> DataFrame:
    """Return keys that were 'added', 'removed' or 'changed', with the changed field names.

    ``key`` must be unique and non-null in each snapshot.
    """
    before = old_df.select(key, struct(*fields).alias("old"))
    after = new_df.select(key, struct(*fields).alias("new"))
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_fields = [when(~old[name].eqNullSafe(new[name]), name) for name in fields]
    return (
        before.join(after, key, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            key,
            change_kind.alias("change_kind"),
            when(change_kind == "changed", concat_ws(",", *changed_fields)).alias(
                "changed_fields"
            ),
        )
    )
