"""Streaming jobs over activity deliveries, handling duplicates, corrections and late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from assaylake.functions.activities import (
    all_present,
    has_invalid_number,
    is_measured_as,
    is_missing_required,
)
from assaylake.functions.times import MICROS_PER_HOUR, utc_hour
from assaylake.operators.deliveries import (
    RECENCY_COLUMNS,
    accepted,
    get_latest_per_activity,
    get_rejected_deliveries,
)
from assaylake.operators.gold import select_gold_measurements, summarise_pairs
from assaylake.operators.joins import broadcast_join
from assaylake.operators.records import conform_records, label, cast_unvalidated_records
from assaylake.plans.gold import SILVER_LAYOUT, refresh_gold
from assaylake.schemas import (
    ACTIVITY_FIELDS,
    DELIVERY_SCHEMA,
    SILVER_ACTIVITY_SCHEMA,
    TEXT_ACTIVITY_SCHEMA,
)
from assaylake.scratch import run_concurrently
from assaylake.sources.versioned import VersionedTable
from assaylake.streaming.runner import AppendOnlyTable, StreamJob, VersionedStateTable

_CURRENT_SILVER_SCHEMA = f"{SILVER_ACTIVITY_SCHEMA}, activity_value_status string, delivery_id bigint, fetched_at timestamp"
_QUARANTINE_SCHEMA = (
    f"delivery_id bigint, {TEXT_ACTIVITY_SCHEMA}, fetched_at timestamp, reasons string"
)
_CHECK_RESULT_SCHEMA = (
    "delivery_id bigint, fetched_at timestamp, "
    "invalid_number boolean, missing_required boolean, late boolean"
)
_HOURLY_QUALITY_SCHEMA = (
    "hour_start timestamp, n_deliveries bigint, n_replays bigint, n_invalid_numbers bigint, "
    "n_missing_required bigint, n_late bigint"
)
_ALERT_SCHEMA = (
    "delivery_id bigint, activity_id bigint, molecule_id string, target_id string, "
    "description string, standard_value double, fetched_at timestamp"
)


class CurrentSilver(StreamJob):
    """Upserts each activity's latest valid delivery into ``silver``; quarantines invalid ones."""

    input_schema = DELIVERY_SCHEMA

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        merge_keys = ["activity_id"]
        self.silver = VersionedStateTable(
            spark, f"{root}/silver", _CURRENT_SILVER_SCHEMA, merge_keys, SILVER_LAYOUT
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{root}/quarantine", _QUARANTINE_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*ACTIVITY_FIELDS, *RECENCY_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        invalid_df = _deduplicate_deliveries(
            get_rejected_deliveries(batch_df, "fetched_at"), self.quarantine, batch_no
        )
        run_concurrently(
            self.spark,
            lambda: self.silver.update(
                batch_no, lambda: self._newer_than_stored(batch_df)
            ),
            lambda: self.quarantine.append(invalid_df, batch_no),
        )

    def result(self) -> DataFrame:
        return self.silver.read()

    def _newer_than_stored(self, batch_df: DataFrame) -> DataFrame:
        """Return each activity's latest valid delivery if its stored row is older or missing."""
        recency = struct(*RECENCY_COLUMNS)
        stored_df = self.silver.touched_by(batch_df).select(
            "activity_id", recency.alias("stored")
        )
        latest_df = label(get_latest_per_activity(accepted(batch_df))).join(
            stored_df, "activity_id", "left"
        )
        return latest_df.filter(col("stored").isNull() | (recency > col("stored")))


class CurrentGold(CurrentSilver):
    """Upserts into ``silver``, then refreshes only the ``gold`` pairs affected by the batch."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.gold = VersionedTable(spark, f"{root}/gold")

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        super().apply(batch_df, batch_no)
        refresh_gold(self.silver.versions, self.gold)

    def result(self) -> DataFrame:
        if self.gold.n_versions():
            return self.gold.read()
        return summarise_pairs(select_gold_measurements(self.silver.read()))


class HourlyQuality(StreamJob):
    """Counts deliveries, replays, failed checks and late arrivals per hour in ``hourly``."""

    input_schema = DELIVERY_SCHEMA

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.hourly = VersionedStateTable(
            spark, f"{root}/hourly", _HOURLY_QUALITY_SCHEMA, ["hour_start"]
        )
        self._seen = AppendOnlyTable(spark, f"{root}/seen", _CHECK_RESULT_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delay_micros = unix_micros("landed_at") - unix_micros("fetched_at")
        return stream_df.select(
            "delivery_id",
            "fetched_at",
            has_invalid_number().alias("invalid_number"),
            is_missing_required().alias("missing_required"),
            (delay_micros > MICROS_PER_HOUR).alias("late"),
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        self.hourly.update(batch_no, lambda: self._add_up(batch_df, batch_no))

    def result(self) -> DataFrame:
        return self.hourly.read()

    def _add_up(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        new_deliveries_df = self._seen.append(
            _deduplicate_deliveries(batch_df, self._seen, batch_no), batch_no
        )

        # Compute replays by counting all rows and subtracting the new deliveries.
        hour = utc_hour(col("fetched_at")).alias("hour_start")
        row_counts_df = batch_df.groupBy(hour).agg(count("*").alias("n_replays"))
        delivery_counts_df = new_deliveries_df.groupBy(hour).agg(
            count("*").alias("n_deliveries"),
            (-count("*")).alias("n_replays"),
            count_if("invalid_number").alias("n_invalid_numbers"),
            count_if("missing_required").alias("n_missing_required"),
            count_if("late").alias("n_late"),
        )
        sum_exprs = [F.sum(name).alias(name) for name in delivery_counts_df.columns[1:]]
        return (
            self.hourly.touched_by(row_counts_df)
            .unionByName(delivery_counts_df)
            .unionByName(row_counts_df, allowMissingColumns=True)
            .groupBy("hour_start")
            .agg(*sum_exprs)
        )


class PotentHitAlerts(StreamJob):
    """Appends one row to ``alerts`` for each delivered IC50 above 0 and at most ``max_nanomolar``.

    Replayed deliveries do not create duplicate alerts, and later corrections do not retract alerts.
    """

    input_schema = DELIVERY_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        targets: DataFrame,
        max_nanomolar: float = 100,
    ):
        super().__init__(spark, root)
        self.alerts = AppendOnlyTable(spark, f"{root}/alerts", _ALERT_SCHEMA)
        self._descriptions = targets.select("target_id", "description")
        self._max_nanomolar = max_nanomolar

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        value = col("standard_value")
        return (
            cast_unvalidated_records(conform_records(stream_df, *RECENCY_COLUMNS))
            .filter(all_present("molecule_id", "target_id") & is_measured_as())
            .filter((value > 0) & (value <= self._max_nanomolar))
            .select(
                *RECENCY_COLUMNS,
                "activity_id",
                "molecule_id",
                "target_id",
                "standard_value",
            )
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        new_hits_df = _deduplicate_deliveries(batch_df, self.alerts, batch_no)
        self.alerts.append(
            broadcast_join(new_hits_df, self._descriptions, ["target_id"], "left"),
            batch_no,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _deduplicate_deliveries(
    df: DataFrame, seen_table: AppendOnlyTable, batch_no: int
) -> DataFrame:
    """Deduplicate ``df`` and drop deliveries that an earlier batch wrote to ``seen_table``.

    A replay has the same ``fetched_at`` as its original, so only the time range of ``df`` is read
    from ``seen_table``. Parquet statistics prune the rest, and the semi join avoids shuffling the
    rows in that range.
    """
    if not batch_no:
        return df.distinct()
    fetched_micros = unix_micros("fetched_at")
    bounds = df.agg(F.min(fetched_micros), F.max(fetched_micros)).first()
    min_ts, max_ts = (timestamp_micros(lit(bound).cast("bigint")) for bound in bounds)
    seen_df = seen_table.read(before=batch_no).filter(
        col("fetched_at").between(min_ts, max_ts)
    )
    replayed_df = seen_df.join(
        df.select("delivery_id").distinct(), "delivery_id", "left_semi"
    )
    return df.distinct().join(replayed_df, "delivery_id", "left_anti")
