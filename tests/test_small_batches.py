"""Test that micro-batch cost scales with batch size rather than stored table size."""

from pyspark.sql.functions import col, concat, explode, lit, sequence

from assaylake.schemas import DELIVERY_SCHEMA
from assaylake.streaming.deliveries import CurrentGold
from tests.helpers import make_delivery, make_df, collect_sorted_tuples, work_of

N_STORED = 200_000


def test_single_row_batch_avoids_full_table_scan(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids = explode(sequence(lit(0).cast("long"), lit(N_STORED - 1)))
    initial_df = make_df(session, DELIVERY_SCHEMA, [make_delivery(0)]).withColumn(
        "activity_id", ids
    )
    initial_df = initial_df.withColumn(
        "assay_id", concat(lit("A"), col("activity_id") % 20_000)
    )
    job = CurrentGold(session, folder)
    job.apply(job.prepare(initial_df), 0)

    correction = make_delivery(1, 7, minute=1, assay_id="A7", standard_value="110")
    with work_of(session) as metrics:
        job.apply(job.prepare(make_df(session, DELIVERY_SCHEMA, [correction])), 1)
    assert 0 < metrics.rows_read < N_STORED / 3
    assert collect_sorted_tuples(job.result().filter("avg_standard_value <> 10")) == [
        ("A7", "T1", 10, 1, 20.0)
    ]
