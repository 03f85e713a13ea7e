"""Each streaming job over several batches in any order, with a stop after every batch's writes."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from assaylake.queries import pages, quality, streams
from assaylake.schemas import DELIVERY_SCHEMA, RAW_FILE_SCHEMA, TABLE_SCHEMAS
from assaylake.sources.datasets import load_table
from assaylake.streaming.deliveries import (
    CurrentGold,
    CurrentSilver,
    HourlyQuality,
    PotentHitAlerts,
)
from assaylake.streaming.pages import FeedProgress, PageFlattener
from assaylake.streaming.runner import read_stream
from tests.awkward_tables import make_edge_case_tables
from tests.helpers import (
    Stop,
    assert_same_rows,
    make_delivery,
    collect_dicts,
    make_df,
    page,
    make_raw_file,
    run_sql,
    stop,
    collect_sorted_tuples,
    write_file,
    write_tables,
)

N_BATCHES = 3

JOBS = {
    PageFlattener: ("raw_pages", streams.TYPED_RECORDS_SQL),
    FeedProgress: ("raw_pages", streams.FEED_PROGRESS_SQL),
    CurrentSilver: ("raw_activities", streams.CURRENT_SILVER_SQL),
    CurrentGold: ("raw_activities", streams.CURRENT_GOLD_SQL),
    HourlyQuality: ("raw_activities", streams.HOURLY_QUALITY_SQL),
    PotentHitAlerts: ("raw_activities", streams.POTENT_HITS_SQL),
}


def fail_once_after_each_batch(job):
    """Make the stream fail after a batch's writes, before Spark records the batch as done."""
    apply, attempted = job.apply, set()

    def apply_and_stop(batch, batch_no):
        apply(batch, batch_no)
        if batch_no not in attempted:
            attempted.add(batch_no)
            stop()

    job.apply = apply_and_stop


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("data"), make_edge_case_tables())


@pytest.fixture(scope="module")
def finished(spark, tables_dir, tmp_path_factory):
    """Every job after its last batch. They run side by side, since each leaves most cores idle."""
    root = tmp_path_factory.mktemp("streams")

    def run(kind):
        table, _ = JOBS[kind]
        rows = make_edge_case_tables()[table]
        random.Random(1).shuffle(rows)
        lookups = (
            [load_table(spark, tables_dir, "targets")]
            if kind is PotentHitAlerts
            else []
        )
        job = kind(spark, f"{root}/{kind.__name__}", *lookups)
        inbox = f"{root}/to{kind.__name__}"
        fail_once_after_each_batch(job)
        for n in range(N_BATCHES):
            write_file(f"{inbox}/{n}.parquet", TABLE_SCHEMAS[table], rows[n::N_BATCHES])
            with pytest.raises(StreamingQueryException, match=Stop.__name__):
                job.catch_up(read_stream(spark, inbox, job.input_schema))
        job.catch_up(read_stream(spark, inbox, job.input_schema))
        return job

    with ThreadPoolExecutor(len(JOBS)) as pool:
        yield {kind: pool.submit(run, kind) for kind in JOBS}


@pytest.mark.parametrize("kind", JOBS)
def test_restarts_neither_lose_nor_repeat_anything(kind, finished, tables_dir):
    _, statement = JOBS[kind]
    assert_same_rows(
        collect_dicts(finished[kind].result().result()), run_sql(tables_dir, statement)
    )


def test_each_invalid_delivery_is_quarantined_once(finished, tables_dir):
    quarantined = finished[CurrentSilver].result().quarantine.read().drop("fetched_at")
    assert_same_rows(
        collect_dicts(quarantined), run_sql(tables_dir, quality.QUARANTINED_SQL)
    )


def test_each_unreadable_file_is_quarantined_whole(finished, tables_dir):
    unreadable = f"""
        SELECT * FROM raw_pages SEMI JOIN (
            SELECT * FROM ({pages.FILE_INVENTORY_SQL}) WHERE file_status NOT IN ('ok', 'ignored')
        ) USING (feed_id, file_name)"""
    quarantined = finished[PageFlattener].result().quarantine.read()
    assert_same_rows(collect_dicts(quarantined), run_sql(tables_dir, unreadable))


def test_a_late_page_closes_its_gap(spark, folder):
    job = FeedProgress(spark, folder)
    full = page(1, 2, 3, 4, 5)
    arrivals = [
        (make_raw_file(1, 3, page()), 0),
        (make_raw_file(1, 1, full), 1),
        (make_raw_file(1, 2, full), 3),
    ]
    for batch_no, (file, through) in enumerate(arrivals):
        job.apply(job.prepare(make_df(spark, RAW_FILE_SCHEMA, [file])), batch_no)
        assert collect_sorted_tuples(
            job.result(), "contiguous_through", "completed"
        ) == [(through, through == 3)]


def test_a_stop_between_the_writes_of_one_batch_counts_nothing_twice(
    spark, folder, monkeypatch
):
    job = HourlyQuality(spark, folder)
    job.apply(job.prepare(make_df(spark, DELIVERY_SCHEMA, [make_delivery(1)])), 0)
    batch = job.prepare(
        make_df(spark, DELIVERY_SCHEMA, [make_delivery(1), make_delivery(2, delay=61)])
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(job.hourly.versions, "merge", stop)
        job.apply(batch, 1)
    job.apply(batch, 1)
    assert collect_sorted_tuples(
        job.result(), "n_deliveries", "n_replays", "n_late"
    ) == [(2, 1, 1)]

    with pytest.raises(ValueError, match="does not belong"):
        job.apply(batch, 0)
