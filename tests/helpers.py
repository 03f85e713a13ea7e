"""Test data builders and result comparison helpers."""

import contextlib
import io
import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assaylake.schemas import SILVER_ACTIVITY_SCHEMA, TABLE_SCHEMAS
from assaylake.scratch import unique_name

START = datetime(2025, 1, 1, tzinfo=timezone.utc)
NAN, INF = math.nan, math.inf


class Stop(Exception):
    """Raised to simulate a killed job."""


def stop(*_, **__):
    raise Stop


def make_activity(activity_id=1, **overrides):
    """Build a typed activity record whose default values qualify for the Gold layer."""
    return {
        "activity_id": activity_id,
        "molecule_id": "M1",
        "target_id": "T1",
        "assay_id": "A1",
        "standard_type": "IC50",
        "standard_value": 10.0,
        "standard_units": "nM",
        "potency_value": 8.0,
        "document_id": "D1",
    } | overrides


def make_raw_record(activity_id=1, **overrides):
    """Build an activity record with its measurements as strings."""
    return (
        make_activity(activity_id, standard_value="10", potency_value="8") | overrides
    )


def make_delivery(delivery_id, activity_id=1, minute=0, delay=0, **overrides):
    fetched_at = START + timedelta(minutes=minute)
    timestamps = {
        "fetched_at": fetched_at,
        "landed_at": fetched_at + timedelta(minutes=delay),
    }
    return (
        make_raw_record(activity_id, delivery_id=delivery_id, **timestamps) | overrides
    )


def page(*records):
    """Return a raw page as JSON. Integers expand to default records with that activity ID."""
    activities = [
        make_raw_record(item) if isinstance(item, int) else item for item in records
    ]
    return json.dumps({"page_meta": {"next": None}, "activities": activities}, indent=2)


def make_raw_file(feed_id, name, body):
    file_name = f"page_{name}.json" if isinstance(name, int) else name
    return {
        "feed_id": feed_id,
        "file_name": file_name,
        "modified_at": START,
        "body": body,
    }


def make_silver_file(batch_id, name, body):
    text = body if isinstance(body, str) else json.dumps(body, indent=2)
    return make_raw_file(batch_id, name, text) | {"batch_id": batch_id}


def make_api_call(
    feed_id,
    offset,
    attempt=1,
    body=None,
    status=200,
    error=None,
    elapsed_ms=1,
    minute=0,
):
    return {
        "feed_id": feed_id,
        "page_offset": offset,
        "attempt": attempt,
        "recorded_at": START + timedelta(minutes=minute),
        "elapsed_ms": elapsed_ms,
        "network_error": error,
        "http_status": None if error else status,
        "body": body,
    }


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples using a Spark DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def silver(spark, rows):
    return make_df(spark, SILVER_ACTIVITY_SCHEMA, rows)


def write_file(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_tables(data_dir, tables):
    """Write each standard table as three Parquet files. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        for part in range(3):
            write_file(
                f"{data_dir}/{name}.parquet/part-{part}.parquet", schema, rows[part::3]
            )
    return str(data_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match in any row order, comparing floats to nine digits."""
    assert len(actual) == len(expected)
    sorted_rows = (sorted(rows, key=_row_sort_key) for rows in (actual, expected))
    for got, wanted in zip(*sorted_rows):
        assert list(got) == list(wanted)
        assert all(map(_close, got.values(), wanted.values())), f"{got} != {wanted}"


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextlib.contextmanager
def work_of(spark):
    """Yield Spark metrics for the jobs started in the block, populated on exit.

    ``n_jobs`` is the job count and ``rows_read`` the number of rows scanned. ``rows_shuffled`` sums
    shuffle writes over all stages. ``task_rows`` (shuffle rows read) and ``task_bytes`` (peak
    execution memory) are the highest per-task averages of any stage. ``scan_bytes`` is the total
    peak execution memory of all scan tasks.
    """
    sc = spark.sparkContext
    metrics = SimpleNamespace()
    job_group = unique_name("measured")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    metrics.n_jobs = len(jobs)
    stages = [store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.scan_bytes = sum(
        stage.peakExecutionMemory() for stage in stages if stage.inputRecords()
    )
    task_counts = [(stage, max(stage.numTasks(), 1)) for stage in stages]
    metrics.task_rows = max(
        (stage.shuffleReadRecords() / n for stage, n in task_counts), default=0
    )
    metrics.task_bytes = max(
        (stage.peakExecutionMemory() / n for stage, n in task_counts), default=0
    )


def _row_sort_key(row):
    values = list(row.values())
    return _sort_key(
        [0 if isinstance(value, float) else value for value in values] + values
    )


def _sort_key(values):
    return [
        (0, 0) if item is None else (2, 0) if item != item else (1, item)
        for item in values
    ]


def _close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
