"""Command-line interface with one subcommand per job.

Exits with status 0 on success. Exits with status 1 if an input is missing, an enforced check
fails, or the job finishes with an aborted feed or a skipped feed or batch.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from assaylake import schemas
from assaylake.functions.paging import PAGE_SIZE
from assaylake.operators.molecule_lists import ListTooLongError
from assaylake.plans.archive import archive_pages, write_inventory
from assaylake.plans.chain import run_pipeline
from assaylake.plans.cleaning import clean_silver
from assaylake.plans.deliveries import triage_deliveries, upsert
from assaylake.plans.flatten import combine_batches, flatten_feeds, write_page_files
from assaylake.plans.gold import SILVER_LAYOUT, publish_gold, refresh_gold
from assaylake.plans.ingest import ingest
from assaylake.plans.labelled import publish_labelled
from assaylake.plans.mappings import check_mappings, parse_mapping
from assaylake.plans.reporting import DataQualityError
from assaylake.plans.silver import publish_silver
from assaylake.queries.catalogue import discover_queries, describe_queries
from assaylake.scratch import scratch_scope
from assaylake.session import create_session
from assaylake.sources.catalog import NamedTable
from assaylake.sources.datasets import read_with_required_columns, save_parquet
from assaylake.sources.http_client import PageClient, RetryPolicy
from assaylake.sources.landing import LandingZone
from assaylake.sources.names import is_table_name
from assaylake.sources.page_files import (
    DEFAULT_FOLDER_ID,
    read_cursor_files,
    read_files,
    write_files,
)
from assaylake.sources.service import LiveService, PageService, RecordedService
from assaylake.sources.versioned import UnknownVersionError, VersionedTable
from assaylake.streaming import deliveries as delivery_jobs
from assaylake.streaming import pages as page_jobs
from assaylake.streaming.runner import StreamJob, read_stream

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_EXPECTED_ERRORS = (
    DataQualityError,
    FileExistsError,
    FileNotFoundError,
    ListTooLongError,
    UnknownVersionError,
)


def main(argv: Sequence[str] | None = None) -> int:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s [%(levelname)s] %(message)s")
    logging.getLogger("assaylake").setLevel(logging.INFO)
    spark = create_session()
    try:
        with scratch_scope(spark):
            return arguments.run(spark, arguments) or 0
    except _EXPECTED_ERRORS as exc:
        log.error(exc)
        return 1


def _run_ingest(spark: SparkSession, arguments: Arguments) -> int:
    """Ingest pages from the service into the landing zone, resuming any previous run."""
    zone = _build_landing_zone(spark, arguments.output, arguments)
    return 1 if ingest(*_build_service(spark, arguments), zone).n_stopped else 0


def _run_flatten(spark: SparkSession, arguments: Arguments) -> int:
    """Flatten raw pages into nine-field Silver JSON, both per page and combined."""
    files_df = _read_raw_files(spark, arguments.input, arguments.layout)
    if arguments.landed:
        files_df = LandingZone(spark, arguments.landed, earlier_files=files_df).files()
    result = flatten_feeds(files_df, arguments.output, dict(arguments.source_key))
    n_stale = 0
    if arguments.page_files:
        n_stale = write_page_files(result, arguments.page_files, arguments.output)
    return 1 if result.n_unreadable or n_stale else 0


def _run_combine(spark: SparkSession, arguments: Arguments) -> int:
    """Export each batch of Silver pages as one numbered sequence of records."""
    files_df = _read_silver_files(spark, arguments)
    result = combine_batches(files_df, arguments.output, dict(arguments.source_key))
    return 1 if result.n_unreadable else 0


def _run_silver(spark: SparkSession, arguments: Arguments) -> int:
    """Validate Silver pages and write Parquet, both unpartitioned and partitioned by type."""
    files_df = _read_silver_files(spark, arguments)
    result = publish_silver(
        files_df, arguments.output, arguments.strict, dict(arguments.source_key)
    )
    return 1 if result.n_rejected else 0


def _labelled(spark: SparkSession, arguments: Arguments) -> None:
    """Publish Silver Parquet as a base table and as a labelled, versioned table."""
    publish_labelled(
        _read_silver_rows(spark, arguments.input, arguments),
        VersionedTable(spark, f"{arguments.output}/base_copy"),
        NamedTable(spark, arguments.base_table, f"{arguments.output}/base"),
        NamedTable(spark, arguments.labelled_table, f"{arguments.output}/labelled"),
    )


def _gold(spark: SparkSession, arguments: Arguments) -> None:
    """Build, write and validate the Gold table from Silver Parquet."""
    publish_gold(
        _read_silver_rows(spark, arguments.input, arguments),
        NamedTable(spark, arguments.labelled_table, f"{arguments.output}/labelled"),
        NamedTable(spark, arguments.gold_table, f"{arguments.output}/gold"),
        arguments.molecule_lists,
    )


def _run_pipeline(spark: SparkSession, arguments: Arguments) -> int:
    """Run the full pipeline from ingestion to Gold."""
    result = run_pipeline(
        *_build_service(spark, arguments),
        zone=_build_landing_zone(spark, f"{arguments.output}/raw", arguments),
        root=arguments.output,
        table_prefix=arguments.table_prefix,
        source_keys=dict(arguments.source_key),
        list_molecules=arguments.molecule_lists,
    )
    return 0 if result.is_complete else 1


def _run_inventory(spark: SparkSession, arguments: Arguments) -> None:
    """List raw files with their size, parse status and record count."""
    write_inventory(
        _read_raw_files(spark, arguments.input, arguments.layout), arguments.output
    )


def _run_archive(spark: SparkSession, arguments: Arguments) -> None:
    """Compact raw page files into a table backed by a few large files."""
    archive_pages(
        _read_raw_files(spark, arguments.input, arguments.layout), arguments.output
    )


def _run_unpack(spark: SparkSession, arguments: Arguments) -> None:
    """Export a table of raw or Silver pages as individual files in a new folder."""
    files_df = read_with_required_columns(
        spark, arguments.input, "feed_id bigint, file_name string, body string"
    )
    log.info("wrote %d files", write_files(files_df, arguments.output))


def _run_triage(spark: SparkSession, arguments: Arguments) -> None:
    """Split deliveries into accepted and quarantine tables."""
    triage_deliveries(
        read_with_required_columns(spark, arguments.input, schemas.DELIVERY_SCHEMA),
        arguments.output,
    )


def _run_upsert(spark: SparkSession, arguments: Arguments) -> None:
    """Upsert deliveries into the versioned Silver table and refresh its Gold table."""
    silver_table = VersionedTable(
        spark, f"{arguments.output}/silver", layout=SILVER_LAYOUT
    )
    if arguments.initial_silver and not silver_table.n_versions():
        silver_table.overwrite(
            _read_silver_rows(spark, arguments.initial_silver, arguments)
        )
    deliveries_df = read_with_required_columns(
        spark, arguments.input, schemas.DELIVERY_SCHEMA
    )
    upsert(silver_table, deliveries_df, f"{arguments.output}/quarantine")
    refresh_gold(silver_table, VersionedTable(spark, f"{arguments.output}/gold"))


def _run_stream(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming job on Parquet files as they arrive in a folder."""
    job = _build_stream_job(spark, arguments)
    stream_df = read_stream(spark, arguments.input, job.input_schema)
    job.start(stream_df, arguments.every).awaitTermination()


def _run_history(spark: SparkSession, arguments: Arguments) -> None:
    """Show the version history of a table."""
    _output_result(_open_versioned_table(spark, arguments.table).history(), arguments)


def _read(spark: SparkSession, arguments: Arguments) -> None:
    """Show or export the current or an earlier version of a table."""
    _output_result(
        _open_versioned_table(spark, arguments.table).read(arguments.version), arguments
    )


def _run_restore(spark: SparkSession, arguments: Arguments) -> None:
    """Restore a table to an earlier version. All versions remain readable."""
    _open_versioned_table(spark, arguments.table).restore(arguments.version)


def _run_clean(spark: SparkSession, arguments: Arguments) -> None:
    """Write a deduplicated copy of Silver and quarantine rows with invalid IDs."""
    clean_silver(_read_silver_rows(spark, arguments.input, arguments), arguments.output)


def _run_mapping(spark: SparkSession, arguments: Arguments) -> None:
    """Show how many raw records contain each field's source key, per feed."""
    files_df = _read_raw_files(spark, arguments.input, arguments.layout)
    _output_result(
        check_mappings(files_df, {"given": dict(arguments.source_key)}), arguments
    )


def _run_query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a predefined query on a folder of tables."""
    _output_result(discover_queries()[arguments.name](spark, arguments.data), arguments)


def _run_retired(spark: SparkSession, arguments: Arguments) -> None:
    """List folders referenced only by a table's old versions. Nothing is deleted."""
    for folder in _open_versioned_table(spark, arguments.table).retired_folders(
        arguments.keep
    ):
        print(folder)


def _open_versioned_table(spark: SparkSession, name_or_folder: str) -> VersionedTable:
    if is_table_name(name_or_folder) and spark.catalog.tableExists(name_or_folder):
        return NamedTable.existing(spark, name_or_folder).versions
    return VersionedTable(spark, name_or_folder)


def _build_service(
    spark: SparkSession, arguments: Arguments
) -> tuple[PageService, DataFrame]:
    """Return the service and requested feeds (default: all recorded feeds, or one live feed)."""
    retry_policy = RetryPolicy(
        arguments.max_calls, arguments.first_wait, arguments.timeout
    )
    if arguments.feed_table:
        feeds_df = read_with_required_columns(
            spark, arguments.feed_table, "feed_id bigint"
        )
    else:
        feed_ids = lit(arguments.feed or [DEFAULT_FOLDER_ID]).cast("array<bigint>")
        feeds_df = spark.range(1).select(explode(feed_ids).alias("feed_id"))
    if arguments.url:
        return (
            LiveService(PageClient(arguments.url, retry_policy), arguments.connections),
            feeds_df,
        )
    calls_df = read_with_required_columns(
        spark, arguments.recorded, schemas.RECORDED_CALL_SCHEMA
    )
    service = RecordedService(calls_df, retry_policy)
    return service, (
        feeds_df if arguments.feed or arguments.feed_table else service.feeds()
    )


def _build_landing_zone(
    spark: SparkSession, root: str, arguments: Arguments
) -> LandingZone:
    files_df = cursors_df = None
    if arguments.earlier_pages:
        files_df = _read_raw_files(spark, arguments.earlier_pages, arguments.layout)
    if arguments.earlier_cursors and arguments.layout == "files":
        cursors_df = read_cursor_files(spark, arguments.earlier_cursors)
    elif arguments.earlier_cursors:
        cursors_df = read_with_required_columns(
            spark, arguments.earlier_cursors, schemas.CURSOR_SCHEMA
        )
    return LandingZone(spark, root, arguments.page_size, files_df, cursors_df)


def _read_raw_files(spark: SparkSession, path: str, layout: str) -> DataFrame:
    if layout == "files":
        return read_files(spark, path, name_glob="*", allow_empty=True)
    return read_with_required_columns(spark, path, schemas.RAW_FILE_SCHEMA)


def _read_silver_files(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Read Silver pages, treating each feed in the ``flatten`` output as a batch."""
    if arguments.layout == "files":
        return read_files(spark, arguments.input, "batch_id")
    return spark.read.parquet(arguments.input).withColumnRenamed("feed_id", "batch_id")


def _read_silver_rows(
    spark: SparkSession, path: str, arguments: Arguments
) -> DataFrame:
    return read_with_required_columns(
        spark, path, schemas.SILVER_ACTIVITY_SCHEMA, dict(arguments.source_key)
    )


def _build_stream_job(spark: SparkSession, arguments: Arguments) -> StreamJob:
    root = arguments.output
    match arguments.job:
        case "flatten":
            return page_jobs.PageFlattener(spark, root, dict(arguments.source_key))
        case "progress":
            return page_jobs.FeedProgress(spark, root, arguments.page_size)
        case "silver":
            return delivery_jobs.CurrentSilver(spark, root)
        case "gold":
            return delivery_jobs.CurrentGold(spark, root)
        case "quality":
            return delivery_jobs.HourlyQuality(spark, root)
    if not arguments.targets:
        raise SystemExit("the hits job needs --targets")
    targets_df = read_with_required_columns(
        spark, arguments.targets, schemas.TABLE_SCHEMAS["targets"]
    )
    return delivery_jobs.PotentHitAlerts(spark, root, targets_df)


def _output_result(rows: DataFrame, arguments: Arguments) -> None:
    if arguments.explain:
        rows.explain("formatted")
    elif arguments.save:
        log.info("saved %d rows", save_parquet(rows, f"{arguments.save}/result").n_rows)
    else:
        rows.show(arguments.rows, truncate=60)


def _source_keys(text: str) -> list[tuple[str, str]]:
    try:
        return list(parse_mapping(text).items())
    except ValueError as exc:
        raise argparse.ArgumentTypeError(exc) from exc


def _read_source_keys(path: str) -> list[tuple[str, str]]:
    try:
        return _source_keys(Path(path).read_text(encoding="utf-8"))
    except OSError as exc:
        raise argparse.ArgumentTypeError(exc) from exc


_OPTIONS = {
    "--input": dict(required=True, help="where the job reads"),
    "--output": dict(
        required=True, help="the folder in which the job keeps its datasets"
    ),
    "--layout": dict(
        choices=("table", "files"),
        default="table",
        help="whether pages and cursors are rows of a Parquet table or JSON files",
    ),
    "--page-size": dict(type=int, default=PAGE_SIZE, help="records per page"),
    "--connections": dict(
        type=int, default=8, help="calls to the live service at a time"
    ),
    "--max-calls": dict(type=int, default=RetryPolicy.max_calls, help="calls per page"),
    "--first-wait": dict(
        type=int,
        default=RetryPolicy.first_wait_seconds,
        help="seconds before the first retry",
    ),
    "--timeout": dict(
        type=float, default=RetryPolicy.timeout_seconds, help="seconds per call"
    ),
    "--earlier-pages": dict(help="raw pages that another ingest left"),
    "--earlier-cursors": dict(help="cursors that another ingest left"),
    "--landed": dict(
        help="the output of an ingest that carried on from the input's pages"
    ),
    "--source-key": dict(
        type=_source_keys,
        action="extend",
        default=[],
        metavar="FIELD=KEY",
        help="the input's own name for a field; may be repeated",
    ),
    "--source-keys": dict(
        type=_read_source_keys,
        action="extend",
        dest="source_key",
        metavar="FILE",
        help="a file with one FIELD=KEY per line",
    ),
    "--page-files": dict(
        metavar="FOLDER",
        help="also write each Silver page as a file, over any of the same name; report stale ones",
    ),
    "--strict": dict(
        action=argparse.BooleanOptionalAction,
        default=True,
        help="leave Silver as it is if any batch fails the gate (the default), or write the others",
    ),
    "--base-table": dict(
        default="activity_base", help="catalog name of the base table"
    ),
    "--labelled-table": dict(
        default="activity_labelled", help="catalog name of labelled Silver"
    ),
    "--gold-table": dict(default="activity_gold", help="catalog name of Gold"),
    "--table-prefix": dict(
        default="activity", help="start of the tables' catalog names"
    ),
    "--molecule-lists": dict(
        action=argparse.BooleanOptionalAction,
        default=True,
        help="list each pair's molecules",
    ),
    "--initial-silver": dict(help="Silver Parquet to start from, on the first run"),
    "job": dict(choices=("flatten", "progress", "silver", "gold", "quality", "hits")),
    "--every": dict(help="keep running at this interval, such as '5 minutes'"),
    "--targets": dict(help="the targets table, for the hits job"),
    "table": dict(help="the catalog name or the folder of a versioned table"),
    "--version": dict(type=int, help="an earlier version to read"),
    "version": dict(type=int, help="the version to bring back"),
    "--keep": dict(
        type=int, required=True, help="how many of the newest versions stay readable"
    ),
    "name": dict(
        choices=list(discover_queries()),
        metavar="NAME",
        help="one of the queries below",
    ),
    "--data": dict(required=True, help="the folder that holds <table>.parquet"),
    "--rows": dict(type=int, default=20, help="rows to show"),
    "--save": dict(metavar="FOLDER", help="write all rows to FOLDER/result instead"),
    "--explain": dict(action="store_true", help="print the result's plan instead"),
}

_PATH_OPTIONS = ("--input", "--output")
_PAGE_FILE_OPTIONS = (*_PATH_OPTIONS, "--layout")
_SILVER_OPTIONS = (*_PATH_OPTIONS, "--source-key")
_PAGINATION_OPTIONS = (
    "--page-size",
    "--connections",
    "--max-calls",
    "--first-wait",
    "--timeout",
)
_LANDING_OPTIONS = (
    "--output",
    *_PAGINATION_OPTIONS,
    "--earlier-pages",
    "--earlier-cursors",
    "--layout",
)
_DISPLAY_OPTIONS = ("--rows", "--save", "--explain")

_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {
    "ingest": (_run_ingest, _LANDING_OPTIONS),
    "flatten": (
        _run_flatten,
        (*_PAGE_FILE_OPTIONS, "--landed", "--source-key", "--page-files"),
    ),
    "combine": (_run_combine, (*_PAGE_FILE_OPTIONS, "--source-key")),
    "silver": (_run_silver, (*_PAGE_FILE_OPTIONS, "--source-key", "--strict")),
    "labelled": (_labelled, (*_SILVER_OPTIONS, "--base-table", "--labelled-table")),
    "gold": (
        _gold,
        (*_SILVER_OPTIONS, "--labelled-table", "--gold-table", "--molecule-lists"),
    ),
    "chain": (
        _run_pipeline,
        (*_LANDING_OPTIONS, "--source-key", "--table-prefix", "--molecule-lists"),
    ),
    "inventory": (_run_inventory, _PAGE_FILE_OPTIONS),
    "archive": (_run_archive, _PAGE_FILE_OPTIONS),
    "unpack": (_run_unpack, _PATH_OPTIONS),
    "triage": (_run_triage, _PATH_OPTIONS),
    "upsert": (_run_upsert, (*_SILVER_OPTIONS, "--initial-silver")),
    "stream": (
        _run_stream,
        ("job", *_PATH_OPTIONS, "--every", "--targets", "--page-size", "--source-key"),
    ),
    "history": (_run_history, ("table", *_DISPLAY_OPTIONS)),
    "read": (_read, ("table", "--version", *_DISPLAY_OPTIONS)),
    "restore": (_run_restore, ("table", "version")),
    "clean": (_run_clean, _SILVER_OPTIONS),
    "mapping": (
        _run_mapping,
        ("--input", "--layout", "--source-key", *_DISPLAY_OPTIONS),
    ),
    "retired": (_run_retired, ("table", "--keep")),
    "query": (_run_query, ("name", "--data", *_DISPLAY_OPTIONS)),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="assaylake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=inspect.getdoc(handler),
            description=inspect.getdoc(handler),
            epilog=describe_queries() if handler is _run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        if handler in (_run_ingest, _run_pipeline):
            _add_service_options(subparser)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        if "--source-key" in options:
            subparser.add_argument("--source-keys", **_OPTIONS["--source-keys"])
    return parser


def _add_service_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", help="the live service; {feed_id} stands for the feed"
    )
    source_group.add_argument("--recorded", help="a Parquet table of recorded calls")
    feed_group = parser.add_mutually_exclusive_group()
    feed_group.add_argument(
        "--feed", type=int, action="append", help="a feed to read; may be repeated"
    )
    feed_group.add_argument(
        "--feed-table", help="a Parquet table whose feed_id names the feeds"
    )
