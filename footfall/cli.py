"""Run footfall's jobs, streams and queries."""

import inspect
import json
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall import filesystem
from footfall.jobs import history, ingest, listing, report, source_scan
from footfall.jobs.log_archive import REMOVABLE_FILES, LogArchive
from footfall.operators.failures import FAILURE_REPORT_SCHEMA
from footfall.operators.inventory import build_inventory
from footfall.plans.catalog import all_queries
from footfall.primitives.frames import empty_frame
from footfall.session import command_line_session
from footfall.settings import DEFAULTS, Settings
from footfall.sinks.files import write_table
from footfall.sources import json_history, object_store, text_files
from footfall.sources.tables import SCHEMAS, table_location
from footfall.streaming.arrivals import (
    INTAKE_AUDIT,
    FileIngestor,
    LogFolderSource,
    file_stream,
)
from footfall.streaming.base import StreamJob
from footfall.streaming.failures import (
    FailureAlerts,
    FailureReport,
    ProbeBursts,
    RetryOutcomes,
)
from footfall.streaming.ingest import NotificationIngest, RejectSummary
from footfall.streaming.usage import (
    AssetStatusTracker,
    HourlyTraffic,
    IncrementalUsage,
    RevivedAssetMonitor,
)

_PATH_OPTIONS = {
    "logs": "folder with access-log files at any depth",
    "inventory": "Parquet listing of the asset store, with an 'asset' column",
    "output": "folder in which the job keeps its state and writes its results",
    "data-dir": "folder with the Parquet tables",
    "sources": "Parquet table of source files",
    "archive": "folder of the log archive, outside the log folder",
    "files": "a JSON history, or a folder of them",
    "notices": "folder into which the log store's notices arrive as Parquet files",
}

_SETTING_OPTIONS = {
    "asset-filter": "text that a requested asset must contain, and the prefix removed from it",
    "inventory-filter": "text that a listed key must contain",
    "inventory-prefix": "count only the keys under this prefix, and name them without it",
    "repository-owner": "the organisation whose source files are scanned",
    "search-strings": "the placeholders by which source files name the asset host",
    "asset-host": "what stands before a key when one asset loads another",
}

_LOG_OPTIONS = ("logs", "asset-filter")
_INVENTORY_OPTIONS = ("inventory", "inventory-filter", "inventory-prefix")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = command_line_session()
    try:
        _validate_input_paths(spark, arguments)
        arguments.action(spark, arguments)
    except FileNotFoundError as error:
        parser.exit(1, f"footfall: error: {error}\n")


def _validate_input_paths(spark: SparkSession, arguments: Namespace) -> None:
    options = vars(arguments)
    if options.get("allow_missing"):
        return
    for name in ("logs", "inventory", "sources", "files", "notices"):
        if name in options and not filesystem.exists(spark, options[name]):
            raise FileNotFoundError(f"There is nothing at --{name} {options[name]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    command = _add_command(
        subparsers, "report", _report, *_LOG_OPTIONS, *_INVENTORY_OPTIONS, "output"
    )
    command.add_argument(
        "--list-store",
        action="store_true",
        help="--inventory is the asset store itself; list it",
    )
    command.add_argument(
        "--allow-missing",
        action="store_true",
        help="take missing logs or inventory as empty",
    )
    documents_help = "also publish history, failures and total as single JSON files (default: if any is there)"
    command.add_argument(
        "--documents", action=BooleanOptionalAction, help=documents_help
    )
    command.add_argument(
        "--archive",
        help="also read this log archive, in place of the files that it holds",
    )

    _add_command(subparsers, "compare-reports", _compare_reports, "output")

    command = _add_command(
        subparsers,
        "scan-sources",
        _scan_sources,
        "sources",
        "output",
        "repository-owner",
        "search-strings",
    )
    command.add_argument(
        "--checkouts",
        action="store_true",
        help="--sources is a folder of OWNER/REPOSITORY checkouts",
    )
    command.add_argument(
        "--all-matches",
        action="store_true",
        help="report every script of a line, not just the first",
    )
    command.add_argument(
        "--markdown",
        action="store_true",
        help="also write the references as a Markdown table",
    )

    _add_command(subparsers, "ingest", _ingest, *_LOG_OPTIONS, "output")
    _add_command(subparsers, "load-logs", _load_logs, "logs", "data-dir")
    _add_command(subparsers, "import-history", _import_history, "files", "output")
    _add_command(subparsers, "export-history", _export_history, "output")

    command = _add_command(subparsers, "retire-history", _retire_history, "output")
    command.add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="first UTC day to keep in full",
    )

    command = _add_command(
        subparsers, "archive-logs", _archive_logs, "logs", "archive", "output"
    )
    command.add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="first UTC day not to archive",
    )

    command = _add_command(
        subparsers, "update-listing", _update_listing, *_LOG_OPTIONS, "output"
    )
    command.add_argument(
        "--start-from", help="Parquet listing to store first; needed on the first run"
    )

    command = _add_command(subparsers, "audit-intake", _audit_intake, "logs", "output")
    command.add_argument(
        "--stream",
        default=IncrementalUsage.name,
        help="the stream's name (default: %(default)s)",
    )

    _add_stream_commands(
        subparsers.add_parser("stream", help="Keep a table current as logs arrive.")
    )
    _add_query_commands(
        subparsers.add_parser(
            "query", help="Answer a ready-made query over a folder of tables."
        )
    )
    return parser


def _add_command(
    subparsers, name: str, action: Callable, *options: str, described_by: object = None
) -> ArgumentParser:
    """Add a subcommand with the given ``options``; path options are required and settings are optional."""
    summary = inspect.getdoc(described_by or action).splitlines()[0].replace("``", "")
    command = subparsers.add_parser(
        name, help=summary.replace("%", "%%"), description=summary
    )
    command.set_defaults(action=action, **asdict(DEFAULTS))
    for option in options:
        if option in _PATH_OPTIONS:
            command.add_argument(
                f"--{option}", required=True, help=_PATH_OPTIONS[option]
            )
        else:
            nargs = "+" if option == "search-strings" else None
            command.add_argument(
                f"--{option}",
                nargs=nargs,
                help=f"{_SETTING_OPTIONS[option]} (default: %(default)r)",
            )
    return command


def _add_stream_commands(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="STREAM")

    def add_stream(
        job_type: type[StreamJob], action: Callable, *options: str
    ) -> ArgumentParser:
        command = _add_command(
            subparsers, job_type.name, action, *options, "output", described_by=job_type
        )
        command.add_argument(
            "--interval",
            type=int,
            help="keep running, and look for new files every so many seconds",
        )
        limit_group = command.add_mutually_exclusive_group()
        limit_group.add_argument(
            "--max-files-per-batch",
            type=int,
            help="work a backlog off in batches of this size",
        )
        if job_type is not NotificationIngest:
            limit_group.add_argument(
                "--max-bytes-per-batch",
                type=int,
                help="the same by the sizes of the log files",
            )
        return command

    add_stream(IncrementalUsage, _stream_usage, *_LOG_OPTIONS, *_INVENTORY_OPTIONS)
    add_stream(
        RevivedAssetMonitor, _stream_revived_assets, *_LOG_OPTIONS, *_INVENTORY_OPTIONS
    )
    add_stream(NotificationIngest, _stream_notices, *_LOG_OPTIONS, "notices")
    failure_report_command = add_stream(
        FailureReport, _stream_failure_report, *_LOG_OPTIONS
    )
    failure_report_command.add_argument(
        "--earlier-report", help="Parquet failure report to start from"
    )
    for job_type in (FailureAlerts, AssetStatusTracker, HourlyTraffic, RejectSummary):
        add_stream(job_type, partial(_stream_logs, job_type), *_LOG_OPTIONS)
    for job_type in (RetryOutcomes, ProbeBursts):
        add_stream(job_type, partial(_stream_logs, job_type), "logs")


def _add_query_commands(parser: ArgumentParser) -> None:
    """Add a subcommand for each query, deriving its options from the query's signature."""
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in all_queries().items():
        parameters = inspect.signature(query).parameters
        settings = _SETTING_OPTIONS if "settings" in parameters else ()
        command = _add_command(
            subparsers,
            name,
            partial(_run_query, query),
            "data-dir",
            *settings,
            described_by=query,
        )
        command.add_argument(
            "--write-to",
            help="new folder for the result as Parquet; without it, show the first rows",
        )
        if "output" in parameters:
            command.add_argument("--output", help=_PATH_OPTIONS["output"])
        for parameter in parameters.values():
            option = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if isinstance(default, date | float | int | str):
                converter = (
                    date.fromisoformat if isinstance(default, date) else type(default)
                )
                command.add_argument(
                    option, type=converter, default=default, help="default: %(default)s"
                )


def _build_settings(arguments: Namespace) -> Settings:
    values = {field.name: getattr(arguments, field.name) for field in fields(Settings)}
    return Settings(**values | {"search_strings": tuple(arguments.search_strings)})


def _call_with_options[Result](
    function: Callable[..., Result], spark: SparkSession, arguments: Namespace
) -> Result:
    """Call ``function``, binding command-line options to its parameters by name."""
    options = vars(arguments) | {"spark": spark, "settings": _build_settings(arguments)}
    return function(
        **{name: options[name] for name in inspect.signature(function).parameters}
    )


def _report(spark: SparkSession, arguments: Namespace) -> None:
    """Merge the logs into the history, and write the failed requests and the usage totals."""
    counts = _call_with_options(report.run_report, spark, arguments)
    print(json.dumps(asdict(counts)))


def _compare_reports(spark: SparkSession, arguments: Namespace) -> None:
    """Write the diff between the last two usage reports, and print whether the latest had complete input."""
    job = report.ReportJob(spark, arguments.output)
    if not job.latest_reports():
        raise FileNotFoundError(f"There is no report at {arguments.output}")
    changes_df = write_table(
        job.usage_changes(), f"{job.output}/{report.USAGE_CHANGES}"
    )
    counts = job.latest_counts()
    print(
        json.dumps(
            {
                "complete": counts and counts.complete,
                "changes": _count_by(changes_df, "change"),
            }
        )
    )


def _audit_intake(spark: SparkSession, arguments: Namespace) -> None:
    """Write an audit of a stream's log files: ingested, pending, or deleted before ingestion."""
    state_dir = f"{arguments.output}/{arguments.stream}"
    if not filesystem.exists(spark, state_dir):
        raise FileNotFoundError(f"There is no stream at {state_dir}")
    audit_df = FileIngestor(LogFolderSource(spark, arguments.logs), state_dir).audit()
    print(
        json.dumps(
            _count_by(write_table(audit_df, f"{state_dir}/{INTAKE_AUDIT}"), "status")
        )
    )


def _count_by(df: DataFrame, column: str) -> dict[str, int]:
    return dict(sorted(df.groupBy(column).count().collect()))


def _scan_sources(spark: SparkSession, arguments: Namespace) -> None:
    """Find the source lines that reference scripts."""
    read_checkouts = partial(
        object_store.read_source_tree, spark, owner=arguments.repository_owner
    )
    read_sources = read_checkouts if arguments.checkouts else spark.read.parquet
    source_scan.scan_sources(
        read_sources(arguments.sources),
        arguments.output,
        arguments.repository_owner,
        arguments.search_strings,
        all_matches=arguments.all_matches,
        markdown=arguments.markdown,
    )


def _ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Write the deduplicated requests from a log directory to a table."""
    ingest.ingest_logs(spark, arguments.logs, arguments.output, arguments.asset_filter)


def _load_logs(spark: SparkSession, arguments: Namespace) -> None:
    """Load a log directory into the access_logs table used by the queries."""
    lines_df = text_files.read_numbered_lines(spark, arguments.logs)
    lines_df.write.parquet(table_location(arguments.data_dir, "access_logs"))


def _archive_logs(spark: SparkSession, arguments: Namespace) -> None:
    """Compact old log files into an archive, and list the originals that are safe to delete."""
    archive = LogArchive(spark, arguments.archive)
    archived_count = archive.add(arguments.logs, arguments.before)
    removable_df = write_table(
        archive.removable(arguments.logs), f"{arguments.output}/{REMOVABLE_FILES}"
    )
    print(
        json.dumps(
            {"archived_files": archived_count, "removable_files": removable_df.count()}
        )
    )


def _import_history(spark: SparkSession, arguments: Namespace) -> None:
    """Merge histories that were saved as JSON arrays into the stored history."""
    history.import_history(
        json_history.read_arrays(spark, arguments.files), arguments.output
    )


def _export_history(spark: SparkSession, arguments: Namespace) -> None:
    """Export the stored history as JSON array files."""
    history.export_history(_require_history(spark, arguments).read(), arguments.output)


def _retire_history(spark: SparkSession, arguments: Namespace) -> None:
    """Roll up old requests into daily counts, preserving all totals, and list the directories that can be expired."""
    request_history = _require_history(spark, arguments)
    request_history.retire(arguments.before)
    print(json.dumps({"expirable_folders": request_history.expirable()}))


def _require_history(
    spark: SparkSession, arguments: Namespace
) -> history.RequestHistory:
    request_history = history.get_request_history(spark, arguments.output)
    if not filesystem.exists(spark, request_history.location):
        raise FileNotFoundError(f"There is no history at {request_history.location}")
    return request_history


def _update_listing(spark: SparkSession, arguments: Namespace) -> None:
    """Apply the uploads and deletions in the logs to the stored listing."""
    if arguments.start_from:
        listing.write_listing_snapshot(
            spark.read.parquet(arguments.start_from), arguments.output
        )
    listing.update_listing(
        text_files.read_lines(spark, arguments.logs),
        arguments.output,
        arguments.asset_filter,
    )


def _stream_usage(spark: SparkSession, arguments: Namespace) -> None:
    _stream_logs(IncrementalUsage, spark, arguments, _load_inventory(spark, arguments))


def _stream_revived_assets(spark: SparkSession, arguments: Namespace) -> None:
    history_counts_df = history.get_request_history(spark, arguments.output).counts()
    _stream_logs(
        RevivedAssetMonitor,
        spark,
        arguments,
        _load_inventory(spark, arguments),
        history_counts_df,
    )


def _stream_failure_report(spark: SparkSession, arguments: Namespace) -> None:
    location = arguments.earlier_report
    previous_report_df = (
        spark.read.parquet(location)
        if location
        else empty_frame(spark, FAILURE_REPORT_SCHEMA)
    )
    _stream_logs(FailureReport, spark, arguments, previous_report_df)


def _stream_notices(spark: SparkSession, arguments: Namespace) -> None:
    fetch_lines = partial(text_files.fetch_lines, root=arguments.logs)
    reader = file_stream(spark, arguments.max_files_per_batch).schema(
        SCHEMAS["log_notifications"]
    )
    job = NotificationIngest(
        spark, arguments.output, fetch_lines, settings=_build_settings(arguments)
    )
    _run_streaming_job(job, reader.parquet(arguments.notices), arguments)


def _stream_logs(
    job_type: type[StreamJob],
    spark: SparkSession,
    arguments: Namespace,
    *inputs: DataFrame,
) -> None:
    job = job_type(
        spark, arguments.output, *inputs, settings=_build_settings(arguments)
    )
    max_files = arguments.max_files_per_batch
    max_bytes = arguments.max_bytes_per_batch
    _run_streaming_job(
        job,
        LogFolderSource(
            spark,
            arguments.logs,
            max_files_per_batch=max_files,
            max_bytes_per_batch=max_bytes,
        ),
        arguments,
    )


def _run_streaming_job(job: StreamJob, stream: DataFrame, arguments: Namespace) -> None:
    job.start(
        stream,
        None if arguments.interval is None else timedelta(seconds=arguments.interval),
    ).awaitTermination()
    job.result().show(truncate=False)


def _load_inventory(spark: SparkSession, arguments: Namespace) -> DataFrame:
    listing_df = spark.read.parquet(arguments.inventory)
    return build_inventory(
        listing_df, arguments.inventory_filter, arguments.inventory_prefix
    )


def _run_query(
    query: Callable[..., DataFrame], spark: SparkSession, arguments: Namespace
) -> None:
    result_df = _call_with_options(query, spark, arguments)
    if arguments.write_to:
        result_df.write.parquet(arguments.write_to)
    else:
        result_df.show(truncate=False)
