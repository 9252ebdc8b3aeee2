"""Ingest, land, publish and query a register of trees with Spark."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from treeline.catalog import QUERIES, STREAMS
from treeline.operators.records import flatten_point
from treeline.plans import fetch, ingest, land, publish, read
from treeline.plans.flow import Pipeline, SweepPipeline
from treeline.plans.retention import RETENTION_PERIOD, archive_expired_snapshots
from treeline.quality.messages import get_quarantine_table
from treeline.quality.redrive import redrive
from treeline.quality.salvage import recover_records
from treeline.reports.dashboards import PANELS
from treeline.session import build_session
from treeline.sources.database import JdbcResultStore, get_credentials
from treeline.sources.landing import LandingFolder
from treeline.sources.message_log import ParquetLog, KafkaLog, MessageLog
from treeline.sources.paged_service import PagedService
from treeline.sources.results import ParquetResultStore, ResultStore
from treeline.sources.tables import write_and_count
from treeline.streaming.landing import CheckedLander, Lander, MapFeed
from treeline.streaming.trees import RegisterCheck

Counts = dict[str, object]

_KAFKA_PREFIX = "kafka://"


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, or `now`, into a naive UTC datetime."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


# Option definitions for all commands. Options without a default are required.
_OPTIONS = {
    "source": {"help": "the service's URL, or a Parquet table of recorded pages"},
    "limit": {"type": int, "default": PagedService.limit, "help": "records per page"},
    "offset": {
        "type": int,
        "default": 0,
        "help": "the first position, until a cursor is saved",
    },
    "end": {"type": int, "default": None, "help": "stop before this position"},
    "timeout": {
        "type": float,
        "default": PagedService.timeout,
        "help": "seconds per request",
    },
    "attempts": {
        "type": int,
        "default": PagedService.attempts,
        "help": "tries per page",
    },
    "ends-with": {
        "type": lambda value: int(value) if value.isdigit() else value,
        "nargs": "+",
        "default": PagedService.ends_with,
        "help": "the service's answers beyond its end: empty, no_results or error statuses",
    },
    "connections": {"type": int, "default": None, "help": "requests in flight at once"},
    "skip-failed": {
        "action": "store_true",
        "default": False,
        "help": "pass over failed pages",
    },
    "resume": {
        "action": "store_true",
        "default": False,
        "help": "send recorded positions once",
    },
    "repair": {
        "default": None,
        "help": "under this name, fetch what the sweep at --stamp lacks",
    },
    "archive": {"help": "a folder for the result tables' old snapshots"},
    "keep-days": {
        "type": float,
        "default": RETENTION_PERIOD.days,
        "help": "how long snapshots stay",
    },
    "records": {"help": "a Parquet export of the register"},
    "log": {
        "help": f"the message log: a folder, or {_KAFKA_PREFIX}HOST:PORT[,HOST:PORT]"
    },
    "topic": {"default": ingest.TOPIC, "help": "the log's topic"},
    "landing": {"help": "the CSV landing folder"},
    "landed": {"help": "the Parquet landing table"},
    "runs": {"help": "the Parquet table of publishing runs"},
    "target": {"help": "the result tables: a folder, or a JDBC URL"},
    "database": {
        "default": None,
        "help": "list a folder's tables in this Spark database",
    },
    "state": {"help": "a folder for progress, failed requests and rows set aside"},
    "stamp": {
        "type": utc_time,
        "default": "now",
        "help": "the run's time; repeat it to retry",
    },
    "girth-as-height": {
        "action": "store_true",
        "default": False,
        "help": "swap the two sizes",
    },
    "retry-delay": {
        "type": float,
        "default": 300.0,
        "help": "seconds before a stage is retried",
    },
    "every": {
        "default": None,
        "help": 'keep running at this interval, such as "10 minutes"',
    },
    "output": {"help": "a folder for the result, as Parquet"},
    "panel": {"choices": list(PANELS)},
    "job": {"choices": list(STREAMS)},
    "name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "data": {"help": "a folder that holds the input tables as <name>.parquet"},
}


def _ingest(spark: SparkSession, args: Namespace) -> Counts:
    """Ingest a paged service from its saved cursor, or recorded pages, into the message log."""
    source = _open_source(spark, args)
    log = _log(spark, args)
    cursor = ingest.Cursor(spark, f"{args.state}/cursor", args.offset)
    if isinstance(source, PagedService):
        options = {
            "skip_failed": args.skip_failed,
            "failures_path": _failed_requests_path(args),
        }
        sent_count = fetch.ingest_service(
            spark, source, log, cursor, args.end, **options
        )
        return {"messages_sent": sent_count, "next_offset": cursor.position()}
    if args.resume:
        sent_count = ingest.ingest_from_cursor(source, log, cursor, args.end)
        return {"messages_sent": sent_count, "next_offset": cursor.position()}
    return ingest.ingest(source, log, _failed_requests_path(args))._asdict()


def _refetch(spark: SparkSession, args: Namespace) -> Counts:
    """Refetch the records that earlier ingest runs skipped."""
    cursor = ingest.Cursor(spark, f"{args.state}/cursor")
    sent_count = fetch.refetch_gaps(
        _build_service(args), _log(spark, args), cursor, _failed_requests_path(args)
    )
    return {"messages_sent": sent_count}


def _ingest_export(spark: SparkSession, args: Namespace) -> Counts:
    """Publish a typed export of the register to the message log."""
    records = spark.read.parquet(args.records)
    return {"messages_sent": ingest.ingest_export(records, _log(spark, args))}


def _scan(spark: SparkSession, args: Namespace) -> Counts:
    """Read an entire paged service into a table of flattened tree records."""
    rows = fetch.scan_service(
        spark, _build_service(args), args.offset, args.end, args.skip_failed
    )
    return _write_parquet(rows, args.output)


def _land(spark: SparkSession, args: Namespace) -> Counts:
    """Append the whole message log to the landing folder."""
    return {
        "rows_landed": land.land(_log(spark, args), LandingFolder(spark, args.landing))
    }


def _land_new(spark: SparkSession, args: Namespace) -> Counts:
    """Append the messages that have not been landed yet."""
    lander = Lander(spark, f"{args.state}/lander", LandingFolder(spark, args.landing))
    lander.run(_log(spark, args).stream(), args.every)
    return {"rows_landed": lander.rows_landed}


def _land_validated(spark: SparkSession, args: Namespace) -> Counts:
    """Land new valid messages from the log, and quarantine invalid ones with a reason."""
    landing = LandingFolder(spark, args.landing)
    job = CheckedLander(
        spark, f"{args.state}/checked_lander", landing, f"{args.state}/quarantine"
    )
    job.run(_log(spark, args).stream(), args.every)
    return job.screened._asdict()


def _redrive(spark: SparkSession, args: Namespace) -> Counts:
    """Land the quarantined messages that can be repaired unambiguously."""
    quarantine = get_quarantine_table(spark, f"{args.state}/quarantine")
    return redrive(quarantine, LandingFolder(spark, args.landing))._asdict()


def _publish(spark: SparkSession, args: Namespace) -> Counts:
    """Compute the five reports from the landing folder and append them to their tables."""
    landing = LandingFolder(spark, args.landing)
    store = _open_result_store(spark, args)
    return publish.publish_landing(
        landing, store, args.state, args.stamp, args.girth_as_height
    )


def _backfill(spark: SparkSession, args: Namespace) -> Counts:
    """Backfill the snapshots that failed runs did not publish."""
    landed = spark.read.parquet(args.landed)
    runs = spark.read.parquet(args.runs)
    return publish.backfill(landed, runs, _open_result_store(spark, args), args.state)


def _run(spark: SparkSession, args: Namespace) -> Counts:
    """Ingest, land and publish in one application, resuming from the previous run."""
    return (
        _build_flow(Pipeline, spark, args)
        .run(_open_source(spark, args), args.stamp)
        ._asdict()
    )


def _sweep(spark: SparkSession, args: Namespace) -> Counts:
    """Re-ingest and land all records from the service, and publish each tree's latest record."""
    pipeline = _build_flow(SweepPipeline, spark, args)
    if args.repair:
        result = pipeline.repair(_build_service(args), args.stamp, args.repair)
    else:
        result = pipeline.run(_build_service(args), args.stamp)
    return {
        **result._asdict(),
        "pages_passed_over": pipeline.sweeps.passed_over().count(),
    }


def _archive_snapshots(spark: SparkSession, args: Namespace) -> Counts:
    """Move expired snapshots from the result folders to an archive."""
    store = ParquetResultStore(spark, args.target, args.database)
    return archive_expired_snapshots(
        store, ParquetResultStore(spark, args.archive), timedelta(days=args.keep_days)
    )


def _export_panel(spark: SparkSession, args: Namespace) -> Counts:
    """Export the rows of a dashboard panel."""
    return _write_parquet(
        PANELS[args.panel].read(_open_result_store(spark, args)), args.output
    )


def _compact(spark: SparkSession, args: Namespace) -> Counts:
    """Compact the landing folder into a deduplicated table."""
    return {
        "rows": read.compact(LandingFolder(spark, args.landing), args.output).count()
    }


def _recover_files(spark: SparkSession, args: Namespace) -> Counts:
    """Recover records from rejected, incomplete and corrupt files, and report the results."""
    landing = LandingFolder(spark, args.landing)
    return _write_parquet(recover_records(landing.files(), landing), args.output)


def _stream_log(spark: SparkSession, args: Namespace) -> Counts:
    """Keep one of the streaming tables up to date from the message log."""
    job = STREAMS[args.job](spark, f"{args.state}/{args.job}")
    job.run(_log(spark, args).stream(), args.every)
    return {"rows": job.result().count()}


def _stream_register_alerts(spark: SparkSession, args: Namespace) -> Counts:
    """Raise an alert for each message that conflicts with the register's export."""
    register = flatten_point(spark.read.parquet(args.records))
    job = RegisterCheck(spark, f"{args.state}/register_check", register)
    job.run(_log(spark, args).stream(), args.every)
    return {"rows": job.result().count()}


def _stream_landing(spark: SparkSession, args: Namespace) -> Counts:
    """Append the map points of each new landing file to a table."""
    job = MapFeed(spark, f"{args.state}/map_feed")
    job.run(LandingFolder(spark, args.landing).stream(), args.every)
    return {"rows": job.result().count()}


def _run_query(spark: SparkSession, args: Namespace) -> Counts:
    """Run a built-in query over a data folder."""
    return _write_parquet(QUERIES[args.name](spark, args.data), args.output)


_SERVICE_OPTIONS = "source limit timeout attempts connections ends-with"
_RANGE_OPTIONS = "offset end skip-failed"
_FLOW_OPTIONS = f"{_SERVICE_OPTIONS} {_RANGE_OPTIONS} log topic landing target database state stamp retry-delay"
_COMMANDS = {
    "run": (_run, _FLOW_OPTIONS),
    "sweep": (_sweep, f"{_FLOW_OPTIONS} repair"),
    "ingest": (_ingest, f"{_SERVICE_OPTIONS} {_RANGE_OPTIONS} resume log topic state"),
    "refetch": (_refetch, f"{_SERVICE_OPTIONS} log topic state"),
    "ingest-export": (_ingest_export, "records log topic"),
    "scan": (_scan, f"{_SERVICE_OPTIONS} {_RANGE_OPTIONS} output"),
    "land": (_land, "log topic landing"),
    "land-new": (_land_new, "log topic landing state every"),
    "land-checked": (_land_validated, "log topic landing state every"),
    "redrive": (_redrive, "landing state"),
    "publish": (_publish, "landing target database state stamp girth-as-height"),
    "backfill": (_backfill, "landed runs target database state"),
    "retire": (_archive_snapshots, "target database archive keep-days"),
    "panel": (_export_panel, "panel target database output"),
    "compact": (_compact, "landing output"),
    "salvage": (_recover_files, "landing output"),
    "watch-log": (_stream_log, "job log topic state every"),
    "watch-register": (_stream_register_alerts, "records log topic state every"),
    "watch-landing": (_stream_landing, "landing state every"),
    "query": (_run_query, "name data output"),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = ArgumentParser(prog="treeline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(work=handler)
        for option in options.split():
            settings = _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in settings, **settings
            )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its output counts as a line of JSON."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("treeline").setLevel(logging.INFO)
    print(json.dumps(args.work(build_session(f"treeline-{args.command}"), args)))


def _build_service(args: Namespace) -> PagedService:
    options = {"connections": args.connections, "ends_with": args.ends_with}
    return PagedService(args.source, args.limit, args.timeout, args.attempts, **options)


def _failed_requests_path(args: Namespace) -> str:
    return f"{args.state}/failed_requests"


def _build_flow(kind: type[Pipeline], spark: SparkSession, args: Namespace) -> Pipeline:
    landing = LandingFolder(spark, args.landing, kind.LANDING_SCHEMA)
    settings = args.state, args.retry_delay, args.offset, args.end, args.skip_failed
    return kind(
        spark, _log(spark, args), landing, _open_result_store(spark, args), *settings
    )


def _open_source(spark: SparkSession, args: Namespace) -> PagedService | DataFrame:
    is_service = (
        urlsplit(args.source).scheme in ("http", "https") or "{offset}" in args.source
    )
    return _build_service(args) if is_service else spark.read.parquet(args.source)


def _log(spark: SparkSession, args: Namespace) -> MessageLog:
    if args.log.startswith(_KAFKA_PREFIX):
        return KafkaLog(spark, args.log.removeprefix(_KAFKA_PREFIX), args.topic)
    return ParquetLog(spark, args.log, args.topic)


def _open_result_store(spark: SparkSession, args: Namespace) -> ResultStore:
    if args.target.startswith("jdbc:"):
        return JdbcResultStore(spark, args.target, get_credentials(spark))
    return ParquetResultStore(spark, args.target, args.database)


def _write_parquet(rows: DataFrame, path: str) -> Counts:
    return {"rows": write_and_count(rows, lambda df: df.write.parquet(path))}
