"""Command-line interface for use with a scheduler or spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedmill import datasets
from feedmill.operators import erasure, products, records
from feedmill.plans import compact, export, loads, monitor, publish, replay, runs, scrub
from feedmill.queries.catalog import all_queries
from feedmill.session import build_session
from feedmill.sources.brokers import Broker, FileBroker, KafkaBroker, SegmentLog
from feedmill.sources.lake import Lake, Roots
from feedmill.sources.landing import Period
from feedmill.sources.scratch import Scratch
from feedmill.streaming.ingest import Ingest
from feedmill.streaming.job import StreamSettings
from feedmill.streaming.sales import SalesDeduplicator, SalesAfterErasure
from feedmill.streaming.telemetry import ArrivalDelay, WorkerRunSessionizer
from feedmill.streaming.transport import Decoder, FileCollector, Router

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_ROOT_NAMES = ("input", "output", "quarantine", "reference")
_AUXILIARY_STREAMS = {
    "decode": Decoder,
    "route": Router,
    "first-sales": SalesDeduplicator,
    "sales-after-erasure": SalesAfterErasure,
    "arrival-delay": ArrivalDelay,
    "new-files": FileCollector,
    "worker-runs": WorkerRunSessionizer,
}
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    result = args.command(build_session(), args)
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a date, a range of dates or one hour of each, and apply the erasures that fall due."""
    summaries = runs.backfill(
        spark, _resolve_roots(args), args.start_date, args.end_date, args.hour
    )
    return summaries.orderBy("feed_date", "hour_label")


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load one dataset by itself; all of its files unless dates are given."""
    lake = Lake(spark, _resolve_roots(args))
    period = Period(
        args.start_date or date.min,
        args.end_date or args.start_date or date.max,
        args.hour,
    )
    loads.load_files(lake, {args.dataset: period})
    return (
        lake.counts.read()
        .filter(f"dataset = '{args.dataset}'")
        .orderBy(*records.HOUR_COLUMNS, ascending=False)
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Send every input file to its dataset's topic."""
    return publish.publish_feeds(
        spark, _resolve_roots(args), _create_broker(spark, args)
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job until it has caught up, or for good with --every."""
    roots = _resolve_roots(args)
    # Each topic selection needs its own checkpoint because the stream position advances past unselected topics.
    job_dir = (
        f"{roots.output}/streams/{'+'.join([args.job, *sorted(args.topics or [])])}"
    )
    settings = StreamSettings(
        args.every, args.state_partitions, args.messages_per_batch
    )
    if args.job == "ingest":
        job = Ingest(spark, roots, job_dir, settings)
    else:
        job = _AUXILIARY_STREAMS[args.job](spark, job_dir, settings)
    if args.job == "new-files":
        return job.catch_up(Lake(spark, roots).input.stream(args.files_per_batch))
    if args.job == "worker-runs":
        events = SegmentLog(
            spark, Lake(spark, roots).run_events.path, datasets.RUN_EVENT_SCHEMA
        )
        return job.catch_up(events.stream(args.files_per_batch))
    return job.catch_up(_create_broker(spark, args).stream(args.topics))


def _scrub(spark: SparkSession, args: argparse.Namespace) -> None:
    """Mask everyone who ever asked to be erased in the customer output and quarantine."""
    lake = Lake(spark, _resolve_roots(args))
    with Scratch(spark) as scratch:
        scrub.scrub_customer_zones(
            lake, erasure.check(_read_full_feed(lake, scratch, datasets.ERASURES))
        )


def _replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Release the quarantined sales that match the price in force in their own hour."""
    lake = Lake(spark, _resolve_roots(args))
    with Scratch(spark) as scratch:
        results = replay.replay_quarantine(
            lake, products.check(_read_full_feed(lake, scratch, datasets.PRODUCTS))
        )
    return results.groupBy("released").count()


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the small files of the streamed output and quarantine, while the stream is not running."""
    return compact.compact_stream_zones(Lake(spark, _resolve_roots(args))).filter(
        "files_after < files_before"
    )


def _files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the files that the loads found empty or unreadable, so that they can be sent again."""
    return (
        loads.get_file_states(Lake(spark, _resolve_roots(args)))
        .filter("state != 'loaded'")
        .orderBy("source_file")
    )


def _monitor(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the counters and alerts of the jobs' own events, and show the latest counts."""
    return monitor.monitor_jobs(Lake(spark, _resolve_roots(args))).orderBy(
        "period", "dataset", "status", ascending=False
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Look customers up by id or address, and write all that the runs and streams hold about them."""
    lookup_rows = [
        *[(customer_id, None) for customer_id in args.ids],
        *[(None, email) for email in args.emails],
    ]
    lookups = spark.createDataFrame(lookup_rows, "customer_id string, email string")
    return export.export_subjects(
        Lake(spark, _resolve_roots(args)), lookups, args.save
    ).drop("record_json")


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report or a model on a folder of tables."""
    result = all_queries()[args.name](spark, args.tables)
    if not args.save:
        return result
    result.write.parquet(args.save)
    return spark.read.parquet(args.save)


def _read_full_feed(lake: Lake, scratch: Scratch, dataset: str) -> DataFrame:
    return records.parse(
        records.filter_dated_lines(
            lake.input.read(scratch, {dataset: loads.ALL_DATES}).lines
        )
    )


def _resolve_roots(args: argparse.Namespace) -> Roots:
    return Roots(
        *(getattr(args, name) or f"{args.data}/{name}" for name in _ROOT_NAMES)
    )


def _create_broker(spark: SparkSession, args: argparse.Namespace) -> Broker:
    if args.kafka:
        return KafkaBroker(spark, args.kafka, args.messages_per_batch)
    return FileBroker(spark, args.log or f"{args.data}/log", args.files_per_batch)


def _build_parser() -> argparse.ArgumentParser:
    roots = argparse.ArgumentParser(add_help=False)
    roots.add_argument(
        "--data",
        default="data",
        help="folder that holds the roots not given (default: data)",
    )
    for name in _ROOT_NAMES:
        roots.add_argument(f"--{name}", metavar="ROOT", help=f"default: DATA/{name}")

    period = argparse.ArgumentParser(add_help=False)
    period.add_argument("--start-date", type=date.fromisoformat, metavar="YYYY-MM-DD")
    period.add_argument(
        "--end-date",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="default: the start date",
    )
    period.add_argument("--hour", type=int, choices=range(24), metavar="0-23")

    broker = argparse.ArgumentParser(add_help=False)
    transport = broker.add_mutually_exclusive_group()
    transport.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    transport.add_argument(
        "--log",
        metavar="FOLDER",
        help="message log to use instead of Kafka (default: DATA/log)",
    )
    broker.add_argument(
        "--messages-per-batch",
        type=int,
        default=10_000_000,
        metavar="N",
        help="batch bound",
    )
    broker.add_argument(
        "--files-per-batch",
        type=int,
        default=16,
        metavar="N",
        help="batch bound for folders",
    )

    parser = argparse.ArgumentParser(prog="feedmill")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("run", _run, roots, period)
    add_command("load", _load, roots, period).add_argument(
        "dataset", choices=datasets.DATASETS
    )
    add_command("publish", _publish, roots, broker)
    add_command("scrub", _scrub, roots)
    add_command("replay", _replay, roots)
    add_command("compact", _compact, roots)
    add_command("files", _files, roots)
    add_command("monitor", _monitor, roots)

    export_parser = add_command("export", _export, roots)
    export_parser.add_argument("--ids", nargs="+", default=[], metavar="ID")
    export_parser.add_argument("--emails", nargs="+", default=[], metavar="ADDRESS")
    export_parser.add_argument(
        "--save",
        required=True,
        metavar="FOLDER",
        help="for the export; it must not exist yet",
    )

    stream_parser = add_command("stream", _stream, roots, broker)
    stream_parser.add_argument("job", choices=["ingest", *_AUXILIARY_STREAMS])
    stream_parser.add_argument(
        "--topics", nargs="+", metavar="TOPIC", help="default: all"
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every so often: '1 minute'",
    )
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        metavar="N",
        help="default: the shuffle partitions",
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("--tables", required=True, metavar="FOLDER")
    query_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result there as Parquet; it must not exist yet",
    )
    return parser
