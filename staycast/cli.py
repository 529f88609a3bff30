"""Command-line interface for running the enrichment stream, or any job on a directory of input tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import threading
import tomllib
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

from staycast.catalog import discover_jobs
from staycast.session import build_session
from staycast.sources.records import (
    BROKERS_VARIABLE,
    DEFAULT_BROKERS,
    StoredSnapshot,
    parse_feed,
)
from staycast.streaming.enrichment import (
    FORECAST_TOPIC,
    HOTEL_TOPIC,
    WEATHER_TOPIC,
    Enrichment,
)

logger = logging.getLogger(__name__)

_STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)
_POLL_SECONDS = 1


def run_until_stopped(query: StreamingQuery) -> None:
    """Await query termination, stopping it on SIGINT or SIGTERM. An unfinished micro-batch is replayed on restart."""
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in _STOP_SIGNALS
    }
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if stop_requested.is_set():
                query.stop()
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
    logger.info("The stream has stopped.")


def _run_enrichment(args: argparse.Namespace) -> None:
    feed_specs = {
        name: getattr(args, name)
        for name in ("weather", "hotels", "forecasts", "rejected")
    }
    feeds = {
        name: parse_feed(spec, args.brokers)
        for name, spec in feed_specs.items()
        if spec
    }
    if args.hotel_table:
        feeds["hotels"] = StoredSnapshot(args.hotel_table)
    spark = build_session("staycast-enrich", args.master)
    run_until_stopped(
        Enrichment(args.state, **feeds).start(
            spark, None if args.once else args.interval
        )
    )


def _run_job(args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    options = dict(args.set)
    parameters = list(inspect.signature(job).parameters)[2:]
    if unknown_options := options.keys() - parameters:
        raise SystemExit(
            f"{args.job} takes {parameters}, not {sorted(unknown_options)}"
        )
    if args.out and "out_dir" in parameters:
        options["out_dir"] = args.out
    result_df = job(
        build_session(f"staycast-{args.job}", args.master), args.data, **options
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _parse_parameter(assignment: str) -> tuple[str, object]:
    """Parse NAME=VALUE as TOML, which supports numbers, quoted strings, dates and lists."""
    [entry] = tomllib.loads(assignment).items()
    return entry


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="staycast", description="Match weather readings to hotels."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)

    enrich = subparsers.add_parser(
        "enrich",
        help="stream weather records into forecast records",
        epilog="A FEED is topic:NAME, json:PATH, orc:PATH or the path of a Parquet folder.",
    )
    enrich.set_defaults(command=_run_enrichment)
    enrich.add_argument(
        "--state",
        required=True,
        help="shared folder for the progress and the hotel snapshot",
    )
    for name, topic in (
        ("weather", WEATHER_TOPIC),
        ("hotels", HOTEL_TOPIC),
        ("forecasts", FORECAST_TOPIC),
    ):
        enrich.add_argument(
            f"--{name}",
            metavar="FEED",
            default=f"topic:{topic}",
            help="default: %(default)s",
        )
    enrich.add_argument(
        "--hotel-table",
        metavar="PATH",
        help="a table from compact_hotel_records, instead of --hotels",
    )
    enrich.add_argument(
        "--rejected",
        metavar="FEED",
        help="for unusable weather records; default: inside --state",
    )
    enrich.add_argument(
        "--brokers",
        default=DEFAULT_BROKERS,
        help=f"Kafka brokers; ${BROKERS_VARIABLE} overrides it",
    )
    enrich.add_argument(
        "--interval", default="10 seconds", help="how often to look for new records"
    )
    enrich.add_argument(
        "--once",
        action="store_true",
        help="stop at the current end of the weather feed",
    )

    run = subparsers.add_parser("run", help="run one job")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="the folder of the input tables")
    run.add_argument(
        "--out", help="where the job keeps its tables and progress between runs"
    )
    run.add_argument(
        "--result",
        help="a new folder for the result as Parquet; default: print its first rows",
    )
    run.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter, in TOML",
    )

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("staycast").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.command(args)
