"""Last-mile delivery analytics under rain, floods and traffic."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from stormlane import queries
from stormlane.functions.city import DEFAULT_CITY, City
from stormlane.functions.geo import Area
from stormlane.jobs import stores
from stormlane.jobs.batch import DEFAULT_STAGES, STAGES, BatchRun
from stormlane.jobs.incremental import FeatureTable
from stormlane.plans.history import History
from stormlane.session import build_session
from stormlane.sources.drop_folder import DropFolder
from stormlane.sources.formats import (
    MULTILINE_CSV_SETTING,
    RawFolder,
    write_csv,
    write_parquet,
)
from stormlane.sources.topics import open_topic
from stormlane.sources.warehouse import PERIOD_GRANULARITIES, Warehouse
from stormlane.streaming.deployment import SERVICES, Deployment
from stormlane.streaming.inbox import ARRIVAL_SLACK, IDLE_TIMEOUT
from stormlane.streaming.live import LivePipeline
from stormlane.streaming.service import Service

Command = Callable[[SparkSession, argparse.Namespace], None]

_MAX_DISPLAY_ROWS = 40
_PATH_OPTION_HELP = {
    "raw": "folder with the raw tables, each as <table>.csv or <table>.parquet",
    "load": "folder with the raw tables of one load",
    "out": "folder of the stored tables, reports and models",
    "models": "folder of the saved arrival-time models",
    "drop": "folder in which order files appear",
    "topics": "folder of the topics, or kafka://<servers>",
    "state": "folder for the service's checkpoints and tables; give it again to resume",
}
_DURATION_OPTIONS = {
    "--slack": (
        ARRIVAL_SLACK,
        "how far a feed may be out of order; messages beyond that are set aside and counted",
    ),
    "--idle-timeout": (IDLE_TIMEOUT, "how long a silent feed may hold the others back"),
}


def batch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the batch stages from the raw tables to the reports, skipping those that are finished."""
    out = Warehouse(spark, options.out, options.csv_copies, options.period)
    run = BatchRun(RawFolder(spark, options.raw, city=_build_city_config(options)), out)
    run.run(options.stages, options.again)
    run.row_counts(options.stages).show(_MAX_DISPLAY_ROWS, truncate=False)


def apply_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a load's new files of orders and flood reports to the feature table that is stored by date."""
    history = History(spark, options.raw, city=_build_city_config(options))
    table = FeatureTable(spark, f"{options.out}/features_by_date", history.city)
    table.apply_new_files(
        _load_raw_tables(spark, options, "deliveries", "flood_reports"),
        history.weather,
        history.market,
    )


def merge_orders(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a load's order export, its raw export lines or both into the table of current orders."""
    load = _load_raw_tables(spark, options, "deliveries", "delivery_csv_lines")
    stores.OrderTable(spark, f"{options.out}/orders").merge_load(load)


def store_quotes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a load's posted quotes to the result store, and show the newest."""
    results = stores.ResultStore(spark, f"{options.out}/quotes")
    results.add(RawFolder(spark, options.load).read("eta_posts"))
    results.newest(_MAX_DISPLAY_ROWS).show(_MAX_DISPLAY_ROWS, truncate=False)


def live(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn dropped order files into published arrival times until stopped, then account for every message."""
    service = _build_service(spark, options)
    files = DropFolder(spark, options.drop, archive=service.path("published_files"))
    weather, arrival_times, orders = (
        open_topic(spark, f"{options.topics}/{name}")
        for name in ("weather", "arrival_times", "orders")
    )
    side = LivePipeline(
        service, files, weather, options.models, arrival_times, orders, options.show
    )
    _run_service(service, options)
    side.account().show(truncate=False)


def serve(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run any of the live services on the topics until stopped."""
    deployment = Deployment(
        _build_service(spark, options), options.topics, options.raw, options.models
    )
    for name, add in SERVICES.items():
        if name in options.services:
            add(deployment)
    _run_service(deployment.service, options)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show or write the result of a named query over the raw tables."""
    result = queries.catalog()[options.name](spark, options.raw)
    if options.write:
        (write_csv if options.write.endswith(".csv") else write_parquet)(
            result, options.write, replace=False
        )
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the result of a Spark SQL statement over the stored tables."""
    Warehouse(spark, options.out).register_views()
    spark.sql(options.statement).show(_MAX_DISPLAY_ROWS, truncate=False)


def _load_raw_tables(
    spark: SparkSession, options: argparse.Namespace, *tables: str
) -> RawFolder:
    load = RawFolder(spark, options.load)
    if not any(map(load.find, tables)):
        raise FileNotFoundError(f"{load.path} holds none of {', '.join(tables)}.")
    return load


def _build_city_config(options: argparse.Namespace) -> City:
    return City(
        options.zone or DEFAULT_CITY.zone,
        Area(*options.box) if options.box else DEFAULT_CITY.area,
    )


def _build_service(spark: SparkSession, options: argparse.Namespace) -> Service:
    return Service(
        spark, options.state, slack=options.slack, idle_timeout=options.idle_timeout
    )


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


def _run_service(service: Service, options: argparse.Namespace) -> None:
    if options.once:
        service.catch_up()
        return
    stop = threading.Event()
    for request in (signal.SIGINT, signal.SIGTERM):
        signal.signal(request, lambda *_: stop.set())
    service.run(stop, options.every)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stormlane", description=__doc__)
    parser.add_argument(
        "--multiline-csv",
        action="store_true",
        help="allow line breaks inside quoted CSV cells",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *folders: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = inspect.getdoc(command)
        layout = argparse.RawDescriptionHelpFormatter
        options = commands.add_parser(
            name, help=purpose, description=purpose, formatter_class=layout
        )
        options.set_defaults(command=command)
        for folder in folders:
            options.add_argument(
                f"--{folder}", required=True, help=_PATH_OPTION_HELP[folder]
            )
        if "state" in folders:
            options.add_argument(
                "--once", action="store_true", help="process what has arrived, and stop"
            )
            options.add_argument(
                "--every", default="10 seconds", help="time between micro-batches"
            )
            for flag, (default, meaning) in _DURATION_OPTIONS.items():
                options.add_argument(
                    flag,
                    type=_seconds,
                    default=default,
                    metavar="SECONDS",
                    help=meaning,
                )
        if {"raw", "out"} <= set(folders):
            options.add_argument(
                "--zone",
                help="the city's time zone, such as Europe/Lisbon; UTC+7 by default",
            )
            sides = ("SOUTH", "NORTH", "WEST", "EAST")
            options.add_argument(
                "--box",
                nargs=4,
                type=float,
                metavar=sides,
                help="the city's borders in degrees",
            )
        return options

    options = add(batch, "raw", "out")
    options.add_argument("--stages", nargs="+", choices=STAGES, default=DEFAULT_STAGES)
    options.add_argument("--again", action="store_true", help="run finished stages too")
    options.add_argument(
        "--no-csv-copies",
        dest="csv_copies",
        action="store_false",
        help="write only reports as CSV",
    )
    options.add_argument(
        "--period",
        choices=PERIOD_GRANULARITIES,
        default=PERIOD_GRANULARITIES[0],
        help="how stored orders are partitioned",
    )
    add(apply_load, "load", "raw", "out")
    add(merge_orders, "load", "out")
    add(store_quotes, "load", "out")
    options = add(live, "drop", "topics", "models", "state")
    options.add_argument(
        "--show", action="store_true", help="print a running view of the arrival times"
    )
    add(serve, "topics", "raw", "models", "state").add_argument(
        "services", nargs="+", choices=SERVICES
    )
    options = add(query, "raw")
    options.add_argument("name", choices=queries.catalog(), metavar="NAME")
    options.add_argument(
        "--write",
        help="a new folder for the result: CSV if its name ends in .csv, else Parquet",
    )
    options.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(run)}" for name, run in queries.catalog().items()
    )
    add(sql, "out").add_argument("statement")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stormlane").setLevel(logging.INFO)
    settings = {MULTILINE_CSV_SETTING: "true"} if options.multiline_csv else {}
    options.command(build_session(settings=settings), options)
