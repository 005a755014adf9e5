"""Load vehicle fleet events in daily batches and run reports on them."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from fleetwake.jobs import JOBS
from fleetwake.plans.daily import backfill, run_day, write_analytics
from fleetwake.plans.ingest import ingest_day
from fleetwake.plans.normalize import normalize_events
from fleetwake.plans.stored_queries import run_stored_query, write_query_result
from fleetwake.schemas import EVENT_TYPES
from fleetwake.session import build_session
from fleetwake.sources.objects import JsonLinesSource
from fleetwake.sources.storage import StorageLayout
from fleetwake.streaming.loading import ingest_source_stream


def _create_storage(spark: SparkSession, args: Namespace) -> StorageLayout:
    storage = StorageLayout.under(spark, args.root, args.database).with_lakes(
        args.raw, args.staging
    )
    storage.warehouse.create_tables()
    return storage


def _run_day(spark: SparkSession, args: Namespace) -> None:
    """Load one run date through all layers."""
    had_input = run_day(
        JsonLinesSource(spark, args.source),
        _create_storage(spark, args),
        args.run_date,
        args.strict,
    )
    print("loaded" if had_input else "no input")


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a range of run dates, resuming where a previous run stopped."""
    source = JsonLinesSource(spark, args.source)
    for run_date in backfill(
        source, _create_storage(spark, args), args.first, args.last, strict=args.strict
    ):
        print(f"{run_date} complete")


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load one run date into the raw lake."""
    had_input = ingest_day(
        JsonLinesSource(spark, args.source),
        _create_storage(spark, args),
        args.run_date,
        args.strict,
    )
    print("loaded" if had_input else "no input")


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Stream source objects into a dedicated raw lake as they arrive."""
    ingest_source_stream(
        JsonLinesSource(spark, args.source), _create_storage(spark, args), args.interval
    )


def _normalize(spark: SparkSession, args: Namespace) -> None:
    """Load one event type for one run date from the raw lake into staging and the warehouse."""
    had_input = normalize_events(
        _create_storage(spark, args), args.event, args.run_date, strict=args.strict
    )
    print("loaded" if had_input else "no input")


def _analyze(spark: SparkSession, args: Namespace) -> None:
    """Overwrite one run date in the position table and the operations table."""
    write_analytics(_create_storage(spark, args), args.run_date)


def _write_query(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL file on the warehouse with :date bound to the run date and write to a table, creating it if missing."""
    warehouse = _create_storage(spark, args).warehouse
    spark.catalog.setCurrentDatabase(warehouse.database)
    warehouse.create_table(
        args.table, run_stored_query(spark, args.query_file, args.run_date).schema
    )
    write_query_result(spark, args.query_file, args.table, args.run_date, args.append)


_ARGUMENTS = {
    "run_date": {"type": date.fromisoformat},
    "first": {"type": date.fromisoformat},
    "last": {"type": date.fromisoformat},
    "event": {"choices": [event_type.name for event_type in EVENT_TYPES]},
    "query_file": {},
    "table": {},
    "--source": {
        "required": True,
        "help": "the bucket or folder that holds data/<run date>*",
    },
    "--root": {
        "required": True,
        "help": "the folder of the raw lake, staging, quarantine and warehouse",
    },
    "--raw": {"help": "another location for the raw lake than <root>/raw"},
    "--staging": {"help": "another location for staging than <root>/staging"},
    "--database": {
        "default": "fleet",
        "help": "the warehouse's catalog database (default: %(default)s)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on malformed lines and times instead of quarantining them",
    },
    "--append": {
        "action": "store_true",
        "help": "add the rows instead of replacing the run date",
    },
    "--interval": {
        "help": "keep running and look for new objects this often, such as '5 minutes'"
    },
}
_LOAD_COMMANDS = {
    "run-day": (_run_day, "run_date", "--source", "--strict"),
    "backfill": (_backfill, "first", "last", "--source", "--strict"),
    "ingest": (_ingest, "run_date", "--source", "--strict"),
    "follow": (_follow, "--source", "--interval"),
    "normalize": (_normalize, "event", "run_date", "--strict"),
    "analyze": (_analyze, "run_date"),
    "write-query": (_write_query, "query_file", "table", "run_date", "--append"),
}


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session and the data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _run_job(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit, stream or model on a folder of tables."""
    job = JOBS[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if options.get("storage"):
        options["storage"] = StorageLayout.under(
            spark, options["storage"], args.database
        )
    result = job(spark, args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _add_job_arguments(parser: ArgumentParser, job: Callable) -> None:
    parser.add_argument(
        "--data",
        required=True,
        help="a folder of tables, a source folder or a storage root",
    )
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    for option in _get_job_options(job):
        converter = {date: date.fromisoformat, int: int, float: float}.get(
            type(option.default), str
        )
        flag = "--" + option.name.replace("_", "-")
        parser.add_argument(
            flag, type=converter, default=option.default, help="default: %(default)s"
        )
        if option.name == "storage":
            parser.add_argument("--database", **_ARGUMENTS["--database"])


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("fleetwake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arguments) in _LOAD_COMMANDS.items():
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for argument in (*arguments, "--root", "--raw", "--staging", "--database"):
            command_parser.add_argument(argument, **_ARGUMENTS[argument])
    command_parser = subparsers.add_parser(
        "job", help=_run_job.__doc__, description=_run_job.__doc__
    )
    command_parser.set_defaults(run=_run_job)
    job_subparsers = command_parser.add_subparsers(
        required=True, dest="job", metavar="name"
    )
    for name, job in JOBS.items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            job_subparsers.add_parser(name, help=summary, description=job.__doc__), job
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetwake").setLevel(logging.INFO)
    args.run(spark or build_session(), args)
