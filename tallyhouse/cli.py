"""Command-line interface. See ``python -m tallyhouse --help``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

import tallyhouse
from tallyhouse.errors import LoadError
from tallyhouse.jobs import Job, discover_jobs
from tallyhouse.model import SALES, Model
from tallyhouse.model.file import read_model
from tallyhouse.plans.ingestion.checked import build_full_report, ingest_and_check
from tallyhouse.plans.ingestion.inspection import route_landing
from tallyhouse.plans.ingestion.loading import adopt_tables, ingest_folder
from tallyhouse.plans.ingestion.undeclared import load_undeclared_folder
from tallyhouse.plans.io import open_tables
from tallyhouse.plans.marts.publishing import ingest_and_publish
from tallyhouse.plans.quality.keys import profile_keys
from tallyhouse.plans.quality.relationships import check_relationships, format_report
from tallyhouse.session import build_session, list_scratch_folders
from tallyhouse.sources.archive import archive_delivery
from tallyhouse.sources.deliveries import list_deliveries
from tallyhouse.sources.tables import ParquetTables
from tallyhouse.warehouse import Warehouse

logger = logging.getLogger("tallyhouse")

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a delivery was rejected."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        return (
            arguments.command(spark or build_session(arguments.master), arguments) or 0
        )
    except LoadError as error:
        logger.error("%s", error)
        return 1


def _set_up(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Create the warehouse, its tables and its staging views if they do not exist."""
    _create_warehouse(spark, arguments).set_up()


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load one folder of CSV extracts."""
    ingest_folder(_create_warehouse(spark, arguments), arguments.folder, arguments.date)


def _catch_up(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load and check all new yyyy-MM-dd folders in a landing folder, resuming after a crash."""
    rejected = ingest_and_check(_create_warehouse(spark, arguments), arguments.landing)
    return 1 if rejected else 0


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load all new deliveries, and publish the sales and budget facts after each valid one."""
    rejected = ingest_and_publish(
        _create_warehouse(spark, arguments), arguments.landing, arguments.output
    )
    return 1 if rejected else 0


def _infer(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load any folder of CSV files into tables with inferred types, and describe their columns."""
    summary_df = load_undeclared_folder(spark, arguments.folder, arguments.output)
    summary_df.show(summary_df.count(), truncate=False)


def _route(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show which files in a landing folder would be loaded or skipped, and which are missing."""
    routes_df = route_landing(spark, arguments.landing, _load_model(arguments))
    for delivery_date, file_name, table, action in routes_df.orderBy(
        *routes_df.columns
    ).collect():
        print(delivery_date, action, file_name or "-", table or "-")


def _archive(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Archive the raw lines of each new delivery in a landing folder."""
    for delivery_date, delivery in list_deliveries(spark, arguments.landing).items():
        if archive_delivery(spark, delivery, delivery_date, arguments.folder):
            logger.info("Archived the delivery of %s.", delivery_date)


def _adopt(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Copy a folder of raw_<entity>.parquet tables into the warehouse."""
    warehouse = _create_warehouse(spark, arguments)
    adopt_tables(warehouse, ParquetTables(spark, arguments.folder, warehouse.model))


def _truncate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Truncate every table."""
    _create_warehouse(spark, arguments).truncate_all()


def _drop(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Drop every table and view."""
    _create_warehouse(spark, arguments).drop_all()


def _unused(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the folders that are no longer referenced by any table."""
    scratch_folders = list_scratch_folders(spark) if arguments.scratch else []
    print(
        *_create_warehouse(spark, arguments).unused_folders(),
        *scratch_folders,
        sep="\n",
    )


def _check(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print the key profile and the relationship checks."""
    tables = open_tables(spark, arguments.source, _load_model(arguments))
    profile_keys(tables).orderBy("table_name").show(1000, truncate=False)
    print(format_report(check_relationships(tables)))
    if arguments.save:
        build_full_report(tables).write.parquet(arguments.save)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a job, and either preview its result or save it as Parquet."""
    options = {
        option.name: getattr(arguments, option.name)
        for option in _get_job_options(arguments.job)
    }
    if "model" in inspect.signature(arguments.job).parameters:
        options["model"] = _load_model(arguments)
    elif arguments.model:
        raise SystemExit(f"{arguments.job.__name__} does not take a model.")
    result_df = arguments.job(spark, arguments.source, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=False)


def _create_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark, arguments.warehouse, arguments.namespace, _load_model(arguments)
    )


def _load_model(arguments: argparse.Namespace) -> Model:
    return read_model(arguments.model) if arguments.model else SALES


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tallyhouse", description=tallyhouse.__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    parser.add_argument(
        "--model", help="a TOML file that declares your own entities and checks"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in positional:
            subparser.add_argument(argument)
        if "warehouse" in positional:
            subparser.add_argument(
                "--namespace", help="also keep the tables in this database"
            )
        return subparser

    add_command("setup", _set_up, "warehouse")
    add_command("ingest", _ingest, "folder", "warehouse").add_argument(
        "--date", type=date.fromisoformat
    )
    add_command("catch-up", _catch_up, "landing", "warehouse")
    add_command("publish", _publish, "landing", "warehouse", "output")
    add_command("infer", _infer, "folder", "output")
    add_command("route", _route, "landing")
    add_command("archive", _archive, "landing", "folder")
    add_command("adopt", _adopt, "folder", "warehouse")
    add_command("check", _check, "source").add_argument(
        "--save",
        help="a new folder for all findings with every repeated key, as Parquet",
    )
    add_command("truncate", _truncate, "warehouse")
    add_command("drop", _drop, "warehouse")
    add_command("unused", _unused, "warehouse").add_argument(
        "--scratch",
        action="store_true",
        help="also list what jobs have left in the shared folder",
    )

    job_parsers = add_command("run", _run).add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        summary = job.__doc__.partition("\n")[0]
        _add_job_arguments(
            job_parsers.add_parser(name, help=summary, description=job.__doc__), job
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("source", help="a warehouse or a folder of Parquet tables")
    parser.add_argument("--save", help="a new folder for the result, as Parquet")
    for option in _get_job_options(job):
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            type=_get_argument_converter(option),
            default=option.default,
            required=option.default is option.empty,
        )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the parameters after ``spark`` and ``source`` that can be parsed as CLI options."""
    return [
        p
        for p in list(inspect.signature(job).parameters.values())[2:]
        if _get_argument_converter(p)
    ]


def _get_argument_converter(
    parameter: inspect.Parameter,
) -> Callable[[str], object] | None:
    declared_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    return {str: str, int: int, float: float, date: date.fromisoformat}.get(
        declared_type
    )
