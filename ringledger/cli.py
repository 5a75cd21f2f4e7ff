"""Command-line interface. Each job is a subcommand whose options are its keyword arguments."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ringledger.jobs import JOBS
from ringledger.loads.tables import StoredTables, TableSource
from ringledger.session import build_session
from ringledger.sources.settings import Settings
from ringledger.storage.warehouse import Warehouse
from ringledger.streaming.runner import Landing

_TYPE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _add_keyword_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    arg_type = parameter.annotation
    kwargs = {}
    if origin := typing.get_origin(arg_type):
        kwargs = {} if origin is types.UnionType else {"nargs": "*"}
        arg_type = typing.get_args(arg_type)[0]
    if arg_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = _TYPE_PARSERS.get(arg_type, arg_type)
    if arg_type is datetime:
        # Required because a fixed default timestamp would make scheduled runs silently incorrect.
        parser.add_argument(flag, required=True, help="an ISO date and time", **kwargs)
    else:
        help_default = (
            " ".join(map(str, parameter.default))
            if "nargs" in kwargs
            else parameter.default
        )
        parser.add_argument(
            flag, default=parameter.default, help=f"default: {help_default}", **kwargs
        )


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    add = parser.add_argument
    add("--source", help="folder of the raw inputs")
    add(
        "--settings",
        help="TOML file naming other inputs, databases and the feeds' zone",
    )
    add(
        "--output",
        help="new folder to write the result to, as Parquet; else it is previewed",
    )
    if parameters["source"].annotation == TableSource:
        add(
            "--from-warehouse",
            help="read this warehouse's loaded tables instead of raw inputs",
        )
    if "warehouse" in parameters:
        required = parameters["warehouse"].default is inspect.Parameter.empty
        add(
            "--warehouse",
            required=required,
            help="folder to store tables in; else scratch space",
        )
    if "database" in parameters:
        add(
            "--database",
            help="name of a database in the settings; else an embedded one",
        )
    if "landing" in parameters:
        add(
            "--landing", required=True, help="folder in which the stream's files arrive"
        )
        add("--files-per-batch", type=int)
        add(
            "--interval",
            help="keep running, with a batch this often, such as '1 minute'",
        )
    for parameter in parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            _add_keyword_option(parser, parameter)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "ringledger", description="Call attribution and lead billing"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        _add_job_arguments(
            subparsers.add_parser(name, help=doc.partition("\n")[0], description=doc),
            job,
        )
    return parser


def run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed arguments and return its result."""
    kwargs = dict(vars(arguments))
    job = JOBS[arguments.job]
    settings = Settings.load(arguments.settings) if arguments.settings else Settings()
    if warehouse_path := kwargs.get("from_warehouse"):
        kwargs["source"] = StoredTables(
            Warehouse(spark, warehouse_path), zone=settings.zone
        )
    else:
        kwargs["source"] = settings.feeds(spark, arguments.source)
    if kwargs.get("database"):
        kwargs["database"] = settings.database(arguments.database)
    if "landing" in kwargs:
        kwargs["landing"] = Landing(
            arguments.landing, arguments.files_per_batch, arguments.interval
        )
    parameters = inspect.signature(job).parameters
    return job(
        spark, **{name: value for name, value in kwargs.items() if name in parameters}
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and write or preview its result."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ringledger").setLevel(logging.INFO)
    if vars(arguments).get("warehouse", "") is None:
        logging.warning(
            "no --warehouse was given, so this is a trial run that keeps no tables"
        )
    result = run(build_session(), arguments)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)
