"""Command-line interface. Exits with a non-zero status on any error."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from lastro.functions import times
from lastro.jobs import JOBS
from lastro.plans.etl.catalog import compute_catalog_stats, load_catalog
from lastro.plans.etl.extract import FILE_REPORT_TABLE, extract
from lastro.plans.etl.load import load
from lastro.plans.etl.run import compute_control_totals, run_etl
from lastro.plans.etl.transform import transform
from lastro.plans.quality.deliveries import VALIDATION_ERRORS, validate_deliveries
from lastro.plans.quality.structure import get_table_shapes
from lastro.session import build_session
from lastro.sources.deliveries import FolderDeliveries

# Parsers for job options, keyed by the type of the option's default value.
_CLI_ARG_TYPES = {
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    dict: json.loads,
}
_AS_OF_HELP = "default: now; a stopped ETL run keeps its own time"

logger = logging.getLogger(__name__)


def _etl(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Extract, transform and load a folder of delivered files, resuming a stopped run."""
    deliveries = FolderDeliveries(spark, options.input_dir)
    return run_etl(
        spark, deliveries, options.output_dir, options.as_of, options.time_format
    )


def _extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a folder of delivered files into the extracted stage."""
    report_df = extract(
        spark, FolderDeliveries(spark, options.input_dir), options.output_dir
    ).table(FILE_REPORT_TABLE)
    return (
        report_df.groupBy("table_name", "status")
        .count()
        .orderBy("table_name", "status")
    )


def _transform(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn the extracted stage into the treated stage."""
    stage = transform(spark, options.output_dir, options.as_of, options.time_format)
    return get_table_shapes(stage.tables(*stage.folders))


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export the treated stage as CSV."""
    return compute_control_totals(load(spark, options.output_dir))


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check a folder of delivered files, and store each fault with its record."""
    stage = validate_deliveries(
        spark,
        FolderDeliveries(spark, options.input_dir),
        f"{options.output_dir}/validation",
    )
    return (
        stage.table(VALIDATION_ERRORS)
        .groupBy("nome_arquivo", "fault")
        .count()
        .orderBy("nome_arquivo", "fault")
    )


def _catalog(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the CSV files of the given names in a folder into tables with inferred types."""
    deliveries = FolderDeliveries(spark, options.input_dir)
    return compute_catalog_stats(
        load_catalog(
            spark, deliveries, options.file_name, f"{options.output_dir}/catalog"
        )
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one job on a folder of Parquet tables; its result goes to a new Parquet table in OUTPUT_DIR."""
    job = JOBS[options.job]
    result_df = job(
        spark,
        options.data_dir,
        **{name: getattr(options, name) for name in _get_job_options(job)},
    )
    path = f"{options.output_dir}/{options.job}-{datetime.now():%Y%m%dT%H%M%S}.parquet"
    result_df.write.parquet(path)
    logger.info("The result is in %s", path)
    return spark.read.parquet(path)


def _get_job_options(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _add_command(subparsers, name: str, func: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(func)
    return subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lastro", description="ETL and analytics for retail-banking data on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    for action in (_etl, _extract, _transform, _load, _validate, _catalog):
        command = _add_command(subparsers, action.__name__.lstrip("_"), action)
        command.set_defaults(action=action)
        if action not in (_transform, _load):
            command.add_argument(
                "input_dir",
                help="folder with the delivered files, or with a folder per delivery",
            )
        command.add_argument(
            "output_dir", help="folder for the stages and the CSV tables"
        )
        if action is _catalog:
            command.add_argument(
                "file_name", nargs="+", help="all files of one name form a table"
            )
        if action in (_etl, _transform):
            command.add_argument(
                "--as-of", type=datetime.fromisoformat, help=_AS_OF_HELP
            )
            command.add_argument(
                "--time-format",
                action="append",
                default=[],
                help="a further layout of times, such as dd/MM/yyyy HH:mm",
            )

    run_parser = _add_command(subparsers, "run", _run)
    run_parser.set_defaults(action=_run)
    job_subparsers = run_parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        command = _add_command(job_subparsers, name, job)
        command.add_argument(
            "data_dir", help="folder with the raw tables as TABLE.parquet"
        )
        command.add_argument(
            "output_dir", help="folder for the result and whatever the job stores"
        )
        for option, default in _get_job_options(job).items():
            flag = "--" + option.replace("_", "-")
            if option == "as_of":
                # Jobs that accept `as_of=None` resolve the timestamp themselves.
                is_optional = type(None) in get_args(get_type_hints(job)[option])
                default_as_of = None if is_optional else times.now()
                command.add_argument(
                    flag,
                    type=datetime.fromisoformat,
                    default=default_as_of,
                    help=_AS_OF_HELP,
                )
            elif option == "since":
                command.add_argument(flag, type=datetime.fromisoformat)
            elif isinstance(default, tuple):
                command.add_argument(
                    flag, nargs="*", default=default, help="default: %(default)s"
                )
            elif option != "output_dir":
                arg_type = _CLI_ARG_TYPES[type(default)]
                command.add_argument(
                    flag, type=arg_type, default=default, help="default: %(default)s"
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lastro").setLevel(logging.INFO)
    options.action(build_session(), options).show(truncate=40)
