"""Command-line interface for running batch jobs on raw files and queries on a data directory."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from citeweave.jobs.feature_selection import select_features_from_files
from citeweave.jobs.prediction import predict_from_files
from citeweave.plans import registry
from citeweave.runtime import settings
from citeweave.sources.sinks import write_table

Queries = Mapping[str, Callable[..., DataFrame]]


def main(argv: Sequence[str] | None = None, queries: Queries | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 2 for invalid arguments or input."""
    options = vars(build_parser(queries).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.builder.appName(
        f"citeweave {options.pop('command')}"
    ).getOrCreate()
    settings.apply_recommended_settings(spark)
    try:
        options.pop("run")(spark, **options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"citeweave: error: {error}", file=sys.stderr)
        return 2
    return 0


def build_parser(queries: Queries | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per file job and registered query.

    If ``queries`` is given, only those queries get subcommands. Each function's keyword-only
    parameters become the options of its subcommand.
    """
    parser = argparse.ArgumentParser(prog="citeweave", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    file_jobs = {
        select_features_from_files: _run_selection,
        predict_from_files: predict_from_files,
    }
    for job, handler in () if queries else file_jobs.items():
        subparser = _add_command(subparsers, job.__name__, job)
        subparser.add_argument("papers_path", help="headerless CSV of papers")
        subparser.add_argument("labeled_path", help="lines of 'src dst label'")
        subparser.add_argument("candidates_path", help="lines of 'src dst'")
        subparser.add_argument("output", help="new or empty folder for the results")
        subparser.set_defaults(run=handler)

    for name, query in (queries or registry.get_queries()).items():
        subparser = _add_command(subparsers, name, query)
        subparser.add_argument(
            "data_dir", help="folder with one NAME.parquet per table"
        )
        subparser.add_argument(
            "--output", help="folder for the results; without it, show some rows"
        )
        subparser.set_defaults(run=_run_query, query=query)
    return parser


def _add_command(subparsers, name: str, func: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(func)
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for param in inspect.signature(func).parameters.values():
        if param.kind is param.KEYWORD_ONLY and param.name != "output":
            _add_option(subparser, param.name, param.default)
    return subparser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"type": type(default[0]), "nargs": "+"}
    else:
        kwargs = {"type": str if default is None else type(default)}
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)


def _run_selection(spark: SparkSession, **options) -> None:
    for test_result in select_features_from_files(spark, **options).selected:
        print(f"selected slot {test_result.slot}: {test_result.feature}")


def _run_query(
    spark: SparkSession,
    query: Callable[..., DataFrame],
    data_dir: str,
    output: str | None,
    **options,
) -> None:
    if output is None:
        query(spark, data_dir, **options).show(truncate=40)
    elif "output" in inspect.signature(query).parameters:
        query(spark, data_dir, output=output, **options)
    else:
        write_table(query(spark, data_dir, **options), f"{output}/{query.__name__}")
