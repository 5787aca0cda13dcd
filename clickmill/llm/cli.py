"""The command line of the text operators: `python -m clickmill.llm COMMAND --help`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from clickmill.cli import add_session_options, create_session_from_args
from clickmill.llm import jobs
from clickmill.monitoring.journal import Journal
from clickmill.sources.tables import append_rows, has_data

log = logging.getLogger(__name__)

JOBS: dict[str, Callable] = {
    "filter-urls": jobs.filter_urls,
    "extract-articles": jobs.extract_articles,
    "drop-junk": jobs.drop_junk,
    "drop-seen-lines": jobs.drop_seen_lines,
    "drop-near-duplicates": jobs.drop_near_duplicates,
    "decontaminate": jobs.decontaminate,
    "list-secrets": jobs.list_secrets,
    "score-toxicity": jobs.score_toxicity,
    "mix-sources": jobs.mix_sources,
    "write-tokens": jobs.write_tokens,
}

# How a parameter of each type is given. A table is the path of its Parquet files.
_OPTIONS = {
    DataFrame: {"metavar": "TABLE"},
    str: {"metavar": "PATH"},
    jobs.ColumnName: {"metavar": "COLUMN"},
    tuple: {"nargs": "+", "metavar": "COLUMN"},
    dict: {"type": json.loads, "metavar": "JSON"},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 2 if an argument or a table is amiss, or if the output holds data already."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickmill").setLevel(logging.INFO)
    try:
        _run(arguments)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 2
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m clickmill.llm", description="Prepare text for language models."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            optional = {"default": parameter.default, "help": "default: %(default)s"}
            presence = (
                {"required": True} if parameter.default is parameter.empty else optional
            )
            command.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **presence,
                **_OPTIONS[_get_parameter_type(parameter)],
            )
        command.add_argument(
            "--output",
            required=True,
            metavar="TABLE",
            help="a new table for the result",
        )
        command.add_argument(
            "--metadata", required=True, metavar="PATH", help="where run logs go"
        )
        add_session_options(command)
    return parser


def _run(arguments: argparse.Namespace) -> None:
    spark = create_session_from_args(arguments)
    job = JOBS[arguments.command]

    def value_of(parameter: inspect.Parameter) -> object:
        given = getattr(arguments, parameter.name)
        return (
            spark.read.parquet(given)
            if given and _get_parameter_type(parameter) is DataFrame
            else given
        )

    with Journal(spark, arguments.metadata).stage(job.__name__) as run:
        if has_data(spark, arguments.output):
            raise FileExistsError(f"{arguments.output} holds data already")
        result = job(*map(value_of, inspect.signature(job).parameters.values()))
        run.rows = append_rows(result, arguments.output)["rows"]


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    """The annotated type, without `| None`."""
    return next(iter(get_args(parameter.annotation)), parameter.annotation)
