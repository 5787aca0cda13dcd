"""Command-line interface: `python -m clickmill COMMAND --help`.

Each job and query is exposed as a subcommand, with options generated from its function signature.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmill.catalog import all_queries
from clickmill.incremental import compaction, dimensions, erasure, events, refresh
from clickmill.monitoring import jobs as monitoring
from clickmill.monitoring.journal import Journal
from clickmill.plans import build, gold, layers, publish, release
from clickmill.quality.checks import DataQualityError
from clickmill.quality.jobs import check_gold, check_table
from clickmill.session import create_session
from clickmill.sources.datasets import resolve_dataset
from clickmill.sources.tables import write_table
from clickmill.streaming import layers as layer_streams
from clickmill.streaming import reports as report_streams
from clickmill.streaming.feed import Feed

log = logging.getLogger(__name__)

JOBS: dict[str, Callable] = {
    "build": build.build_warehouse,
    "refresh": refresh.refresh_warehouse,
    "roll-back": refresh.roll_back_load,
    "land-exports": layers.land_exports,
    "ingest-bronze": layers.ingest_bronze,
    "build-silver": layers.build_silver,
    "quarantine-rejects": layers.quarantine_rejects,
    "build-users": gold.build_users,
    "build-categories": gold.build_categories,
    "build-products": gold.build_products,
    "build-facts": gold.build_facts,
    "publish": publish.publish_folder,
    "release": release.release_gold,
    "merge-loads": events.merge_loads,
    "upsert-users": dimensions.upsert_users,
    "upsert-categories": dimensions.upsert_categories,
    "merge-products": dimensions.merge_products,
    "restate-products": dimensions.restate_products,
    "repair-products": dimensions.repair_products,
    "merge-facts": events.merge_facts,
    "rekey-facts": events.rekey_facts,
    "compact": compaction.compact_table,
    "erase-users": erasure.erase_users,
    "check-table": check_table,
    "check-gold": check_gold,
    "load-run-logs": monitoring.load_run_logs,
    "load-reports": monitoring.load_reports,
    "stream-bronze": layer_streams.stream_bronze,
    "stream-silver": layer_streams.stream_silver,
    "stream-users": layer_streams.stream_users,
    "stream-products": layer_streams.stream_products,
    "stream-facts": layer_streams.stream_facts,
    "stream-sales": report_streams.stream_sales,
    "stream-visits": report_streams.stream_user_visits,
    "stream-carts": report_streams.stream_carts,
}

# Help text for the jobs' path parameters.
_PATH_HELP = {
    "exports": "the folder of CSV exports",
    "raw": "the raw drop",
    "broken": "the table for CSV lines that cannot be read",
    "warehouse": "the folder that holds bronze/, silver/ and gold/",
    "bronze": "the Bronze table",
    "silver": "the Silver table",
    "quarantine": "the table for rejected rows",
    "events": "a batch of clean events, in the Silver schema",
    "gold": "the folder of the four Gold tables",
    "users": "the user dimension",
    "categories": "the category dimension",
    "products": "the product history",
    "facts": "the fact table",
    "actions": "a table for what happened to each row; default: none is kept",
    "late": "the table to which late events are added",
    "corrections": "the table for the list of changed keys",
    "table": "a Parquet table",
    "listed": "a table whose user_id column lists the users",
    "account": "the table for what was removed where",
    "logs": "a table of log lines, or with --site a folder of log files",
    "runs": "the run table",
    "unusable": "the table for torn or incomplete lines",
    "saved": "a table of quality reports, or with --from-files a folder of them",
    "results": "the table of check results",
    "sales": "the table of hourly sales",
    "visits": "the table of visits",
    "outcomes": "the table of cart outcomes",
}

# argparse settings for the remaining job and query parameters.
_OPTIONS = {
    "load_date": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "the day that the load is filed under",
    },
    "load_dates": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "nargs": "+",
        "help": "default: all loads",
    },
    "dataset": {
        "help": "a folder, or catalog:DATABASE; without it nothing is published"
    },
    "slack_days": {
        "type": int,
        "metavar": "N",
        "help": "read only stored days this near to the batch; default: all",
    },
    "day_column": {"metavar": "NAME", "help": "default: %(default)s"},
    "target_mb": {
        "type": float,
        "metavar": "N",
        "help": "the size of a full file; default: %(default)s",
    },
    "state_partitions": {"type": int, "metavar": "N", "help": "default: %(default)s"},
    "tables": {
        "metavar": "PATH",
        "nargs": "+",
        "help": "Parquet tables with a user_id, such as the raw drop",
    },
    "not_null": {"metavar": "COLUMN", "nargs": "+"},
    "unique": {
        "metavar": "COLUMN",
        "nargs": "+",
        "help": "columns that together must not repeat",
    },
    "line_break": {"help": "default: any of LF, CRLF and CR"},
    "site": {"help": "the name to file a folder of log files under"},
    "from_files": {"action": "store_true"},
    "first_day": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "default: %(default)s",
    },
    "last_day": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "default: %(default)s",
    },
    "days": {"type": date.fromisoformat, "metavar": "DATE", "nargs": "+"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "in UTC; default: %(default)s",
    },
    "report_time": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "in UTC; default: %(default)s",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 for a failed quality gate and 2 for an invalid argument or table."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickmill").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except DataQualityError as error:
        log.error("%s", error)
        return 1
    except AnalysisException as error:
        log.error("%s", error)
        return 2
    return 0


def add_session_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--conf",
        action="append",
        type=_setting,
        metavar="NAME=VALUE",
        help="a Spark setting",
    )


def create_session_from_args(arguments: argparse.Namespace) -> SparkSession:
    return create_session(f"clickmill {arguments.command}", dict(arguments.conf or ()))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickmill", description="Build, check and query a clickstream warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        command = _add_command(subparsers, name, job, _run_job)
        command.add_argument(
            "--metadata",
            required=True,
            metavar="PATH",
            help="where run logs and quality reports go",
        )
        command.add_argument(
            "--build-id",
            help="names the run in the log; a build given an earlier id resumes",
        )
        command.add_argument(
            "--report-only",
            action="store_true",
            help="let no failed check stop the job",
        )

    query_parser = subparsers.add_parser("query", help="Run a query on a data folder.")
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in all_queries().items():
        command = _add_command(query_subparsers, name, query, _run_query)
        command.add_argument(
            "--data",
            required=True,
            metavar="PATH",
            help="the folder that holds <table>.parquet",
        )
        command.add_argument(
            "--output",
            metavar="PATH",
            help="a table to replace by the result; default: show rows",
        )
    subparsers.add_parser("queries", help="List the queries.").set_defaults(
        run=_list_queries
    )
    return parser


def _add_command(
    subparsers, name: str, function: Callable, handler: Callable
) -> argparse.ArgumentParser:
    """Register a subcommand that calls `function` through `handler`, with an option for each CLI parameter."""
    summary = _summary(function).replace("%", "%%")
    command = subparsers.add_parser(
        name, help=summary, description=inspect.getdoc(function)
    )
    command.set_defaults(run=handler, function=function)
    for parameter in _get_cli_parameters(function):
        if parameter.annotation is Feed:
            _add_feed_options(command)
            continue
        base_kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        option_kwargs = _OPTIONS.get(parameter.name) or {
            "metavar": "PATH",
            "help": _PATH_HELP[parameter.name],
        }
        command.add_argument(
            "--" + parameter.name.replace("_", "-"), **base_kwargs, **option_kwargs
        )
        if parameter.name == "dataset":
            _add_dataset_options(command)
    add_session_options(command)
    return command


def _add_dataset_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--dataset-format",
        default="parquet",
        metavar="NAME",
        help="default: %(default)s",
    )
    command.add_argument(
        "--dataset-option",
        action="append",
        type=_setting,
        metavar="NAME=VALUE",
        help="of the writer",
    )


def _add_feed_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--inbox", required=True, metavar="PATH", help="where Parquet files arrive"
    )
    command.add_argument(
        "--checkpoint",
        required=True,
        metavar="PATH",
        help="where the job keeps its place",
    )
    command.add_argument(
        "--files-per-batch", type=int, default=Feed.files_per_batch, metavar="N"
    )
    command.add_argument(
        "--every", metavar="INTERVAL", help="keep polling, as in '1 minute'"
    )


def _run_job(arguments: argparse.Namespace) -> None:
    spark = create_session_from_args(arguments)
    journal = Journal(
        spark, arguments.metadata, arguments.build_id, enforce=not arguments.report_only
    )
    if "inbox" in arguments:
        arguments.feed = Feed(
            arguments.inbox,
            arguments.checkpoint,
            arguments.files_per_batch,
            arguments.every,
        )
    if getattr(arguments, "dataset", None):
        options = dict(arguments.dataset_option or ())
        arguments.dataset = resolve_dataset(
            arguments.dataset, arguments.dataset_format, options
        )
    result = arguments.function(spark, journal, **_get_cli_kwargs(arguments))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def _run_query(arguments: argparse.Namespace) -> None:
    result = arguments.function(
        create_session_from_args(arguments),
        arguments.data,
        **_get_cli_kwargs(arguments),
    )
    if arguments.output:
        log.info(
            "wrote %d rows to %s",
            write_table(result, arguments.output)["rows"],
            arguments.output,
        )
    else:
        result.show(truncate=40)


def _list_queries(arguments: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:28} {_summary(query)}")


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the parameters after `spark` and `journal` or `data_dir`. Keyword-only ones are not exposed in the CLI."""
    parameters = list(inspect.signature(function).parameters.values())[2:]
    return [
        parameter
        for parameter in parameters
        if parameter.kind is not parameter.KEYWORD_ONLY
    ]


def _get_cli_kwargs(arguments: argparse.Namespace) -> dict:
    return {
        parameter.name: getattr(arguments, parameter.name)
        for parameter in _get_cli_parameters(arguments.function)
    }


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
