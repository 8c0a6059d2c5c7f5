"""Command-line interface to run the daily pipeline, run a job by name, or list the available jobs.

Exits with status 0 on success, 1 for a missing input, 2 for a missing ID column and 3 for any other error.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NoReturn

from pyspark.sql import SparkSession

from duebook.catalog import discover_jobs, get_job_options, get_job_description
from duebook.errors import ConfigurationError, JobError
from duebook.features.tickets import TICKETS_SINCE
from duebook.period import month_start
from duebook.plans.daily_run import JOBS, DailyRun, FolderLoader
from duebook.session import build_session
from duebook.sources.databases import (
    MySQL,
    Redshift,
    operational_tables,
    warehouse_tables,
)
from duebook.sources.folders import ALLOCATION_FOLDER, DROP_FOLDER, read_drop_folder
from duebook.sources.outputs import OutputFolder
from duebook.sources.tables import Tables

log = logging.getLogger(__name__)

_OPTION_PARSERS = {date: date.fromisoformat, int: int, float: float, str: str}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    try:
        options = _build_parser().parse_args(argv)
        options.command(options)
    except JobError as error:
        log.error("%s", error)
        return error.exit_status
    except Exception:
        log.exception("the run failed")
        return JobError.exit_status
    return 0


def _run_daily(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    daily_run = DailyRun(
        _tables(spark, options, whole=False),
        OutputFolder(spark, options.output),
        options.as_of,
        allocation_folder=_make_folder_reader(
            spark, options.allocation, ALLOCATION_FOLDER
        ),
        drop_folder=_make_folder_reader(spark, options.drops, DROP_FOLDER),
        tickets_since=options.tickets_since,
        call_date_mode=options.call_date_mode,
        text_ids=options.text_ids,
        date_formats=options.date_formats or (),
    )
    daily_run.run(options.jobs, options.resume)


def _run_job(options: argparse.Namespace) -> None:
    job = discover_jobs().get(options.name)
    if job is None:
        raise ConfigurationError(
            f"there is no job {options.name}; see the list command"
        )
    option_types = get_job_options(job)
    if options.as_of is None and (
        "as_of" in option_types or options.warehouse or options.database
    ):
        raise ConfigurationError(f"{options.name} needs --as-of")

    common_options = {
        "as_of": options.as_of,
        "allocation_dir": options.allocation,
        "drop_dir": options.drops,
        "output_dir": options.output,
        "every": options.every,
    }
    extra = {
        "text_ids": options.text_ids,
        "date_formats": options.date_formats,
        "parameters": dict(options.parameters),
    }
    extra = {name: value for name, value in extra.items() if value}
    if unsupported := sorted(extra.keys() - option_types.keys()):
        raise ConfigurationError(
            f"{options.name} has no option {', '.join(unsupported)}"
        )
    job_kwargs = {
        name: value for name, value in common_options.items() if name in option_types
    } | extra
    job_kwargs.update(
        _parse_job_option(setting, option_types) for setting in options.settings
    )

    spark = build_session(options.master)
    result = job(spark, _tables(spark, options, whole=True), **job_kwargs)
    OutputFolder(spark, f"{options.output}/results").write_table(options.name, result)


def _parse_job_option(
    setting: str, option_types: dict[str, type]
) -> tuple[str, object]:
    name, _, raw_value = setting.partition("=")
    parsers = {
        option: _OPTION_PARSERS[type_]
        for option, type_ in option_types.items()
        if type_ in _OPTION_PARSERS
    }
    try:
        return name, parsers[name](raw_value)
    except (KeyError, ValueError):
        raise ConfigurationError(
            f"can't use --set {setting}; the job's options are {list(parsers)}"
        ) from None


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:34}{get_job_description(job)}")


def _tables(spark: SparkSession, options: argparse.Namespace, whole: bool) -> Tables:
    db_tables = {}
    if options.warehouse:
        db_tables |= warehouse_tables(
            spark, Redshift.from_environment(), month_start(options.as_of), whole
        )
    if options.database:
        db_tables |= operational_tables(
            spark, MySQL.from_environment(), options.as_of, options.tickets_since, whole
        )
    return Tables(spark, options.tables, **db_tables)


def _make_folder_reader(
    spark: SparkSession, path: str | None, name: str
) -> FolderLoader | None:
    return partial(read_drop_folder, spark, path, name) if path else None


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        # By default argparse exits with status 2, which is reserved here for a missing ID column.
        raise ConfigurationError(f"{message}\n{self.format_usage()}")


def _build_parser() -> argparse.ArgumentParser:
    shared = _Parser(add_help=False)
    shared.add_argument(
        "--output", required=True, help="folder for the tables that are written"
    )
    shared.add_argument(
        "--tables", help="folder of input tables, each stored as <name>.parquet"
    )
    shared.add_argument("--allocation", help="allocation workbook, or a folder of them")
    shared.add_argument("--drops", help="folder of payment and call exports")
    shared.add_argument(
        "--warehouse",
        action="store_true",
        help="read logins from the database in REDSHIFT_*",
    )
    shared.add_argument(
        "--database",
        action="store_true",
        help="read tickets and comments from that in MYSQL_*",
    )
    shared.add_argument(
        "--tickets-since", type=date.fromisoformat, default=TICKETS_SINCE, metavar="DAY"
    )
    shared.add_argument(
        "--text-ids", action="store_true", help="keep the leading zeros of ids"
    )
    shared.add_argument(
        "--date-formats",
        nargs="+",
        metavar="FORMAT",
        help="further formats of the exports' dates",
    )
    shared.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    as_of_spec = {
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "the reporting date, as YYYY-MM-DD",
    }

    parser = _Parser(prog="duebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    daily = subparsers.add_parser(
        "daily", parents=[shared], help="build the roster, the features and the master"
    )
    daily.add_argument("--as-of", required=True, **as_of_spec)
    daily.add_argument(
        "--jobs",
        nargs="+",
        choices=JOBS,
        default=JOBS,
        help="run only these of the seven jobs",
    )
    daily.add_argument(
        "--resume",
        action="store_true",
        help="keep what a stopped run for this date finished",
    )
    daily.add_argument("--call-date-mode", choices=("column", "row"), default="column")
    daily.set_defaults(command=_run_daily)

    run = subparsers.add_parser(
        "run", parents=[shared], help="run one job and write results/<name>.parquet"
    )
    run.add_argument("name")
    run.add_argument("--as-of", **as_of_spec)
    run.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a live table running, such as every '1 minute'",
    )
    run.add_argument(
        "--set", action="append", default=[], dest="settings", metavar="OPTION=VALUE"
    )
    param_spec = {
        "type": lambda text: text.partition("=")[::2],
        "metavar": "NAME=VALUE",
    }
    run.add_argument(
        "--parameter",
        action="append",
        default=[],
        dest="parameters",
        help="for a query",
        **param_spec,
    )
    run.set_defaults(command=_run_job)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    return parser
