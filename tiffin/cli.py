"""Command-line interface for running jobs and for querying and maintaining warehouse tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tiffin.catalog import JOBS
from tiffin.operators.constraints import OnViolation
from tiffin.plans import upkeep
from tiffin.plans.landed import LandedSources, settle_from_sources
from tiffin.plans.options import CursorMode, LoadOptions, OnConflict
from tiffin.plans.tables import open_layers
from tiffin.session import start_session
from tiffin.sources.feeds import Feeds

_LOAD_OPTIONS = ("follow", "lookback", "on_conflict", "on_violation")
_LANDED_FOLDERS = ("orders", "restaurants", "users", "couriers", "deliveries")
_OUTPUT_HELP = "a new folder to write the result to, instead of showing its first rows"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tiffin").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tiffin", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="describe all jobs").set_defaults(
        command=_cmd_list
    )

    load_parser = argparse.ArgumentParser(add_help=False)
    load_parser.add_argument("--output", help=_OUTPUT_HELP)
    load_parser.add_argument(
        "--follow", choices=list(CursorMode), help="what staging cursors follow"
    )
    load_parser.add_argument(
        "--lookback",
        type=_parse_days,
        metavar="DAYS",
        help="how far behind a cursor to read",
    )
    load_parser.add_argument(
        "--on-conflict",
        choices=list(OnConflict),
        help="what a later document version does",
    )
    load_parser.add_argument(
        "--on-violation", choices=list(OnViolation), help="what an invalid row does"
    )

    run = commands.add_parser("run", parents=[load_parser], help="run a job")
    run.set_defaults(command=_cmd_run)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--sources", required=True, help="the folder that holds the feeds")
    run.add_argument("--root", help="the folder that holds the warehouse")
    run.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the run time of a settlement"
    )

    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--root", required=True, help="the folder that holds the warehouse"
    )
    settle = commands.add_parser(
        "settle",
        parents=[load_parser, warehouse_parser],
        help="pay from exports and responses",
    )
    settle.set_defaults(command=_cmd_settle)
    settle.add_argument(
        "--as-of", required=True, type=datetime.fromisoformat, help="the run time"
    )
    for source in _LANDED_FOLDERS:
        settle.add_argument(
            f"--{source}",
            required=True,
            help=f"the folder in which {source} are landed",
        )
    settle.add_argument(
        "--loyalty",
        required=True,
        help="the folder that holds the three loyalty tables",
    )
    sql = commands.add_parser(
        "sql", parents=[warehouse_parser], help="query the stored tables"
    )
    sql.set_defaults(command=_cmd_sql)
    sql.add_argument("statement")
    sql.add_argument("--output", help=_OUTPUT_HELP)
    status = commands.add_parser(
        "status",
        parents=[warehouse_parser],
        help="show each table's row counts and cursors",
    )
    status.set_defaults(command=_cmd_status)
    compact = commands.add_parser(
        "compact",
        parents=[warehouse_parser],
        help="merge batches, and list unused folders",
    )
    compact.set_defaults(command=_cmd_compact)
    return parser


def _parse_days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _cmd_list(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).split("\n\n")[0].replace("\n", " ")
        print(f"{name:32}{summary}")


def _cmd_run(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    job_params = inspect.signature(job).parameters
    option_names = ("root", "as_of", *_LOAD_OPTIONS)
    kwargs = {
        name: getattr(arguments, name)
        for name in option_names
        if getattr(arguments, name) is not None
    }
    if "options" in job_params:
        kwargs["options"] = LoadOptions(
            **{name: kwargs.pop(name) for name in _LOAD_OPTIONS if name in kwargs}
        )
    if unsupported := kwargs.keys() - job_params.keys():
        raise SystemExit(
            f"{arguments.job} does not take: {', '.join(sorted(unsupported))}"
        )
    if "as_of" in job_params and "as_of" not in kwargs:
        raise SystemExit(f"{arguments.job} needs --as-of")
    _write_or_show(job(start_session(), arguments.sources, **kwargs), arguments.output)


def _cmd_settle(arguments: argparse.Namespace) -> None:
    spark, arg_values = start_session(), vars(arguments)
    options = LoadOptions(
        **{
            name: arg_values[name]
            for name in _LOAD_OPTIONS
            if arg_values[name] is not None
        }
    )
    landing_dirs = {name: arg_values[name] for name in _LANDED_FOLDERS}
    sources = LandedSources(**landing_dirs, loyalty=Feeds(spark, arguments.loyalty))
    _write_or_show(
        settle_from_sources(spark, sources, arguments.root, arguments.as_of, options),
        arguments.output,
    )


def _cmd_sql(arguments: argparse.Namespace) -> None:
    spark = start_session()
    upkeep.register_views(open_layers(spark, arguments.root))
    _write_or_show(spark.sql(arguments.statement), arguments.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _cmd_status(arguments: argparse.Namespace) -> None:
    upkeep.status(open_layers(start_session(), arguments.root)).show(
        100, truncate=False
    )


def _cmd_compact(arguments: argparse.Namespace) -> None:
    for unused_dir in upkeep.compact(open_layers(start_session(), arguments.root)):
        print(unused_dir)
