"""Run a job, a single query or a live table from the command line."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators.profiling import null_profile
from tablecraft.plans.clinics import job as clinics_job
from tablecraft.plans.clinics import queries as clinics_queries
from tablecraft.plans.epidemic import job as epidemic_job
from tablecraft.plans.epidemic import queries as epidemic_queries
from tablecraft.plans.epidemic import views as epidemic_views
from tablecraft.plans.films import job as films_job
from tablecraft.plans.films import queries as films_queries
from tablecraft.plans.housing import job as housing_job
from tablecraft.plans.housing import queries as housing_queries
from tablecraft.plans.sales import job as sales_job
from tablecraft.plans.sales import queries as sales_queries
from tablecraft.session import build_session
from tablecraft.sources.csv_files import infer_types, read_csv
from tablecraft.sources.inputs import DEATHS
from tablecraft.sources.outputs import OutputFolder
from tablecraft.sources.tables import FORMATS, snake_case
from tablecraft.streaming import queries as streaming_queries
from tablecraft.streaming.epidemic import LatestStatus, RunningVaccinations, WorldDaily
from tablecraft.streaming.feeds import read_feed
from tablecraft.streaming.housing import CleanSales
from tablecraft.streaming.sales import HourlyRevenue, PairCounts

JOBS = {
    "epidemic-reports": epidemic_job.run_reports,
    "epidemic-revise": epidemic_job.apply_revisions,
    "epidemic-repair": epidemic_job.repair_panel,
    "epidemic-views": epidemic_views.publish,
    "housing-clean": housing_job.run_cleaning,
    "sales-merge": sales_job.merge_files,
    "sales-clean": sales_job.run_cleaning,
    "sales-unparsed": sales_job.list_unparsed,
    "sales-append": sales_job.append_files,
    "sales-reports": sales_job.run_reports,
    "sales-offers": sales_job.run_recommendations,
    "films-export": films_job.export_csv,
    "films-clean": films_job.run_cleaning,
    "films-study": films_job.run_study,
    "films-model": films_job.run_gross_model,
    "clinics-study": clinics_job.run_study,
    "clinics-compare": clinics_job.compare_clinics,
}

LIVE_TABLES = {
    "hourly-revenue": HourlyRevenue,
    "pair-counts": PairCounts,
    "latest-status": LatestStatus,
    "world-daily": WorldDaily,
    "running-vaccinations": RunningVaccinations,
    "clean-sales": CleanSales,
}

QUERIES = {
    f"{domain}.{name}": func
    for domain, module in {
        "epidemic": epidemic_queries,
        "housing": housing_queries,
        "sales": sales_queries,
        "films": films_queries,
        "clinics": clinics_queries,
        "streaming": streaming_queries,
    }.items()
    for name, func in inspect.getmembers(module, inspect.isfunction)
    if func.__module__ == module.__name__ and not name.startswith("_")
}

_OPTION_PARSERS = {int: int, float: float, dt.date: dt.date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tablecraft").setLevel(logging.INFO)
    handler = args.pop("run")
    num_rows = args.pop("rows")
    spark = build_session(master=args.pop("master"))
    handler(spark, **args).show(num_rows, truncate=40)


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame:
    """Run one query on a data directory, and write the result if an output path is given."""
    result_df = QUERIES[name](spark, data_dir)
    if output is None:
        return result_df
    with OutputFolder(spark, output).commit() as run:
        return run.write("result", result_df)


def profile(spark: SparkSession, files: str) -> DataFrame:
    """Profile the inferred column types and missing values of a CSV file or directory."""
    df = infer_types(read_csv(spark, files))
    return null_profile(df.toDF(*map(snake_case, df.columns)))


def follow(
    spark: SparkSession,
    name: str,
    feeds: Sequence[str],
    output: str,
    interval: str | None,
    files_per_batch: int | None,
    panel: str | None,
) -> DataFrame:
    """Update a live table from directories of Parquet files, once or on a trigger interval."""
    table = LIVE_TABLES[name](spark, output)
    if len(feeds) != len(table.sources):
        raise SystemExit(
            f"{name} needs a feed for each of {[source.name for source in table.sources]}"
        )
    if isinstance(table, WorldDaily) and panel is not None:
        table.begin_with(DEATHS.read(spark, panel))
    streams = [
        read_feed(spark, source, feed_dir, files_per_batch)
        for source, feed_dir in zip(table.sources, feeds, strict=True)
    ]
    table.start(*streams, interval=interval).awaitTermination()
    return table.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablecraft", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, epilog: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler).replace("%", "%%"),
            description=inspect.getdoc(handler),
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, job in JOBS.items():
        _add_job_arguments(add_command(name, job), job)

    query_help = "\n".join(
        f"  {name:36} {_get_docstring_summary(func)}" for name, func in QUERIES.items()
    )
    query_parser = add_command("query", run_query, epilog=f"queries:\n{query_help}")
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--output")

    add_command("profile", profile).add_argument("files")

    follow_parser = add_command("follow", follow)
    follow_parser.add_argument("name", choices=LIVE_TABLES)
    follow_parser.add_argument("feeds", nargs="+")
    follow_parser.add_argument("output")
    follow_parser.add_argument(
        "--interval", help="such as '1 minute'; by default, stop when caught up"
    )
    follow_parser.add_argument("--files-per-batch", type=int)
    follow_parser.add_argument(
        "--panel", help="the deaths panel that world-daily starts from"
    )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a job's required paths as positional arguments and its optional parameters as options."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
            continue
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_OPTION_PARSERS.get(parameter.annotation, str),
            choices=FORMATS if parameter.name == "source_format" else None,
            default=parameter.default,
            help="default: %(default)s",
        )


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")
