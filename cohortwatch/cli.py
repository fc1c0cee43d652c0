"""Adverse-event reports and safety analyses from the command line."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cohortwatch import (
    CohortFaultError,
    MissingColumnsError,
    create_report,
    get_session,
    read_report,
)
from cohortwatch.catalog import JOBS
from cohortwatch.functions.flags import DEFAULT_FLAGS, LENIENT_FLAGS
from cohortwatch.plans.report.counts import MIN_SUBJECTS
from cohortwatch.plans.transfers.reporting import FILES, report_csv_files
from cohortwatch.plans.transfers.validation import REJECTIONS
from cohortwatch.sources.store import Store


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command is _run_job
        and args.store
        and "output_dir" not in inspect.signature(JOBS[args.job]).parameters
    ):
        parser.error(
            f"{args.job} stores nothing of its own; use --result to keep what it returns"
        )
    if args.command is _run_job and (
        unknown := dict(args.set).keys() - _get_job_options(args.job).keys()
    ):
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown))}")
    try:
        args.command(args)
    except (CohortFaultError, MissingColumnsError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortwatch", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or this machine",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows of each table to print (default: 20)"
    )
    commands = parser.add_subparsers(required=True)

    commands.add_parser("jobs", help="list the jobs that 'run' knows").set_defaults(
        command=_list_jobs
    )

    run = commands.add_parser("run", help="run one job over a folder of Parquet tables")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--store",
        help="folder for the tables that the job stores; reuse it to resume or replace",
    )
    run.add_argument(
        "--result",
        help="new folder to write the returned rows to as Parquet, instead of printing them",
    )
    run.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("OPTION", "VALUE"),
        help="a job's option",
    )
    run.set_defaults(command=_run_job)

    report = commands.add_parser(
        "report", help="publish the four report tables for one flat input"
    )
    report.add_argument("source", help="a CSV file, folder or glob pattern")
    report.add_argument("store", help="folder to publish to")
    report.add_argument(
        "--parquet", action="store_true", help="the source is Parquet rather than CSV"
    )
    report.add_argument(
        "--lenient",
        action="store_true",
        help="ignore case and outer spaces in the answers",
    )
    report.add_argument(
        "--min-subjects",
        type=int,
        default=MIN_SUBJECTS,
        help="subjects needed to show a term",
    )
    report.set_defaults(command=_run_report)

    report_each = commands.add_parser(
        "report-each", help="publish a separate report for each of many CSV files"
    )
    report_each.add_argument(
        "sources", nargs="+", help="CSV files, folders or glob patterns"
    )
    report_each.add_argument("store", help="folder to publish to")
    report_each.set_defaults(command=_run_report_per_file)
    return parser


def _get_or_create_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or get_session(args.master)


def _list_jobs(args: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")


def _get_job_options(job_name: str) -> dict[str, type]:
    """Map each of a job's keyword-only parameters to its type, ``int`` or ``str``."""
    parameters = inspect.signature(JOBS[job_name]).parameters.values()
    return {
        p.name: int if p.annotation is int else str
        for p in parameters
        if p.kind is p.KEYWORD_ONLY
    }


def _run_job(args: argparse.Namespace) -> None:
    options = {
        name: _get_job_options(args.job)[name](value) for name, value in args.set
    }
    options |= {"output_dir": args.store} if args.store else {}
    result = JOBS[args.job](_get_or_create_session(args), args.data_dir, **options)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(args.rows, truncate=False)


def _run_report(args: argparse.Namespace) -> None:
    spark = _get_or_create_session(args)
    source = spark.read.parquet(args.source) if args.parquet else args.source
    flags = LENIENT_FLAGS if args.lenient else DEFAULT_FLAGS
    create_report(
        source, flags=flags, min_subjects=args.min_subjects, spark=spark
    ).publish(args.store)
    for name, table in read_report(spark, args.store).items():
        print(name)
        table.show(args.rows, truncate=False)


def _run_report_per_file(args: argparse.Namespace) -> None:
    store = Store(_get_or_create_session(args), args.store)
    report_csv_files(store.spark, args.sources, store)
    status_df = (
        store.read(FILES)
        .join(store.read(REJECTIONS), "file_id", "left")
        .fillna("accepted", ["message"])
    )
    status_df.select("file_id", "path", "message").orderBy("file_id", "message").show(
        args.rows, truncate=False
    )
