"""Command-line interface: ``python -m airloom list`` and ``python -m airloom run JOB --input DIR --output DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from airloom.catalog import JOBS
from airloom.plans.boosted_forecasts import FULL_BUDGET
from airloom.session import create_local_session
from airloom.sources.outputs import OutputWriter


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airloom",
        description="From raw commune data to daily pollution forecasts.",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe every job")
    run = commands.add_parser(
        "run", help="run one job and store its result under OUTPUT/results"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--input", required=True, help="folder of the source tables")
    run.add_argument(
        "--output",
        required=True,
        help="folder for the result and for what the job publishes",
    )
    run.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine; leave out under spark-submit",
    )
    run.add_argument(
        "--full-budget",
        action="store_true",
        help="give boosted trees the full search, which takes hours",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return

    job = JOBS[args.job]
    if args.local_cores:
        spark = create_local_session(args.local_cores)
    else:
        spark = SparkSession.builder.appName(f"airloom {args.job}").getOrCreate()
    cli_options = {"out_dir": args.output} | (
        {"budget": FULL_BUDGET} if args.full_budget else {}
    )
    job_kwargs = {
        name: value
        for name, value in cli_options.items()
        if name in inspect.signature(job).parameters
    }
    results_writer = OutputWriter.of(spark, args.output, args.job) / "results"
    results_writer.table(args.job, job(spark, args.input, **job_kwargs)).show()


if __name__ == "__main__":
    main()
