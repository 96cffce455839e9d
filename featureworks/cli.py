"""The command line: list the jobs, or run one from an input folder to an output folder."""

import argparse
import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from featureworks.catalog import (
    discover_jobs,
    get_option_names,
    summary,
    takes_output_dir,
)
from featureworks.sources.outputs import JobOutput

# DataFrame debugging captures the Python call site of every expression, which makes wide plans slow to build.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _parse_option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="featureworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")
    run_parser = subparsers.add_parser(
        "run", help="run a job and print the folder that it wrote"
    )
    run_parser.add_argument("job", choices=job_names, metavar="job")
    run_parser.add_argument("input_dir")
    run_parser.add_argument("output_dir")
    run_parser.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="NAME=VALUE",
        help="such as k=100",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {summary(job)}")
        return

    job, options = jobs[args.job], dict(args.options)
    if unknown := options.keys() - get_option_names(job):
        parser.error(
            f"{args.job} has no option {min(unknown)}; it takes {sorted(get_option_names(job)) or 'none'}"
        )
    if takes_output_dir(job):
        options["output_dir"] = args.output_dir
    spark = (
        SparkSession.builder.appName(args.job)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    # Create this before the job writes anything so that both resolve to the same new run directory.
    output = JobOutput(spark, args.output_dir)
    output.table("result", job(spark, args.input_dir, **options))
    print(output.run_folder)
