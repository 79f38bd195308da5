"""CLI entry point: `python -m storepulse list` and `python -m storepulse run JOB --input DIR [--output DIR]`."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from storepulse.jobs import JOBS
from storepulse.session import build_session
from storepulse.sources.output import OutputStore


def _parse_option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="storepulse", description="Analytics jobs for app listings and reviews."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name shown by `list`"
    )
    run_parser.add_argument(
        "--input", required=True, help="folder that holds the feeds"
    )
    run_parser.add_argument(
        "--output",
        help="folder for tables, state and reports; without it, rows are only shown",
    )
    run_parser.add_argument(
        "--save-result",
        action="store_true",
        help="store the returned table as results/JOB even if the job publishes tables of its own",
    )
    run_parser.add_argument(
        "--master", help="Spark master, if not given to spark-submit"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:<30}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in JOBS.items()
            )
        )
        return

    job, options = JOBS[args.job], dict(args.set)
    job_params = list(inspect.signature(job).parameters)[2:]
    if unknown_params := sorted(set(options) - set(job_params)):
        parser.error(
            f"{args.job} has no parameter {', '.join(unknown_params)}; it takes {job_params or 'none'}"
        )
    if args.save_result and not args.output:
        parser.error("--save-result needs --output")
    job_writes_output = "output_dir" in job_params
    if job_writes_output:
        options["output_dir"] = args.output

    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("storepulse").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        result = job(spark, args.input, **options)
    except FileNotFoundError as exc:
        parser.exit(1, f"{args.job}: {exc}\n")
    if not args.output:
        result.show(truncate=40)
    elif args.save_result or not job_writes_output:
        OutputStore(spark, args.output).write_parquet(
            f"results/{args.job}", result
        ).show(truncate=40)


if __name__ == "__main__":
    main()
