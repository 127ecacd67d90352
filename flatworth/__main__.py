"""Command-line entry point: `python -m flatworth JOB --data-dir FOLDER [options]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from flatworth.jobs import discover_jobs
from flatworth.listings.cleaning import CleaningPolicy
from flatworth.runtime import build_session
from flatworth.sources.csv_files import write_csv
from flatworth.sources.store import Store

JOB_OPTIONS = {
    "model_dir": {
        "help": "output folder of the job that stored the model; without it one is trained first"
    },
    "seed": {"type": int, "help": "seed of all random choices (default 42)"},
    "stage": {"help": "run only this stage, even if it is finished"},
    "listings": {
        "type": json.loads,
        "nargs": "+",
        "help": "JSON objects of the 15 features to price, not the table",
    },
    "policy": {
        "type": lambda text: CleaningPolicy(**json.loads(text)),
        "help": 'cleaning limits to change, as JSON such as {"min_district_rows": 5000}',
    },
    "numeric": {"nargs": "*", "help": "columns to standardize"},
    "categorical": {"nargs": "*", "help": "columns to encode one-hot"},
    "header": {"help": "header line of the files, if it is not the site's wide one"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the options that job accepts."""
    parser = argparse.ArgumentParser(
        prog="flatworth", description="Clean, profile, model and price sale listings."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--out-dir",
            help="folder for the job's outputs and, under results/, its result",
        )
        subparser.add_argument(
            "--csv",
            action="store_true",
            help="also store the result as CSV files, under csv/",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print (default 20)"
        )
        for option, option_kwargs in JOB_OPTIONS.items():
            if option in inspect.signature(job).parameters:
                subparser.add_argument(f"--{option.replace('_', '-')}", **option_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result if an output directory is given, and print the first rows."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.csv and not args.out_dir:
        parser.error("--csv needs --out-dir")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("flatworth").setLevel(logging.INFO)

    job = discover_jobs()[args.job]
    spark = build_session(args.master)
    params = inspect.signature(job).parameters
    result = job(
        spark,
        **{
            name: value
            for name, value in vars(args).items()
            if name in params and value is not None
        },
    )
    if args.out_dir:
        result = Store(spark, args.out_dir).write(f"results/{args.job}", result)
    if args.csv:
        with Store(spark, args.out_dir).publishing(f"csv/{args.job}") as path:
            write_csv(result, path)
    result.show(args.show, truncate=40)


if __name__ == "__main__":
    main()
