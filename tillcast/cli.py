"""Command-line interface: ``python -m tillcast JOB --input FOLDER``. Job parameters are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Mapping, Sequence
from datetime import date

from tillcast.errors import TillcastError
from tillcast.jobs import Job, get_all_jobs
from tillcast.models.trees import TreeBudget
from tillcast.periods import Period, Splits
from tillcast.session import get_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one of ``jobs`` (default: the retail jobs), write or show its result, and return the exit code."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    jobs = jobs or get_all_jobs()
    try:
        options = vars(build_parser(jobs).parse_args(argv))
        job_name, master, data_dir, result_path = map(
            options.pop, ("job", "master", "data_dir", "result")
        )
        result_df = jobs[job_name](get_session(master), data_dir, **options)
    except TillcastError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=False)
    return 0


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "tillcast", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "--input", dest="data_dir", required=True, help="folder with the raw tables"
        )
        subparser.add_argument(
            "--result",
            help="new folder for the result as Parquet; without it, some rows are shown",
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set one"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        name, default = parameter.name, parameter.default
        if name == "output_dir":
            help_text = "folder for the tables, models and reports that the job stores"
            subparser.add_argument(
                "--output",
                dest=name,
                required=default is parameter.empty,
                help=help_text,
            )
        else:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                default=default,
                **_get_argument_kwargs(name, default),
            )


def _get_argument_kwargs(name: str, default: object) -> dict[str, object]:
    overrides = {
        "budget": {
            "type": _parse_tree_budget,
            "metavar": "SHARE,DEPTH",
            "help": "share of the trees and limit on depth",
        },
        "weights": {
            "type": json.loads,
            "metavar": "JSON",
            "help": 'such as {"ridge": 0.6, "forest": 0.4}',
        },
        "cutoffs": {
            "type": date.fromisoformat,
            "nargs": "+",
            "metavar": "DATE",
            "help": "first day of each new load",
        },
        "splits": {
            "type": Splits.parse,
            "metavar": "TRAIN,VALIDATION,TEST",
            "help": "default: %(default)s",
        },
        "horizon": {
            "type": Period.parse,
            "metavar": "FIRST..LAST",
            "help": "default: %(default)s",
        },
        "period": {
            "type": Period.parse,
            "metavar": "FIRST..LAST",
            "help": "default: %(default)s",
        },
        "cutoff": {
            "type": date.fromisoformat,
            "metavar": "DATE",
            "help": "default: %(default)s",
        },
        "received_before": {
            "type": date.fromisoformat,
            "metavar": "DATE",
            "help": "default: no limit",
        },
        "trials": {
            "type": json.loads,
            "metavar": "JSON",
            "help": 'such as {"base": {}, "wide": {"hidden": [512]}}',
        },
        "amount": {
            "metavar": "NAME",
            "help": "the forecast's column in the CSV files; default: %(default)s",
        },
        "files_per_batch": {"type": int, "help": "default: all that have arrived"},
    }
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    return overrides.get(
        name,
        (
            {}
            if default is None
            else {"type": type(default), "help": "default: %(default)s"}
        ),
    )


def _parse_tree_budget(text: str) -> TreeBudget:
    tree_fraction, max_depth = text.split(",")
    return TreeBudget(float(tree_fraction), int(max_depth))
