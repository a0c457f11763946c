"""Command-line interface for running jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Collection, Sequence
from dataclasses import fields
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

import billwright
from billwright.errors import BillingError
from billwright.session import build_session
from billwright.settings import Settings
from billwright.sources.inputs import InputSource, get_input_paths
from billwright.storage.versions import publish_version

Job = Callable[..., DataFrame]

_MAX_DISPLAY_ROWS = 20
_SETTING_NAMES = {field.name for field in fields(Settings)}


def discover_jobs() -> dict[str, Job]:
    """Return the package's public functions that have a ``source`` parameter, keyed by name."""
    exports = {name: getattr(billwright, name) for name in billwright.__all__}
    return {
        name: job
        for name, job in exports.items()
        if inspect.isfunction(job) and "source" in inspect.signature(job).parameters
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show the first rows of its result, and return the exit status."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = vars(parser.parse_args(argv))
    job = jobs[args["job"]]
    job_params = inspect.signature(job).parameters
    try:
        job_kwargs = _build_job_kwargs(args, job_params)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(message)s")
    logging.getLogger(billwright.__name__).setLevel(logging.INFO)
    spark = build_session(args.get("master"))
    try:
        result_df = job(spark, _source(args), **job_kwargs)
        if "output" in args and "output" not in job_params:
            with publish_version(spark, args["output"]) as version:
                result_df = version.save(args["job"], result_df)
        result_df.show(_MAX_DISPLAY_ROWS, truncate=40)
    except BillingError as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_job_kwargs(
    args: dict[str, Any], job_params: Collection[str]
) -> dict[str, Any]:
    """Build the job's keyword arguments, rejecting options that the job does not support."""
    job_kwargs = {
        name: args[name] for name in ("stages", "fresh", "every") if name in args
    }
    settings = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in args.items()
        if name in _SETTING_NAMES
    }
    if "headers" in settings:
        settings["headers"] = dict(settings["headers"])
    unsupported = [
        *(job_kwargs.keys() - job_params),
        *(() if "settings" in job_params else settings),
    ]
    if unsupported:
        raise ValueError(
            f"{args['job']} does not take --{min(unsupported).replace('_', '-')}"
        )
    if "output" in job_params:
        if "output" not in args:
            raise ValueError(f"{args['job']} needs --output")
        job_kwargs["output"] = args["output"]
    if "settings" in job_params:
        job_kwargs["settings"] = Settings(**{"run_date": date.today(), **settings})
    return job_kwargs


def _source(args: dict[str, Any]) -> InputSource:
    input_paths = get_input_paths(args["source"]) if "source" in args else {}
    return input_paths | dict(args.get("input", []))


def _assignment(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not value:
        raise argparse.ArgumentTypeError("expected a name, = and a value")
    return name, value


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="billwright",
        description="Bill a month's invoices against purchase orders.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        argument_default=argparse.SUPPRESS,
    )
    add = parser.add_argument
    add("job", choices=jobs, metavar="JOB", help="one of the jobs listed below")
    add(
        "--source",
        metavar="FOLDER",
        help="a folder that holds <input>.parquet for each input",
    )
    add(
        "--input",
        type=_assignment,
        action="append",
        metavar="NAME=PATH",
        help="one input's path",
    )
    add("--output", metavar="FOLDER", help="where to publish the outputs")
    add("--master", help="the Spark master, unless spark-submit sets it")
    add(
        "--stages", type=int, nargs="+", help="run only these stages of the monthly run"
    )
    add("--fresh", action="store_true", help="redo stages that are up to date")
    add("--every", metavar="INTERVAL", help="keep a stream running, as in '5 minutes'")

    add = parser.add_argument_group("settings").add_argument
    add(
        "--run-date",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="today unless given",
    )
    add(
        "--parent-codes", nargs="+", metavar="CODE", help="the parent accounts in scope"
    )
    add("--window-days", type=int, metavar="N", help="how old an invoice may be")
    add(
        "--site-key-length",
        type=int,
        metavar="N",
        help="the characters that POs know a site by",
    )
    add(
        "--review-phrases",
        nargs="*",
        metavar="PHRASE",
        help="wording to report for review",
    )
    add("--bill-to-entity", metavar="NAME", help="the customer's name in the portal")
    add("--payee-entity", metavar="NAME", help="the biller's name in the portal")
    add(
        "--site-header-row",
        type=int,
        metavar="N",
        help="the header's row in site reports",
    )
    add(
        "--rows-per-workbook",
        type=int,
        metavar="N",
        help="where to start a further workbook",
    )
    add(
        "--headers",
        type=_assignment,
        nargs="+",
        metavar="TABLE.COLUMN=TEXT",
        help="other headers",
    )
    add(
        "--carry-extras",
        action="store_true",
        help="keep further columns in the review files",
    )
    add(
        "--split-csv",
        action="store_true",
        help="split CSV files, as no cell holds a line break",
    )
    add(
        "--strict",
        action="store_true",
        help="fail on a malformed record, date or amount",
    )
    add(
        "--hold-flagged",
        action="store_true",
        help="do not upload work that needs review",
    )
    add(
        "--collapse-equal",
        action="store_true",
        help="roll equal amounts up to one of them",
    )
    return parser
