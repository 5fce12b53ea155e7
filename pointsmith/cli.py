"""Command-line interface for listing jobs, running a job and inspecting a store."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime, time, timezone
from typing import get_type_hints

from pyspark.sql import SparkSession

from pointsmith.clock import utc_now
from pointsmith.jobs import JOBS, SUBJECTS, Job
from pointsmith.session import build_session
from pointsmith.sources.store import Store, publish


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        _list_jobs()
    elif args.command == "run":
        _run_job(build_session(f"pointsmith {args.job}"), args)
    else:
        _describe_store(Store(build_session("pointsmith inspect"), args.store), args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pointsmith", description="Loyalty programme analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    job_subparsers = subparsers.add_parser("run", help="run a job").add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, job in JOBS.items():
        _add_job_options(
            job_subparsers.add_parser(name, description=inspect.getdoc(job)), job
        )

    inspect_cmd = subparsers.add_parser(
        "inspect", help="describe a store or show one of its tables"
    )
    inspect_cmd.add_argument("store", help="a folder under an output folder")
    inspect_cmd.add_argument("table", nargs="?")
    inspect_cmd.add_argument(
        "--superseded", action="store_true", help="list folders no longer in use"
    )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each of the job's keyword-only parameters."""
    parameters = _get_keyword_only_parameters(job)
    type_hints = get_type_hints(job)
    converters = {
        datetime: _utc_time,
        date: date.fromisoformat,
        time: time.fromisoformat,
    }
    add = parser.add_argument
    add("--source", required=True, help="FOLDER, csv:FOLDER or sqlite:FILE")
    add("--output-dir", required="output_dir" in parameters, help="where to publish")
    add("--show", type=int, default=0, metavar="ROWS", help="print some rows")
    for name, parameter in parameters.items():
        flag = f"--{name.replace('_', '-')}"
        if name == "as_of":
            add(flag, type=_utc_time, default=utc_now(), help="default: now, in UTC")
        elif type_hints[name] is bool:
            add(flag, action="store_true")
        elif name != "output_dir":
            converter = converters.get(type_hints[name], type_hints[name])
            add(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def _list_jobs() -> None:
    for subject, jobs in SUBJECTS.items():
        print(subject)
        for job in jobs:
            print(f"  {job.__name__:34}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    job_kwargs = {
        name: getattr(args, name) for name in _get_keyword_only_parameters(job)
    }
    result_df = job(spark, args.source, **job_kwargs)
    if args.output_dir and "output_dir" not in job_kwargs:
        result_df = publish(result_df, args.output_dir, args.job)
    if args.show or not args.output_dir:
        result_df.show(args.show or 20)


def _describe_store(store: Store, args: argparse.Namespace) -> None:
    if args.table:
        store.read(args.table).show()
    elif args.superseded:
        for folder in store.superseded_folders():
            print(folder)
    else:
        print(f"version: {store.version}\ntables: {', '.join(store.table_names)}")
        for name, value in store.notes.items():
            print(f"{name}: {value}")


def _get_keyword_only_parameters(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: param
        for name, param in parameters.items()
        if param.kind is param.KEYWORD_ONLY
    }


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )
