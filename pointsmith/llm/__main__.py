"""CLI for the corpus reports: ``python -m pointsmith.llm REPORT SOURCE OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pointsmith.llm import queries
from pointsmith.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pointsmith.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in inspect.getmembers(queries, inspect.isfunction):
        if report.__module__ == queries.__name__:
            summary = inspect.getdoc(report).splitlines()[0]
            command = subparsers.add_parser(name, help=summary.replace("%", "%%"))
            command.add_argument("source", help="the folder of the corpus tables")
            command.add_argument(
                "output", help="a new folder for the report, as Parquet"
            )
            command.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = build_session(f"pointsmith {args.report.__name__}")
    args.report(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
