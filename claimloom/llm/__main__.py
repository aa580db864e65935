"""CLI for the corpus reports: ``python -m claimloom.llm REPORT DATA_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from claimloom.llm import reports
from claimloom.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="claimloom.llm", description=reports.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in inspect.getmembers(reports, inspect.isfunction):
        if report.__module__ == reports.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=report.__doc__, description=report.__doc__
            )
            subparser.set_defaults(report=report)
            subparser.add_argument("data_dir", help="the folder with the input tables")
            subparser.add_argument("output_dir", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    args.report(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
