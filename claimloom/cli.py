"""Command-line interface: ``python -m claimloom JOB DATA_DIR [options]``.

A job is any public function in the modules below whose first parameters are ``(spark, data_dir)``.
Its remaining parameters become CLI options, and its docstring becomes the help text.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from claimloom.jobs import builds, history, landing, loads, marts, publishing, refreshes
from claimloom.learning import cost_models, high_cost, segments, suggestions
from claimloom.parameters import Parameters, TierThresholds
from claimloom.plans import datasets
from claimloom.plans.settings import Settings
from claimloom.quality import checks, quarantine, raw_input
from claimloom.quality.suite import all_passed
from claimloom.reports import (
    code_mappings,
    coding_audit,
    comorbidity,
    dashboard,
    estimates,
    population,
    risk_adjustment,
    spend,
    timing,
)
from claimloom.session import session_builder
from claimloom.sources.store import TableStore
from claimloom.streaming import intake, live_marts
from claimloom.streaming.runner import Pace

Job = Callable[..., DataFrame]

_MODULES = (
    *(landing, loads, builds, marts, publishing, refreshes, history, datasets),
    *(checks, quarantine, raw_input),
    *(dashboard, risk_adjustment, coding_audit, spend, population, timing),
    *(code_mappings, comorbidity, estimates),
    *(intake, live_marts),
    *(cost_models, high_cost, segments, suggestions),
)

# Keyword arguments for add_argument, keyed by the job parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE: dict[str, dict[str, Any]] = {
    "str": {},
    "str | None": {},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat},
    "DataFrame | None": {"metavar": "PARQUET_PATH"},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[date]": {"nargs": "+", "type": date.fromisoformat},
}


def find_jobs() -> dict[str, Job]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show or save its result. Return exit code 1 if a data quality test failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    result_df = args.job(spark, args.data_dir, **_build_job_arguments(spark, args))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)
    return int("passed" in result_df.columns and not all_passed(result_df))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimloom", description="Claims analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=100, help="how many rows to print"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_options(subparser, parameter)
    return parser


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    add_argument = parser.add_argument
    if parameter.name == "parameters":
        add_argument("--tier-thresholds", nargs=3, type=float, metavar="SCORE")
        add_argument("--high-cost-percentile", type=float)
        add_argument("--as-of-date", type=date.fromisoformat)
        add_argument("--reconciliation-tolerance", type=float)
        add_argument("--payment-year", type=int)
    elif parameter.name == "pace":
        add_argument("--files-per-batch", type=int)
        add_argument("--poll-seconds", type=int)
    elif parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
        add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            required=parameter.default is parameter.empty,
            **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
        )


def _build_job_arguments(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, Any]:
    param_names = list(inspect.signature(args.job).parameters)[2:]
    job_kwargs = {name: getattr(args, name) for name in param_names if name in args}
    if "parameters" in param_names:
        job_kwargs["parameters"] = _resolve_parameters(spark, args)
    if job_kwargs.get("coefficients"):
        job_kwargs["coefficients"] = spark.read.parquet(job_kwargs["coefficients"])
    if "pace" in param_names:
        job_kwargs["pace"] = Pace(args.files_per_batch, args.poll_seconds)
    return job_kwargs


def _resolve_parameters(spark: SparkSession, args: argparse.Namespace) -> Parameters:
    """Load the parameters saved in the job's directory and apply CLI overrides."""
    cli_values = (
        (field.name, getattr(args, field.name)) for field in fields(Parameters)
    )
    overrides = {name: value for name, value in cli_values if value is not None}
    if args.tier_thresholds:
        overrides["tier_thresholds"] = TierThresholds(*args.tier_thresholds)
    store_dir = getattr(args, "output_dir", args.data_dir)
    return replace(
        Settings.recorded_in(TableStore(spark, store_dir)).parameters, **overrides
    )
