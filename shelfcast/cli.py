"""Command-line interface: ``python -m shelfcast JOB INPUT_DIR OUTPUT_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import (
    arrivals,
    cleaning,
    comparison,
    features,
    hierarchical,
    panels,
    sequence,
    stacked,
)
from shelfcast.plans.job import Job
from shelfcast.session import build_session
from shelfcast.timeline import DEFAULT_TIMELINE, Timeline

# Job parameters annotated with these types are exposed as command-line options.
_OPTION_TYPES = {int: int, float: float, str: str, str | None: str}
_PREVIEW_ROWS = 40
_JOB_MODULES = (
    hierarchical,
    sequence,
    stacked,
    comparison,
    features,
    panels,
    cleaning,
    arrivals,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the ``shelfcast.plans`` functions that take ``spark`` and ``input_dir`` first."""
    return {
        name: job_fn
        for module in _JOB_MODULES
        for name, job_fn in vars(module).items()
        if inspect.isfunction(job_fn)
        and job_fn.__module__ == module.__name__
        and list(inspect.signature(job_fn).parameters)[:2] == ["spark", "input_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job, using its docstring as help and its parameters as options."""
    parser = argparse.ArgumentParser(
        "shelfcast", description="Retail demand forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job_fn in discover_jobs().items():
        description = inspect.getdoc(job_fn)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("input_dir", help="the folder that holds the inputs")
        subparser.add_argument(
            "output_dir", help="the folder that receives the results"
        )
        for parameter in inspect.signature(job_fn).parameters.values():
            if parameter.name not in ("spark", "input_dir", "output_dir"):
                _add_options(subparser, parameter)
    return parser


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default_help = "default: %(default)s"
    if parameter.annotation is Timeline:
        for option, arg_type, description in (
            ("origin", date.fromisoformat, "the first day of period 0"),
            ("months", int, "the length of the history"),
            ("backtest-months", int, "how many of the last months are replayed"),
        ):
            default = getattr(DEFAULT_TIMELINE, option.replace("-", "_"))
            parser.add_argument(
                f"--{option}",
                type=arg_type,
                default=default,
                help=f"{description}; {default_help}",
            )
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.annotation in _OPTION_TYPES:
        arg_type = _OPTION_TYPES[parameter.annotation]
        if parameter.default is parameter.empty:
            parser.add_argument(flag, type=arg_type, required=True)
        else:
            parser.add_argument(
                flag, type=arg_type, default=parameter.default, help=default_help
            )


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it takes no ``output_dir``, write its result to ``JOB.parquet``."""
    job_fn = discover_jobs()[args.job]
    parameters = inspect.signature(job_fn).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "timeline" in parameters:
        job_kwargs["timeline"] = Timeline(
            args.origin, args.months, args.backtest_months
        )
    result_df = job_fn(spark, **job_kwargs)
    if "output_dir" in parameters:
        return result_df
    return Job(spark, args.input_dir, args.output_dir).store(args.job, result_df)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    with build_session(f"shelfcast {args.job}") as spark:
        run_job(spark, args).show(_PREVIEW_ROWS)
