"""Command-line interface: ``python -m edulake <job> <source folder> [--output <folder>] [options]``.

Every public function in ``plans`` and ``streaming`` that takes ``(spark, source_dir, ...)`` is
exposed as a job, with its keyword-only parameters as command-line options.
"""

import argparse
import inspect
import logging
import pkgutil
import types
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame

from edulake import plans, streaming
from edulake.session import build_session
from edulake.sinks.table import Lake

Job = Callable[..., DataFrame]


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


_OPTION_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    str: {"type": str},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": instant, "metavar": "YYYY-MM-DDTHH:MM"},
    Sequence[str]: {"nargs": "+"},
}


def find_jobs() -> dict[str, Job]:
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if name[0] != "_" and list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "source_dir"]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    needs_output = (
        "output_dir" in parameters
        and parameters["output_dir"].default is inspect.Parameter.empty
    )
    subparser.add_argument("source_dir", help="the folder of input tables")
    subparser.add_argument(
        "--output",
        required=needs_output,
        help="where to publish; without it, a trial run",
    )
    for name, parameter in parameters.items():
        annotation = parameter.annotation
        option_kwargs = _OPTION_BY_TYPE.get(
            get_args(annotation)[0]
            if isinstance(annotation, types.UnionType)
            else annotation
        )
        if parameter.kind is parameter.KEYWORD_ONLY and option_kwargs:
            required = parameter.default is parameter.empty
            help_text = (
                None
                if required or parameter.default in (None, ())
                else f"default: {parameter.default}"
            )
            flag = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                default=argparse.SUPPRESS,
                required=required,
                help=help_text,
                **option_kwargs,
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="edulake", description="Land, check and analyse school data on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result. Reports are published to ``reports/<job>``."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(f"edulake {job.__name__}")

    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, output_dir=output_dir, **options)
    else:
        result_df = job(spark, **options)
        if output_dir:
            result_df = (
                Lake(spark, output_dir)
                .table(f"reports/{job.__name__}")
                .replace(result_df)
                .read()
            )
    result_df.show()
