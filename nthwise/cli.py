"""Command-line interface: ``python -m nthwise JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from nthwise import jobs
from nthwise.session import session_builder


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__):
        if module_info.name != "inputs" and not module_info.name.endswith("_sql"):
            module = importlib.import_module(f"{jobs.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and write or show its result."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    data_dir = options.pop("data_dir")
    result_path = options.pop("result")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("nthwise").setLevel(logging.INFO)
    result_df = job(session_builder().getOrCreate(), data_dir, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nthwise", description="Exact rank statistics and naive Bayes on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the Parquet tables")
        subparser.add_argument(
            "--result",
            help="a new folder to write the result to, instead of showing its first rows",
        )
        for parameter in inspect.signature(job, eval_str=True).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job's keyword-only parameter, annotated as ``X``, ``X | None`` or ``Sequence[X]``."""
    annotation = parameter.annotation
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=(get_args(annotation) or [annotation])[0],
        nargs="+" if get_origin(annotation) is Sequence else None,
        default=parameter.default,
        help="default: %(default)s",
    )
