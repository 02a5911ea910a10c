"""Command-line interface: ``riskframe JOB DATA_DIR [name=value ...]`` runs a job; ``riskframe`` lists all jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from riskframe.plans import (
    benchmarks,
    classifiers,
    custom,
    deployment,
    evaluation,
    explanation,
    loading,
    preparation,
    sampling,
    selection,
    serving,
    streams,
    study,
    tuning,
)
from riskframe.session import build_session

# Listed in workflow order.
_MODULES = (
    *(loading, preparation, sampling, selection),
    *(classifiers, benchmarks, tuning, custom, evaluation, explanation, study),
    *(deployment, serving, streams),
)


def _discover_jobs(modules: Sequence[ModuleType]) -> dict[str, Callable]:
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


JOBS = _discover_jobs(_MODULES)


def _parse_option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskframe", description="Run a job, or without arguments list all jobs."
    )
    parser.add_argument(
        "job",
        nargs="?",
        choices=job_names,
        metavar="JOB",
        help="given alone, it is described",
    )
    parser.add_argument(
        "data_dir", nargs="?", metavar="DATA_DIR", help="the folder of the input tables"
    )
    parser.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="name=value",
        help="a parameter, as JSON or text",
    )
    parser.add_argument(
        "--result",
        metavar="PATH",
        help="write the result to this new Parquet table, not the screen",
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    return parser


def _list_jobs(modules: Sequence[ModuleType]) -> None:
    for module in modules:
        print(f"\n{module.__doc__.splitlines()[0]}")
        for name in module.__all__:
            print(f"  {name:34}{getattr(module, name).__doc__.splitlines()[0]}")


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run the CLI with the jobs that ``modules`` export in ``__all__``."""
    parser = _build_parser(list(jobs := _discover_jobs(modules)))
    args = parser.parse_intermixed_args(argv)
    if args.job is None:
        return _list_jobs(modules)
    job, options = jobs[args.job], dict(args.options)
    signature = inspect.signature(job)
    if args.data_dir is None:
        return print(
            inspect.getdoc(job), *list(signature.parameters.values())[2:], sep="\n  "
        )
    try:
        signature.bind(None, args.data_dir, **options)
    except TypeError as error:
        parser.error(f"{args.job} {error}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = job(build_session(args.master), args.data_dir, **options)
    return (
        result_df.write.parquet(args.result)
        if args.result
        else result_df.show(50, truncate=40)
    )
