"""Command-line interface: ``python -m glycotrace <job> <data_dir> <output_dir> [options]``."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from glycotrace import plans, streaming
from glycotrace.session import create_session
from glycotrace.storage.scratch import scratch_scope


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job packages' public ``(spark, data_dir, ...)`` functions, keyed by name."""
    modules = [
        import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def _option_value(text: str) -> object:
    """Parse an ``@module:name`` reference (e.g. a judge) or JSON, falling back to the raw text."""
    if text.startswith("@"):
        return pkgutil.resolve_name(text[1:])
    try:
        return json.loads(text)
    except ValueError:
        return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="glycotrace", description="Run one job on a study."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of the study's tables")
        subparser.add_argument(
            "output_dir", help="folder for the tables that the job writes"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    type=_option_value,
                    default=param.default,
                    help=f"default: {getattr(param.default, '__name__', param.default)}",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show its first rows."""
    options = vars(_build_parser().parse_args(argv))
    name, data_dir, output_dir = (
        options.pop(key) for key in ("job", "data_dir", "output_dir")
    )
    job = discover_jobs()[name]
    spark = create_session(f"glycotrace {name}")
    with scratch_scope(spark):
        job(spark, data_dir, output_dir, **options).show()
