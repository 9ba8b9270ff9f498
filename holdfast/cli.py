"""Run any job from the command line: ``python -m holdfast <job> <data folder> [options]``."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

import holdfast
from holdfast import plans, streaming
from holdfast.errors import HoldfastError
from holdfast.session import build_session

JobRegistry = dict[str, Callable[..., DataFrame]]

# Option parsers by type. The first type that the parameter's annotation accepts is used.
_ARG_PARSERS = {str: str, int: int, float: float, Mapping: json.loads}


def jobs(*modules: ModuleType) -> JobRegistry:
    """Discover jobs, keyed by name: public functions that take ``(spark, data_dir)`` and return a DataFrame.

    Searches the given modules, or all the churn analytics modules by default.
    """
    modules = modules or [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def build_parser(
    package: ModuleType = holdfast, registry: JobRegistry | None = None
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using its docstring as help and its keyword arguments as options."""
    parser = argparse.ArgumentParser(
        prog=package.__name__, description=package.__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for name, job in (registry or jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_option_kwargs(parameter),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run the job named in the arguments. On a ``HoldfastError``, print its message and exit with status 1."""
    parser = parser or build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    try:
        result_df = job(build_session(), **options)
    except HoldfastError as error:
        parser.exit(1, f"{job.__name__}: {error}\n")
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    union_members = (
        get_args(annotation) if get_origin(annotation) is UnionType else [annotation]
    )
    accepted_types = [get_origin(arg_type) or arg_type for arg_type in union_members]
    parse_fn = next(
        parse_fn
        for arg_type, parse_fn in _ARG_PARSERS.items()
        if arg_type in accepted_types
    )
    if parameter.default is parameter.empty:
        return {"type": parse_fn, "required": True}
    return {
        "type": parse_fn,
        "default": parameter.default,
        "help": "default: %(default)s",
    }
