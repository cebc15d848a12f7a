"""Command-line entry point: ``python -m footfall.plans JOB FOLDER`` runs one built-in job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from footfall import plans
from footfall.reporting import configure_console_logging
from footfall.session import build_session

INPUT_PARAMETERS = (["spark", "data_dir"], ["spark", "exports_dir"])
DESTINATION_PARAMETERS = (
    "output_dir",
    "store_dir",
    "archive_dir",
    "model_path",
    "path",
)

Jobs = Mapping[str, Callable[..., DataFrame]]


def get_module_jobs(module: ModuleType) -> Jobs:
    """Find the module's public functions that require only a session and an input directory and return a DataFrame."""
    jobs = {}
    for name, job in vars(module).items():
        if (
            inspect.isfunction(job)
            and job.__module__ == module.__name__
            and not name.startswith("_")
        ):
            signature = inspect.signature(job)
            required_params = [
                param.name
                for param in signature.parameters.values()
                if param.default is param.empty
            ]
            if (
                required_params in INPUT_PARAMETERS
                and signature.return_annotation == "DataFrame"
            ):
                jobs[name] = job
    return jobs


def discover_jobs() -> Jobs:
    """Discover the jobs defined in this package's modules."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    modules = [
        importlib.import_module(name)
        for name in module_names
        if not name.endswith(("_sql", ".inputs", ".__main__"))
    ]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def parse_arguments(argv: Sequence[str] | None, jobs: Jobs) -> argparse.Namespace:
    parser = argparse.ArgumentParser("footfall", description="Run one ready-made job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "folder", help="the folder of tables, or of CSV datasets"
        )
        for destination in DESTINATION_PARAMETERS:
            if destination in inspect.signature(job).parameters:
                subparser.add_argument(
                    "--to",
                    dest=destination,
                    help="where the job keeps its reports or tables",
                )
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if it isn't configured elsewhere"
        )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> int:
    args = parse_arguments(argv, jobs or discover_jobs())
    configure_console_logging()
    destination_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in DESTINATION_PARAMETERS
    }
    result = args.job(build_session(args.master), args.folder, **destination_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
