"""Run one job: tillcast JOB INPUT_FOLDER [options]. A job's options are its keyword arguments."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import get_args

from tillcast.catalog import all_jobs
from tillcast.session import build_session, local_settings

CONVERTERS = {str: str, int: int, float: float, date: date.fromisoformat}


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillcast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or all_jobs()).items()):
        about = inspect.getdoc(job)
        summary = about.partition("\n")[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=about)
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir", metavar="INPUT_FOLDER", help="holds <table>.parquet"
        )
        command.add_argument(
            "--save", metavar="PATH", help="write the result to a new table"
        )
        command.add_argument(
            "--local", metavar="CORES", type=int, help="run on this machine"
        )
        _add_job_options(command, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run one of the jobs, then save its result or show its first rows."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job, save, cores = (arguments.pop(name) for name in ("job", "save", "local"))
    result = job(build_session(local_settings(cores) if cores else None), **arguments)
    if save:
        result.write.parquet(save)
    else:
        result.show()


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    """One option for each keyword argument of a plain type. The others are for Python callers."""
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        option = f"--{name.replace('_', '-')}"
        kind = parameter.annotation
        if isinstance(kind, UnionType):
            kind = get_args(kind)[0]
        if kind is bool:
            action = argparse.BooleanOptionalAction
            command.add_argument(option, action=action, default=parameter.default)
        elif kind in CONVERTERS:
            default = parameter.default
            hint = "default: %(default)s"
            command.add_argument(
                option, type=CONVERTERS[kind], default=default, help=hint
            )
