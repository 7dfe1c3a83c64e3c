"""Command-line interface: ``python -m stowbook JOB --source FOLDER [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from stowbook.registry import JOBS, JobRegistry
from stowbook.session import build_session

# Arguments of any other type, such as mappings, are parsed as JSON.
PRIMITIVE_TYPES = {"str": str, "int": int, "float": float}


def build_parser(jobs: JobRegistry = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="stowbook",
        description="Run a job. @FILE reads further arguments from a file, one per line, "
        "which keeps a login off the command line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if not saving"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: JobRegistry = JOBS) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stowbook").setLevel(logging.INFO)

    result = jobs[job_name](build_session(f"stowbook {job_name}"), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(n_rows, truncate=60)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    type_name = parameter.annotation.removesuffix(" | None")
    if type_name == "bool":
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=PRIMITIVE_TYPES[type_name], required=True)
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        converter = PRIMITIVE_TYPES.get(type_name, json.loads)
        parser.add_argument(
            flag, type=converter, default=parameter.default, help=help_text
        )
