"""Command-line interface with one subcommand per job and options derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from landbase.config import Settings, load_settings
from landbase.operators.conform import MissingFieldsError, InvalidValuesError
from landbase.plans.catalog import JOBS
from landbase.session import build_session
from landbase.sources.coordinate_systems import CoordinateSystemError
from landbase.sources.fingerprints import StaleOutputError
from landbase.sources.folders import join_path, write_table
from landbase.sources.layers import MalformedLayerError
from landbase.streaming.runner import Pace

log = logging.getLogger(__name__)

_INPUT_ERRORS = (
    FileNotFoundError,
    MalformedLayerError,
    MissingFieldsError,
    InvalidValuesError,
    CoordinateSystemError,
    StaleOutputError,
)

# ``add_argument`` kwargs by job parameter type. Parameters of other types come from the settings file.
_OPTION_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    str: {"type": str},
    str | None: {"type": str},
    Sequence[int]: {"type": int, "nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("landbase").setLevel(logging.INFO)
    try:
        settings = load_settings(options.settings) if options.settings else Settings()
    except (OSError, ValueError) as error:
        log.error("Cannot use %s: %s", options.settings, error)
        return 2

    job = JOBS[options.job]
    try:
        result = job(
            build_session(options.master), **_build_job_kwargs(job, options, settings)
        )
    except _INPUT_ERRORS as error:
        log.error("%s", error)
        return 1
    if options.output_dir:
        folder = join_path(options.output_dir, "results")
        n_rows = write_table(result, folder, options.job).count()
        log.info("Wrote %d rows to %s", n_rows, join_path(folder, options.job))
    else:
        result.show(truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="landbase", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument("data_dir", help="folder or URI of the input tables")
    parser.add_argument(
        "--output-dir", help="where to write; without it, the first rows are printed"
    )
    parser.add_argument(
        "--settings",
        help="TOML file that names the layers, fields and eligible classes",
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    parameters = inspect.signature(job).parameters
    type_hints = typing.get_type_hints(job)
    for name, parameter in parameters.items():
        if (
            name not in ("data_dir", "output_dir")
            and type_hints[name] in _OPTION_KWARGS_BY_TYPE
        ):
            flag = f"--{name.replace('_', '-')}"
            option_kwargs = _OPTION_KWARGS_BY_TYPE[type_hints[name]]
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **option_kwargs,
            )
    if "pace" in parameters:
        parser.add_argument(
            "--every", help="keep running, with a batch per interval such as '1 minute'"
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files to read in one batch"
        )


def _build_job_kwargs(
    job: Callable[..., DataFrame], options: argparse.Namespace, settings: Settings
) -> dict:
    cli_args = vars(options)
    available_kwargs = cli_args | {
        "registry": settings.registry,
        "platform": settings.platform,
        "sources": settings.sources,
        "delivery": settings.delivery,
        "pace": Pace(cli_args.get("every"), cli_args.get("files_per_batch")),
    }
    return {
        name: available_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in available_kwargs
    }
