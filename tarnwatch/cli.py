"""Command-line interface: ``python -m tarnwatch JOB --input FOLDER --output FOLDER [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tarnwatch import plans, streaming
from tarnwatch.errors import JobError
from tarnwatch.jobs import JOBS, Job
from tarnwatch.models.ensembles import Settings
from tarnwatch.sources.outputs import Outputs

log = logging.getLogger("tarnwatch")


def get_all_jobs() -> dict[str, Job]:
    """Import all batch and streaming job modules and return the registered jobs by name."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(JOBS.items()))


def settings(text: str) -> Settings:
    """Parse ``TREES,DEPTH,LEAF_ROWS[,LEARNING_RATE][/THRESHOLDS]`` into ensemble hyperparameters.

    A learning rate selects boosting. A random forest may specify ``:SPLIT_ROWS`` in its place.
    """
    model_spec, _, thresholds = text.partition("/")
    base_spec, _, split_rows = model_spec.partition(":")
    values = base_spec.split(",")
    try:
        return Settings(
            *map(int, values[:3]),
            *map(float, values[3:]),
            n_thresholds=int(thresholds or Settings.n_thresholds),
            min_split_rows=int(split_rows or Settings.min_split_rows),
        )
    except JobError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_argparse_options(annotation: object) -> dict:
    """Return the ``add_argument`` options for a parameter with the given type annotation."""
    if typing.get_origin(annotation) in (types.UnionType, typing.Union):
        return _get_argparse_options(typing.get_args(annotation)[0])
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "+", **_get_argparse_options(typing.get_args(annotation)[0])}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": {date: date.fromisoformat, Settings: settings}.get(
            annotation, annotation
        )
    }


def _describe_default(value: object) -> str | None:
    if value in (None, ()):
        return None
    if isinstance(value, tuple) and isinstance(value[0], Settings):
        syntax = "TREES,DEPTH,LEAF_ROWS[,LEARNING_RATE|:SPLIT_ROWS][/THRESHOLDS]"
        return f"each as {syntax}; default: all {len(value)}"
    return f"default: {value}"


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser("tarnwatch", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job.run)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for tables and reports"
        )
        for parameter in inspect.signature(job.run).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    default=argparse.SUPPRESS,
                    help=_describe_default(parameter.default),
                    **_get_argparse_options(parameter.annotation),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job and return the exit code: 0 on success, 1 if the job or its quality gate fails.

    ``jobs`` defaults to the registered water-quality jobs.
    """
    jobs = jobs or get_all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    name, data_dir, output_dir = (
        options.pop(key) for key in ("job", "input", "output")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName(f"tarnwatch {name}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    job = jobs[name]
    if "output_dir" in inspect.signature(job.run).parameters:
        options["output_dir"] = output_dir
    try:
        result_df = job.run(spark, data_dir, **options)
    except JobError as error:
        log.error("%s", error)
        return 1
    if not job.stores_result:
        result_df = Outputs(spark, output_dir).table(name, result_df)
    if job.gate and not job.gate(result_df):
        log.error("%s ran, but its result does not pass; see %s", name, output_dir)
        return 1
    log.info("%s is done; see %s", name, output_dir)
    return 0
