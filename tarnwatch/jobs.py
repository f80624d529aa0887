"""Registry of the jobs exposed by the CLI.

A job is a function that takes a SparkSession and a data directory and returns its main DataFrame.
Jobs that also write tables or reports accept ``output_dir``; other options are keyword arguments.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

JobFunction = Callable[..., DataFrame]
ResultCheck = Callable[[DataFrame], bool]


@dataclass(frozen=True)
class Job:
    """A job function and the settings that control how the CLI handles its result."""

    run: JobFunction
    stores_result: bool
    gate: ResultCheck | None


JOBS: dict[str, Job] = {}


def job(
    *, stores_result: bool = False, gate: ResultCheck | None = None
) -> Callable[[JobFunction], JobFunction]:
    """Return a decorator that registers a function as a job.

    The CLI writes the result to a table named after the job, unless ``stores_result`` indicates
    that the job writes it itself. If the result fails the ``gate`` check, the exit code is nonzero.
    """

    def register(func: JobFunction) -> JobFunction:
        JOBS[func.__name__] = Job(func, stores_result, gate)
        return func

    return register
