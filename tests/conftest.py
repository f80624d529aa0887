"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from tarnwatch import files
from tarnwatch.operators import medians
from tarnwatch.sources.outputs import Outputs
from tests.roughen import make_dirty_copy
from tests.support import get_physical_plan, write_table


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the session time zone, so use one far from UTC.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_data(small_data, tmp_path_factory) -> str:
    """Copy the small dataset with extra nulls, NaNs and duplicates, shuffled across files."""
    return make_dirty_copy(small_data, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is checkpointed or written as a table."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = Outputs.table

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(record_plan(df)))
    monkeypatch.setattr(
        Outputs,
        "table",
        lambda self, name, df, *args: write(self, name, record_plan(df), *args),
    )
    return plans


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def data_with(spark, tmp_path) -> Callable[..., str]:
    """Return a function that adds dict rows, keyed by table name, to the test's data directory."""

    def add_rows(**tables: list[dict]) -> str:
        for name, rows in tables.items():
            write_table(tmp_path / "data", name, rows)
        return str(tmp_path / "data")

    return add_rows


@pytest.fixture
def stop_once(monkeypatch):
    """Return a function that makes one load commit fail, after ``skipped`` successful commits."""
    original_move = files.move

    def inject_failure(skipped: int, after_recording: bool) -> None:
        countdown = iter(range(skipped, -1, -1))

        def failing_move(spark, source: str, target: str) -> None:
            should_fail = "/_loads/" in target and next(countdown, None) == 0
            if after_recording or not should_fail:
                original_move(spark, source, target)
            if should_fail:
                raise OSError("stopped for the test")

        monkeypatch.setattr(files, "move", failing_move)

    return inject_failure
