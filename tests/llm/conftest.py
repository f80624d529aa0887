"""Fixtures for the corpus operators: edge-case inputs and lowered size thresholds."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tarnwatch.llm import tiles
from tarnwatch.operators import skew
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, table


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Return the edge-case rows with null metadata columns and conflicting column names."""
    metadata_types = {"lang": "string", "source": "string", "n_chars": "bigint"}
    null_columns = {
        name: lit(None).cast(dtype) for name, dtype in metadata_types.items()
    }
    return table(spark, EDGE_CASE_ROWS).withColumns(
        null_columns | dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return table(spark, [])


@pytest.fixture
def no_broadcasts(monkeypatch) -> None:
    """Disable size-based broadcast joins and lower the row threshold for hot keys."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "TILE_ROWS", 40)


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Capture the number of rows shuffled by each tiled comparison."""
    counts = []

    def spy_spread(df: DataFrame, *keys: str) -> DataFrame:
        counts.append(df.count())
        return skew.spread(df, *keys)

    monkeypatch.setattr(tiles, "spread", spy_spread)
    return counts


@pytest.fixture
def tiny_batches(spark):
    """Shrink Arrow batches so that runs of equal keys cross many batch boundaries."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, "7")
    yield
    spark.conf.unset(config_key)
