"""Field samples in wide format."""

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.functions.values import finite_or_default
from tarnwatch.operators.columns import with_columns
from tarnwatch.parameters import PARAMETER_NAMES
from tarnwatch.sources.schemas import WATER_SAMPLES
from tarnwatch.sources.tables import read_table


def clean_samples(raw_df: DataFrame) -> DataFrame:
    """Replace non-finite measurements with null and fill null state codes with ``Unknown``."""
    numeric_columns = (*PARAMETER_NAMES, "oxygen_saturation", "lead_ppb")
    cleaning_exprs = {name: finite_or_default(name) for name in numeric_columns}
    return with_columns(
        raw_df, state_code="coalesce(state_code, 'Unknown')", **cleaning_exprs
    )


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the field samples in ``data_dir``."""
    return clean_samples(read_table(spark, data_dir, WATER_SAMPLES))
