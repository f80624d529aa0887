"""Read the water-body records used to build the training tables."""

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.operators.columns import require_columns
from tarnwatch.operators.training import DESCRIPTIVE_COLUMNS, label_rows, pivot_records
from tarnwatch.sources.schemas import WATERBODY_RECORDS
from tarnwatch.sources.tables import (
    conform_to_schema,
    read_raw_table,
    warn_on_column_mismatch,
)


def read_records(
    spark: SparkSession, data_dir: str, for_training: bool = True
) -> DataFrame:
    """Read the long-format records. Training also requires the category and context columns."""
    records = read_raw_table(spark, data_dir, WATERBODY_RECORDS)
    required_columns = [
        *WATERBODY_RECORDS.required,
        *(DESCRIPTIVE_COLUMNS if for_training else ()),
    ]
    require_columns(records, required_columns, WATERBODY_RECORDS.name)
    warn_on_column_mismatch(records, WATERBODY_RECORDS)
    return conform_to_schema(records, WATERBODY_RECORDS)


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plausible rows, one per water body and year, with context, labels and core features."""
    return label_rows(pivot_records(read_records(spark, data_dir)))
