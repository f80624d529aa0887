"""Coverage records: ZIP code surveys with an observed WQI and a previous model's prediction."""

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.functions.values import finite_or_default, first_matching_label
from tarnwatch.operators.columns import select_columns
from tarnwatch.parameters import PARAMETER_NAMES
from tarnwatch.sources.schemas import COVERAGE_RESULTS
from tarnwatch.sources.tables import read_table


def flatten_coverage(records_df: DataFrame, min_parameters: int = 6) -> DataFrame:
    """Flatten each record and set ``status`` to ``usable`` or to its rejection reason."""
    score = finite_or_default("wqi.score")
    prediction = finite_or_default("ml_predictions.regressor_wqi")
    rejection_rules = {
        "no_score": f"coalesce({score}, 0) = 0",
        "bad_score": "wqi.score NOT BETWEEN 0 AND 100",
        "malformed": "wqi.parameter_count IS NULL OR wqi.parameters IS NULL",
        "few_parameters": f"wqi.parameter_count < {min_parameters}",
        "no_prediction": f"{prediction} IS NULL",
    }
    return select_columns(
        records_df,
        "survey_id",
        "zip_code",
        state_code="coalesce(geolocation.state_code, 'Unknown')",
        status=first_matching_label(rejection_rules, "usable"),
        actual_wqi=score,
        predicted_wqi=prediction,
        classification="wqi.classification",
        **{
            name: finite_or_default(f"wqi.parameters.{name}")
            for name in PARAMETER_NAMES
        },
    )


def read_coverage(
    spark: SparkSession, data_dir: str, min_parameters: int = 6
) -> DataFrame:
    """Read and flatten all coverage records in ``data_dir``."""
    return flatten_coverage(
        read_table(spark, data_dir, COVERAGE_RESULTS), min_parameters
    )


def read_usable_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the coverage records that are valid for fitting a calibrator."""
    return read_coverage(spark, data_dir).filter("status = 'usable'").drop("status")
