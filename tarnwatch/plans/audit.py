"""Jobs that audit false negatives for lead, which none of the six parameters detects."""

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.jobs import job
from tarnwatch.operators import inference
from tarnwatch.operators.columns import (
    with_columns,
    select_columns,
    aggregate_by,
    explode_rows,
)
from tarnwatch.operators.indexing import with_index
from tarnwatch.plans.predictions import load_or_train_models
from tarnwatch.runtime import run_concurrently, materialize
from tarnwatch.sources.outputs import Outputs
from tarnwatch.sources.samples import read_samples

# The action level for lead in drinking water.
LEAD_LIMIT_PPB = 15

_FALSE_NEGATIVE_AGGREGATES = {
    "n_contaminated": "count(*)",
    "n_false_negative": "count_if(false_negative)",
    "false_negative_pct": "try_divide(100 * count_if(false_negative), count(*))",
    "max_missed_lead_ppb": "max(IF(false_negative, lead_ppb, NULL))",
}


def _read_contaminated_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read samples over the lead limit; flag those rated Good or Excellent as false negatives."""
    samples = with_index(
        read_samples(spark, data_dir).filter(f"lead_ppb > {LEAD_LIMIT_PPB}")
    )
    return with_columns(samples, false_negative="wqi_class IN ('Good', 'Excellent')")


@job()
def lead_audit_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the index's false negative rate on lead-contaminated samples, overall and by state.

    Writes each audited sample as CSV to ``lead_audit_samples``.
    """
    columns = (
        "sample_id",
        "state_code",
        "lead_ppb",
        "wqi",
        "wqi_class",
        "false_negative",
    )
    audited = materialize(
        select_columns(_read_contaminated_samples(spark, data_dir), *columns)
    )
    Outputs(spark, output_dir).csv("lead_audit_samples", audited)
    overall = aggregate_by(
        audited, [], scope="'all'", state_code="'ALL'", **_FALSE_NEGATIVE_AGGREGATES
    )
    return overall.unionByName(
        aggregate_by(
            audited, ["state_code"], scope="'state'", **_FALSE_NEGATIVE_AGGREGATES
        )
    )


@job(stores_result=True)
def lead_audit_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
) -> DataFrame:
    """Compare the index, the classifier and the regressor on lead-contaminated samples.

    Writes ``lead_audit_index_results`` and ``lead_audit_model_results`` as CSV, and the report
    ``lead_audit_rates`` with each component's false negative rate.
    """
    writer = Outputs(spark, output_dir)
    samples = _read_contaminated_samples(spark, data_dir)
    scored = load_or_train_models(spark, data_dir, models_dir).score(
        inference.filter_scorable_samples(samples)
    )
    model_exprs = (
        {
            "component": "'classifier'",
            "estimate": "safe_probability",
            "false_negative": "safe_probability > 0.5D",
        },
        {
            "component": "'regressor'",
            "estimate": "predicted_wqi",
            "false_negative": "is_safe",
        },
    )
    index_results = select_columns(
        samples,
        "sample_id",
        component="'index'",
        lead_ppb="lead_ppb",
        estimate="wqi",
        false_negative="false_negative",
    )
    audit = materialize(
        index_results.unionByName(
            explode_rows(scored, ["sample_id", "lead_ppb"], model_exprs)
        )
    )
    rates = aggregate_by(audit, ["component"], **_FALSE_NEGATIVE_AGGREGATES)
    run_concurrently(
        spark,
        lambda: writer.csv(
            "lead_audit_index_results", audit.filter("component = 'index'")
        ),
        lambda: writer.csv(
            "lead_audit_model_results", audit.filter("component != 'index'")
        ),
        lambda: writer.report("lead_audit_rates", components=rates),
    )
    return audit
