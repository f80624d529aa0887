"""Jobs that score, rate and validate individual field samples."""

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.functions import guidance, index, ranges, units
from tarnwatch.functions.values import count_non_null, literal
from tarnwatch.jobs import job
from tarnwatch.operators.columns import (
    with_columns,
    select_columns,
    aggregate_by,
    explode_rows,
)
from tarnwatch.operators.indexing import with_index, with_score_map
from tarnwatch.parameters import PARAMETER_NAMES, PARAMETERS
from tarnwatch.sources.outputs import Outputs
from tarnwatch.sources.samples import read_samples

_IS_MARINE = f"(conductance > {ranges.MARINE_CONDUCTANCE}) IS TRUE"


def _read_samples_with_wqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read samples with at least one non-null parameter and add their WQI."""
    return with_index(
        read_samples(spark, data_dir).filter(f"{count_non_null(PARAMETER_NAMES)} > 0")
    )


@job()
def sample_nitrate_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sample's nitrate to mg/L as N and flag unexpected units."""
    handling_expr = units.classify_field_sheet_nitrate("nitrate", "nitrate_unit")
    factor_expr = (
        f"IF(handling = 'converted', {literal(units.NITROGEN_PER_NITRATE)}, 1)"
    )
    classified_df = with_columns(read_samples(spark, data_dir), handling=handling_expr)
    return select_columns(
        classified_df,
        "sample_id",
        nitrate_as_n=f"nitrate * {factor_expr}",
        handling="handling",
    )


@job()
def parameter_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sample's six parameters from 0 to 100 and add an oxygen saturation score."""
    score_exprs = {f"{name}_score": index.score(name) for name in PARAMETER_NAMES}
    return select_columns(
        with_columns(read_samples(spark, data_dir), **score_exprs),
        "sample_id",
        *score_exprs,
        saturation_score=index.saturation_score(
            "dissolved_oxygen_score", "oxygen_saturation"
        ),
    )


@job()
def sample_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's WQI, class and safety label from its non-null parameters."""
    wqi_df = with_index(read_samples(spark, data_dir))
    return select_columns(
        wqi_df, "sample_id", "n_params", "wqi", "wqi_class", "is_safe"
    )


@job()
def index_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each WQI's distance to the adjacent classes, with a verdict and confidence."""
    margins_df = select_columns(
        _read_samples_with_wqi(spark, data_dir),
        "sample_id",
        "wqi",
        **index.margins("wqi"),
    )
    return margins_df.drop("near_boundary")


@job()
def parameter_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each sample's WQI by parameter: value, unit, score, status and weight."""
    samples_df = with_columns(
        read_samples(spark, data_dir),
        total_weight=index.total_present_weight(PARAMETERS),
    )
    parameter_rows = (
        {
            "parameter": literal(parameter.name),
            "measured_value": parameter.name,
            "unit": literal(parameter.unit),
            "score": index.score(parameter.name),
            "weight": literal(parameter.weight),
        }
        for parameter in PARAMETERS
    )
    return select_columns(
        explode_rows(samples_df, ["sample_id", "total_weight"], parameter_rows).filter(
            "measured_value IS NOT NULL"
        ),
        "sample_id",
        "parameter",
        "measured_value",
        "unit",
        "score",
        status=index.classify_index("score"),
        weight_share="weight / total_weight",
    )


@job()
def parameter_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every measured parameter against drinking-water guidance."""
    rating_rows = (
        {"parameter": literal(n), "rating": guidance.rating(n)} for n in PARAMETER_NAMES
    )
    return explode_rows(
        read_samples(spark, data_dir), ["sample_id"], rating_rows
    ).filter("rating IS NOT NULL")


@job()
def treatment_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend treatments for every sample with an unsafe WQI."""
    unsafe_df = _read_samples_with_wqi(spark, data_dir).filter("NOT is_safe")
    return select_columns(
        unsafe_df,
        "sample_id",
        "wqi",
        verdict=index.verdict("wqi"),
        advice=guidance.recommend_treatments(),
    )


@job()
def sample_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate samples against every range profile, and flag seawater and suspect nitrate units."""
    return select_columns(
        read_samples(spark, data_dir),
        "sample_id",
        collection_failures=ranges.COLLECTION_RANGES.failures(),
        training_failures=ranges.TRAINING_RANGES.failures(),
        inference_failures=ranges.INFERENCE_RANGES.failures(),
        index_warnings=ranges.INDEX_RANGES.failures(),
        is_marine=_IS_MARINE,
        suspect_nitrate_unit=f"(nitrate > {literal(ranges.SUSPECT_NITRATE)}) IS TRUE",
    )


@job()
def freshwater_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter out samples whose conductance indicates seawater, which the WQI is not designed for.

    Writes the ``marine_samples`` report with the number of samples removed.
    """
    samples_df = read_samples(spark, data_dir)
    counts_df = aggregate_by(
        samples_df, [], n_samples="count(*)", n_marine=f"count_if({_IS_MARINE})"
    )
    Outputs(spark, output_dir).report("marine_samples", counts=counts_df)
    return samples_df.filter(f"NOT ({_IS_MARINE})").select(
        "sample_id", "sample_date", *PARAMETER_NAMES
    )


@job()
def sample_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples by state and WQI class, with percentages and map colours."""
    wqi_df = with_index(read_samples(spark, data_dir))
    return with_columns(
        aggregate_by(wqi_df, ["state_code", "wqi_class"], n_samples="count(*)"),
        share_pct="100 * n_samples / sum(n_samples) OVER (PARTITION BY state_code)",
        colour=index.class_colour("wqi_class"),
    )


@job()
def score_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score range and sample count for each parameter's scoring brackets."""
    bracket_rows = (
        {
            "parameter": literal(name),
            "bracket": index.score_bracket(name),
            "score": index.score(name),
        }
        for name in PARAMETER_NAMES
    )
    return aggregate_by(
        explode_rows(read_samples(spark, data_dir), [], bracket_rows).filter(
            "bracket IS NOT NULL"
        ),
        ["parameter", "bracket"],
        lowest_score="min(score)",
        highest_score="max(score)",
        n_samples="count(*)",
    )


@job()
def sample_guidance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's scores with plain-text rating reasons and treatment recommendations."""
    findings_sql = ", ".join(
        f"concat({literal(f'{p.label} is ')}, {guidance.rating(p.name)},"
        f" ': ', {guidance.rating_reason(p.name)}, {literal(f' {p.unit}'.rstrip())})"
        for p in PARAMETERS
    )
    recommendations_expr = f"transform({guidance.recommend_treatments()}, entry -> {guidance.describe_treatment('entry')})"
    return select_columns(
        with_score_map(_read_samples_with_wqi(spark, data_dir)),
        "sample_id",
        "wqi",
        near_boundary=index.margins("wqi")["near_boundary"],
        parameter_scores="to_json(parameter_scores)",
        findings=f"array_compact(array({findings_sql}))",
        recommendations=f"IF(is_safe, array(), {recommendations_expr})",
    )
