"""Jobs that build and profile the training tables."""

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.functions.features import CORE_FEATURES
from tarnwatch.functions.values import finite_or_default, literal
from tarnwatch.jobs import job
from tarnwatch.operators import profiles
from tarnwatch.operators.columns import (
    with_columns,
    select_columns,
    aggregate_by,
    explode_rows,
)
from tarnwatch.operators.profiles import OutlierFences
from tarnwatch.operators.splits import SEED, with_stratified_split
from tarnwatch.operators.training import (
    BODY_YEAR_KEYS,
    CATEGORY_AVAILABILITY,
    CORE_COLUMNS,
    Vocabulary,
    is_plausible,
    label_rows,
    pivot_records,
)
from tarnwatch.parameters import MODEL_PARAMETERS
from tarnwatch.runtime import run_concurrently, materialize
from tarnwatch.sources.outputs import Outputs
from tarnwatch.sources.waterbodies import read_labelled, read_records


@job()
def waterbody_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot long water-body records into one row per body and year with five parameter means."""
    wide_df = pivot_records(read_records(spark, data_dir))
    context_columns = ("country", "category", "population_density", "gdp")
    return select_columns(wide_df, *BODY_YEAR_KEYS, *context_columns, *MODEL_PARAMETERS)


@job(stores_result=True)
def training_table_core(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    drop_outliers: bool = False,
) -> DataFrame:
    """Build the labelled training table with the 18 core features from raw water-body records.

    Statistical outliers are reported, and kept unless ``drop_outliers`` is set. Writes
    ``training_core``, superseding any previous version, and the reports ``data_quality`` and
    ``training_losses``.
    """
    outputs = Outputs(spark, output_dir)
    wide_df = materialize(pivot_records(read_records(spark, data_dir)))
    plausible_df = wide_df.filter(is_plausible())
    dropped_counts_df = aggregate_by(
        wide_df,
        [],
        n_body_years="count(*)",
        n_repeated_body_years="coalesce(sum(n_versions - 1), 0)",
        n_out_of_range=f"count_if(NOT ({is_plausible()}))",
    )
    fences = OutlierFences(plausible_df, MODEL_PARAMETERS)
    outlier_report_df = fences.report(plausible_df)
    labelled_df = label_rows(
        wide_df.filter(f"NOT {fences.has_outlier()}") if drop_outliers else wide_df
    )
    training_df, *_ = run_concurrently(
        spark,
        lambda: outputs.table(
            "training_core", select_columns(labelled_df, *CORE_COLUMNS)
        ),
        lambda: outputs.report(
            "training_losses", dropped=dropped_counts_df, outliers=outlier_report_df
        ),
        lambda: _write_quality_report(outputs, profiles.data_quality(labelled_df)),
    )
    return training_df


def build_full_feature_table(labelled_df: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """Return the labelled rows with the full feature set, and the vocabulary fitted on them."""
    materialized_df = materialize(labelled_df.drop("n_versions", "n_params"))
    vocabulary = Vocabulary.learn(materialized_df)
    return vocabulary.apply(materialized_df), vocabulary


@job(stores_result=True)
def training_table_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the full training table: core features, missing-value flags, indicators and context.

    Writes ``training_full``, with one named column per indicator, and the report ``data_quality``.
    """
    outputs = Outputs(spark, output_dir)
    features_df, vocabulary = build_full_feature_table(read_labelled(spark, data_dir))
    training_df, _ = run_concurrently(
        spark,
        lambda: outputs.table("training_full", features_df.drop("turbidity")),
        lambda: _write_quality_report(outputs, profiles.data_quality(features_df)),
    )
    return select_columns(
        training_df,
        *BODY_YEAR_KEYS,
        "wqi",
        "category",
        "nitrate_level",
        *(f"{name}_missing" for name in MODEL_PARAMETERS),
        "n_params_available",
        "country_group",
        indicators=f"CAST(array({', '.join(vocabulary.indicators)}) AS array<int>)",
        gdp_per_capita_proxy="gdp_per_capita_proxy",
    )


@job()
def data_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the training table's missing rates, value ranges and class balance.

    Writes the report ``data_quality``, with its metrics rounded to two decimals.
    """
    quality_df = materialize(profiles.data_quality(read_labelled(spark, data_dir)))
    _write_quality_report(Outputs(spark, output_dir), quality_df)
    return quality_df


def _write_quality_report(outputs: Outputs, quality_df: DataFrame) -> None:
    metrics = ("missing_pct", "min_value", "max_value", "mean_value", "std_value")
    rows = with_columns(
        quality_df,
        safe_pct="round(try_divide(100 * n_safe, n_rows), 2)",
        unsafe_pct="round(try_divide(100 * n_unsafe, n_rows), 2)",
        **{name: f"round({name}, 2)" for name in metrics},
    ).collect()
    outputs.report(
        "data_quality",
        n_rows=rows[0].n_rows,
        classes={
            name: rows[0][name]
            for name in ("n_safe", "n_unsafe", "safe_pct", "unsafe_pct")
        },
        parameters={
            row.parameter: {name: row[name] for name in metrics} for row in rows
        },
    )


def _read_rows_with_outlier_bounds(
    spark: SparkSession, data_dir: str, factor: float
) -> tuple[DataFrame, OutlierFences]:
    labelled_df = read_labelled(spark, data_dir)
    df = materialize(
        select_columns(labelled_df, *BODY_YEAR_KEYS, *MODEL_PARAMETERS, "wqi")
    )
    return df, OutlierFences(df, MODEL_PARAMETERS, factor)


@job()
def iqr_outlier_report(
    spark: SparkSession, data_dir: str, *, factor: float = profiles.FENCE_FACTOR
) -> DataFrame:
    """Report each training parameter's IQR fences and outliers, without removing any rows."""
    df, fences = _read_rows_with_outlier_bounds(spark, data_dir, factor)
    return fences.report(df)


@job()
def iqr_outlier_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    factor: float = profiles.FENCE_FACTOR,
) -> DataFrame:
    """Remove training rows in which any parameter falls outside its IQR fences.

    Writes the report ``outliers_removed``.
    """
    df, fences = _read_rows_with_outlier_bounds(spark, data_dir, factor)
    counts_df = aggregate_by(
        df, [], n_rows="count(*)", n_removed=f"count_if({fences.has_outlier()})"
    )
    Outputs(spark, output_dir).report("outliers_removed", counts=counts_df)
    return df.filter(f"NOT {fences.has_outlier()}")


@job()
def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the training labels: class proportions, class weights and WQI distribution."""
    labels_df = read_labelled(spark, data_dir).select("wqi", "is_safe")
    return profiles.label_balance(materialize(labels_df))


@job()
def stratified_split(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Assign reproducible training, validation and test splits, stratified by class."""
    labels_df = read_labelled(spark, data_dir).select(*BODY_YEAR_KEYS, "is_safe")
    return with_stratified_split(labels_df, BODY_YEAR_KEYS, "is_safe", seed).drop(
        "fold"
    )


@job()
def feature_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every feature with its category, availability and completeness in the training data.

    Missing-value indicators and the nitrate level are listed too, though no model uses them.
    ``known_when_scoring`` marks the features that are computed for a field sample.
    """
    features_df, vocabulary = build_full_feature_table(read_labelled(spark, data_dir))
    flags = {f"{name}_missing": "missing_indicators" for name in MODEL_PARAMETERS}
    categories = (
        vocabulary.feature_categories
        | flags
        | {"nitrate_level": "derived_water_quality"}
    )
    count_exprs = {name: f"count({finite_or_default(name)})" for name in categories}
    count_exprs["nitrate_level"] = "count(nitrate_level)"
    model_inputs = set(vocabulary.features)
    entries = (
        {
            "feature": literal(name),
            "feature_category": literal(category),
            "availability": literal(CATEGORY_AVAILABILITY[category]),
            "is_model_input": literal(name in model_inputs),
            "known_when_scoring": literal(name in CORE_FEATURES),
            "n_values": name,
            "present_pct": f"try_divide(100 * {name}, n_rows)",
        }
        for name, category in categories.items()
    )
    return with_columns(
        explode_rows(
            aggregate_by(features_df, [], n_rows="count(*)", **count_exprs), [], entries
        ),
        availability_features="int(count(*) OVER (PARTITION BY availability))",
    )
