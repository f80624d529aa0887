"""Plain-text diagnostic reports for successful search requests."""

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.functions import index
from tarnwatch.functions.features import availability
from tarnwatch.functions.geometry import format_coordinates
from tarnwatch.functions.ranges import HIGH_CONDUCTANCE
from tarnwatch.functions.values import literal
from tarnwatch.jobs import job
from tarnwatch.models.ensembles import CLASSIFIER, Model
from tarnwatch.models.explain import ranked_features
from tarnwatch.models.serving import ModelPair
from tarnwatch.operators import series
from tarnwatch.operators.columns import (
    with_columns,
    select_columns,
    records,
    aggregate_by,
)
from tarnwatch.operators.lookup import Lookup
from tarnwatch.operators.search import with_attempt_descriptions
from tarnwatch.operators.skew import fan_out_join, ensure_parallelism
from tarnwatch.parameters import PARAMETERS
from tarnwatch.plans.lookup import build_lookup
from tarnwatch.plans.predictions import (
    build_request_features,
    add_model_explanations,
    load_or_train_models,
)
from tarnwatch.runtime import run_concurrently, materialize
from tarnwatch.sources.outputs import Outputs

_RECENT_DAYS = 30

_STANDARD_WARNINGS = (
    "The index rests on six chemical parameters. It cannot detect lead or other heavy metals,",
    "bacteria, pesticides, PFAS or pharmaceuticals. Only a laboratory can show water is potable.",
)


@job(stores_result=True)
def lookup_text_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Write a plain-text diagnostic report for every successful request.

    Each report covers the search, location, values, scores, predictions, feature importances,
    contributions, recent days and warnings. Writes the ``lookup_reports`` table (one row per
    request) and the ``lookup_report_text`` text output. Contributions are Shapley values for
    boosted models, and for random forests if ``exact`` is set.
    """
    results_df, models = run_concurrently(
        spark,
        lambda: _get_results_with_recent_days(build_lookup(spark, data_dir)),
        lambda: load_or_train_models(spark, data_dir, models_dir),
    )
    effective_search_df = with_columns(
        results_df, radius_miles="used_radius_miles", start_date="used_start_date"
    )
    predictions_df = models.score(
        build_request_features(with_attempt_descriptions(effective_search_df))
    )
    explained_df = add_model_explanations(spark, models, predictions_df, exact)
    reports_df = select_columns(
        explained_df, "request_id", "zip_code", report=_build_report_expr(models)
    )
    writer = Outputs(spark, output_dir)
    saved_df = writer.table("lookup_reports", reports_df)
    writer.text(
        "lookup_report_text", select_columns(saved_df, report=r"concat(report, '\n')")
    )
    return saved_df


def _get_results_with_recent_days(lookup: Lookup) -> DataFrame:
    daily_df = lookup.daily_index("search_id", series.TailWindow(_RECENT_DAYS))
    recent_days_df = series.recent_days(daily_df, "search_id", _RECENT_DAYS)
    line_expr = "format_string('%s: %.2f (%s)', string(sample_date), wqi, band)"
    sorted_lines_expr = (
        f"sort_array(collect_list(struct(recency, {line_expr} AS line))).line"
    )
    recent_lines_df = aggregate_by(
        recent_days_df, ["search_id"], recent_days=sorted_lines_expr
    )
    return ensure_parallelism(
        materialize(fan_out_join(lookup.answers(), recent_lines_df, ["search_id"]))
    )


def _format_line(template: str, *values: str) -> str:
    return f"format_string({literal(template)}, {', '.join(values)})"


def _line_if(condition: str, text_expr: str) -> str:
    return f"IF({condition}, {text_expr}, NULL)"


def _format_section(title: str, *lines: str) -> str:
    """Build SQL for an underlined title followed by lines or arrays of lines, skipping nulls."""
    return rf"concat_ws('\n', {literal(title)}, {literal('-' * len(title))}, {', '.join(lines)})"


def _build_report_expr(models: ModelPair) -> str:
    sections = [
        _format_section(
            "WATER QUALITY DIAGNOSTIC REPORT",
            _format_line("Request: %d", "request_id"),
            literal("This report names a location. Share it with care."),
        ),
        *_build_search_sections(),
        *_build_index_sections(),
        _line_if("scored", _build_prediction_section()),
        *(_line_if("scored", _build_importance_section(model)) for model in models),
        *(_line_if("scored", _build_contribution_section(model)) for model in models),
        _format_section("RECENT DAYS", "recent_days"),
        _build_warning_section(),
    ]
    return rf"concat_ws('\n\n', {', '.join(sections)})"


def _build_search_sections() -> list[str]:
    place_expr = "concat_ws(', ', coalesce(place_name, 'Unknown'), coalesce(state_name, state_code))"
    return [
        _format_section(
            "SEARCH",
            _format_line("ZIP code: %s", "zip_code"),
            _format_line("Search used: %s", "description"),
            _format_line("Radius: %.1f miles", "radius_miles"),
            _format_line("Dates: %s to %s", "string(start_date)", "string(end_date)"),
            _format_line(
                "Groundwater: %s", "IF(include_groundwater, 'included', 'left out')"
            ),
            _format_line("Data source: %s", "data_source"),
            _format_line("Measurements: %d", "n_measurements"),
            _format_line("Sites: %d", "n_sites"),
        ),
        _format_section(
            "LOCATION",
            _format_line("Place: %s", place_expr),
            _format_line(
                "Coordinates: %s", format_coordinates("latitude", "longitude")
            ),
        ),
    ]


def _build_index_sections() -> list[str]:
    def format_entries(entries_expr: str, text_expr: str) -> str:
        line_expr = (
            f"concat(it.label, ': ', IF(it.figure IS NULL, 'N/A', rtrim({text_expr})))"
        )
        return f"transform({entries_expr}, it -> {line_expr})"

    values = records(
        {"label": literal(p.label), "figure": p.name, "unit": literal(p.unit)}
        for p in PARAMETERS
    )
    scores = records(
        {"label": literal(p.label), "figure": index.score(p.name)} for p in PARAMETERS
    )
    score_with_status = _format_line(
        "%.1f (%s)", "it.figure", index.classify_index("it.figure")
    )
    return [
        _format_section(
            "PARAMETER VALUES",
            format_entries(values, _format_line("%.2f %s", "it.figure", "it.unit")),
        ),
        _format_section("PARAMETER SCORES", format_entries(scores, score_with_status)),
        _format_section(
            "WATER QUALITY INDEX",
            _format_line("Index: %.2f", "wqi"),
            _format_line("Class: %s", "wqi_class"),
        ),
    ]


def _build_prediction_section() -> str:
    return _format_section(
        "MODEL PREDICTIONS",
        _format_line("Predicted index: %.2f", "predicted_wqi"),
        _format_line("Predicted class: %s", "predicted_class"),
        _format_line("Probability of safe water: %.1f%%", "100 * safe_probability"),
        _format_line("Confidence: %.1f%%", "100 * confidence"),
        f"concat('Close to the ', {index.margins('predicted_wqi')['near_boundary']})",
    )


def _build_importance_section(model: Model) -> str:
    lines = (
        f"concat({literal(f'{rank:2d}. {feature}: {importance_pct:.2f}% [')}, {availability(feature)}, ']')"
        for rank, (feature, importance_pct) in enumerate(ranked_features(model), 1)
    )
    return _format_section(f"FEATURE IMPORTANCE: {model.kind.upper()}", *lines)


def _build_contribution_section(model: Model) -> str:
    kind = model.kind
    unit = (
        " (log-odds of safe water)"
        if kind == CLASSIFIER and model.settings.is_boosted
        else ""
    )
    imputed_suffix = "IF(part.feature_value IS NULL, ' (filled in)', '')"
    line_expr = _format_line(
        "  %s = %.2f%s: %+.4f",
        "part.feature",
        "part.filled_value",
        imputed_suffix,
        "part.contribution",
    )
    return _format_section(
        f"FEATURE CONTRIBUTIONS: {kind.upper()}",
        _format_line("Base value: %.4f", f"{kind}.base_value"),
        _format_line(f"Prediction: %.4f{unit}", f"{kind}.prediction"),
        f"transform({kind}.parts, part -> {line_expr})",
    )


def _build_warning_section() -> str:
    messages = {
        "auto_adjusted": "The search as asked found nothing and was widened.",
        "high_conductance": f"Conductance above {HIGH_CONDUCTANCE} uS/cm suggests brackish water.",
        "NOT scored": "The values lie outside the models' range, so there are no predictions.",
    }
    conditional_warnings = (
        _line_if(condition, literal(message)) for condition, message in messages.items()
    )
    return _format_section(
        "WARNINGS", *conditional_warnings, *map(literal, _STANDARD_WARNINGS)
    )
