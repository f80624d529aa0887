"""Tests for scoring, explanations and forecasts using the serving models."""

import shutil
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tarnwatch.errors import InputError, ModelError
from tarnwatch.models import registry
from tarnwatch.models.serving import ModelPair
from tarnwatch.operators.inference import filter_scorable_samples
from tarnwatch.parameters import MODEL_PARAMETERS
from tarnwatch.plans import audit, calibration, predictions, report
from tarnwatch.sources.outputs import get_latest_output_path, read_output, read_report
from tarnwatch.sources.samples import read_samples
from tarnwatch.sources.schemas import HARVESTED_SAMPLES
from tarnwatch.sources.waterbodies import read_labelled
from tests import brute_force
from tests.support import collect_by_key, run_reference_sql, make_lab_result, rows_of
from tests.test_lookup import INPUT_TABLES


@pytest.fixture(scope="module")
def first_run(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("scoring"))


@pytest.fixture(scope="module")
def scores(spark, rough_data, first_run) -> pd.DataFrame:
    scored_df = predictions.score_samples(spark, rough_data, first_run)
    return scored_df.toPandas().set_index("sample_id").sort_index()


@pytest.fixture(scope="module")
def models_dir(first_run, scores) -> str:
    return f"{first_run}/models"


@pytest.fixture(scope="module")
def contributions(spark, rough_data, models_dir) -> pd.DataFrame:
    return predictions.prediction_contributions(
        spark, rough_data, models_dir=models_dir
    ).toPandas()


def test_models_generalize_to_unseen_samples(rough_data, scores):
    features = (
        run_reference_sql("inference_features", rough_data)
        .to_pandas()
        .set_index("sample_id")
    )
    assert set(scores.index) == set(features.index) and scores.notna().all(axis=None)
    complete_ids = features.dropna(subset=list(MODEL_PARAMETERS)).index
    sample_index = run_reference_sql("sample_index", rough_data).to_pandas()
    labels = sample_index.set_index("sample_id").loc[complete_ids]
    assert brute_force.r2(labels.wqi, scores.predicted_wqi[complete_ids]) > 0.6
    assert (
        (scores.safe_probability[complete_ids] > 0.5) == labels.is_safe
    ).mean() > 0.85
    assert scores.is_safe.equals(scores.predicted_wqi >= 70)


def test_retraining_is_reproducible_and_models_fail_to_detect_lead(
    spark, rough_data, scores, output_dir
):
    rows = audit.lead_audit_models(spark, rough_data, output_dir).toPandas()
    estimates = rows.pivot(index="sample_id", columns="component", values="estimate")
    scored = estimates.dropna(subset="regressor")
    assert list(scored.regressor) == list(scores.predicted_wqi[scored.index])
    assert list(scored.classifier) == list(scores.safe_probability[scored.index])
    rates = read_report(spark, output_dir, "lead_audit_rates")["components"]
    assert len(rates) == 3 and all(rate["false_negative_pct"] > 50 for rate in rates)
    output_df = spark.read.csv(
        get_latest_output_path(spark, output_dir, "lead_audit_index_results"),
        header=True,
    )
    assert output_df.count() == len(estimates)


def test_contributions_sum_to_scores_and_are_ranked_by_magnitude(contributions, scores):
    for model, column in (
        ("classifier", "safe_probability"),
        ("regressor", "predicted_wqi"),
    ):
        rows = contributions[contributions.model == model]
        [base_value] = rows.base_value.unique()
        assert np.allclose(
            base_value + rows.groupby("sample_id").contribution.sum(), scores[column]
        )
    ordered = contributions.assign(size=-contributions.contribution.abs())
    ordered = ordered.sort_values(["sample_id", "model", "size", "feature"])
    assert list(ordered.contribution_rank) == list(range(1, 19)) * (2 * len(scores))
    measured = contributions.dropna(subset="feature_value")
    assert measured.feature_value.equals(measured.filled_value)
    assert contributions.filled_value.notna().all()


def test_base_value_matches_mean_prediction_with_training_weights(
    spark, rough_data, models_dir, contributions
):
    labelled_df = read_labelled(spark, rough_data).withColumnRenamed("is_safe", "label")
    rows = ModelPair.load(spark, models_dir).score(labelled_df).toPandas()
    base_values = contributions.groupby("model").base_value.first()
    balanced_mean = rows.groupby("label").safe_probability.mean().mean()
    assert (
        base_values["classifier"] == pytest.approx(balanced_mean, abs=0.02)
        and 0.45 < balanced_mean < 0.55
    )
    assert base_values["regressor"] == pytest.approx(rows.predicted_wqi.mean(), abs=0.3)


def test_decision_factors_are_top_contributions_supporting_verdict(
    spark, rough_data, models_dir, contributions, output_dir
):
    predictions.decision_factors(spark, rough_data, output_dir, models_dir=models_dir)
    decisions = collect_by_key(read_output(spark, output_dir, "decisions"), "sample_id")
    top_contributions = contributions.query(
        "model == 'classifier' and contribution_rank <= 10"
    )
    for sample_id, group in top_contributions.sort_values("contribution_rank").groupby(
        "sample_id"
    ):
        decision = decisions[sample_id]
        direction = 1 if decision.verdict == "SAFE" else -1
        assert (
            decision.factors
            == list(group.feature[direction * group.contribution >= 0.01])[:5]
        )
        assert decision.sentences.count(" safe water.") == len(decision.factors)
        assert f"verdict is {decision.verdict}" in decision.sentences


def test_yearly_forecast_is_flat_beyond_training_years(
    spark, rough_data, models_dir, scores
):
    forecast = predictions.model_year_trend(
        spark, rough_data, models_dir=models_dir
    ).toPandas()
    assert set(forecast.groupby(["start_year", "years_ahead"]).n_samples.sum()) == {
        len(scores)
    }
    means = forecast.pivot(
        index=["start_year", "state_code"], columns="years_ahead", values="mean_wqi"
    )
    changes = forecast.groupby(["start_year", "state_code"]).wqi_change.first()
    assert np.allclose(changes, means[5] - means[0])
    assert changes[2010].abs().max() > 0 == changes[2024].abs().max()


def test_monthly_forecast_varies_only_year_feature(spark, models_dir, data_with):
    sample_dates = {1: date(2004, 1, 31), 2: date(2023, 5, 1)}
    data_dir = data_with(
        water_samples=[
            {"sample_id": n, "sample_date": d, "ph": 6.1}
            for n, d in sample_dates.items()
        ]
    )
    monthly_df = predictions.model_monthly_trend(spark, data_dir, models_dir=models_dir)
    months = collect_by_key(monthly_df.where("sample_id = 1"), "months_ahead")
    baseline = collect_by_key(
        predictions.score_samples(spark, data_dir, models_dir=models_dir), "sample_id"
    )
    assert months[0].forecast_wqi == baseline[1].predicted_wqi
    assert (months[1].forecast_date, months[1].year_value) == (
        date(2004, 2, 29),
        2004 + 1 / 12,
    )
    assert (
        months[3].slope_per_month
        == (months[11].forecast_wqi - months[0].forecast_wqi) / 12
    )
    assert (
        rows_of(monthly_df.where("sample_id = 2"), "forecast_wqi")
        == [(baseline[2].predicted_wqi,)] * 12
    )

    yearly_df = predictions.model_monthly_trend(
        spark, data_dir, models_dir=models_dir, periods=2, period="year"
    )
    years = rows_of(yearly_df.where("sample_id = 1"), "years_ahead", "year_value")
    assert years == [(0, 2004), (1, 2005)]
    with pytest.raises(InputError):
        predictions.model_monthly_trend(
            spark, data_dir, models_dir=models_dir, period="week"
        )


def test_lookup_predictions_correlate_with_wqi(spark, rough_data, models_dir):
    actual = predictions.zip_lookup_predictions(
        spark, rough_data, models_dir=models_dir
    ).toPandas()
    expected = (
        run_reference_sql("zip_lookup", rough_data).to_pandas().query("status == 'ok'")
    )
    assert dict(zip(actual.request_id, actual.wqi)) == dict(
        zip(expected.request_id, expected.wqi)
    )
    assert actual.predicted_wqi.notna().equals(actual.scored)
    assert actual.wqi.corr(actual.predicted_wqi) > 0.5


def test_requests_without_historical_forecast_fall_back_to_model(
    spark, rough_data, models_dir
):
    actual = predictions.lookup_model_forecast(
        spark, rough_data, models_dir=models_dir
    ).toPandas()
    scored_df = predictions.zip_lookup_predictions(
        spark, rough_data, models_dir=models_dir
    )
    estimates = dict(rows_of(scored_df, "request_id", "predicted_wqi"))
    historical_forecast_ids = set(
        run_reference_sql("lookup_forecast", rough_data)["request_id"].to_pylist()
    )
    assert actual.request_id.value_counts().to_dict() == dict.fromkeys(
        set(estimates) - historical_forecast_ids, 12
    )
    assert len(actual) > 0 and actual.forecast_wqi.equals(
        actual.request_id.map(estimates)
    )
    assert (
        actual.forecast_wqi.isna().equals(actual.reasons.notna())
        and actual.is_flat.all()
    )


def test_every_successful_lookup_has_forecast_or_skip_reason(
    spark, data_with, models_dir
):
    high_conductance = make_lab_result(
        "closed", "Specific conductance", "5001", sample_date=date(2021, 6, 1)
    )
    data_with(lab_results=[high_conductance])
    data_dir = data_with(**INPUT_TABLES)
    forecasts = predictions.lookup_outlook(
        spark, data_dir, models_dir=models_dir
    ).toPandas()
    methods = dict.fromkeys((1, 7, 8), "historical_linear") | dict.fromkeys(
        (2, 3, 9), "model"
    )
    assert dict(zip(forecasts.request_id, forecasts.method)) == methods | {
        4: "out_of_range"
    }
    rows = forecasts.set_index(["request_id", "period"]).sort_index()
    assert list(rows.index) == [
        (n, k) for n in sorted([*methods, 4]) for k in range(1, 13)
    ]

    historical_forecast = (
        run_reference_sql("lookup_forecast", data_dir)
        .to_pandas()
        .query("request_id == 1")
    )
    assert list(rows.forecast_wqi[1]) == pytest.approx(
        sorted(historical_forecast.forecast_wqi)
    )
    assert set(rows.wqi_change[1]) == {100 - 84.14} and not rows.is_flat[1].any()
    assert rows.forecast_date[2, 1] == date(2024, 12, 31) and rows.is_flat[2].all()
    assert (
        set(rows.baseline_wqi[2])
        == set(rows.forecast_wqi[2])
        != set(rows.wqi[2])
        == {90}
    )
    assert rows.loc[4, "forecast_date":].isna().all(axis=None)


def test_lookups_succeed_without_saved_models(spark, data_with, tmp_path, caplog):
    data_with(lab_results=[make_lab_result("35 miles off", "Nitrate", "51")])
    result_df = predictions.zip_lookup_predictions(
        spark, data_with(**INPUT_TABLES), models_dir=str(tmp_path)
    )
    assert rows_of(result_df, "request_id", "scored", "predicted_wqi") == [
        (request_id, request_id != 3, None) for request_id in (1, 2, 3, 4, 7, 8, 9)
    ]
    assert "no saved classifier" in caplog.text


def test_every_successful_lookup_has_complete_report(spark, tiny_data, models_dir):
    reports = collect_by_key(
        report.lookup_text_report(spark, tiny_data, models_dir=models_dir), "request_id"
    )
    successful_lookups = (
        run_reference_sql("zip_lookup", tiny_data).to_pandas().query("status == 'ok'")
    )
    days_by_request = (
        run_reference_sql("lookup_daily_index", tiny_data)
        .to_pandas()
        .groupby("request_id")
    )
    assert set(reports) == set(successful_lookups.request_id)
    for lookup in successful_lookups.itertuples():
        blocks = (
            block.split("\n")
            for block in reports[lookup.request_id].report.split("\n\n")
        )
        sections = {title: lines for title, _, *lines in blocks}
        assert f"Index: {lookup.wqi:.2f}" in sections["WATER QUALITY INDEX"]
        assert f"Measurements: {lookup.n_measurements:.0f}" in sections["SEARCH"]
        assert (
            len(sections["PARAMETER VALUES"]) == len(sections["PARAMETER SCORES"]) == 6
        )
        dates_desc = sorted(
            map(str, days_by_request.get_group(lookup.request_id).sample_date),
            reverse=True,
        )
        assert [line[:10] for line in sections["RECENT DAYS"]] == dates_desc[:30]
        warnings = " ".join(sections["WARNINGS"])
        assert "lead" in warnings
        if "no predictions" not in warnings:
            assert len(sections["FEATURE CONTRIBUTIONS: REGRESSOR"]) == 20


def test_scoring_applies_harvest_calibrator_only_when_enabled(
    spark, tiny_data, models_dir, tmp_path
):
    copied_models_dir = str(shutil.copytree(models_dir, tmp_path / "models"))
    cases = calibration.calibrate_from_harvest(
        spark, tiny_data, models_dir=copied_models_dir
    ).toPandas()
    reference_calibrator = brute_force.calibrator(cases[cases.split == "train"])
    assert list(cases.calibrated_wqi) == pytest.approx(
        list(reference_calibrator(cases))
    )

    path = registry.latest_model_path(spark, copied_models_dir, "regressor")
    samples_df = filter_scorable_samples(read_samples(spark, tiny_data))
    uncalibrated_df = registry.load_model(spark, path, calibrated=False).predict(
        samples_df, "predicted_wqi"
    )
    comparison = (
        registry.load_model(spark, path).predict(uncalibrated_df, "served").toPandas()
    )
    assert list(comparison.served) == pytest.approx(
        list(reference_calibrator(comparison))
    )

    score = partial(predictions.score_samples, spark, tiny_data)
    assert rows_of(score(models_dir=copied_models_dir)) == rows_of(
        score(models_dir=models_dir)
    )
    calibrated_rows = rows_of(
        score(models_dir=copied_models_dir, calibrated=True),
        "sample_id",
        "predicted_wqi",
    )
    assert dict(calibrated_rows) == dict(zip(comparison.sample_id, comparison.served))
    with pytest.raises(ModelError, match="no calibrator"):
        score(models_dir=models_dir, calibrated=True)


@pytest.mark.parametrize(
    ("header", "problem"),
    [
        ("zip_code,ph", "required columns"),
        (",".join(HARVESTED_SAMPLES.columns), "no sample"),
    ],
)
def test_calibration_requires_valid_samples(
    spark, models_dir, tmp_path, header, problem
):
    path = tmp_path / "samples.csv"
    path.write_text(f"{header}\n00001,\n")
    with pytest.raises(InputError, match=problem):
        calibration.calibrate_from_harvest(
            spark, str(tmp_path), samples_path=str(path), models_dir=models_dir
        )
