"""Test the isotonic calibrator and its validation against a single-node reference fit."""

import numpy as np
import pandas as pd
import pytest

from tarnwatch.models import registry
from tarnwatch.operators.calibration import calibrate
from tarnwatch.plans import calibration
from tarnwatch.sources.outputs import read_output, read_report
from tests.brute_force import calibrator, mae
from tests.support import collect_by_key, run_reference_sql, rows_of


def make_coverage_record(survey_id: int, predicted: float, actual: float) -> dict:
    return {
        "survey_id": survey_id,
        "wqi": {"score": actual, "parameter_count": 6, "parameters": {"ph": 7.0}},
        "ml_predictions": {"regressor_wqi": predicted},
    }


@pytest.fixture(scope="module")
def usable(rough_data) -> pd.DataFrame:
    """Return usable records sorted by survey ID, with their absolute error after calibration."""
    records = run_reference_sql("coverage_ingest", rough_data).to_pandas()
    records = records[records.status == "usable"].sort_values("survey_id")
    return records.assign(
        error=(records.actual_wqi - calibrator(records)(records)).abs()
    )


@pytest.fixture
def many_ranges(spark):
    """Prevent AQE from coalescing the small range partitions of the x axis into one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_calibration_curve_matches_reference(spark, rough_data, usable):
    curve = calibration.calibration_curve(spark, rough_data).toPandas()
    expected_counts = usable.predicted_wqi.value_counts().to_dict()
    assert dict(zip(curve.predicted_wqi, curve.n_samples)) == expected_counts
    assert list(curve.calibrated_wqi) == pytest.approx(list(calibrator(usable)(curve)))


def test_saved_calibrator_is_fitted_on_training_rows_only(
    spark, rough_data, usable, output_dir
):
    result_df = calibration.calibrate_from_coverage(spark, rough_data, output_dir)
    cases = result_df.toPandas()
    assert (
        abs((cases.split == "validation").sum() - len(usable) / 5)
        < 2 * len(usable) ** 0.5
    )
    assert list(cases.calibrated_wqi) == pytest.approx(
        list(calibrator(cases[cases.split == "train"])(cases))
    )

    loaded_calibrator = registry.load_calibrator(spark, f"{output_dir}/calibrator")
    assert rows_of(calibrate(result_df, loaded_calibrator)) == rows_of(result_df)
    for split in read_report(spark, f"{output_dir}/calibrator", "metrics")["splits"]:
        assert split["after_mae"] < split["before_mae"]


def test_learning_curve_matches_reference(spark, rough_data, usable):
    train_sizes = [
        len(usable) * numerator // 128 for numerator in (20, 40, 60, 80, 100)
    ]
    errors = [mae(usable[n:], calibrator(usable[:n])(usable[n:])) for n in train_sizes]
    assert rows_of(calibration.calibrator_learning_curve(spark, rough_data)) == [
        (stage, n, len(usable) - n, pytest.approx(error), np.ptp(errors[2:]) < 1)
        for stage, (n, error) in enumerate(zip(train_sizes, errors), 1)
    ]


def test_linear_versus_monotone_matches_reference(spark, rough_data, usable):
    n_train = len(usable) * 100 // 128
    train, test = usable[:n_train], usable[n_train:]
    linear_coeffs = np.polyfit(train.predicted_wqi, train.actual_wqi, 1)
    estimates = (
        test.predicted_wqi,
        np.polyval(linear_coeffs, test.predicted_wqi),
        calibrator(train)(test),
    )
    errors = [mae(test, estimate) for estimate in estimates]
    [result] = calibration.linear_versus_monotone(spark, rough_data).collect()
    assert result[:-1] == pytest.approx((n_train, len(test), *linear_coeffs, *errors))
    assert result.monotone_wins == (errors[2] < errors[1])


def test_errors_by_stratum_match_reference(spark, rough_data, usable):
    strata = {
        "class": usable.classification.where(
            usable.classification.isin(["Excellent", "Good", "Fair", "Poor"])
        ),
        "oxygen": pd.cut(
            usable.dissolved_oxygen, [0, 6, 8, 100], labels=["low", "medium", "high"]
        ),
        "state": usable.state_code.where(
            usable.groupby("state_code").error.transform("size") >= 3
        ),
    }
    expected = []
    for dimension, stratum in strata.items():
        errors = (
            usable.groupby(stratum, observed=True)
            .error.mean()
            .sort_values(ascending=False)
        )
        expected += [
            (dimension, rank, name, pytest.approx(errors[name]))
            for rank, name in enumerate(errors.index, 1)
        ]
    result_df = calibration.calibration_error_strata(spark, rough_data)
    assert (
        rows_of(result_df, "dimension", "worst_rank", "stratum", "mae_after")
        == expected
    )


def test_worst_cases_and_failure_profile(spark, rough_data, usable):
    worst_cases_df = calibration.calibration_worst_cases(spark, rough_data)
    assert rows_of(worst_cases_df, "worst_rank", "survey_id") == list(
        enumerate(usable.nlargest(10, "error").survey_id, 1)
    )

    failures = usable[usable.error > 10]
    [profile] = calibration.calibration_failure_profile(spark, rough_data).collect()
    assert (profile.n_samples, profile.n_failures) == (len(usable), len(failures))
    assert profile.failure_mean_oxygen == pytest.approx(
        failures.dissolved_oxygen.mean()
    )
    assert profile.top_states == list(
        failures.groupby("state_code").size().nlargest(5).index
    )


@pytest.mark.usefixtures("many_ranges")
def test_bootstrap_mae_matches_reference_refits(spark, data_with):
    rng = np.random.default_rng(10)
    predicted = np.where(np.arange(150) % 3 == 0, 60, rng.uniform(30, 80, 150).round())
    cases = pd.DataFrame(
        {"predicted_wqi": predicted, "actual_wqi": predicted + rng.normal(8, 3, 150)}
    )
    records = [make_coverage_record(*row) for row in cases.itertuples()]
    [result] = calibration.calibrator_bootstrap(
        spark, data_with(coverage_results=records)
    ).collect()
    resamples = (cases.sample(150, replace=True, random_state=rng) for _ in range(2000))
    errors = [
        mae(resample[120:], calibrator(resample[:120])(resample[120:]))
        for resample in resamples
    ]
    low, high = np.percentile(errors, [2.5, 97.5])
    assert result[2:5] == pytest.approx(
        (np.mean(errors), low, high), abs=0.1 * (high - low)
    )


def test_release_gates_use_held_out_folds_and_states(
    spark, rough_data, usable, output_dir
):
    gates = collect_by_key(
        calibration.validate_calibration(spark, rough_data, output_dir), "gate"
    )
    assert (gates["high_errors"].measure, gates["high_errors"].passed) == (
        (usable.error > 10).sum(),
        False,
    )

    cv_predictions = calibration.calibrator_cross_validation(
        spark, rough_data
    ).toPandas()
    fold_errors = []
    for fold, holdout in cv_predictions.groupby("fold"):
        expected = calibrator(cv_predictions[cv_predictions.fold != fold])(holdout)
        assert list(holdout.calibrated_wqi) == pytest.approx(list(expected))
        fold_errors.append(mae(holdout, expected))
    assert len(fold_errors) == 5
    assert gates["cross_validation"].measure == pytest.approx(np.mean(fold_errors))

    states = calibration.calibrator_state_holdout(spark, rough_data).toPandas()
    assert (states.split == "train").sum() == len(states) * 4 // 5
    is_train = usable.state_code.isin(states[states.split == "train"].state_code)
    holdout = usable[~is_train]
    assert gates["state_holdout"].measure == pytest.approx(
        mae(holdout, calibrator(usable[is_train])(holdout))
    )

    assert read_report(spark, output_dir, "calibrator_folds")["is_stable"]
    assert (
        len(read_report(spark, output_dir, "calibrator_sample_size")["learning_curve"])
        == 5
    )
    assert (
        len(read_report(spark, output_dir, "calibrator_failures")["worst_cases"]) == 10
    )
    assert not read_output(spark, output_dir, "error_strata").isEmpty()


@pytest.mark.parametrize("n_records", [0, 1])
def test_holdout_gates_are_null_and_fail_with_too_few_records(
    spark, data_with, n_records
):
    data_dir = data_with(coverage_results=[make_coverage_record(1, 60, 80)] * n_records)
    assert rows_of(calibration.validate_calibration(spark, data_dir)) == [
        ("cross_validation", n_records, None, False),
        ("high_errors", n_records, 0, True),
        ("state_holdout", n_records, None, False),
    ]
