"""Check metrics and significance tests against single-node reference implementations."""

import math
from itertools import product
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from tarnwatch.plans import evaluation
from tests import brute_force
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    collect_by_key,
    rows_of,
    write_table,
)

N_CASES = 300


def make_predictions(
    model_name: str, actual, predicted, probability=None
) -> list[dict]:
    columns = {
        "actual_wqi": actual,
        "predicted_wqi": predicted,
        "safe_probability": probability,
    }
    predictions = pd.DataFrame(
        {"case_id": range(len(actual)), "model_name": model_name, **columns}
    )
    return predictions.to_dict("records")


@pytest.fixture(scope="module")
def cases() -> pd.DataFrame:
    """Generate predictions for a baseline and a slightly better challenger, with many ties."""
    rng = np.random.default_rng(5)
    actual = rng.uniform(30, 100, N_CASES).round()
    rows = []
    for model_name, noise_std in (("calibrated", 4.5), ("rival", 4.0)):
        predicted = (actual + rng.normal(0, noise_std, N_CASES)).round()
        rows += make_predictions(
            model_name, actual, predicted, np.clip((predicted - 55) / 30, 0, 1).round(1)
        )
    return pd.DataFrame(rows)


@pytest.fixture(scope="module")
def data_dir(spark, cases, tmp_path_factory) -> str:
    """Write the predictions along with duplicates and invalid rows that must be ignored."""
    rows = cases.to_dict("records")
    invalid_rows = [
        {**rows[-1], "case_id": -1, "actual_wqi": 100.5},
        {**rows[-1], "case_id": -2, "actual_wqi": NAN},
        {**rows[-1], "case_id": -3, "predicted_wqi": INF, "safe_probability": 1.1},
    ]
    input_dir = tmp_path_factory.mktemp("predictions")
    write_table(input_dir, "holdout_predictions", rows + invalid_rows)
    write_table(input_dir, "holdout_predictions", rows[::7])
    return str(input_dir)


@pytest.fixture(scope="module")
def rival(cases) -> pd.DataFrame:
    return cases[cases.model_name == "rival"].assign(
        residual=lambda df: df.actual_wqi - df.predicted_wqi
    )


@pytest.fixture(scope="module")
def errors(cases) -> np.ndarray:
    return (cases.actual_wqi - cases.predicted_wqi).abs().to_numpy().reshape(2, N_CASES)


def assert_interval_near(row, replicates: list[float], slack: float = 0) -> None:
    low, high = np.percentile(replicates, [2.5, 97.5])
    assert (row.ci_lower, row.ci_upper) == pytest.approx(
        (low, high), abs=0.1 * (high - low) + slack
    )


def test_classification_metrics_match_known_confusion_matrix(spark, data_with):
    confusion_counts = {(80, 0.9): 321, (60, 0.9): 6, (70, 0.5): 4, (69.9, 0.1): 246}
    actual, probability = zip(
        *(cell for cell, count in confusion_counts.items() for _ in range(count))
    )
    data_dir = data_with(
        holdout_predictions=make_predictions("m", actual, actual, probability)
    )
    [metrics] = rows_of(
        evaluation.classification_metrics(spark, data_dir),
        "accuracy",
        "safe_precision",
        "safe_recall",
        "f1",
    )
    assert metrics == pytest.approx((0.982669, 0.981651, 0.987692, 0.984663), abs=1e-6)


def test_probabilities_on_bin_edges(spark, data_with):
    rows = make_predictions("m", [0, 0, 100, 100], [0] * 4, [0.1, 0.3, 0.7, 1.0])
    reliability_df = evaluation.reliability_table(
        spark, data_with(holdout_predictions=rows)
    )
    assert rows_of(reliability_df.where("n_cases > 0"), "bin") == [
        (1,),
        (2,),
        (6,),
        (9,),
    ]
    assert rows_of(reliability_df, "ece") == [(pytest.approx(0.175),)] * 10


def test_paired_t_test_and_effect_size(spark, data_dir, errors):
    [result] = evaluation.paired_error_test(spark, data_dir).collect()
    gains = errors[0] - errors[1]
    t = gains.mean() / (gains.std(ddof=1) / math.sqrt(N_CASES))
    assert (result.n_pairs, result.t_statistic) == (N_CASES, pytest.approx(t))
    assert result.t_p == pytest.approx(brute_force.student_t_p_value(t, N_CASES - 1))
    assert result.cohens_d == pytest.approx(
        gains.mean() / math.sqrt(errors.var(axis=1).mean())
    )
    assert result.is_normal == (math.exp(-brute_force.jarque_bera(gains) / 2) >= 0.05)


def test_wilcoxon_signed_rank_matches_reference(spark, data_dir, errors):
    [result] = evaluation.signed_rank_test(spark, data_dir).collect()
    gains = pd.Series(errors[0] - errors[1]).loc[lambda gain: gain != 0]
    ranks = gains.abs().rank()
    rank_sums = (ranks[gains > 0].sum(), ranks[gains < 0].sum())
    z = (min(rank_sums) - ranks.sum() / 2) / math.sqrt((ranks**2).sum() / 4)
    assert result[1:] == pytest.approx(
        (len(gains), *rank_sums, min(rank_sums), z, 2 * NormalDist().cdf(z))
    )


def test_permutation_p_value_matches_exhaustive_sign_flips(spark, data_with):
    gains = np.array([0.1, 0.2, 0.3, -0.3, 1.1, 0.7, -0.4, 0.0, 0.9])
    actual = np.full(len(gains), 50.0)
    predictions = {
        "calibrated": actual + 2,
        "rival": actual + 2 - gains,
        "twin": actual - 2,
    }
    rows = [
        row
        for name, predicted in predictions.items()
        for row in make_predictions(name, actual, predicted)
    ]
    results = collect_by_key(
        evaluation.permutation_test(spark, data_with(holdout_predictions=rows)),
        "model_name",
    )
    permuted_sums = np.array(list(product([1, -1], repeat=len(gains)))) @ gains
    assert results["rival"].p_value == pytest.approx(
        np.mean(abs(permuted_sums) >= gains.sum() - 1e-9), abs=0.015
    )
    assert results["twin"].p_value == 1


def test_bundled_resampling_preserves_row_level_variance(spark, data_with):
    rng = np.random.default_rng(6)
    n_pairs = 150_000
    gains = rng.normal(0.003, 1, n_pairs)
    actual = np.full(n_pairs, 50.0)
    rows = make_predictions("calibrated", actual, actual + 10) + make_predictions(
        "rival", actual, actual + 10 - gains
    )
    data_dir = data_with(holdout_predictions=rows)
    standard_error = gains.std() / math.sqrt(n_pairs)
    [interval] = evaluation.bootstrap_mae_difference(spark, data_dir).collect()
    assert_interval_near(interval, rng.normal(gains.mean(), standard_error, 100_000))
    [permutation_result] = evaluation.permutation_test(spark, data_dir).collect()
    assert permutation_result.p_value == pytest.approx(
        2 * NormalDist().cdf(-abs(gains.mean()) / standard_error), abs=0.02
    )


def test_metric_intervals_match_reference_bootstrap_in_any_row_order(
    spark, data_dir, cases, rival, data_with
):
    def compute_metrics(rows: np.ndarray) -> dict[str, float]:
        actual, predicted, probability = rows.T
        y_true, y_pred = actual >= 70, probability > 0.5
        return {
            "accuracy": np.mean(y_true == y_pred),
            "safe_precision": y_true[y_pred].mean(),
            "safe_recall": y_pred[y_true].mean(),
            "f1": 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()),
            "roc_auc": brute_force.roc_auc(y_true, probability),
            "mae": np.abs(actual - predicted).mean(),
            "rmse": math.sqrt(np.mean((actual - predicted) ** 2)),
            "r2": brute_force.r2(actual, predicted),
        }

    rows = rival[["actual_wqi", "predicted_wqi", "safe_probability"]].to_numpy()
    rng = np.random.default_rng(8)
    replicates = pd.DataFrame(
        compute_metrics(rng.choice(rows, N_CASES)) for _ in range(5000)
    )
    intervals_df = evaluation.bootstrap_metric_intervals(spark, data_dir)
    results = collect_by_key(intervals_df.where("model_name = 'rival'"), "metric")
    assert {name: row.estimate for name, row in results.items()} == pytest.approx(
        compute_metrics(rows)
    )
    for name, row in results.items():
        assert_interval_near(
            row, replicates[name], slack=1 / N_CASES if name == "accuracy" else 0
        )

    reversed_dir = data_with(holdout_predictions=cases[::-1].to_dict("records"))
    reversed_intervals_df = evaluation.bootstrap_metric_intervals(spark, reversed_dir)
    assert_same_rows(reversed_intervals_df.toArrow(), intervals_df.toArrow())


def test_statistics_are_null_for_zero_variance(spark, data_with):
    actual = [80.0] * 4
    rows = make_predictions("calibrated", actual, [77.7] * 4, 0.9) + make_predictions(
        "flat", actual, [79.9] * 4, 0.2
    )
    data_dir = data_with(holdout_predictions=rows)
    [paired_result] = evaluation.paired_error_test(spark, data_dir).collect()
    assert paired_result[3:] == (None,) * 5
    diagnostics_df = evaluation.residual_diagnostics(spark, data_dir)
    assert {row[2:] for row in diagnostics_df.collect()} == {(None,) * 6}
    intervals_df = evaluation.bootstrap_metric_intervals(spark, data_dir).where(
        "model_name = 'flat'"
    )
    assert set(collect_by_key(intervals_df, "metric")) == {
        "accuracy",
        "safe_precision",
        "safe_recall",
        "f1",
        "mae",
        "rmse",
    }
