"""Check Shapiro-Wilk, exact signed-rank tests and the generic bootstrap against reference results."""

import math
from itertools import product
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnwatch.errors import InputError
from tarnwatch.operators import bootstrap, normality
from tarnwatch.operators.bootstrap import (
    ResampleBlock,
    SumBasedMetric,
    QuantileMetric,
    WeightedMetric,
    bootstrap_intervals,
)
from tarnwatch.operators.columns import aggregate_by
from tarnwatch.operators.signed_ranks import exact_p, signed_rank_tests
from tarnwatch.plans import calibration, evaluation
from tests import brute_force
from tests.support import run_reference_sql, rows_of

# Published datasets: the weights of 11 men (Shapiro and Wilk) and the mileage of 32 cars (mtcars).
WEIGHTS = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
MILEAGES = [
    *(
        21.0,
        21.0,
        22.8,
        21.4,
        18.7,
        18.1,
        14.3,
        24.4,
        22.8,
        19.2,
        17.8,
        16.4,
        17.3,
        15.2,
        10.4,
        10.4,
    ),
    *(
        14.7,
        32.4,
        30.4,
        33.9,
        21.5,
        15.5,
        15.2,
        13.3,
        19.2,
        27.3,
        26.0,
        30.4,
        15.8,
        19.7,
        15.0,
        21.4,
    ),
]


def reference_shapiro_w(values) -> float:
    n = len(values)
    m = np.array(
        [NormalDist().inv_cdf((i - 3 / 8) / (n + 1 / 4)) for i in range(1, n + 1)]
    )
    corrections = [normality._FIRST_WEIGHT_COEFFS, normality._SECOND_WEIGHT_COEFFS][
        : 1 + (n > 5)
    ]
    outer_weights = [
        m[-k] / np.linalg.norm(m) + np.polynomial.Polynomial(correction)(n**-0.5)
        for k, correction in enumerate(corrections, 1)
    ]
    inner_weights = m[len(outer_weights) : -len(outer_weights)]
    inner_weights *= math.sqrt(
        1 - 2 * np.sum(np.square(outer_weights))
    ) / np.linalg.norm(inner_weights)
    return (
        np.corrcoef(
            [*np.negative(outer_weights), *inner_weights, *outer_weights[::-1]],
            np.sort(values),
        )[0, 1]
        ** 2
    )


def test_shapiro_wilk_uses_all_residuals_and_gains(spark, rough_data):
    cases = run_reference_sql("judged_estimates", rough_data).to_pandas()
    residuals = cases.pivot(index="case_id", columns="model_name", values="residual")
    results = evaluation.shapiro_wilk_test(spark, rough_data).collect()
    assert len(results) == 2 * residuals.shape[1] - 1
    for row in results:
        model_residuals = residuals[row.model_name]
        series = (
            model_residuals
            if row.series == "residual"
            else residuals.calibrated.abs() - model_residuals.abs()
        ).dropna()
        assert (row.n_values, row.p_extrapolated) == (len(series), len(series) > 5000)
        assert row.w_statistic == pytest.approx(reference_shapiro_w(series), rel=1e-10)
        assert row.is_normal == (row.p_value > 0.05)


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5).filter(bool), min_size=1, max_size=10))
def test_exact_p_value_matches_exhaustive_sign_flips(gains):
    ranks = pd.Series(gains).abs().rank().to_numpy()
    positive_rank_sums = (
        np.array([*product([0, 1], repeat=len(gains)), np.greater(gains, 0)]) @ ranks
    )
    *null_distribution, observed = np.minimum(
        positive_rank_sums, ranks.sum() - positive_rank_sums
    )
    assert exact_p((2 * ranks).astype(int).tolist(), observed) == np.mean(
        null_distribution <= observed
    )


def test_signed_rank_tie_tolerance_and_exact_limit_are_configurable(spark):
    gains = [
        1e-10,
        1.00000000049,
        -1.00000000051,
        1.0000000014,
        1.000000003,
        -1e12,
        1e12 + 0.001,
    ]
    gains_df = spark.createDataFrame(
        [(0, gain) for gain in gains], "own int, gain double"
    )
    [tolerant_result] = signed_rank_tests(
        gains_df, ["own"], max_exact=6, tolerance=1e-9
    ).collect()
    assert tolerant_result[1:] == (6, 14, 7, 7, True, exact_p([4, 4, 4, 8, 10, 12], 7))
    [strict_result] = signed_rank_tests(gains_df, ["own"], max_exact=6).collect()
    assert strict_result[1:] == (
        7,
        19,
        9,
        9,
        False,
        pytest.approx(2 * NormalDist().cdf(-5 / 35**0.5)),
    )


def test_calibration_significance_matches_brute_force(spark, rough_data):
    cases = (
        run_reference_sql("coverage_ingest", rough_data)
        .to_pandas()
        .query("status == 'usable'")
    )
    for fold, holdout in cases.groupby(cases.survey_id % 5):
        calibrator = brute_force.calibrator(cases[cases.survey_id % 5 != fold])
        error_before, error_after = (
            (holdout.actual_wqi - x).abs()
            for x in (holdout.predicted_wqi, calibrator(holdout))
        )
        cases.loc[holdout.index, "gain"] = error_before - error_after
    oxygen_levels = pd.cut(
        cases.dissolved_oxygen, [0, 6, 8, 100], labels=["low", "medium", "high"]
    )
    stratified_cases = pd.concat(
        [cases.assign(level="all"), cases.assign(level=oxygen_levels.astype(object))]
    )
    groups = (
        stratified_cases[stratified_cases.gain.abs() >= 1e-9]
        .groupby(["state_code", "level"])
        .gain
    )

    results = calibration.calibration_significance(
        spark, rough_data, max_exact=30
    ).collect()
    assert len(results) == groups.ngroups and {row.is_exact for row in results} == {
        True,
        False,
    }
    for row in results:
        gains = groups.get_group(row[:2]).sort_values(key=abs)
        ranks = (gains.abs().diff() > 1e-9).cumsum().rank()
        assert row[2:5] == (len(gains), ranks[gains > 0].sum(), ranks[gains < 0].sum())
        z_score = (row.w_statistic - ranks.sum() / 2) / math.sqrt((ranks**2).sum() / 4)
        p_value = 2 * NormalDist().cdf(z_score)
        if len(gains) <= 30:
            p_value = exact_p((2 * ranks).astype(int).tolist(), row.w_statistic)
        assert row.p_value == pytest.approx(p_value, abs=1e-12)
        direction = (
            "better" if row.positive_rank_sum > row.negative_rank_sum else "worse"
        )
        assert row.verdict == (direction if p_value < 0.05 else "unclear")


def test_independent_blocks_draw_full_size_resamples_with_replacement():
    cell_counts = np.array([1, 1, 400, 2, 1, 90, 1, 4])
    cells = pa.table(
        {
            "n": cell_counts,
            "n_before": cell_counts.cumsum() - cell_counts,
            "n_total": [500] * 8,
        }
    )
    blocks = [
        ResampleBlock(cells[start : start + 3], 2000, seed=1) for start in (0, 3, 6)
    ]
    original_weights, *resample_weights = np.hstack(
        [block.weights(range(2001)) for block in blocks]
    )
    assert list(original_weights) == list(cell_counts) and set(
        np.sum(resample_weights, axis=1)
    ) == {500}
    assert np.allclose(np.mean(resample_weights, axis=0), cell_counts, rtol=0.08)
    assert np.allclose(
        np.var(resample_weights, axis=0),
        cell_counts * (1 - cell_counts / 500),
        rtol=0.15,
    )


def test_median_error_and_ece_intervals_match_reference_bootstrap(spark, rough_data):
    estimates = (
        run_reference_sql("judged_estimates", rough_data)
        .to_pandas()
        .groupby("model_name")
    )
    probabilities = (
        run_reference_sql("judged_probabilities", rough_data)
        .to_pandas()
        .groupby("model_name")
    )
    intervals = evaluation.bootstrap_any_metric(spark, rough_data).toPandas()
    assert len(intervals) == 6 * estimates.ngroups
    for (model, metric), rows in intervals.sort_values("confidence_pct").groupby(
        ["model_name", "metric"]
    ):
        cases = (probabilities if metric == "ece" else estimates).get_group(model)
        resample_indices = np.random.default_rng(0).integers(
            len(cases), size=(3000, len(cases))
        )
        resample_indices[0] = range(len(cases))
        if metric == "ece":
            bins = np.digitize(cases.safe_probability, np.arange(1, 10) * 0.1)
            calibration_gaps = (
                cases.is_safe - cases.safe_probability
            ).to_numpy() / len(cases)
            replicates = [
                np.abs(np.bincount(bins[idx], calibration_gaps[idx])).sum()
                for idx in resample_indices
            ]
        else:
            replicates = np.median(
                cases.residual.abs().to_numpy()[resample_indices], axis=1
            )
        assert set(rows.n_cases) == {len(cases)} and np.allclose(
            rows.estimate, replicates[0]
        )
        assert (
            rows.ci_lower.is_monotonic_decreasing
            and rows.ci_upper.is_monotonic_increasing
        )
        for row in rows.itertuples():
            low, high = np.percentile(
                replicates, [50 - row.confidence_pct / 2, 50 + row.confidence_pct / 2]
            )
            tolerance = 0.2 * (high - low) + 1 / len(cases)
            assert (row.ci_lower, row.ci_upper) == pytest.approx(
                (low, high), abs=tolerance
            )


def test_custom_metric_uses_same_resamples_in_any_row_order(spark, monkeypatch):
    monkeypatch.setattr(bootstrap, "BLOCK_CELLS", 16)
    cases_df = spark.range(0, 150, numPartitions=1).selectExpr(
        "sqrt(id * 37 % 101) AS error"
    )
    shuffled_df = cases_df.repartition(3).sortWithinPartitions("error", ascending=False)

    def compute_interval(df, metric, seed: int = 42) -> tuple:
        [row] = rows_of(
            bootstrap_intervals(df, [], metric, [80], n_resamples=200, seed=seed)
        )
        return row

    def compute_two_stage_quantile(resampled_df, keys):
        counts_df = aggregate_by(resampled_df, [*keys, "x"], n="sum(weight)")
        return aggregate_by(counts_df, keys, value="percentile(x, 0.3, n)")

    builtin_interval = compute_interval(cases_df, QuantileMetric("error", 0.3))
    assert compute_interval(
        shuffled_df, WeightedMetric({"x": "error"}, compute_two_stage_quantile)
    ) == pytest.approx(builtin_interval)
    reseeded_interval = compute_interval(cases_df, QuantileMetric("error", 0.3), seed=7)
    assert (
        reseeded_interval[:3] == builtin_interval[:3]
        and reseeded_interval[3:] != builtin_interval[3:]
    )
    assert compute_interval(
        cases_df.limit(1), SumBasedMetric({"x": "error + 2"}, "x / n_cases")
    ) == (80, 1, 2, 2, 2)
    with pytest.raises(InputError):
        bootstrap_intervals(cases_df, [], QuantileMetric("error"), [100])


def test_custom_metric_accepts_sql_expression(spark, tiny_data):
    cases = (
        run_reference_sql("judged_estimates", tiny_data)
        .to_pandas()
        .groupby("model_name")
    )
    for row in evaluation.bootstrap_own_metric(
        spark, tiny_data, n_resamples=100
    ).collect():
        overestimates = -cases.get_group(row.model_name).residual
        assert row.estimate == pytest.approx(overestimates.quantile(0.95))
        assert row.confidence_pct == 95 and row.ci_lower <= row.estimate <= row.ci_upper
    with pytest.raises(InputError, match="not a usable aggregate"):
        evaluation.bootstrap_own_metric(spark, tiny_data, aggregate="max(nothing)")
    with pytest.raises(InputError, match="not a usable number"):
        evaluation.bootstrap_own_metric(spark, tiny_data, quantile_of="nothing")


def test_blockwise_quantile_estimate_matches_sql_aggregate(spark, tiny_data):
    def compute_estimates(**metric_kwargs) -> dict[str, float]:
        result_df = evaluation.bootstrap_own_metric(
            spark, tiny_data, n_resamples=20, **metric_kwargs
        )
        return dict(rows_of(result_df, "model_name", "estimate"))

    aggregate_estimates = compute_estimates(
        aggregate="percentile(abs(predicted_wqi - actual_wqi), 0.8, weight)"
    )
    blockwise_estimates = compute_estimates(
        quantile_of="abs(predicted_wqi - actual_wqi)", share=0.8
    )
    assert aggregate_estimates and blockwise_estimates == pytest.approx(
        aggregate_estimates
    )
