"""Test water quality index (WQI) scoring, classification and guidance."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnwatch.functions import index
from tarnwatch.operators.columns import select_columns
from tarnwatch.operators.indexing import with_index
from tarnwatch.parameters import PARAMETER_NAMES
from tarnwatch.plans import samples
from tarnwatch.sources.outputs import read_report
from tests.support import INF, NAN, collect_by_key, rows_of

SCHEMA = ", ".join(f"{name} double" for name in PARAMETER_NAMES)

# pH, oxygen, temperature, turbidity, nitrate and conductance, with the expected WQI and class.
KNOWN_SAMPLES = (
    ((6.8, 8.5, 18, 4, 2, 450), 93.57, "Excellent"),
    ((7, 9, 20, 3, 1, 400), 100.0, "Excellent"),
    ((6.2, 7.8, 17, 8, 3, 520), 87.06, "Good"),
    ((6.9, 7.5, 22, 65, 2.5, 480), 85.95, "Good"),
    ((7.1, 8.2, 20, 6, 1.8, 420), 91.03, "Excellent"),
    ((6.7, 7, 21, 28, 3.2, 510), 86.27, "Good"),
    ((6, 5.5, 28, 40, 8, None), 71.25, "Good"),
    ((5, 2.5, 32, 120, 15, None), 36.52, "Poor"),
    ((7.5, 8, NAN, INF, -INF, None), 90.89, "Excellent"),
    ((20, 9, None, None, None, None), 60.71, "Fair"),
    ((20, None, None, None, None, None), 0.0, "Very Poor"),
    ((None, None, None, None, None, None), None, "Unknown"),
)

# Expected scores for values at and near each threshold.
BOUNDARY_SCORES = {
    "ph": {
        -0.1: None,
        0: 0,
        4.9: 58,
        5: 50,
        5.5: 70,
        6: 90,
        6.5: 100,
        7.51: 90,
        14.1: None,
    },
    "dissolved_oxygen": {
        -1: None,
        0.99: 5,
        1: 15,
        3: 35,
        5: 60,
        7: 85,
        8.99: 85,
        9: 100,
    },
    "temperature": {-1: 37, 0: 40, 5: 60, 10: 80, 15: 100, 25: 100, 25.1: 80, 60: 0},
    "turbidity": {-1: None, 5: 100, 5.1: 80, 25: 80, 50: 60, 100: 40, 110: 35, 999: 0},
    "nitrate": {
        -1: None,
        1 + 1e-12: 100,
        1.01: 85,
        5: 85,
        10: 70,
        20: 40,
        50: 15,
        50.1: 5,
    },
    "conductance": {-1: None, 500: 100, 501: 80, 1500: 60, 2000: 40, 2500: 30, 9000: 0},
}


def sample(sample_id: int, values: tuple) -> dict:
    return {"sample_id": sample_id, **dict(zip(PARAMETER_NAMES, values))}


def test_known_samples_have_expected_wqi_and_class(spark, data_with):
    rows = [
        sample(sample_id, values)
        for sample_id, (values, _, _) in enumerate(KNOWN_SAMPLES)
    ]
    result_df = samples.sample_index(spark, data_with(water_samples=rows))
    expected = [
        (sample_id, *known_sample[1:])
        for sample_id, known_sample in enumerate(KNOWN_SAMPLES)
    ]
    assert rows_of(result_df, "sample_id", "wqi", "wqi_class") == expected


@pytest.mark.parametrize("name", BOUNDARY_SCORES)
def test_scores_at_and_near_thresholds(spark, name):
    values_df = spark.createDataFrame(
        [(float(value),) for value in BOUNDARY_SCORES[name]], f"{name} double"
    )
    scores_df = select_columns(values_df, name, score=index.score(name))
    assert dict(rows_of(scores_df)) == pytest.approx(BOUNDARY_SCORES[name])


def test_class_uses_unrounded_wqi_and_is_safe_uses_rounded_wqi(spark, data_with):
    # Scores of 100 and 32.491 with weights 0.10 and 0.08 have a weighted mean of 69.996.
    row = {"sample_id": 1, "temperature": 20.0, "turbidity": 115.018}
    result_df = samples.sample_index(spark, data_with(water_samples=[row]))
    assert rows_of(result_df, "wqi", "wqi_class", "is_safe") == [(70.0, "Fair", True)]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.none() | st.floats(allow_nan=False, allow_infinity=False)] * 6),
        min_size=20,
        max_size=40,
    )
)
def test_wqi_is_between_0_and_100_for_finite_inputs(spark, rows):
    for row in with_index(spark.createDataFrame(rows, SCHEMA)).collect():
        assert 0 <= row.wqi <= 100 if row.n_params else row.wqi is None


def test_margins_at_scale_extremes_and_near_class_boundary(spark):
    wqi_df = spark.createDataFrame(
        [(None,), (0.0,), (65.0,), (75.01,), (100.0,)], "wqi double"
    )
    result_df = select_columns(wqi_df, "wqi", **index.margins("wqi"))
    assert rows_of(
        result_df, "wqi", "margin_up", "margin_down", "near_boundary", "confidence_pct"
    ) == [
        (None, None, None, None, None),
        (0.0, 25, None, None, 95),
        (65.0, 5, 15, "Good/Fair boundary at 70", 65),
        (75.01, 14, 5, None, 65),
        (100.0, None, 10, None, 80),
    ]


def test_guidance_formats_findings_and_recommendations(spark, data_with):
    rows = [{"sample_id": 1, "ph": 4.0, "nitrate": 12.0}, {"sample_id": 2, "ph": 7.0}]
    guidance = collect_by_key(
        samples.sample_guidance(spark, data_with(water_samples=rows)), "sample_id"
    )
    assert guidance[1].findings == [
        "pH is poor: not between 6 and 9",
        "Nitrate is poor: not <= 10 mg/L as N",
    ]
    assert [sentence.split()[0] for sentence in guidance[1].recommendations] == [
        "Raise",
        "Remove",
    ]
    assert json.loads(guidance[1].parameter_scores) == {"ph": 40, "nitrate": 40}
    assert guidance[2].recommendations == []


def test_score_brackets_count_each_scored_value_once(spark, tiny_data):
    brackets = samples.score_brackets(spark, tiny_data).toPandas()
    scored = (
        samples.parameter_breakdown(spark, tiny_data).toPandas().dropna(subset="score")
    )
    assert (
        brackets.groupby("parameter")
        .n_samples.sum()
        .equals(scored.groupby("parameter").size())
    )
    best_ph_bracket = brackets.set_index(["parameter", "bracket"]).loc[
        "ph", "up to 0.5 from 7"
    ]
    assert (best_ph_bracket.lowest_score, best_ph_bracket.highest_score) == (100, 100)


def test_seawater_samples_are_removed_and_counted(spark, data_with, output_dir):
    rows = [
        {"sample_id": n, "conductance": c}
        for n, c in enumerate([5000.0, 5000.1, NAN, None])
    ]
    freshwater_df = samples.freshwater_samples(
        spark, data_with(water_samples=rows), output_dir
    )
    assert rows_of(freshwater_df, "sample_id") == [(0,), (2,), (3,)]
    assert (
        read_report(spark, output_dir, "marine_samples")["counts"][0]["n_marine"] == 1
    )
