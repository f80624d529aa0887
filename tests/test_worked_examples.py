"""Small test cases with hand-computed results, using values at and just beyond each boundary."""

import json
from datetime import UTC, date, datetime

import pytest
from tarnwatch.plans import (
    audit,
    evaluation,
    ingest,
    predictions,
    samples,
    sensor_archive,
    stations,
    training,
)
from tarnwatch.sources.outputs import read_output
from tests.support import (
    INF,
    NAN,
    collect_by_key,
    make_lab_result,
    make_timestamp,
    reading,
    rows_of,
    make_station,
)
from tests.test_training import record

JUNE, JULY = date(2024, 6, 1), date(2024, 7, 1)


@pytest.fixture
def sampled(data_with):
    """Return a factory that writes field samples to a data directory, with IDs starting at 0."""

    def write_samples(*rows: dict) -> str:
        sample_rows = [
            {"sample_id": i, "sample_date": JUNE} | row for i, row in enumerate(rows)
        ]
        return data_with(water_samples=sample_rows)

    return write_samples


@pytest.fixture
def predicted(data_with):
    """Return a factory that writes holdout prediction tuples to a data directory."""
    columns = (
        "model_name",
        "case_id",
        "actual_wqi",
        "predicted_wqi",
        "safe_probability",
    )
    return lambda *rows: data_with(
        holdout_predictions=[dict(zip(columns, row)) for row in rows]
    )


def test_unit_audit_counts_results_by_unit_and_conversion_status(spark, data_with):
    units = {
        "Temperature, water": [" DEG F ", "deg f", "C", "K"],
        "Inorganic NITRATE": ["umol/L as N", "mg/L as NO3", "mg{NO3}/L", None],
        "pH": ["deg f"],
    }
    results = [
        make_lab_result("A", name, None, unit_code=unit)
        for name in units
        for unit in units[name]
    ]
    readings = [
        reading("1", None, None, "99133") | {"unit_code": u}
        for u in ("mg/l NO3", "umol")
    ]
    data_dir = data_with(lab_results=results, sensor_readings=readings)
    assert rows_of(ingest.unit_audit(spark, data_dir)) == [
        ("USGS NWIS", "nitrate", "mg/l no3", "suspect", 1),
        ("USGS NWIS", "nitrate", "umol", "unrecognised", 1),
        ("WQP", "nitrate", "", "unrecognised", 1),
        ("WQP", "nitrate", "mg/l as no3", "standard", 1),
        ("WQP", "nitrate", "mg{no3}/l", "converted", 1),
        ("WQP", "nitrate", "umol/l as n", "converted", 1),
        ("WQP", "temperature", "c", "standard", 1),
        ("WQP", "temperature", "deg f", "converted", 2),
        ("WQP", "temperature", "k", "unrecognised", 1),
    ]


def test_nitrate_conversion_depends_on_unit_label(spark, sampled):
    rows = [
        {"nitrate": 10.0, "nitrate_unit": u}
        for u in (None, "mg/L as NO3", "mg/L NO3-N", "")
    ]
    data_dir = sampled(*rows, {"nitrate": INF, "nitrate_unit": "NO3"})
    assert rows_of(samples.sample_nitrate_units(spark, data_dir)) == [
        *[
            (0, 10, "no_unit"),
            (1, 10, "standard"),
            (2, pytest.approx(2.258), "converted"),
        ],
        *[(3, 10, "unexpected"), (4, None, "no_value")],
    ]


def test_treatment_advice_lists_all_issues_for_unsafe_samples(spark, sampled):
    bad_values = {
        "dissolved_oxygen": 3.9,
        "temperature": 25.1,
        "turbidity": 10.0,
        "nitrate": 10.1,
    }
    data_dir = sampled(
        {"ph": 5.9, "conductance": 801.0, **bad_values},
        {"ph": 9.0},
        {"ph": 10.0, "dissolved_oxygen": 4.0},
        {"nitrate": 10.0},
        {},
    )
    issues = "acidic_ph low_oxygen warm_water high_turbidity high_nitrate high_minerals".split()
    assert rows_of(samples.treatment_advice(spark, data_dir)) == [
        (0, round((7.7 + 5.95 + 8 + 6.4 + 4 + 5.6) / 0.63, 2), "MARGINAL", issues),
        (1, 50, "MARGINAL", ["general"]),
        (2, round((4.4 + 5.95) / 0.28, 2), "UNSAFE", ["alkaline_ph"]),
    ]


def test_each_range_profile_has_its_own_limits(spark, sampled):
    data_dir = sampled(
        {"ph": 14.0, "dissolved_oxygen": 15.0, "temperature": -2.0, "nitrate": 44.3},
        {
            "temperature": -5.0,
            "turbidity": 1000.0,
            "nitrate": 44.4,
            "conductance": 5000.0,
        },
        {"ph": -0.1, "temperature": 46.0, "nitrate": NAN, "conductance": 5001.0},
    )
    violations = ["ph", "temperature", "conductance"]
    assert rows_of(samples.sample_range_checks(spark, data_dir)) == [
        (0, [], [], [], [], False, False),
        (1, [], ["turbidity", "conductance"], ["temperature"], [], False, True),
        (2, violations, violations, violations, ["ph"], True, False),
    ]


def test_classes_are_counted_by_state(spark, sampled):
    data_dir = sampled(
        *({"state_code": "AA", "ph": ph} for ph in (7.0, 8.0, 8.5, 9.0)), {}
    )
    assert rows_of(samples.sample_class_counts(spark, data_dir)) == [
        ("AA", "Excellent", 2, 50, "#00CC00"),
        ("AA", "Fair", 1, 25, "#FFCC00"),
        ("AA", "Good", 1, 25, "#0066FF"),
        ("Unknown", "Unknown", 1, 100, "#808080"),
    ]


def test_feature_is_imputed_if_any_input_parameter_is_missing(spark, sampled):
    complete_row = {"dissolved_oxygen": 8.0, "temperature": 10.0}
    data_dir = sampled(
        complete_row, *[complete_row | {"temperature": NAN}] * 3, {"ph": 15.0}
    )
    result_df = predictions.feature_availability(spark, data_dir)
    filtered_df = result_df.filter(
        "feature IN ('decade', 'dissolved_oxygen', 'do_temp_ratio')"
    )
    assert rows_of(filtered_df.drop("state_code")) == [
        ("decade", "partial", "temporal", 4, 100),
        ("dissolved_oxygen", "available", "measured", 4, 100),
        ("do_temp_ratio", "available", "derived", 1, 25),
        ("do_temp_ratio", "imputed", "derived", 3, 75),
    ]


def test_lead_audit_counts_contaminated_samples_with_good_wqi(spark, sampled):
    cases = [("AA", 15.0, 7.0), ("AA", 15.1, 8.5), ("AA", 900.0, 9.0), ("AA", INF, 7.0)]
    rows = (
        dict(zip(("state_code", "lead_ppb", "ph"), case))
        for case in [*cases, (None, 20.0)]
    )
    assert rows_of(audit.lead_audit_index(spark, sampled(*rows))) == [
        ("all", "ALL", 3, 1, pytest.approx(100 / 3), 15.1),
        ("state", "AA", 2, 1, 50, 15.1),
        ("state", "Unknown", 1, 0, 0, None),
    ]


def test_station_daily_index_series_summary_and_approx_counts(spark, data_with):
    results = [
        make_lab_result("A", "pH", value) for value in ("7", "7", "9", "12", "ND")
    ]
    results += [make_lab_result("A", "Temperature, water", "50", unit_code="deg F")]
    results += [
        make_lab_result("A", "pH", "9", sample_date=JULY),
        make_lab_result("B", "pH", "7"),
    ]
    results += [make_lab_result("C", "pH", "<5")]
    data_dir = data_with(
        lab_results=results, stations=[make_station("A", 0, 0, state_code="AA")] * 2
    )
    columns = (
        "site_id",
        "sample_date",
        "n_measurements",
        "ph",
        "temperature",
        "wqi",
        "wqi_class",
    )
    # pH 8 scores 90 and a temperature of 10 deg C scores 80.
    assert rows_of(stations.site_daily_index(spark, data_dir), *columns) == [
        ("A", JUNE, 5, 8, 10, round((9.9 + 8) / 0.21, 2), "Good"),
        ("A", JULY, 1, 9, None, 50, "Fair"),
        ("B", JUNE, 1, 7, None, 100, "Excellent"),
    ]
    assert rows_of(stations.site_series_summary(spark, data_dir)) == [
        ("A", 2, 6, JUNE, JULY, pytest.approx(67.62), 50, 85.24, 1, 50, "Fair"),
        ("B", 1, 1, JUNE, JUNE, 100, 100, 100, 1, 100, "Excellent"),
    ]
    assert rows_of(stations.approx_station_counts(spark, data_dir)) == [
        *[
            ("AA", "any", 6, 1, 2),
            ("AA", "ph", 5, 1, 2),
            ("AA", "temperature", 1, 1, 1),
        ],
        *[("Unknown", "any", 1, 1, 1), ("Unknown", "ph", 1, 1, 1)],
    ]


def test_long_term_trend_only_compares_same_month_across_years(spark, data_with):
    # The January nitrate values score 40, 70, 70 and 100; both July values score 15.
    january_values = {2018: "20", 2019: "10", 2020: "10", 2022: "1"}
    daily_values = [(date(year, 1, 5), value) for year, value in january_values.items()]
    daily_values += [(date(year, 7, 5), "50") for year in (2018, 2019)] + [
        (date(2018, 3, 5), "1")
    ]
    results = [
        make_lab_result("A", "Nitrate", value, sample_date=day)
        for day, value in daily_values
    ]
    data_dir = data_with(
        lab_results=[*results, make_lab_result("one month", "pH", "7")]
    )
    # The pairwise slopes are 0, 0, 10, 15, 15, 15 and 30, and the variance is (156 - 18) / 18.
    assert rows_of(stations.site_long_term_trend(spark, data_dir)) == [
        (
            "A",
            7,
            7,
            15,
            5,
            pytest.approx(138 / 18),
            pytest.approx(0.14856, abs=1e-5),
            "stable",
        )
    ]


def test_marine_filter_drops_station_if_any_conductance_exceeds_limit(
    spark, data_with, output_dir
):
    values = {"at the limit": "5000", "salty": "5000.1", "unmeasured": "ND"}
    results = [
        make_lab_result(site, "Specific conductance", value)
        for site, value in values.items()
    ]
    results += [make_lab_result(site, "Lead", "1", sample_date=JULY) for site in values]
    freshwater_df = stations.marine_station_filter(
        spark, data_with(lab_results=results), output_dir
    )
    assert (
        rows_of(freshwater_df, "site_id")
        == [("at the limit",)] * 2 + [("unmeasured",)] * 2
    )
    assert rows_of(read_output(spark, output_dir, "marine_stations")) == [
        ("salty", 1, 5000.1)
    ]


def test_future_dated_readings_do_not_shift_extract_window(spark, data_with):
    def make_received_reading(
        site: str | None, event_time: datetime, value: float
    ) -> dict:
        return reading(site, event_time, value) | {"received_at": make_timestamp(31)}

    future_ts = datetime(2099, 1, 1, tzinfo=UTC)
    rows = [
        make_received_reading("1", make_timestamp(day, month=month), 7)
        for month, day in ((10, 30), (10, 31), (11, 30))
    ]
    rows += [
        make_received_reading(None, future_ts, 7),
        make_received_reading("1", future_ts, 7),
        make_received_reading("2", make_timestamp(30), 7),
    ]
    result_df = sensor_archive.sensor_extract(
        spark, data_with(sensor_readings=rows), site_codes=["1"]
    )
    assert rows_of(result_df, "sample_date") == [
        (date(2024, 10, 31),),
        (date(2024, 11, 30),),
    ]


def test_archived_daily_index_drops_duplicates_and_no_data_sentinel(spark, data_with):
    values = enumerate(["7", "9", "9", "-999999"])
    points = [
        {"value": value, "dateTime": f"2024-06-01T0{hour}:00Z"}
        for hour, value in values
    ]
    series = {
        "sourceInfo": {"siteCode": [{"value": "1"}]},
        "variable": {"variableCode": [{"value": "00400"}]},
        "values": [{"value": points}],
    }
    body = json.dumps({"value": {"timeSeries": [series]}})
    data_dir = data_with(
        sensor_responses=[{"response_id": i, "body": body} for i in (1, 2)]
    )
    daily_df = sensor_archive.archived_sensor_daily_index(spark, data_dir)
    assert rows_of(daily_df, "sample_date", "n_measurements", "ph") == [(JUNE, 3, 9)]


def test_iqr_outlier_filter_uses_inclusive_bounds(spark, data_with):
    # The quartiles are 7 and 8, so the bounds are 4 and 11. Nitrate has too few values to filter.
    values = [3.9, 4, 7, 7, 7, 7, 7.5, 8, 8, 8, 8, 11, 11.1]
    rows = [record(f"ph {i}", "ph", float(value)) for i, value in enumerate(values)]
    rows += [
        record(f"nitrate {i}", "nitrate", 200.0 if i == 0 else 1.0) for i in range(9)
    ]
    filtered_df = training.iqr_outlier_filter(spark, data_with(waterbody_records=rows))
    assert [ph for (ph,) in rows_of(filtered_df, "ph")] == [None] * 9 + values[1:-1]


def test_catalogue_lists_every_feature_in_full_training_table(
    spark, data_with, output_dir
):
    rows = [record("a", "ph", 7.0), record("b", "nitrate", 1.0, category="LW")]
    data_dir = data_with(waterbody_records=rows)
    training.training_table_full(spark, data_dir, output_dir)
    columns = set(read_output(spark, output_dir, "training_full").columns)
    non_feature_cols = {
        "water_body_id",
        "country",
        "country_group",
        "category",
        "wqi",
        "wqi_class",
    }
    catalogue = collect_by_key(training.feature_catalogue(spark, data_dir), "feature")
    assert set(catalogue) == columns - non_feature_cols - {"is_safe"}
    assert len({row.feature_category for row in catalogue.values()}) == 9
    totals = {row.availability: row.availability_features for row in catalogue.values()}
    assert totals == {
        "available": 5 + 8 + 6,
        "partial": 6 + 2,
        "training_only": 19 + 1 + 1,
    }
    assert catalogue["nitrate_level"][3:7] == (False, False, 1, 50)


def test_invalid_predictions_are_counted_once_per_case(spark, predicted):
    valid_rows = [
        ("good", 1, 0.0, -5.0, 0.0),
        ("good", 2, 100.0, 5.0, 1.0),
        ("good", 3, 1.0, 1.0, 0.5),
    ]
    invalid_rows = [("bad", 1, NAN, INF, None)] * 3 + [("bad", 2, 100.1, None, 1.1)]
    assert rows_of(
        evaluation.prediction_checks(spark, predicted(*valid_rows, *invalid_rows))
    ) == [
        ("bad", 2, 2, 1, 1, 1, 1, 1, 2, False),
        ("good", 3, 0, 0, 0, 0, 0, 0, 0, True),
    ]


def test_error_by_band_and_confusion_matrix_handle_boundary_values(spark, predicted):
    cases = [
        (24.9, 90.0, 0.5),
        (25.0, 20.0, 0.51),
        (70.0, 72.0, 0.5),
        (89.0, 83.0, 0.9),
    ]
    cases += [(100.0, 50.0, 1.0), (101.0, 50.0, 1.0)]
    rows = [("m", case_id, *case) for case_id, case in enumerate(cases)]
    data_dir = predicted(*rows, rows[3])
    assert rows_of(evaluation.error_by_band(spark, data_dir)) == [
        ("m", 0, 25, 1, pytest.approx(65.1)),
        ("m", 25, 50, 1, 5),
        ("m", 70, 90, 2, 4),
    ]
    assert rows_of(evaluation.confusion_matrix(spark, data_dir).drop("model_name")) == [
        *[("false_negatives", 1, 20), ("false_positives", 1, 20)],
        *[("true_negatives", 1, 20), ("true_positives", 2, 40)],
    ]
