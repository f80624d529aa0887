"""Tests for ingesting downloaded data. The malformed documents and lines are synthetic."""

import json
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest

from tarnwatch.errors import InputError
from tarnwatch.parameters import PARAMETER_NAMES
from tarnwatch.plans import ingest
from tarnwatch.sources.outputs import read_output
from tests.support import collect_by_key, make_lab_result, rows_of, write_table

PORTAL_HEADER = (
    "MonitoringLocationIdentifier,ActivityStartDate,ActivityMediaName,CharacteristicName,"
    "ResultMeasureValue"
)

# (characteristic, raw value, raw unit, standardised value, standardised unit)
CONVERSIONS = (
    ("Temperature, water", "60.2", "deg F", 15.666667, "deg C"),
    ("Temperature, water", "68", " Fahrenheit\t", 20, "deg C"),
    ("Temperature, water", "50", "Far", 10, "deg C"),
    ("Temperature, water", "20", "Cel", 20, "Cel"),
    ("Temperature, water", "293", "K", 293, "K"),
    ("Temperature, water", "68F", "degF", None, "degF"),
    ("Temperature, air", "68", "deg F", 68, "deg F"),
    ("Nitrate", "10", "mg{NO3}/L", 2.258, "mg/L as N"),
    ("Nitrate", "10", "mg/L as NO3", 10, "mg/L as NO3"),
    ("Inorganic NITRATE", "1000", "UMOL/L as NO3", 14.0067, "mg/L as N"),
    ("Nitrate", "10", "", 10, None),
    ("pH", " +.7e1\n", None, 7, None),
    *(
        ("pH", text, None, None, None)
        for text in ("<0.5", "7,4", "NaN", "1e999", "0x7", "٧", "")
    ),
)


def make_response(*points: dict, **series_fields) -> str:
    blocks = [{"value": list(points)}, {"value": [{"value": "99"}]}]
    return json.dumps({"value": {"timeSeries": [{"values": blocks, **series_fields}]}})


def test_parses_values_strictly_and_standardises_units(spark, data_with):
    rows = [
        make_lab_result("A", name, value, unit_code=unit, result_id=result_id)
        for result_id, (name, value, unit, _, _) in enumerate(CONVERSIONS)
    ]
    results_by_id = collect_by_key(
        ingest.lab_results_ingest(spark, data_with(lab_results=rows)), "result_id"
    )
    for result_id, (*raw_fields, value, unit) in enumerate(CONVERSIONS):
        assert results_by_id[result_id].measured_value == pytest.approx(
            value
        ), raw_fields
        assert results_by_id[result_id].unit_code == unit, raw_fields


def test_strict_nitrate_also_converts_nitrate_as_no3(spark, data_with):
    rows = [
        make_lab_result("A", "Nitrate", "10", unit_code=unit)
        for unit in ("mg/L as NO3", "NO3 as N")
    ]
    results_df = ingest.lab_results_ingest(
        spark, data_with(lab_results=rows), strict_nitrate=True
    )
    assert rows_of(results_df, "measured_value") == [(2.258,), (10.0,)]


def test_quarantines_invalid_results_with_reason(spark, data_with, output_dir):
    rows = [
        make_lab_result("A", "pH", "7", sample_media=None),
        make_lab_result("", "pH", "7"),
        make_lab_result("A", "pH", "7", sample_date=None),
        make_lab_result("A", None, "7"),
    ]
    assert ingest.lab_results_ingest(
        spark, data_with(lab_results=rows), output_dir
    ).isEmpty()
    reasons = collect_by_key(
        read_output(spark, output_dir, "dropped_results"), "reason"
    )
    assert set(reasons) == {"not_water", "no_site", "no_date", "no_characteristic"}


def test_reads_portal_csv_with_quoted_line_breaks_and_no_unit_column(spark, tmp_path):
    (tmp_path / "lab_results.csv").write_text(
        f"ResultCommentText,{PORTAL_HEADER},Some.Other/Column\n"
        '"said ""warm"",\nends in \\",007,2024-06-01,Water,"Temperature, water",68,x\n'
    )
    results_df = ingest.lab_results_ingest(spark, str(tmp_path))
    assert rows_of(
        results_df, "site_id", "sample_date", "measured_value", "unit_code"
    ) == [("007", date(2024, 6, 1), 68.0, None)]


def test_input_error_lists_all_missing_columns(spark, tmp_path):
    (tmp_path / "lab_results.csv").write_text(
        "site_id,sample_media,result_value\nA,Water,7\n"
    )
    (tmp_path / "waterbody_records.csv").write_text(
        "waterBodyIdentifier,resultMeanValue\nW,1\n"
    )
    with pytest.raises(InputError, match="sample_date, characteristic_name"):
        ingest.lab_results_ingest(spark, str(tmp_path))
    with pytest.raises(InputError, match="sample_year, determinand_code, country"):
        ingest.waterbody_ingest(spark, str(tmp_path))
    with pytest.raises(InputError, match="no table stations"):
        ingest.stations_ingest(spark, str(tmp_path))


def test_profiles_water_body_csv_and_warns_on_schema_mismatch(spark, tmp_path, caplog):
    (tmp_path / "waterbody_records.csv").write_text(
        "waterBodyIdentifier,sample_year,determinand_code,resultMeanValue,Country,remark\n"
        "W1,2001,X,1.5,Aland,\nW2,2003,X,high,Aland,\n"
    )
    overall_df = ingest.waterbody_ingest(spark, str(tmp_path)).filter("scope = 'all'")
    assert rows_of(overall_df) == [("all", "ALL", 2, 1, 2, 1, 2001, 2003)]
    assert "remark" in caplog.text and "gdp" in caplog.text


def test_station_csv_keeps_codes_as_strings_and_requires_both_coordinates(
    spark, tmp_path
):
    (tmp_path / "stations.csv").write_text(
        "site_id,site_type,latitude,longitude,county_code\n"
        "01,Stream, 1.5 ,-2e1,007\n01,Stream, 1.5 ,-2e1,007\n02,stream,91,0,\n"
    )
    stations_df = ingest.stations_ingest(spark, str(tmp_path))
    assert rows_of(
        stations_df, "site_id", "site_group", "latitude", "longitude", "county_code"
    ) == [
        ("01", "surface", 1.5, -20.0, "007"),
        ("02", "other", None, None, None),
    ]


def test_sensor_documents_are_flattened_or_quarantined(spark, data_with, output_dir):
    valid_body = make_response(
        {
            "value": " 7.5",
            "dateTime": "2024-01-31T22:15:00.000-05:00",
            "qualifiers": ["P"],
        },
        {"value": "Ice", "dateTime": "2024-02-01T03:15Z"},
        {"value": "-999999", "dateTime": "2024-02-30T00:00:00Z"},
        {"value": "", "dateTime": "2024-01-31T22:15:00"},
        sourceInfo={"siteCode": [], "unknown": 1},
    )
    bodies = [
        valid_body,
        valid_body[:-1],
        valid_body + " trailing",
        "<html>",
        None,
        '{"value": {}}',
    ]
    rows = [
        {"response_id": response_id, "body": body}
        for response_id, body in enumerate(bodies)
    ]
    readings_df = ingest.sensor_json_ingest(
        spark, data_with(sensor_responses=rows), output_dir
    )
    measured_at = datetime(2024, 2, 1, 3, 15, tzinfo=UTC)
    assert rows_of(
        readings_df, "point_no", "measured_at", "local_date", "reading", "qualifiers"
    ) == [
        (1, measured_at, date(2024, 1, 31), 7.5, ["P"]),
        (2, measured_at, date(2024, 2, 1), None, []),
        (3, None, None, -999999.0, []),
        (4, None, None, None, []),
    ]
    quarantined_rows = rows_of(
        read_output(spark, output_dir, "unreadable_responses"), "response_id", "reason"
    )
    assert dict(quarantined_rows) == {
        1: "not_json",
        2: "not_json",
        3: "not_json",
        4: "no_body",
        5: "no_series",
    }


def test_reads_downloaded_site_lists_by_header(spark, tmp_path, output_dir):
    raw_dir = tmp_path / "sensor_site_files.raw"
    raw_dir.mkdir()
    (raw_dir / "error.html").write_text("<html>busy</html>")
    (raw_dir / "sites.rdb").write_bytes(
        b"# comment\r\ndec_long_va\tstation_nm\tsite_no\tdec_lat_va\r\n16s\t50s\t15s\t16s\r\n"
        b'-97\tWell #2 "old"\t007\t36\r\n\r\n# between\r\n'
        b"\t\t008\t36\r\n-97\tcut off\r\n1\tx\t\t1\r\n"
    )
    sites_df = ingest.sensor_sites_ingest(spark, str(tmp_path), output_dir).drop(
        "file_id"
    )
    assert rows_of(sites_df) == [
        ("007", 'Well #2 "old"', None, 36.0, -97.0),
        ("008", None, None, None, None),
    ]
    reasons = collect_by_key(
        read_output(spark, output_dir, "malformed_site_text"), "reason"
    )
    assert set(reasons) == {"wrong_field_count", "no_site_number", "unreadable_file"}


def test_validates_coverage_documents_per_record(spark, tmp_path, output_dir, caplog):
    valid_wqi = {
        "score": 80,
        "parameter_count": 6,
        "parameters": {"dissolved_oxygen": 7.5},
    }
    records = [
        {
            "zip_code": "00001",
            "wqi": valid_wqi,
            "ml_predictions": {"regressor_wqi": 61.5},
        },
        {"wqi": valid_wqi},
        {"wqi": {**valid_wqi, "parameter_count": "six"}},
        {"wqi": None},
    ]
    (tmp_path / "coverage_results.json").write_text(
        json.dumps({"results": records}, indent=1)
    )
    coverage_df = ingest.coverage_ingest(spark, str(tmp_path), output_dir)
    assert rows_of(coverage_df, "survey_id", "status", "state_code") == [
        (1, "usable", "Unknown"),
        (2, "no_prediction", "Unknown"),
        (3, "malformed", "Unknown"),
        (4, "no_score", "Unknown"),
    ]
    assert read_output(spark, output_dir, "unusable_coverage").count() == 3
    assert "malformed" in caplog.text


def test_reads_nested_fields_by_name_in_any_order(spark, tmp_path):
    parameters = dict(zip(reversed(PARAMETER_NAMES), (600.0, 5.0, 4.0, 3.0, 2.0, 1.0)))
    record = {
        "survey_id": 1,
        "zip_code": "00001",
        "wqi": {
            "parameters": parameters,
            "classification": "Good",
            "parameter_count": 6,
            "score": 80.0,
        },
    }
    write_table(tmp_path, "coverage_results", pa.Table.from_pylist([record]))
    coverage_df = ingest.coverage_ingest(spark, str(tmp_path))
    assert rows_of(coverage_df, "status", "actual_wqi", "dissolved_oxygen") == [
        ("no_prediction", 80, 2)
    ]


@pytest.mark.parametrize("text", ["", '{"results": [', '{"results": []}'])
def test_empty_or_unreadable_coverage_file_raises(spark, tmp_path, text):
    coverage_dir = tmp_path / "coverage_results.json"
    coverage_dir.mkdir()
    (coverage_dir / "good.json").write_text('{"results": [{"zip_code": "00001"}]}')
    (coverage_dir / "bad.json").write_text(text)
    with pytest.raises(InputError, match="empty, unreadable"):
        ingest.coverage_ingest(spark, str(tmp_path))
