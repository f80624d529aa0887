"""Jobs that parse raw downloads into typed tables and quarantine invalid records."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.functions import units
from tarnwatch.functions.values import (
    ascii_lower,
    case_when,
    first_matching_label,
    is_finite,
    literal,
    ascii_trim,
)
from tarnwatch.jobs import job
from tarnwatch.operators.columns import with_columns, select_columns, aggregate_by
from tarnwatch.operators.skew import ensure_parallelism
from tarnwatch.parameters import PARAMETER, PORTAL, SENSOR_NETWORK
from tarnwatch.sources import portal, schemas, sensors
from tarnwatch.sources.coverage import read_coverage
from tarnwatch.sources.gazetteer import read_gazetteer
from tarnwatch.sources.outputs import Outputs
from tarnwatch.sources.tables import read_table
from tarnwatch.sources.waterbodies import read_records

log = logging.getLogger(__name__)

MAX_MALFORMED_SHARE = 0.10


@job(stores_result=True)
def lab_results_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict_nitrate: bool = False,
) -> DataFrame:
    """Standardise portal results: parse numbers, convert nitrate to N and temperature to Celsius.

    Writes ``standardised_results``, and ``dropped_results`` with a rejection reason per row.
    """
    raw = read_table(spark, data_dir, schemas.LAB_RESULTS)
    results, _ = Outputs(spark, output_dir).tables(
        standardised_results=portal.standardise_results(raw, strict_nitrate),
        dropped_results=portal.dropped_results(raw),
    )
    return results


@job(stores_result=True)
def stations_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the portal's station list into typed columns and classify stations by water type.

    Writes ``standardised_stations``.
    """
    stations = portal.read_stations(spark, data_dir)
    return Outputs(spark, output_dir).table("standardised_stations", stations)


@job(stores_result=True)
def sensor_json_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the sensor network's JSON downloads into one row per reading.

    Writes ``archived_readings``, and ``unreadable_responses`` with a rejection reason per row.
    """
    responses = ensure_parallelism(
        read_table(spark, data_dir, schemas.SENSOR_RESPONSES)
    )
    readings, _ = Outputs(spark, output_dir).tables(
        archived_readings=sensors.flatten_responses(responses),
        unreadable_responses=sensors.unreadable_responses(responses),
    )
    return readings


@job(stores_result=True)
def sensor_sites_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the sensor network's tab-separated site lists, which include comment lines.

    Writes ``sensor_sites``, and ``malformed_site_text`` with the rejected lines and files.
    """
    site_files = read_table(spark, data_dir, schemas.SENSOR_SITE_FILES)
    sites, _ = Outputs(spark, output_dir).tables(
        sensor_sites=sensors.parse_site_files(site_files),
        malformed_site_text=sensors.malformed_site_text(site_files),
    )
    return sites


@job(stores_result=True)
def zip_gazetteer_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge manual overrides into the ZIP gazetteer, producing one geocoded row per ZIP code.

    Writes ``gazetteer``.
    """
    return Outputs(spark, output_dir).table(
        "gazetteer", read_gazetteer(spark, data_dir)
    )


def _is_mostly_well_formed(records: DataFrame) -> bool:
    [(malformed_share,)] = records.selectExpr(
        "avg(int(status = 'malformed'))"
    ).collect()
    return (malformed_share or 0) <= MAX_MALFORMED_SHARE


@job(stores_result=True, gate=_is_mostly_well_formed)
def coverage_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_parameters: int = 6,
) -> DataFrame:
    """Flatten the coverage records and validate them for calibration, with rejection reasons.

    Writes ``usable_coverage`` and ``unusable_coverage``. The quality gate fails if more than 10% of
    the records are malformed.
    """
    records = read_coverage(spark, data_dir, min_parameters)
    Outputs(spark, output_dir).tables(
        usable_coverage=records.filter("status = 'usable'"),
        unusable_coverage=records.filter("status != 'usable'"),
    )
    if not _is_mostly_well_formed(records):
        log.error(
            "Over %.0f%% of the coverage records are malformed.",
            100 * MAX_MALFORMED_SHARE,
        )
    return records.drop("ph", "temperature", "turbidity", "nitrate", "conductance")


@job()
def waterbody_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the water-body schema and profile the records, by determinand and overall."""
    records = select_columns(
        read_records(spark, data_dir, for_training=False),
        "sample_year",
        "mean_value",
        determinand_code="coalesce(nullif(determinand_code, ''), '(none)')",
        body="nullif(water_body_id, '')",
        country="nullif(country, '')",
    )
    by_body = aggregate_by(
        records,
        ["determinand_code", "body", "country"],
        n_rows="count(*)",
        n_values=f"count_if({is_finite('mean_value')})",
        first_year="min(sample_year)",
        last_year="max(sample_year)",
    )
    profile_exprs = {
        "n_rows": "coalesce(sum(n_rows), 0)",
        "n_values": "coalesce(sum(n_values), 0)",
        "n_bodies": "count(DISTINCT body)",
        "n_countries": "count(DISTINCT country)",
        "first_year": "min(first_year)",
        "last_year": "max(last_year)",
    }
    overall = aggregate_by(
        by_body, [], scope="'all'", determinand_code="'ALL'", **profile_exprs
    )
    by_determinand = aggregate_by(
        by_body, ["determinand_code"], scope="'determinand'", **profile_exprs
    )
    return overall.unionByName(by_determinand)


@job()
def sensor_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert sensor readings to the portal's long format so both share one WQI calculation."""
    return sensors.to_measurements(read_table(spark, data_dir, schemas.SENSOR_READINGS))


@job()
def unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nitrate and temperature rows by unit string and report how each unit is handled."""
    quantity_conditions = {
        "nitrate": units.is_nitrate("characteristic_name"),
        "temperature": f"characteristic_name = {literal(PARAMETER['temperature'].characteristic)}",
    }
    # Aggregate first so string processing runs on distinct values rather than on every row.
    results = read_table(spark, data_dir, schemas.LAB_RESULTS)
    portal_counts = select_columns(
        results.groupBy("characteristic_name", "unit_code").count(),
        "unit_code",
        "count",
        data_source=literal(PORTAL),
        quantity=first_matching_label(quantity_conditions),
    ).filter("quantity IS NOT NULL")
    readings = read_table(spark, data_dir, schemas.SENSOR_READINGS)
    nitrate = readings.filter(
        f"parameter_code = {literal(PARAMETER['nitrate'].sensor_code)}"
    )
    sensor_counts = with_columns(
        nitrate.groupBy("unit_code").count(),
        data_source=literal(SENSOR_NETWORK),
        quantity="'nitrate'",
    )
    normalised_unit = ascii_lower(ascii_trim("coalesce(unit_code, '')"))
    unit_counts = with_columns(
        portal_counts.unionByName(sensor_counts), unit=normalised_unit
    )
    keys = ["data_source", "quantity", "unit", "handling"]
    return aggregate_by(
        with_columns(unit_counts, handling=_unit_handling()), keys, n_rows="sum(count)"
    )


def _unit_handling() -> str:
    """Return SQL that labels how a unit is ingested. Sensor units are flagged, never converted."""
    is_convertible = (
        f"({units.is_micromolar('unit')} OR {units.is_as_nitrate_ion('unit')})"
    )
    nitrate_rules = {
        "converted": f"data_source = {literal(PORTAL)} AND {is_convertible}",
        "standard": units.is_as_nitrogen("unit"),
        "suspect": units.is_as_nitrate_ion("unit"),
    }
    temperature_rules = {
        "converted": units.is_fahrenheit("unit"),
        "standard": units.is_celsius("unit"),
    }
    return case_when(
        [
            (
                "quantity = 'temperature'",
                first_matching_label(temperature_rules, "unrecognised"),
            )
        ],
        first_matching_label(nitrate_rules, "unrecognised"),
    )
