"""Parse and validate the sensor network's live readings, JSON responses and TSV site lists."""

from pyspark.sql import DataFrame

from tarnwatch.functions import ranges
from tarnwatch.functions.values import (
    case_when,
    parse_decimal,
    finite_or_default,
    first_matching_label,
    is_finite,
    is_in,
    recode,
    to_utc_date,
)
from tarnwatch.operators.columns import (
    with_columns,
    with_columns_no_inline,
    select_columns,
)
from tarnwatch.operators.spatial import with_parsed_position
from tarnwatch.parameters import PARAMETER_NAMES, PARAMETERS

# The network's site type codes for streams, lakes, springs and wetlands.
SURFACE_SITE_TYPES = ("ST", "LK", "SP", "WE")

# Sentinel value that the network reports for a missing reading.
NO_DATA_CODE = -999999

_SECONDS_PER_DAY = 86_400

_PARAMETER_BY_CODE = {p.sensor_code: p.name for p in PARAMETERS}
_CHARACTERISTIC_BY_CODE = {p.sensor_code: p.characteristic for p in PARAMETERS}

_SERIES_SCHEMA = """struct<
    sourceInfo: struct<siteName: string, siteCode: array<struct<value: string>>>,
    variable: struct<
        variableCode: array<struct<value: string>>,
        variableDescription: string,
        unit: struct<unitCode: string>>,
    values: array<struct<
        value: array<struct<value: string, qualifiers: array<string>, dateTime: string>>>>>"""
_ENVELOPE_SCHEMA = f"document struct<value: struct<timeSeries: array<{_SERIES_SCHEMA}>>>, complete boolean"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

_ISO_TIMESTAMP_PATTERN = (
    r"r'\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z'"
)

# Maps site list headers to column names.
_SITE_FIELDS = {
    "site_no": "site_code",
    "station_nm": "site_name",
    "site_tp_cd": "site_type",
    "dec_lat_va": "latitude",
    "dec_long_va": "longitude",
}


def to_measurements(readings: DataFrame, day: str | None = None) -> DataFrame:
    """Convert complete readings of the six parameters to the portal's long format.

    ``sample_date`` comes from the column named by ``day``, or defaults to the reading's UTC date.
    """
    complete_readings = readings.filter(
        f"site_code IS NOT NULL AND measured_at IS NOT NULL AND {is_finite('reading')}"
        f" AND {is_in('parameter_code', _PARAMETER_BY_CODE)}"
    )
    return select_columns(
        complete_readings,
        site_id="site_code",
        sample_date=day or to_utc_date("measured_at"),
        characteristic_name=recode("parameter_code", _CHARACTERISTIC_BY_CODE),
        parameter=recode("parameter_code", _PARAMETER_BY_CODE),
        measured_value="reading",
    )


def filter_by_day_range(
    readings: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Filter readings to an inclusive range of UTC epoch days, allowing predicate pushdown."""
    start, end = (
        f"timestamp_seconds({day * _SECONDS_PER_DAY}L)"
        for day in (first_day, last_day + 1)
    )
    return readings.filter(f"measured_at >= {start} AND measured_at < {end}")


def validate_readings(readings: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return each reading with its parameter and ``status``: ``accepted`` or a rejection reason."""
    normalized = select_columns(
        readings,
        "site_code",
        "measured_at",
        *passthrough_columns,
        parameter=recode("parameter_code", _PARAMETER_BY_CODE),
        reading=finite_or_default("reading"),
    )
    rejection_rules = {
        "unmapped": "parameter IS NULL",
        "incomplete": "site_code IS NULL OR measured_at IS NULL OR reading IS NULL",
        "out_of_range": case_when(
            (
                f"parameter = '{name}'",
                ranges.COLLECTION_RANGES.is_outside(name, "reading"),
            )
            for name in PARAMETER_NAMES
        ),
    }
    return with_columns(
        normalized, status=first_matching_label(rejection_rules, "accepted")
    )


def _parse_responses(responses: DataFrame) -> DataFrame:
    # Spark ignores trailing text and returns partial results for malformed JSON. The envelope's
    # final field is only parsed if the body is exactly one complete JSON value.
    envelope_json = """concat('{"document":', body, ',"complete":true}')"""
    return with_columns(
        responses,
        envelope=f"from_json({envelope_json}, '{_ENVELOPE_SCHEMA}', {_STRICT_JSON_OPTIONS})",
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Flatten parseable responses to one row per point in each series' first ``values`` block."""
    series = _parse_responses(responses).selectExpr(
        "response_id",
        "posexplode(IF(envelope.complete, envelope.document.value.timeSeries, NULL))"
        " AS (position, series)",
    )
    flattened_series = select_columns(
        series,
        "response_id",
        series_no="position + 1",
        site_code="get(series.sourceInfo.siteCode, 0).value",
        site_name="series.sourceInfo.siteName",
        parameter_code="get(series.variable.variableCode, 0).value",
        parameter_name="series.variable.variableDescription",
        unit_code="series.variable.unit.unitCode",
        points="get(series.values, 0).value",
    )
    raw_timestamp = "point.dateTime"
    with_seconds = f"overlay({raw_timestamp}, IF(substr({raw_timestamp}, 17, 1) = ':', '', ':00'), 17, 0)"
    iso_timestamp = (
        f"IF({raw_timestamp} RLIKE {_ISO_TIMESTAMP_PATTERN}, {with_seconds}, NULL)"
    )
    points = with_columns(
        flattened_series.selectExpr("*", "posexplode(points) AS (position, point)"),
        point_no="position + 1",
        measured_at=f"try_cast({iso_timestamp} AS timestamp)",
        number=parse_decimal("point.value"),
    )
    return select_columns(
        points,
        "response_id",
        "series_no",
        "point_no",
        "site_code",
        "site_name",
        "parameter_code",
        "parameter_name",
        "unit_code",
        "measured_at",
        local_date=f"IF(measured_at IS NULL, NULL, try_cast(left({raw_timestamp}, 10) AS date))",
        reading=finite_or_default("number"),
        qualifiers="coalesce(point.qualifiers, array())",
    )


def unreadable_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that yield no time series, each with a rejection ``reason``."""
    rejection_rules = {
        "no_body": "coalesce(body, '') = ''",
        "not_json": "envelope.complete IS NOT TRUE",
        "no_series": "coalesce(array_size(envelope.document.value.timeSeries), 0) = 0",
    }
    validated = with_columns_no_inline(
        _parse_responses(responses), reason=first_matching_label(rejection_rules)
    )
    return validated.filter("reason IS NOT NULL").drop("envelope")


def _split_site_files(site_files: DataFrame) -> DataFrame:
    lines_expr = r"filter(split(body, r'\r?\n'), line -> line != '' AND NOT startswith(line, '#'))"
    return with_columns(
        with_columns(site_files, lines=lines_expr), header=r"split(get(lines, 0), '\t')"
    )


def _parse_site_lines(site_files: DataFrame) -> DataFrame:
    """Parse each site line of the readable files, setting a ``reason`` on malformed lines."""
    layouts = select_columns(
        _split_site_files(site_files),
        "file_id",
        "lines",
        width="array_size(header)",
        **{
            f"{name}_at": f"int(array_position(header, '{h}'))"
            for h, name in _SITE_FIELDS.items()
        },
    )
    # Skip the line after the header, which holds field widths rather than a site.
    lines = with_columns(
        layouts,
        line="explode(IF(site_code_at > 0, slice(lines, 3, size(lines)), NULL))",
    )
    sites = with_columns(
        with_columns(lines, fields=r"split(line, '\t')"),
        **{
            name: f"nullif(get(fields, {name}_at - 1), '')"
            for name in _SITE_FIELDS.values()
        },
    )
    rejection_rules = {
        "wrong_field_count": "size(fields) != width",
        "no_site_number": "site_code IS NULL",
    }
    return with_columns(sites, reason=first_matching_label(rejection_rules))


def parse_site_files(site_files: DataFrame) -> DataFrame:
    """Return one row per well-formed site line, without deduplicating sites."""
    sites = _parse_site_lines(site_files).filter("reason IS NULL")
    return with_parsed_position(sites.select("file_id", *_SITE_FIELDS.values()))


def malformed_site_text(site_files: DataFrame) -> DataFrame:
    """Return the lines and whole files rejected by :func:`parse_site_files`, with a ``reason``."""
    malformed_lines = _parse_site_lines(site_files).filter("reason IS NOT NULL")
    unreadable_files = _split_site_files(site_files).filter(
        "array_contains(header, 'site_no') IS NOT TRUE"
    )
    return select_columns(
        malformed_lines, "file_id", "reason", text="line"
    ).unionByName(
        select_columns(
            unreadable_files, "file_id", reason="'unreadable_file'", text="body"
        )
    )
