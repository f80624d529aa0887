"""Laboratory results and stations from the sampling portal."""

from pyspark.sql import DataFrame, SparkSession

from tarnwatch.functions import units
from tarnwatch.functions.values import (
    case_when,
    parse_decimal,
    finite_or_default,
    first_matching_label,
    literal,
    is_in,
    recode,
)
from tarnwatch.operators.columns import with_columns, select_columns
from tarnwatch.operators.spatial import with_parsed_position
from tarnwatch.parameters import PARAMETERS
from tarnwatch.sources.schemas import LAB_RESULTS, STATIONS
from tarnwatch.sources.tables import read_table

# The portal's site types, grouped by water type.
SITE_GROUPS = {
    "surface": ("Stream", "Lake, Reservoir, Impoundment", "Spring", "Wetland"),
    "groundwater": ("Well", "Subsurface"),
    "marine": ("Estuary", "Ocean"),
}

_PARAMETER_BY_CHARACTERISTIC = {
    parameter.characteristic: parameter.name for parameter in PARAMETERS
}
INDEX_CHARACTERISTICS = tuple(_PARAMETER_BY_CHARACTERISTIC)

# Conditions that a valid result must meet, keyed by rejection reason.
_VALIDATION_RULES = {
    "not_water": "sample_media = 'Water'",
    "no_site": "site_id != ''",
    "no_date": "sample_date IS NOT NULL",
    "no_characteristic": "characteristic_name != ''",
}


def standardise_results(raw_df: DataFrame, strict_nitrate: bool = False) -> DataFrame:
    """Return valid water results with numeric values, nitrate as N and temperature in Celsius.

    Non-numeric results, such as ``<0.5``, are kept with a null value.
    ``strict_nitrate`` also converts ``mg/L as NO3``; see :func:`units.is_as_nitrogen`.
    """
    valid_df = raw_df.filter(" AND ".join(_VALIDATION_RULES.values()))
    is_nitrate = (
        f"coalesce(parameter = 'nitrate', {units.is_nitrate('characteristic_name')})"
    )
    unit_conditions = {
        "fahrenheit": f"parameter = 'temperature' AND {units.is_fahrenheit('unit_code')}",
        "micromolar": f"{is_nitrate} AND {units.is_micromolar('unit_code')}",
        "ion": f"{is_nitrate} AND {units.is_as_nitrate_ion('unit_code', strict_nitrate)}",
    }
    parsed_df = with_columns(
        valid_df,
        parameter=recode("characteristic_name", _PARAMETER_BY_CHARACTERISTIC),
        number=parse_decimal("result_value"),
    )
    classified_df = with_columns(
        parsed_df,
        number=finite_or_default("number"),
        given_in=f"IF({finite_or_default('number')} IS NULL, NULL, {first_matching_label(unit_conditions)})",
    )
    value_cases = [
        (
            "given_in = 'fahrenheit'",
            finite_or_default(units.fahrenheit_to_celsius("number")),
        ),
        (
            "given_in = 'micromolar'",
            f"number * {literal(units.NITROGEN_PER_MICROMOLE)}",
        ),
        ("given_in = 'ion'", f"number * {literal(units.NITROGEN_PER_NITRATE)}"),
    ]
    unit_cases = [
        ("given_in = 'fahrenheit'", literal(units.CELSIUS_UNIT)),
        ("given_in IS NOT NULL", literal(units.NITRATE_UNIT)),
    ]
    return select_columns(
        classified_df,
        "result_id",
        "site_id",
        "sample_date",
        "characteristic_name",
        "parameter",
        measured_value=case_when(value_cases, "number"),
        unit_code=case_when(unit_cases, "nullif(unit_code, '')"),
    )


def dropped_results(raw_df: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`standardise_results`, each with its ``reason``."""
    rejection_rules = {
        reason: f"({rule}) IS NOT TRUE" for reason, rule in _VALIDATION_RULES.items()
    }
    return with_columns(raw_df, reason=first_matching_label(rejection_rules)).filter(
        "reason IS NOT NULL"
    )


def index_measurements(raw_df: DataFrame) -> DataFrame:
    """Return standardised results for the six WQI parameters, including null values."""
    return standardise_results(
        raw_df.filter(is_in("characteristic_name", INDEX_CHARACTERISTICS))
    )


def standardise_stations(raw_df: DataFrame) -> DataFrame:
    """Parse station coordinates, add ``site_group`` and deduplicate by ``site_id``."""
    group_conditions = {
        group: is_in("site_type", types) for group, types in SITE_GROUPS.items()
    }
    stations_df = select_columns(
        with_parsed_position(raw_df),
        "site_id",
        site_name="nullif(site_name, '')",
        site_type="nullif(site_type, '')",
        site_group=first_matching_label(group_conditions, "other"),
        latitude="latitude",
        longitude="longitude",
        state_code="nullif(state_code, '')",
        county_code="nullif(county_code, '')",
    )
    return stations_df.dropDuplicates(["site_id"])


def read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the WQI parameter measurements in ``data_dir``."""
    return index_measurements(read_table(spark, data_dir, LAB_RESULTS))


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and standardise the stations in ``data_dir``."""
    return standardise_stations(read_table(spark, data_dir, STATIONS))
