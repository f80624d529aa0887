"""Schema definitions for all input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from tarnwatch.parameters import PARAMETER_NAMES


@dataclass(frozen=True)
class Table:
    """An input table's schema and landing file format.

    ``optional`` columns are read as null when absent. ``published_names`` maps source file
    headers to column names. String values may span multiple lines unless
    ``has_line_breaks`` is false.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    landing_format: str | None = "csv"
    published_names: Mapping[str, str] = field(default_factory=dict)
    has_line_breaks: bool = True

    @property
    def required(self) -> list[str]:
        """The columns that must be present for the table to pass schema validation."""
        return [name for name in self.columns if name not in self.optional]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


_PARAMETER_COLUMNS = dict.fromkeys(PARAMETER_NAMES, "double")

# Country-level statistics for a water body, mapped from source header to column name.
_CONTEXT_HEADERS = {
    "PopulationDensity": "population_density",
    "TerraMarineProtected_2016_2018": "protected_area_pct",
    "TouristMean_1990_2020": "tourist_mean",
    "VenueCount": "venue_count",
    "netMigration_2011_2018": "net_migration",
    "droughts_floods_temperature": "droughts_floods_temperature",
    "literacyRate_2010_2018": "literacy_rate",
    "combustibleRenewables_2009_2014": "combustible_renewables",
    "gdp": "gdp",
    "composition_food_organic_waste_percent": "waste_food_pct",
    "composition_glass_percent": "waste_glass_pct",
    "composition_metal_percent": "waste_metal_pct",
    "composition_other_percent": "waste_other_pct",
    "composition_paper_cardboard_percent": "waste_paper_pct",
    "composition_plastic_percent": "waste_plastic_pct",
    "composition_rubber_leather_percent": "waste_rubber_pct",
    "composition_wood_percent": "waste_wood_pct",
    "composition_yard_garden_green_waste_percent": "waste_garden_pct",
    "waste_treatment_recycling_percent": "recycling_pct",
}
CONTEXT_COLUMNS = tuple(_CONTEXT_HEADERS.values())

LAB_RESULTS = Table(
    "lab_results",
    {
        "result_id": "bigint",
        "site_id": "string",
        "sample_date": "date",
        "sample_media": "string",
        "characteristic_name": "string",
        "result_value": "string",
        "unit_code": "string",
        "result_comment": "string",
        "loaded_at": "timestamp",
    },
    optional=("result_id", "unit_code", "result_comment", "loaded_at"),
    published_names={
        "MonitoringLocationIdentifier": "site_id",
        "ActivityStartDate": "sample_date",
        "ActivityMediaName": "sample_media",
        "CharacteristicName": "characteristic_name",
        "ResultMeasureValue": "result_value",
        "ResultMeasure/MeasureUnitCode": "unit_code",
        "ResultCommentText": "result_comment",
    },
)

STATIONS = Table(
    "stations",
    dict.fromkeys(
        (
            "site_id",
            "site_name",
            "site_type",
            "latitude",
            "longitude",
            "state_code",
            "county_code",
        ),
        "string",
    ),
    optional=("site_name", "state_code", "county_code"),
    published_names={
        "MonitoringLocationIdentifier": "site_id",
        "MonitoringLocationName": "site_name",
        "MonitoringLocationTypeName": "site_type",
        "LatitudeMeasure": "latitude",
        "LongitudeMeasure": "longitude",
        "StateCode": "state_code",
        "CountyCode": "county_code",
    },
)

SENSOR_READINGS = Table(
    "sensor_readings",
    {
        "site_code": "string",
        "site_name": "string",
        "parameter_code": "string",
        "parameter_name": "string",
        "measured_at": "timestamp",
        "reading": "double",
        "unit_code": "string",
        "qualifiers": "array<string>",
        "received_at": "timestamp",
    },
    optional=("site_name", "parameter_name", "unit_code", "qualifiers", "received_at"),
    landing_format=None,
)

SENSOR_RESPONSES = Table(
    "sensor_responses",
    {"response_id": "bigint", "fetched_at": "timestamp", "body": "string"},
    optional=("fetched_at",),
    landing_format="raw",
)

SENSOR_SITE_FILES = Table(
    "sensor_site_files",
    {"file_id": "bigint", "fetched_at": "timestamp", "body": "string"},
    optional=("fetched_at",),
    landing_format="raw",
)

_PLACE_NAME_COLUMNS = (
    "place_name",
    "state_code",
    "state_name",
    "county_name",
    "community_name",
)
ZIP_PLACES = Table(
    "zip_places",
    {
        "zip_code": "string",
        "is_override": "boolean",
        "latitude": "double",
        "longitude": "double",
        **dict.fromkeys(_PLACE_NAME_COLUMNS, "string"),
    },
    optional=_PLACE_NAME_COLUMNS,
)

SEARCH_REQUESTS = Table(
    "search_requests",
    {
        "request_id": "bigint",
        "zip_code": "string",
        "radius_miles": "double",
        "start_date": "date",
        "end_date": "date",
        "include_groundwater": "boolean",
        "requested_at": "timestamp",
    },
    optional=("include_groundwater",),
)

WATERBODY_RECORDS = Table(
    "waterbody_records",
    {
        "water_body_id": "string",
        "sample_year": "int",
        "determinand_code": "string",
        "mean_value": "double",
        "unit_code": "string",
        "country": "string",
        "category": "string",
        **dict.fromkeys(CONTEXT_COLUMNS, "double"),
    },
    optional=("unit_code", "category", *CONTEXT_COLUMNS),
    published_names={
        "waterBodyIdentifier": "water_body_id",
        "phenomenonTimeReferenceYear": "sample_year",
        "observedPropertyDeterminandCode": "determinand_code",
        "resultMeanValue": "mean_value",
        "resultUom": "unit_code",
        "Country": "country",
        "parameterWaterBodyCategory": "category",
        **_CONTEXT_HEADERS,
    },
)

WATER_SAMPLES = Table(
    "water_samples",
    {
        "sample_id": "bigint",
        "zip_code": "string",
        "state_code": "string",
        "sample_date": "date",
        **_PARAMETER_COLUMNS,
        "oxygen_saturation": "double",
        "nitrate_unit": "string",
        "lead_ppb": "double",
    },
    optional=(
        "zip_code",
        "state_code",
        "oxygen_saturation",
        "nitrate_unit",
        "lead_ppb",
    ),
)

_PARAMETER_STRUCT = f"struct<{','.join(f'{name}:double' for name in PARAMETER_NAMES)}>"
COVERAGE_RESULTS = Table(
    "coverage_results",
    {
        "survey_id": "bigint",
        "zip_code": "string",
        "geolocation": "struct<state_code:string>",
        "wqi": (
            "struct<score:double,parameter_count:int,classification:string,"
            f"parameters:{_PARAMETER_STRUCT}>"
        ),
        "ml_predictions": "struct<regressor_wqi:double>",
    },
    optional=("geolocation", "ml_predictions"),
    landing_format="json",
)

HOLDOUT_PREDICTIONS = Table(
    "holdout_predictions",
    {
        "case_id": "bigint",
        "model_name": "string",
        "actual_wqi": "double",
        "predicted_wqi": "double",
        "safe_probability": "double",
    },
)

MODEL_FILES = Table(
    "model_files",
    {"file_path": "string", "feature_names": "array<string>", "cv_score": "double"},
    landing_format=None,
)

HARVESTED_SAMPLES = Table(
    "harvested_samples",
    {
        "zip_code": "string",
        "sample_date": "date",
        "sample_year": "int",
        **_PARAMETER_COLUMNS,
        "wqi": "double",
    },
    has_line_breaks=False,
)
