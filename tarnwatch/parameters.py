"""The six water-quality parameters and their identifiers in each data source."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Parameter:
    """A measured quantity with its column name, display text, index weight and source codes."""

    name: str
    label: str
    unit: str
    weight: float
    characteristic: str
    sensor_code: str


# Weights come from the National Sanitation Foundation's index, characteristic names from the
# sampling portal (WQP), and sensor codes from the sensor network (USGS NWIS).
PARAMETERS = (
    Parameter("ph", "pH", "", 0.11, "pH", "00400"),
    Parameter(
        "dissolved_oxygen",
        "Dissolved oxygen",
        "mg/L",
        0.17,
        "Dissolved oxygen (DO)",
        "00300",
    ),
    Parameter("temperature", "Temperature", "C", 0.10, "Temperature, water", "00010"),
    Parameter("turbidity", "Turbidity", "NTU", 0.08, "Turbidity", "63680"),
    Parameter("nitrate", "Nitrate", "mg/L as N", 0.10, "Nitrate", "99133"),
    Parameter(
        "conductance", "Conductance", "uS/cm", 0.07, "Specific conductance", "00095"
    ),
)
PARAMETER = {parameter.name: parameter for parameter in PARAMETERS}
PARAMETER_NAMES = tuple(PARAMETER)

# Determinand codes in the water-body records. The records lack turbidity, so no model uses it.
DETERMINAND_CODES = {
    "ph": "EEA_3152-01-0",
    "dissolved_oxygen": "EEA_3133-01-5",
    "temperature": "EEA_3121-01-5",
    "nitrate": "CAS_14797-55-8",
    "conductance": "EEA_3142-01-6",
}
MODEL_PARAMETERS = tuple(DETERMINAND_CODES)

# Labels of the two measurement sources.
PORTAL = "WQP"
SENSOR_NETWORK = "USGS NWIS"
