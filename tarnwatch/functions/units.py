"""Unit normalization rules: nitrate to mg/L as N and temperature to degrees Celsius."""

from tarnwatch.functions.values import first_matching_label

NITRATE_UNIT = "mg/L as N"
CELSIUS_UNIT = "deg C"

# Milligrams of nitrogen per milligram and per micromole of nitrate.
NITROGEN_PER_NITRATE = 0.2258
NITROGEN_PER_MICROMOLE = 0.0140067

# Temperature unit spellings found in measurement results, lowercased and trimmed.
FAHRENHEIT_SPELLINGS = ("deg f", "degf", "far", "fahrenheit", "f")
CELSIUS_SPELLINGS = ("deg c", "degc", "cel", "celsius", "c")


def _contains_pattern(text: str, pattern: str) -> str:
    """Check whether ``text`` contains a match for the regex ``pattern``, ignoring ASCII case."""
    return f"({text} RLIKE r'(?i){pattern}')"


def _matches_spelling(unit: str, spellings: tuple[str, ...]) -> str:
    return _contains_pattern(unit, rf"\A\s*({'|'.join(spellings)})\s*\z")


def is_nitrate(characteristic: str) -> str:
    """Check whether a characteristic is any form of nitrate."""
    return _contains_pattern(characteristic, "nitrate")


def is_micromolar(unit: str) -> str:
    """Check whether a unit is expressed in micromoles."""
    return _contains_pattern(unit, "umol")


def is_as_nitrogen(unit: str, strict: bool = False) -> str:
    """Check whether a unit is expressed as nitrogen ("as N").

    By default any unit containing that substring matches, including ``mg/L as NO3``, which keeps
    results comparable with established WQI values. ``strict`` treats that unit as the nitrate ion.
    """
    return _contains_pattern(unit, "as n(?!o3)" if strict else "as n")


def is_as_nitrate_ion(unit: str, strict: bool = False) -> str:
    """Check whether a unit is expressed as the mass of the NO3 ion."""
    return f"({_contains_pattern(unit, 'no3')} AND NOT {is_as_nitrogen(unit, strict)})"


def is_fahrenheit(unit: str) -> str:
    """Check whether a unit is a known spelling of Fahrenheit."""
    return _matches_spelling(unit, FAHRENHEIT_SPELLINGS)


def is_celsius(unit: str) -> str:
    """Check whether a unit is a known spelling of Celsius."""
    return _matches_spelling(unit, CELSIUS_SPELLINGS)


def fahrenheit_to_celsius(value: str) -> str:
    """Convert a temperature from Fahrenheit to Celsius."""
    return f"({value} - 32) * 5 / 9"


def classify_field_sheet_nitrate(value: str, unit: str) -> str:
    """Classify how a field sheet nitrate value should be handled, based on the value and its unit."""
    conditions = {
        "no_value": f"{value} IS NULL",
        "no_unit": f"{unit} IS NULL",
        "standard": is_as_nitrogen(unit),
        "converted": is_as_nitrate_ion(unit),
    }
    return first_matching_label(conditions, "unexpected")
