"""Model feature definitions: names, SQL expressions and source measurements."""

from tarnwatch.functions.values import TOLERANCE, first_matching_label, literal
from tarnwatch.parameters import MODEL_PARAMETERS

YEAR_FEATURES = ("years_since_1991", "decade", "is_1990s", "is_2000s", "is_2010s")
TIME_FEATURES = ("sample_year", *YEAR_FEATURES)

# Maps each derived feature to the measured parameters it is computed from.
DERIVED_FEATURES = {
    "ph_deviation_from_7": ("ph",),
    "do_temp_ratio": ("dissolved_oxygen", "temperature"),
    "conductance_low": ("conductance",),
    "conductance_medium": ("conductance",),
    "conductance_high": ("conductance",),
    "pollution_stress": ("nitrate", "dissolved_oxygen"),
    "temp_stress": ("temperature",),
}

# Input features of the served models, in the order the models expect.
CORE_FEATURES = ("sample_year", *MODEL_PARAMETERS, *YEAR_FEATURES, *DERIVED_FEATURES)

# Human-readable label for each core feature, for use in sentences.
FEATURE_LABELS = {
    "sample_year": "The year",
    "ph": "The pH",
    "dissolved_oxygen": "Dissolved oxygen",
    "temperature": "The water temperature",
    "nitrate": "Nitrate",
    "conductance": "Conductance",
    "years_since_1991": "The number of years since 1991",
    "decade": "The decade",
    "is_1990s": "The flag for the 1990s",
    "is_2000s": "The flag for the 2000s",
    "is_2010s": "The flag for the 2010s",
    "ph_deviation_from_7": "The distance from neutral pH",
    "do_temp_ratio": "Oxygen relative to temperature",
    "conductance_low": "The flag for low conductance",
    "conductance_medium": "The flag for medium conductance",
    "conductance_high": "The flag for high conductance",
    "pollution_stress": "The joint stress of nitrate and lacking oxygen",
    "temp_stress": "The relative distance from 15 degrees",
}


def _build_feature_exprs(tolerance: float) -> dict[str, str]:
    low = literal(200 - tolerance)
    high = literal(800 - tolerance)
    return {
        "years_since_1991": "sample_year - 1991",
        "decade": "sample_year - pmod(sample_year, 10)",
        "is_1990s": "int(sample_year BETWEEN 1990 AND 1999)",
        "is_2000s": "int(sample_year BETWEEN 2000 AND 2009)",
        "is_2010s": "int(sample_year BETWEEN 2010 AND 2019)",
        "ph_deviation_from_7": "abs(ph - 7)",
        "do_temp_ratio": (
            f"IF(abs(temperature + 1) > {literal(tolerance)},"
            " try_divide(dissolved_oxygen, temperature + 1), NULL)"
        ),
        "conductance_low": f"int(conductance < {low})",
        "conductance_medium": f"int(conductance >= {low} AND conductance < {high})",
        "conductance_high": f"int(conductance >= {high})",
        "pollution_stress": "coalesce(nitrate, 0) / 50 * (1 - coalesce(dissolved_oxygen, 10) / 10)",
        "temp_stress": "abs(temperature - 15) / 15",
    }


def training_feature_exprs() -> dict[str, str]:
    """Return the feature expressions for training. Null conductance sets all its flags to 0."""
    exprs = _build_feature_exprs(TOLERANCE)
    for flag in ("conductance_low", "conductance_medium", "conductance_high"):
        exprs[flag] = f"coalesce({exprs[flag]}, 0)"
    return exprs


def scoring_feature_exprs() -> dict[str, str]:
    """Return the feature expressions for inference. Null temperature sets ``temp_stress`` to 0."""
    exprs = _build_feature_exprs(0.0)
    exprs["temp_stress"] = f"coalesce({exprs['temp_stress']}, 0D)"
    return exprs


def nitrate_level(nitrate: str) -> str:
    """Bucket nitrate (mg/L as N) into one of four pollution levels."""
    return first_matching_label(
        {
            "low": f"{nitrate} <= 5",
            "moderate": f"{nitrate} <= 10",
            "high": f"{nitrate} <= 20",
            "very_high": f"{nitrate} > 20",
        }
    )


def feature_group(feature: str) -> str:
    """Return a feature's source group. Non-core features exist only in training data."""
    if feature in TIME_FEATURES:
        return "temporal"
    if feature in MODEL_PARAMETERS:
        return "measured"
    return "derived" if feature in DERIVED_FEATURES else "training_only"


def availability(feature: str) -> str:
    """Label a feature by whether it is based on the sample's measurements or on imputed values."""
    group = feature_group(feature)
    if group == "temporal":
        return literal("partial")
    if group == "training_only":
        return literal("imputed")
    any_missing = " OR ".join(
        f"{name} IS NULL" for name in DERIVED_FEATURES.get(feature, (feature,))
    )
    return first_matching_label({"imputed": any_missing}, "available")
