"""Drinking-water ratings and treatment recommendations. Thresholds differ from the WQI's."""

from tarnwatch.functions.values import all_matching_labels, first_matching_label, recode

# Ratings for each parameter from best to worst, with the condition a value must satisfy.
_RATING_THRESHOLDS = {
    "ph": {
        "excellent": "between 6.8 and 7.5",
        "good": "between 6.5 and 8.5",
        "concerning": "between 6 and 9",
    },
    "dissolved_oxygen": {"excellent": ">= 8", "good": ">= 6", "concerning": ">= 4"},
    "temperature": {"excellent": "between 10 and 20", "good": "between 5 and 25"},
    "turbidity": {"excellent": "< 1", "good": "< 5", "concerning": "< 10"},
    "nitrate": {"excellent": "< 5", "good": "< 10", "concerning": "<= 10"},
    "conductance": {"excellent": "between 150 and 500", "good": "between 50 and 800"},
}

# Maps each treatable issue to its trigger condition and recommended action.
_TREATMENTS = {
    "acidic_ph": ("ph < 6", "Raise the pH and trace what makes the water acidic."),
    "alkaline_ph": (
        "ph > 9",
        "Lower the pH; check dosing and look for chemical discharges.",
    ),
    "low_oxygen": (
        "dissolved_oxygen < 4",
        "Aerate the water and cut its organic load.",
    ),
    "warm_water": ("temperature > 25", "Shade or cool the source."),
    "high_turbidity": (
        "turbidity >= 10",
        "Let the water settle or filter it; trace the sediment.",
    ),
    "high_nitrate": (
        "nitrate > 10",
        "Remove nitrate and look for farm or septic runoff.",
    ),
    "high_minerals": ("conductance > 800", "Desalinate the water and trace the salts."),
}
_GENERAL_TREATMENT = (
    "No single cause stands out; have a specialist plan a combined treatment."
)


def _worst_rating(name: str) -> str:
    return "poor" if "concerning" in _RATING_THRESHOLDS[name] else "concerning"


def rating(name: str) -> str:
    """Return the rating of parameter column ``name``, or null if the value is null."""
    conditions = {
        label: f"{name} {threshold}"
        for label, threshold in _RATING_THRESHOLDS[name].items()
    }
    return first_matching_label(
        {**conditions, _worst_rating(name): f"{name} IS NOT NULL"}
    )


def rating_reason(name: str) -> str:
    """Describe the threshold that determined :func:`rating`."""
    thresholds = _RATING_THRESHOLDS[name]
    return recode(
        rating(name),
        {**thresholds, _worst_rating(name): f"not {list(thresholds.values())[-1]}"},
    )


def recommend_treatments() -> str:
    """Return the treatments triggered by a row's parameter columns, or ``general`` if none apply."""
    conditions = {name: condition for name, (condition, _) in _TREATMENTS.items()}
    return all_matching_labels(
        {**conditions, "general": f"({' OR '.join(conditions.values())}) IS NOT TRUE"}
    )


def describe_treatment(treatment: str) -> str:
    """Map a label from :func:`recommend_treatments` to its description."""
    descriptions = {name: description for name, (_, description) in _TREATMENTS.items()}
    return recode(treatment, descriptions, _GENERAL_TREATMENT)
