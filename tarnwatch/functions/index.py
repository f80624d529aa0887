"""The water quality index (WQI): parameter scores, their weighted mean, classes and margins."""

from collections.abc import Sequence
from dataclasses import dataclass

from tarnwatch.functions.values import (
    TOLERANCE,
    case_when,
    first_matching_label,
    literal,
    recode,
)
from tarnwatch.parameters import Parameter


@dataclass(frozen=True)
class ScoringScale:
    """Piecewise mapping from a parameter value to a score between 0 and 100.

    ``steps`` holds (threshold, score) pairs, best first. Thresholds apply to the value, or to its
    distance from ``ideal`` if set. Beyond the last threshold the score is ``rest - decline * x``,
    where ``x`` is that value or distance.
    """

    steps: tuple[tuple[float, float], ...]
    rest: float
    decline: float = 0
    ideal: float | None = None
    more_is_better: bool = False
    lowest: float | None = 0
    highest: float | None = None


# WQI thresholds and scores, with thresholds in each parameter's standard unit.
SCORING_SCALES = {
    "ph": ScoringScale(
        ((0.5, 100), (1, 90), (1.5, 70), (2, 50)), 100, 20, ideal=7, highest=14
    ),
    "dissolved_oxygen": ScoringScale(
        ((9, 100), (7, 85), (5, 60), (3, 35), (1, 15)), 5, more_is_better=True
    ),
    "temperature": ScoringScale(
        ((5, 100), (10, 80), (15, 60), (20, 40)), 100, 3, ideal=20, lowest=None
    ),
    "turbidity": ScoringScale(((5, 100), (25, 80), (50, 60), (100, 40)), 90, 0.5),
    "nitrate": ScoringScale(((1, 100), (5, 85), (10, 70), (20, 40), (50, 15)), 5),
    "conductance": ScoringScale(
        ((500, 100), (1000, 80), (1500, 60), (2000, 40)), 80, 0.02
    ),
}

# Quality classes from best to worst, the minimum WQI of all but the last, and their colours.
QUALITY_CLASSES = ("Excellent", "Good", "Fair", "Poor", "Very Poor")
CLASS_CUTOFFS = (90, 70, 50, 25)
CLASS_COLOURS = ("#00CC00", "#0066FF", "#FFCC00", "#FF6600", "#CC0000")
UNKNOWN_COLOUR = "#808080"

SAFE_THRESHOLD = 70
MARGINAL_THRESHOLD = 50


def _scale_input(scale: ScoringScale, value: str) -> str:
    return value if scale.ideal is None else f"abs({value} - {scale.ideal})"


def _is_invalid(scale: ScoringScale, value: str) -> str:
    bounds = (("<", scale.lowest), (">", scale.highest))
    out_of_range = [
        f"{value} {op} {bound}" for op, bound in bounds if bound is not None
    ]
    return " OR ".join([f"{value} IS NULL", *out_of_range])


def _map_scale_steps(
    scale: ScoringScale, value: str, results: Sequence[str], default: str
) -> str:
    input_expr = _scale_input(scale, value)
    conditions = [
        (
            f"{input_expr} >= {literal(threshold - TOLERANCE)}"
            if scale.more_is_better
            else f"{input_expr} <= {literal(threshold + TOLERANCE)}"
        )
        for threshold, _ in scale.steps
    ]
    return case_when(
        [(_is_invalid(scale, value), "NULL"), *zip(conditions, results)], default
    )


def score(name: str) -> str:
    """Return the score of parameter column ``name``, or null if it is missing or out of range."""
    scale = SCORING_SCALES[name]
    tail_score = f"greatest({scale.rest} - {literal(float(scale.decline))} * {_scale_input(scale, name)}, 0D)"
    return _map_scale_steps(
        scale, name, [literal(float(points)) for _, points in scale.steps], tail_score
    )


def score_bracket(name: str) -> str:
    """Describe the scoring bracket that parameter column ``name`` falls into."""
    scale = SCORING_SCALES[name]
    step_prefix, tail_prefix = (
        ("at least", "under") if scale.more_is_better else ("up to", "over")
    )
    suffix = "" if scale.ideal is None else f" from {scale.ideal}"
    brackets = [
        literal(f"{step_prefix} {threshold}{suffix}") for threshold, _ in scale.steps
    ]
    return _map_scale_steps(
        scale, name, brackets, literal(f"{tail_prefix} {scale.steps[-1][0]}{suffix}")
    )


def saturation_score(oxygen_score: str, saturation: str) -> str:
    """Replace a non-null oxygen score with one based on percent saturation, where available."""
    scale = ScoringScale(
        ((90, 100), (70, 85), (50, 60), (30, 35)), 15, more_is_better=True, lowest=None
    )
    step_score = _map_scale_steps(
        scale, saturation, [str(s) for _, s in scale.steps], str(scale.rest)
    )
    return f"IF({oxygen_score} IS NULL, NULL, coalesce({step_score}, {oxygen_score}))"


def total_present_weight(parameters: Sequence[Parameter]) -> str:
    """Sum the weights of the non-null parameter columns."""
    weights = (f"IF({p.name} IS NULL, 0D, {literal(p.weight)})" for p in parameters)
    return f"({' + '.join(weights)})"


def weighted_mean_score(parameters: Sequence[Parameter]) -> str:
    """Compute the unrounded WQI. An out-of-range value scores 0 but its weight still counts."""
    weighted_sum = " + ".join(
        f"coalesce({score(p.name)}, 0D) * {literal(p.weight)}" for p in parameters
    )
    return f"try_divide({weighted_sum}, {total_present_weight(parameters)})"


def weakest_parameter(parameters: Sequence[Parameter]) -> str:
    """Return the name of the parameter that lowers the WQI most, or null if none lowers it.

    Ties are broken alphabetically.
    """
    sorted_params = sorted(parameters, key=lambda parameter: parameter.name)
    penalties = [
        f"IF({p.name} IS NULL, 0D, {literal(p.weight)} * (100 - coalesce({score(p.name)}, 0D)))"
        for p in sorted_params
    ]
    threshold = f"greatest(array_max(lost) - {TOLERANCE}, {TOLERANCE})"
    argmax = first_matching_label(
        {p.name: f"lost[{i}] >= {threshold}" for i, p in enumerate(sorted_params)}
    )
    return f"transform(array(array({', '.join(penalties)})), lost -> {argmax})[0]"


def classify_index(value: str) -> str:
    """Return the quality class of a WQI or parameter score, or ``Unknown`` for null."""
    conditions = {
        name: f"{value} >= {literal(cutoff - TOLERANCE)}"
        for name, cutoff in zip(QUALITY_CLASSES, CLASS_CUTOFFS)
    }
    return first_matching_label(
        {"Unknown": f"{value} IS NULL", **conditions}, QUALITY_CLASSES[-1]
    )


def class_rank(quality_class: str) -> str:
    """Map a quality class to its rank, from 1 (best) to 5 (worst)."""
    return recode(
        quality_class, {label: rank for rank, label in enumerate(QUALITY_CLASSES, 1)}
    )


def class_colour(quality_class: str) -> str:
    """Map a quality class to its colour in maps and charts."""
    return recode(
        quality_class, dict(zip(QUALITY_CLASSES, CLASS_COLOURS)), UNKNOWN_COLOUR
    )


def is_safe(wqi: str) -> str:
    """Check whether a WQI meets the safe threshold; false for null."""
    return f"coalesce({wqi} >= {SAFE_THRESHOLD}, false)"


def verdict(wqi: str) -> str:
    """Classify a WQI as ``SAFE``, ``MARGINAL`` or ``UNSAFE``."""
    return first_matching_label(
        {
            "SAFE": f"{wqi} >= {SAFE_THRESHOLD}",
            "MARGINAL": f"{wqi} >= {MARGINAL_THRESHOLD}",
            "UNSAFE": f"{wqi} IS NOT NULL",
        }
    )


def margins(wqi: str, near_distance: float = 5) -> dict[str, str]:
    """Return named expressions describing a WQI's position relative to the class boundaries.

    Margins are the distances, in whole points, to the upper and lower boundaries of the current
    class. The smaller one determines the verdict's confidence. A cutoff within ``near_distance``
    points is also reported.
    """

    def map_band(results: Sequence) -> str:
        conditions = [
            *(f"{wqi} >= {cutoff}" for cutoff in CLASS_CUTOFFS),
            f"{wqi} IS NOT NULL",
        ]
        return case_when(zip(conditions, map(literal, results)))

    margin_up = f"int(floor({map_band((None, *CLASS_CUTOFFS))} - {wqi}))"
    margin_down = f"int(floor({wqi} - {map_band((*CLASS_CUTOFFS, None))}))"
    confidence = f"least(50 + 3 * least({margin_up}, {margin_down}), 95)"
    is_near = [f"abs({wqi} - {cutoff}) <= {near_distance}" for cutoff in CLASS_CUTOFFS]
    boundaries = [
        f"{above}/{below} boundary at {cutoff}"
        for above, below, cutoff in zip(
            QUALITY_CLASSES, QUALITY_CLASSES[1:], CLASS_CUTOFFS
        )
    ]
    return {
        "band": map_band(QUALITY_CLASSES),
        "next_up": map_band((None, *QUALITY_CLASSES[:-1])),
        "next_down": map_band((*QUALITY_CLASSES[1:], None)),
        "margin_up": margin_up,
        "margin_down": margin_down,
        "near_cutoff": case_when(zip(is_near, map(literal, CLASS_CUTOFFS))),
        "near_boundary": case_when(zip(is_near, map(literal, boundaries))),
        "verdict": verdict(wqi),
        "confidence_pct": f"IF({wqi} IS NULL, NULL, {confidence})",
    }


def trend(change: str, threshold: float) -> str:
    """Label a WQI change beyond ``threshold`` as ``improving`` or ``declining``, else ``stable``."""
    conditions = {
        "improving": f"{change} > {threshold}",
        "declining": f"{change} < -{threshold}",
    }
    return first_matching_label(conditions, "stable")
