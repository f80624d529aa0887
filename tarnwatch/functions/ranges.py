"""Valid ranges for the water-quality parameters, with one profile per pipeline stage."""

from collections.abc import Mapping
from dataclasses import dataclass

from tarnwatch.functions.values import all_matching_labels, literal

# Conductance thresholds (uS/cm) for treating a sample as seawater and for warning on a lookup.
MARINE_CONDUCTANCE = 5000
HIGH_CONDUCTANCE = 3000

# The drinking-water limit of 10 mg/L as N, expressed as NO3. Higher values suggest a unit error.
SUSPECT_NITRATE = 44.3


@dataclass(frozen=True)
class RangeProfile:
    """Inclusive bounds per parameter; ``None`` means no upper bound. Null values always pass."""

    limits: Mapping[str, tuple[float, float | None]]

    def is_outside(
        self, name: str, value: str | None = None, tolerance: float = 0.0
    ) -> str:
        """Check whether ``value`` (default: column ``name``) is out of range for that parameter."""
        value = value or name
        low, high = self.limits[name]
        too_low = f"{value} < {literal(low - tolerance)}"
        if high is None:
            return too_low
        return f"({too_low} OR {value} > {literal(high + tolerance)})"

    def failures(self) -> str:
        """Return the names of the out-of-range parameter columns as an array expression."""
        return all_matching_labels(
            {name: self.is_outside(name) for name in self.limits}
        )

    def passes(self, tolerance: float = 0.0) -> str:
        """Check that no parameter column is out of range by more than ``tolerance``."""
        return " AND ".join(
            f"({name} IS NULL OR NOT {self.is_outside(name, tolerance=tolerance)})"
            for name in self.limits
        )


COLLECTION_RANGES = RangeProfile(
    {
        "ph": (0, 14),
        "dissolved_oxygen": (0, 20),
        "temperature": (-5, 45),
        "turbidity": (0, 1000),
        "nitrate": (0, 100),
        "conductance": (0, 5000),
    }
)

TRAINING_RANGES = RangeProfile(
    {
        "ph": (0, 14),
        "dissolved_oxygen": (0, 15),
        "temperature": (-5, 40),
        "turbidity": (0, 100),
        "nitrate": (0, 50),
        "conductance": (0, 3000),
    }
)

INFERENCE_RANGES = RangeProfile(
    {
        "ph": (0, 14),
        "dissolved_oxygen": (0, 15),
        "temperature": (-2, 40),
        "nitrate": (0, 50),
        "conductance": (0, 5000),
    }
)

INDEX_RANGES = RangeProfile(
    {
        "ph": (0, 14),
        "dissolved_oxygen": (0, None),
        "temperature": (-5, 50),
        "turbidity": (0, None),
        "nitrate": (0, None),
        "conductance": (0, None),
    }
)

# Typical input ranges for the local model. Values outside them trigger a warning at serving time.
TYPICAL_RANGES = RangeProfile({**TRAINING_RANGES.limits, "ph": (4, 10)})
