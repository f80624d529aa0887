"""Filter stations by location or site ID."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from tarnwatch.errors import InputError
from tarnwatch.functions.geometry import haversine_miles
from tarnwatch.functions.values import literal


@dataclass(frozen=True)
class StationSelection:
    """Station filter criteria, in order of precedence: only the first one set is applied.

    ``box`` is (west, south, east, north); ``circle`` is (latitude, longitude, radius in miles).
    """

    box: Sequence[float] = ()
    circle: Sequence[float] = ()
    states: Sequence[str] = ()
    every_state: bool = False
    county: str | None = None
    site_ids: Sequence[str] = ()

    def condition(self) -> Column:
        """Return the filter predicate for standardised stations."""
        if self.box:
            west, south, east, north = _to_numeric_literals(self.box, 4, "A box")
            return expr(
                f"longitude BETWEEN {west} AND {east} AND latitude BETWEEN {south} AND {north}"
            )
        if self.circle:
            latitude, longitude, radius_miles = _to_numeric_literals(
                self.circle, 3, "A circle"
            )
            distance = haversine_miles(latitude, longitude, "latitude", "longitude")
            return expr(f"latitude IS NOT NULL AND {distance} <= {radius_miles}")
        if self.states:
            return col("state_code").isin(list(self.states))
        if self.every_state:
            return col("state_code").isNotNull()
        if self.county:
            return col("county_code") == self.county
        if self.site_ids:
            return col("site_id").isin(list(self.site_ids))
        raise InputError(
            "Select stations by a box, a circle, states, a county or site ids."
        )


def _to_numeric_literals(
    values: Sequence[float], expected_count: int, shape_name: str
) -> list[str]:
    if len(values) != expected_count:
        raise InputError(
            f"{shape_name} needs {expected_count} numbers, not {len(values)}."
        )
    return [f"({literal(float(value))})" for value in values]
