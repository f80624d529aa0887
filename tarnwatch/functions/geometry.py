"""Great-circle distances and bounding boxes. Coordinates are in decimal degrees."""

from tarnwatch.functions.values import literal

# Spherical Earth radius of 6,371 km, converted at 0.621371 miles per km.
EARTH_RADIUS_MILES = 6371 * 0.621371

# Approximation used for the sensor network's search bounding boxes.
BOX_MILES_PER_DEGREE = 69


def is_valid_coordinate(latitude: str, longitude: str) -> str:
    """Check whether latitude and longitude are within their valid ranges."""
    return f"(abs({latitude}) <= 90 AND abs({longitude}) <= 180)"


def haversine_miles(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Compute the haversine distance in miles between two points with non-null coordinates."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return f"{literal(2 * EARTH_RADIUS_MILES)} * asin(sqrt(least({haversine}, 1D)))"


def bounding_box_offsets(latitude: str, radius_miles: str) -> dict[str, str]:
    """Return the centre-to-edge offsets, in degrees, of the sensor site search box."""
    return {
        "north_south": f"{radius_miles} / {BOX_MILES_PER_DEGREE}",
        "east_west": f"{radius_miles} / ({BOX_MILES_PER_DEGREE} * abs(cos(radians({latitude}))))",
    }


def circle_bounding_offsets(latitude: str, radius_miles: str) -> dict[str, str]:
    """Return degree offsets from a circle's centre that fully enclose it, even around a pole."""
    angular_radius = f"({radius_miles} / {literal(EARTH_RADIUS_MILES)} + 1e-7)"
    return {
        "north_south": f"degrees({angular_radius})",
        "east_west": (
            f"IF(abs({latitude}) + degrees({angular_radius}) >= 89.99D, 180D,"
            f" degrees(asin(sin({angular_radius}) / cos(radians({latitude})))))"
        ),
    }


def format_coordinates(latitude: str, longitude: str) -> str:
    """Format coordinates for display, such as ``38.9072°N, 77.0369°W``."""
    return (
        f"format_string('%.4f°%s, %.4f°%s', abs({latitude}), IF({latitude} < 0, 'S', 'N'),"
        f" abs({longitude}), IF({longitude} < 0, 'W', 'E'))"
    )
