"""Brute-force reference implementations for verifying the distributed algorithms."""

import json
import math
import statistics
from collections.abc import Hashable, Iterable, Mapping, Sequence
from fractions import Fraction

NOT_JSON = object()


def json_value(text: str) -> object:
    """Parse `text` as JSON, returning `NOT_JSON` if Python's parser rejects it."""
    try:
        return json.loads(text)
    except ValueError:
        return NOT_JSON


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Return the connected components of the graph defined by `edges`."""
    component_by_node = {}
    for source, target in edges:
        if target not in component_by_node.get(source, ()):
            merged = frozenset(
                (
                    *component_by_node.get(source, [source]),
                    *component_by_node.get(target, [target]),
                )
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def located_records(records: Sequence[Mapping]) -> dict[int, Mapping]:
    """Return the records with valid coordinates, keyed by input index."""

    def is_valid_location(lon: float | None, lat: float | None) -> bool:
        is_present = None not in (lon, lat) and (lon, lat) != (0, 0)
        return is_present and abs(lon) <= 180 and abs(lat) <= 90

    return {
        i: row
        for i, row in enumerate(records)
        if is_valid_location(row["lon"], row["lat"])
    }


def neighbours_within_radius(
    records: Sequence[Mapping], radius: float
) -> dict[int, list[tuple[float, int]]]:
    """Return `(distance, index)` pairs for each record's neighbours within `radius` metres.

    Each record counts as its own neighbour. Records without valid coordinates are skipped.
    """
    points = located_records(records)
    return {
        i: [
            (distance, j)
            for j, other in points.items()
            if (distance := distance_m(row, other)) <= radius
        ]
        for i, row in points.items()
    }


def distance_m(start: Mapping, end: Mapping) -> float:
    """Return the haversine distance between two records in metres."""
    hav_lat, hav_lon = (
        math.sin(math.radians(end[axis] - start[axis]) / 2) ** 2
        for axis in ("lat", "lon")
    )
    lon_scale = math.cos(math.radians(start["lat"])) * math.cos(
        math.radians(end["lat"])
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(hav_lat + lon_scale * hav_lon, 1)))


def sigma_clip(heights: Iterable[float]) -> tuple[list[float], int]:
    """Return the heights left by 3-sigma clipping and how many iterations removed outliers."""
    remaining, iterations = [Fraction(height) for height in heights], 0
    while True:
        mean, variance = statistics.mean(remaining), statistics.variance(remaining)
        inliers = [
            height for height in remaining if (height - mean) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(remaining):
            return [float(height) for height in remaining], iterations
        remaining, iterations = inliers, iterations + 1
