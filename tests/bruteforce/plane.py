"""Brute-force planar geometry that checks every pair of edges. Geometries are represented as lists of rings."""

import json
from fractions import Fraction
from itertools import combinations, pairwise


def rings_of(geometry):
    """Return the rings of a GeoJSON Polygon or MultiPolygon (JSON string or dict), or None for other types."""
    geometry = json.loads(geometry) if isinstance(geometry, str) else geometry
    geometry_type = geometry and geometry.get("type")
    if geometry_type == "MultiPolygon":
        return [ring for polygon in geometry["coordinates"] for ring in polygon]
    return geometry["coordinates"] if geometry_type == "Polygon" else None


def box_rings(box):
    west, south, east, north = box
    return [[[west, south], [east, south], [east, north], [west, north], [west, south]]]


def outline_of(aoi):
    return rings_of(aoi["geometry"]) or box_rings(aoi["bbox"])


def bounds(rings):
    xs, ys = zip(*(point[:2] for ring in rings for point in ring))
    return min(xs), min(ys), max(xs), max(ys)


def boxes_intersect(a, b, margin=0.0):
    return (
        a[0] - margin <= b[2]
        and b[0] <= a[2] + margin
        and a[1] - margin <= b[3]
        and b[1] <= a[3] + margin
    )


def geometries_intersect(rings_a, rings_b):
    """Return whether two geometries intersect or touch, using exact arithmetic."""
    if not boxes_intersect(bounds(rings_a), bounds(rings_b)):
        return False
    rings_a, rings_b = (
        [[(Fraction(x), Fraction(y)) for x, y, *_ in ring] for ring in rings]
        for rings in (rings_a, rings_b)
    )
    return (
        any(_point_in_polygon(ring[0], rings_b) for ring in rings_a)
        or any(_point_in_polygon(ring[0], rings_a) for ring in rings_b)
        or any(
            _segments_intersect(*a, *b)
            for a in _edges(rings_a)
            for b in _edges(rings_b)
        )
    )


def coverage_fraction(outline, footprints):
    """Return the fraction of an outline's area covered by the union of footprints, using slab decomposition."""
    west, _, east, _ = bounds(outline)
    slab_boundaries = {
        point[0] for rings in (outline, *footprints) for ring in rings for point in ring
    }
    for rings_a, rings_b in combinations([outline, *footprints], 2):
        for a, b in _edges(rings_a):
            for c, d in _edges(rings_b):
                orientation_a = _orientation(c, d, a)
                orientation_b = _orientation(c, d, b)
                if orientation_a * orientation_b < 0:
                    slab_boundaries.add(
                        a[0]
                        + (b[0] - a[0])
                        * orientation_a
                        / (orientation_a - orientation_b)
                    )
    total_area = covered_area = 0.0
    for left, right in pairwise(
        sorted(x for x in slab_boundaries if west <= x <= east)
    ):
        x = (left + right) / 2
        outline_ys, *footprint_ys = (
            [y for y in _edge_crossings_at_x(rings, x)]
            for rings in (outline, *footprints)
        )
        for low, high in pairwise(
            sorted(y for ys in (outline_ys, *footprint_ys) for y in ys)
        ):
            if sum(y >= high for y in outline_ys) % 2:
                total_area += (right - left) * (high - low)
                if any(sum(y >= high for y in ys) % 2 for ys in footprint_ys):
                    covered_area += (right - left) * (high - low)
    return covered_area / total_area


def connected_box_groups(boxes):
    """Return the connected components of intersecting or touching boxes, as lists of box indexes."""
    unvisited, components = set(range(len(boxes))), []
    while unvisited:
        component = [unvisited.pop()]
        for index in component:
            neighbors = {
                other
                for other in unvisited
                if boxes_intersect(boxes[index], boxes[other])
            }
            unvisited -= neighbors
            component += neighbors
        components.append(sorted(component))
    return components


def _edges(rings):
    return [edge for ring in rings for edge in pairwise(ring)]


def _edge_crossings_at_x(rings, x):
    crossing_edges = [(a, b) for a, b in _edges(rings) if (a[0] <= x) != (b[0] <= x)]
    return [
        a[1] + (b[1] - a[1]) * (x - a[0]) / (b[0] - a[0]) for a, b in crossing_edges
    ]


def _point_in_polygon(point, rings):
    return sum(y > point[1] for y in _edge_crossings_at_x(rings, point[0])) % 2 == 1


def _orientation(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _segments_intersect(a, b, c, d):
    if not boxes_intersect(bounds([[a, b]]), bounds([[c, d]])):
        return False
    return (
        _orientation(a, b, c) * _orientation(a, b, d) <= 0
        and _orientation(c, d, a) * _orientation(c, d, b) <= 0
    )
