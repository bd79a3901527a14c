"""Planar geometry on GeoJSON polygons, implemented as SQL array expressions.

A geometry is represented as an array of edges, ``struct<x0, y0, x1, y1, slope, side>``, each oriented
west to east. ``side`` is 1 if the interior is below the edge, -1 if it is above and 0 for a
vertical edge. This representation needs no special cases for holes, concave rings or multipolygons.
"""


def parse_polygons(geojson: str) -> str:
    """Parse a GeoJSON Polygon or MultiPolygon into an array of polygons; null for any other input."""
    polygon_type = "array<array<array<double>>>"
    return f"""CASE get_json_object({geojson}, '$.type')
        WHEN 'Polygon' THEN array(from_json({geojson}, 'coordinates {polygon_type}').coordinates)
        WHEN 'MultiPolygon' THEN from_json({geojson}, 'coordinates array<{polygon_type}>').coordinates
        END"""


def box_polygon(west: str, south: str, east: str, north: str) -> str:
    """Convert a bounding box to a polygon with one closed ring."""
    corners = [
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    ]
    return f"array(array({', '.join(f'array({x}, {y})' for x, y in corners)}))"


def polygon_edges(polygon: str) -> str:
    """Return the edges of a polygon. Its rings may use either winding order."""
    segments = """transform(ring, (point, i) -> named_struct(
        'xa', point[0], 'ya', point[1],
        'xb', ring[(i + 1) % size(ring)][0], 'yb', ring[(i + 1) % size(ring)][1]))"""
    winding_sign = """signum(aggregate(steps, 0D,
        (area, s) -> area + (s.xb - s.xa) * (s.ya + s.yb - 2 * ring[0][1])))"""
    edge = """named_struct(
        'x0', least(s.xa, s.xb), 'y0', IF(s.xa <= s.xb, s.ya, s.yb),
        'x1', greatest(s.xa, s.xb), 'y1', IF(s.xa <= s.xb, s.yb, s.ya),
        'slope', coalesce(try_divide(s.yb - s.ya, s.xb - s.xa), 0D),
        'side', turn * signum(s.xb - s.xa))"""
    ring_edges = _let(
        "turn",
        f"{winding_sign} * IF(hole = 0, 1, -1)",
        f"transform(steps, s -> {edge})",
    )
    return f"flatten(transform({polygon}, (ring, hole) -> {_let('steps', segments, ring_edges)}))"


def multipolygon_edges(polygon_array: str) -> str:
    """Return the edges of all polygons in a multipolygon."""
    return f"flatten(transform({polygon_array}, polygon -> {polygon_edges('polygon')}))"


def bounds(edges: str) -> list[str]:
    """Return a geometry's bounding box as the columns ``west``, ``south``, ``east`` and ``north``."""
    return [
        f"array_min({edges}.x0) AS west",
        f"array_min(concat({edges}.y0, {edges}.y1)) AS south",
        f"array_max({edges}.x1) AS east",
        f"array_max(concat({edges}.y0, {edges}.y1)) AS north",
    ]


def area(edges: str) -> str:
    """Compute the area of a geometry, excluding holes."""
    return f"""aggregate({edges}, 0D,
        (area, e) -> area + e.side * (e.x1 - e.x0) * ((e.y0 + e.y1) / 2 - {edges}[0].y0))"""


def vertical_crossings(edges: str, x: str) -> str:
    """Find where the vertical line at ``x`` crosses the boundary, as an array of ``struct<y, side>``."""
    return f"""transform(filter({edges}, e -> e.x0 <= {x} AND {x} < e.x1),
        e -> named_struct('y', {_edge_y_at('e', x)}, 'side', e.side))"""


def length_below(crossings: str, y: str) -> str:
    """Compute the length of a vertical line inside the geometry and below ``y``, given its crossings."""
    return (
        f"aggregate({crossings}, 0D, (length, c) -> length + c.side * least(c.y, {y}))"
    )


def contains(edges: str, x: str, y: str) -> str:
    """Check whether a point is inside a geometry by ray casting. Boundary points may give either result."""
    edges_above = f"filter({edges}, e -> e.x0 <= {x} AND {x} < e.x1 AND {_edge_y_at('e', x)} > {y})"
    return f"size({edges_above}) % 2 = 1"


def intersects(edges_a: str, edges_b: str) -> str:
    """Check whether two single polygons intersect, boundaries included. Pass the simpler one first."""
    edges_intersect = f"""a.x0 <= b.x1 AND b.x0 <= a.x1
        AND least(a.y0, a.y1) <= greatest(b.y0, b.y1) AND least(b.y0, b.y1) <= greatest(a.y0, a.y1)
        AND {_straddles('a', 'b')} AND {_straddles('b', 'a')}"""
    return f"""({contains(edges_a, f'{edges_b}[0].x0', f'{edges_b}[0].y0')}
        OR {contains(edges_b, f'{edges_a}[0].x0', f'{edges_a}[0].y0')}
        OR exists({edges_a}, a -> exists({edges_b}, b -> {edges_intersect})))"""


def intersection_area(edges_a: str, edges_b: str) -> str:
    """Compute the intersection area of two geometries.

    On any vertical line, the overlap length is -1/2 of the sum, over pairs of edges it crosses, of
    the distance between the two edges times both ``side`` values. Integrating each pair's distance
    over their shared longitude range gives the area without polygon clipping.
    """
    left = "greatest(a.x0, b.x0)"
    right = "least(a.x1, b.x1)"
    gaps = f"""named_struct(
        'first', {_edge_y_at('a', left)} - {_edge_y_at('b', left)},
        'last', {_edge_y_at('a', right)} - {_edge_y_at('b', right)})"""
    mean_gap = """IF(gap.first * gap.last >= 0, abs(gap.first + gap.last),
        (gap.first * gap.first + gap.last * gap.last) / abs(gap.first - gap.last)) / 2"""
    signed_area = (
        f"a.side * b.side * ({right} - {left}) * {_let('gap', gaps, mean_gap)}"
    )
    return f"""-aggregate({edges_a}, 0D, (total, a) -> aggregate({edges_b}, total,
        (subtotal, b) -> IF(a.x0 < b.x1 AND b.x0 < a.x1, subtotal + {signed_area}, subtotal))) / 2"""


def _edge_y_at(edge: str, x: str) -> str:
    return f"({edge}.y0 + {edge}.slope * ({x} - {edge}.x0))"


def _straddles(edge: str, other: str) -> str:
    """Check whether the endpoints of ``other`` are on opposite sides of the line through ``edge``, or touch it."""
    orientations = (
        f"""signum(({edge}.x1 - {edge}.x0) * ({other}.y{endpoint} - {edge}.y0)
            - ({edge}.y1 - {edge}.y0) * ({other}.x{endpoint} - {edge}.x0))"""
        for endpoint in (0, 1)
    )
    return f"{' * '.join(orientations)} <= 0"


def _let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
