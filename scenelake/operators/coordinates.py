"""Reproject points and bounding boxes between WGS84 and the UTM CRS in each row's ``epsg`` column."""

from collections import ChainMap
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from scenelake.functions.projection import Steps, forward_steps, inverse_steps
from scenelake.scaling import with_columns_no_pushdown

Point = tuple[str, str]


def to_utm(df: DataFrame, **points: Point) -> DataFrame:
    """Project points, given as ``name=(lon, lat)`` SQL expressions, adding ``name_x`` and ``name_y``."""
    return _apply_projection_steps(
        df, (forward_steps(name, *point, "epsg") for name, point in points.items())
    )


def to_wgs84(df: DataFrame, **points: Point) -> DataFrame:
    """Unproject points, given as ``name=(x, y)`` SQL expressions, adding ``name_lon`` and ``name_lat``."""
    return _apply_projection_steps(
        df, (inverse_steps(name, *point, "epsg") for name, point in points.items())
    )


def with_wgs84_box(
    df: DataFrame, left: str, bottom: str, right: str, top: str
) -> DataFrame:
    """Add ``west``, ``south``, ``east``, ``north``: the bounds of a UTM rectangle's four corners."""
    corners = _corners(left, bottom, right, top)
    lons, lats = ([f"{corner}_{axis}" for corner in corners] for axis in ("lon", "lat"))
    bounds = _bounds(lons, "west", "east") + _bounds(lats, "south", "north")
    return to_wgs84(df, **corners).selectExpr("*", *bounds).drop(*lons, *lats)


def with_utm_box(df: DataFrame) -> DataFrame:
    """Add ``min_x``, ``min_y``, ``max_x``, ``max_y``: the bounds of the row's four WGS84 corners."""
    corners = _corners("west", "south", "east", "north")
    xs, ys = ([f"{corner}_{axis}" for corner in corners] for axis in ("x", "y"))
    bounds = _bounds(xs, "min_x", "max_x") + _bounds(ys, "min_y", "max_y")
    return to_utm(df, **corners).selectExpr("*", *bounds).drop(*xs, *ys)


def _corners(left: str, bottom: str, right: str, top: str) -> dict[str, Point]:
    return {
        "sw": (left, bottom),
        "se": (right, bottom),
        "nw": (left, top),
        "ne": (right, top),
    }


def _bounds(columns: Sequence[str], min_alias: str, max_alias: str) -> list[str]:
    return [
        f"least({', '.join(columns)}) AS {min_alias}",
        f"greatest({', '.join(columns)}) AS {max_alias}",
    ]


def _apply_projection_steps(df: DataFrame, projections: Iterable[Steps]) -> DataFrame:
    """Apply each step to all points in a single select, then drop the intermediate columns."""
    *intermediate_steps, final_step = (
        ChainMap(*point_steps) for point_steps in zip(*projections)
    )
    for step in intermediate_steps:
        df = df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in step.items()))
    return with_columns_no_pushdown(df, **final_step).drop(
        *(name for step in intermediate_steps for name in step)
    )
