"""Areas of interest (AOIs): validation, outlines and padded extents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions import geometry
from scenelake.scaling import with_columns_no_pushdown

_BOX_SIDES = [
    "get(bbox, 0) AS west",
    "get(bbox, 1) AS south",
    "get(bbox, 2) AS east",
    "get(bbox, 3) AS north",
]

_VALIDATION_ERROR_EXPR = """CASE
    WHEN bbox IS NULL OR size(bbox) != 4 OR exists(bbox, v -> v IS NULL OR isnan(v)) THEN 'no_bbox'
    WHEN greatest(abs(west), abs(east)) > 180 OR greatest(abs(south), abs(north)) > 90
        THEN 'out_of_range'
    WHEN west >= east OR south >= north THEN 'empty_bbox'
    WHEN start_date IS NULL OR end_date IS NULL THEN 'no_dates'
    WHEN start_date > end_date THEN 'reversed_dates' END"""


def check_aois(aois: DataFrame) -> DataFrame:
    """Add each AOI's four bounds and its first validation error as ``problem`` (null if valid)."""
    return aois.selectExpr("*", *_BOX_SIDES).selectExpr(
        "*", f"{_VALIDATION_ERROR_EXPR} AS problem"
    )


def usable_aois(aois: DataFrame) -> DataFrame:
    """Return AOIs with a valid bounding box and date range, adding ``west``, ``south``, ``east``, ``north``."""
    return check_aois(aois).where("problem IS NULL").drop("problem", "bbox")


def filter_by_aoi(df: DataFrame, aoi_id: str | None) -> DataFrame:
    """Return the rows for one AOI, or all rows if ``aoi_id`` is None."""
    return df if aoi_id is None else df.where(F.col("aoi_id") == aoi_id)


def with_outline(valid_aois: DataFrame, use_geometry: bool = True) -> DataFrame:
    """Add ``outline``: the edges of the AOI's polygon, falling back to its bounding box.

    The bounds are recomputed from the outline, as a configured polygon may extend beyond the original box.
    """
    polygon = geometry.box_polygon("west", "south", "east", "north")
    if use_geometry:
        polygon = f"coalesce(get({geometry.parse_polygons('geometry')}, 0), {polygon})"
    return with_columns_no_pushdown(
        valid_aois, outline=geometry.polygon_edges(polygon)
    ).selectExpr(
        "* EXCEPT (geometry, west, south, east, north)", *geometry.bounds("outline")
    )


def pad_extents(
    boxes: DataFrame, factor: float = 2.0, min_padding: float = 0.5
) -> DataFrame:
    """Replace ``bbox`` with padded ``west``, ``east``, ``south``, ``north`` columns, in map extent order.

    Each side is padded by ``factor`` times the box's size, and by at least ``min_padding``
    degrees. Rows whose ``bbox`` is not four finite numbers are dropped.
    """
    lon_padding = f"greatest({float(factor)}D * (east - west), {float(min_padding)}D)"
    lat_padding = f"greatest({float(factor)}D * (north - south), {float(min_padding)}D)"
    return (
        boxes.where("size(bbox) = 4 AND forall(bbox, v -> abs(v) < double('Infinity'))")
        .selectExpr("* EXCEPT (bbox)", *_BOX_SIDES)
        .selectExpr(
            "* EXCEPT (west, south, east, north)",
            f"west - {lon_padding} AS west",
            f"east + {lon_padding} AS east",
            f"south - {lat_padding} AS south",
            f"north + {lat_padding} AS north",
        )
    )
