"""Raster windows: rectangles on a product's 10 m pixel grid. These operators read no pixel data.

A window is defined by the columns ``row0``, ``col0``, ``height`` and ``width`` on a scene's row.
It may extend beyond the raster bounds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.spectral import PIXEL_M
from scenelake.operators.aois import usable_aois
from scenelake.operators.cells import BOX
from scenelake.operators.coordinates import with_utm_box, with_wgs84_box
from scenelake.operators.progress import get_product_aoi_pairs
from scenelake.scaling import repartition_across_cores

WINDOW = ["row0", "col0", "height", "width"]

FITS_RASTER = "row0 >= 0 AND col0 >= 0 AND row0 + height <= raster_height AND col0 + width <= raster_width"

_OTHER_COLUMNS = f"* EXCEPT ({', '.join(WINDOW)})"
_ROWS_INSIDE = "greatest(least(row0 + height, raster_height) - greatest(row0, 0), 0)"
_COLS_INSIDE = "greatest(least(col0 + width, raster_width) - greatest(col0, 0), 0)"
SHARE_INSIDE = (
    f"try_divide(bigint({_ROWS_INSIDE}) * {_COLS_INSIDE}, bigint(height) * width)"
)

# A box on the far side of the globe projects towards infinity; clamp its offsets to avoid integer overflow.
_MAX_PIXEL_OFFSET = 10**8


def full_raster_windows(scenes: DataFrame) -> DataFrame:
    """Add a window that covers each scene's full raster."""
    return scenes.selectExpr(
        "*",
        "0 AS row0",
        "0 AS col0",
        "raster_height AS height",
        "raster_width AS width",
    )


def join_scenes_to_aois(
    scenes: DataFrame, catalog: DataFrame, aois: DataFrame
) -> DataFrame:
    """Return one row per scene and usable AOI that it is indexed under, with the AOI's bounding box."""
    aoi_boxes = usable_aois(aois).select("aoi_id", *BOX)
    return repartition_across_cores(
        get_product_aoi_pairs(catalog)
        .join(aoi_boxes, "aoi_id")
        .join(scenes, "product_name")
    )


def aoi_windows(scene_aoi_pairs: DataFrame, resolution_m: int = PIXEL_M) -> DataFrame:
    """Replace each row's bounding box with the smallest window that contains its four projected corners.

    Window edges are snapped to the ``resolution_m`` pixel grid.
    """

    def snap_to_grid(round_fn: str, offset_m: str) -> str:
        clamped_offset = f"least(greatest(({offset_m}) / {resolution_m}, -{_MAX_PIXEL_OFFSET}), {_MAX_PIXEL_OFFSET})"
        return f"int({round_fn}({clamped_offset})) * {resolution_m // PIXEL_M}"

    top = snap_to_grid("floor", "origin_y - max_y")
    left = snap_to_grid("floor", "min_x - origin_x")
    return with_utm_box(scene_aoi_pairs).selectExpr(
        f"* EXCEPT ({', '.join(BOX)}, min_x, min_y, max_x, max_y)",
        f"{top} AS row0",
        f"{left} AS col0",
        f"{snap_to_grid('ceil', 'origin_y - min_y')} - {top} AS height",
        f"{snap_to_grid('ceil', 'max_x - origin_x')} - {left} AS width",
    )


def clip_to_raster(windows: DataFrame) -> DataFrame:
    """Clip windows to the raster bounds, dropping those with no overlap."""
    return windows.selectExpr(
        _OTHER_COLUMNS,
        "greatest(row0, 0) AS row0",
        "greatest(col0, 0) AS col0",
        f"{_ROWS_INSIDE} AS height",
        f"{_COLS_INSIDE} AS width",
    ).where("height > 0 AND width > 0")


def split_windows(
    windows: DataFrame, size: int, stride: int | None = None
) -> DataFrame:
    """Split windows into subwindows from the upper-left corner, truncated at the right and bottom edges.

    Subwindows start every ``stride`` pixels, so they overlap if ``stride`` is less than ``size``.
    """
    stride = stride or size
    return (
        windows.where("height > 0 AND width > 0")
        .selectExpr("*", f"explode(sequence(0, height - 1, {stride})) AS _down")
        .selectExpr("*", f"explode(sequence(0, width - 1, {stride})) AS _across")
        .selectExpr(
            f"* EXCEPT ({', '.join(WINDOW)}, _down, _across)",
            "row0 + _down AS row0",
            "col0 + _across AS col0",
            f"least(height - _down, {size}) AS height",
            f"least(width - _across, {size}) AS width",
        )
    )


def padded_squares(
    scenes: DataFrame, size: int, stride: int | None = None
) -> DataFrame:
    """Tile each raster from its upper-left corner with full-size squares, which may extend past its bounds."""
    squares = split_windows(full_raster_windows(scenes), size, stride)
    return squares.withColumns({"height": F.lit(size), "width": F.lit(size)})


def with_blocks(windows: DataFrame, block: int) -> DataFrame:
    """Explode in-bounds windows into one row per overlapping block, adding ``block_row`` and ``block_col``."""

    def build_block_range(start: str, length: str) -> str:
        return f"sequence(int({start} DIV {block}), int(({start} + {length} - 1) DIV {block}))"

    block_rows = windows.selectExpr(
        "*", f"explode({build_block_range('row0', 'height')}) AS block_row"
    )
    return block_rows.selectExpr(
        "*", f"explode({build_block_range('col0', 'width')}) AS block_col"
    )


def with_window_box(windows: DataFrame) -> DataFrame:
    """Add the WGS84 bounding box of each window's four outer corners."""
    return with_wgs84_box(
        windows,
        left=f"origin_x + col0 * {PIXEL_M}",
        bottom=f"origin_y - (row0 + height) * {PIXEL_M}",
        right=f"origin_x + (col0 + width) * {PIXEL_M}",
        top=f"origin_y - row0 * {PIXEL_M}",
    )
