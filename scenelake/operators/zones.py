"""Connected-component labelling of low-vegetation zones."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.kernels.arrays import to_list_array
from scenelake.kernels.labels import label_connected_components
from scenelake.operators.components import connected_components
from scenelake.scaling import checkpointed

ARID_BELOW_NDVI = 0.2
SQUARE_SIZE = 240

_FRAGMENT_SCHEMA = """
    tile_id string, first_row int, first_col int, n_pixels bigint, ndvi_sum double,
    rim_rows array<int>, rim_cols array<int>"""


def arid_zones(
    ndvi: DataFrame, threshold: float = ARID_BELOW_NDVI, square: int = SQUARE_SIZE
) -> DataFrame:
    """Return one row per 4-connected zone of a tile's pixels whose mean ``ndvi`` is below ``threshold``.

    Pixels are partitioned into squares of side ``square``, each labelled independently. Only fragments that
    touch across square boundaries are then merged, so a zone of any size never has to fit in a single task.
    """
    pixels_by_square = (
        ndvi.where(F.round("ndvi", 6) < threshold)
        .selectExpr(
            "*", f"pixel_row DIV {square} AS down", f"pixel_col DIV {square} AS across"
        )
        .groupBy("tile_id", "down", "across")
    )
    fragments = checkpointed(
        pixels_by_square.applyInArrow(
            lambda pixels: _label_fragments(pixels, square), _FRAGMENT_SCHEMA
        ).selectExpr("*", "concat_ws(':', first_row, first_col, tile_id) AS node")
    )
    return (
        fragments.join(
            connected_components(_find_adjacent_fragments(fragments, square)),
            "node",
            "left",
        )
        .groupBy("tile_id", F.coalesce("component", "node"))
        .agg(
            F.expr("min(struct(first_row, first_col)) AS first"),
            F.expr("sum(n_pixels) AS n_pixels"),
            F.expr("sum(ndvi_sum) / sum(n_pixels) AS mean_ndvi"),
        )
        .select("tile_id", "first.*", "n_pixels", "mean_ndvi")
    )


def _find_adjacent_fragments(fragments: DataFrame, square: int) -> DataFrame:
    """Return pairs of fragments that share a pixel edge on a square boundary; at most two share any edge."""
    return (
        fragments.selectExpr(
            "tile_id", "node", "inline(arrays_zip(rim_rows, rim_cols)) AS (row, col)"
        )
        .selectExpr(
            "tile_id",
            "node",
            """stack(4, true, row, col, true, row + 1, col, false, col, row, false, col + 1, row)
                AS (horizontal, line, place)""",
        )
        .where(f"line % {square} = 0 AND line > 0")
        .groupBy("tile_id", "horizontal", "line", "place")
        .agg(F.min("node").alias("first"), F.max("node").alias("second"))
        .where("first != second")
        .select("first", "second")
        .distinct()
    )


def _label_fragments(pixels: pa.Table, square: int) -> pa.Table:
    """Return the connected components within one square, each with its pixels on the square's boundary."""
    pixels = pixels.sort_by([("pixel_row", "ascending"), ("pixel_col", "ascending")])
    rows = pixels["pixel_row"].to_numpy()
    cols = pixels["pixel_col"].to_numpy()
    local_rows = rows % square
    local_cols = cols % square
    pixel_ids = np.arange(len(pixels))
    grid = np.full((square + 1, square + 1), -1)
    grid[local_rows, local_cols] = pixel_ids
    neighbours = np.concatenate(
        [grid[local_rows + 1, local_cols], grid[local_rows, local_cols + 1]]
    )
    has_neighbour = neighbours >= 0
    roots = label_connected_components(
        len(pixels), np.tile(pixel_ids, 2)[has_neighbour], neighbours[has_neighbour]
    )

    unique_roots, labels = np.unique(roots, return_inverse=True)
    boundary_ids = np.flatnonzero(
        np.isin(local_rows, (0, square - 1)) | np.isin(local_cols, (0, square - 1))
    )
    boundary_ids = boundary_ids[np.argsort(labels[boundary_ids])]
    boundary_counts = np.bincount(labels[boundary_ids], minlength=len(unique_roots))
    return pa.table(
        {
            "tile_id": pixels["tile_id"].take(unique_roots),
            "first_row": rows[unique_roots],
            "first_col": cols[unique_roots],
            "n_pixels": np.bincount(labels),
            "ndvi_sum": np.bincount(labels, weights=pixels["ndvi"].to_numpy()),
            "rim_rows": to_list_array(rows[boundary_ids], boundary_counts),
            "rim_cols": to_list_array(cols[boundary_ids], boundary_counts),
        }
    )
