"""Nearest-neighbour reprojection of source blocks onto a target grid."""

import numpy as np
import pyarrow as pa

from scenelake.functions.spectral import CLEAR_CLASSES, PIXEL_M
from scenelake.kernels import imaging, utm
from scenelake.kernels.arrays import to_list_array, column_to_numpy, to_pixel_lists
from scenelake.kernels.imaging import ImageBatch

NO_SOURCE = -1
WARP_COLUMNS = "first_x bigint, first_y bigint, n_across int, sources array<smallint>"
# Side length of a target grid cell, in pixels. Cells are aligned to the CRS origin.
CELL_SIDE = 48
CHUNK_COLUMNS = "cell_x bigint, cell_y bigint, places array<smallint>"


def warp_blocks(blocks: pa.RecordBatch) -> pa.RecordBatch:
    """Add each block's extent on the target grid and the source index of each target pixel.

    The extent is ``n_across`` pixels wide, with its upper-left pixel centred at ``first_x``, ``first_y``.
    Each entry in ``sources`` is an index into the block's pixel arrays, or ``NO_SOURCE`` if the target
    pixel's centre lies outside the block or outside the row's bounding box.
    """
    cols = {
        field.name: column_to_numpy(blocks[field.name])[:, None, None]
        for field in blocks.schema
        if not pa.types.is_string(field.type)
    }
    left = cols["origin_x"] + cols["col0"] * PIXEL_M
    top = cols["origin_y"] - cols["row0"] * PIXEL_M
    edge_offsets = np.array([0, PIXEL_M])
    corners = utm.to_wgs84(
        left + cols["width"] * edge_offsets,
        top - cols["height"] * edge_offsets[:, None],
        cols["epsg"],
    )
    xs, ys = (
        np.rint(coords / PIXEL_M).astype(np.int64)
        for coords in utm.to_utm(*corners, cols["target"])
    )
    n_cols = np.ptp(xs, axis=(1, 2))
    n_rows = np.ptp(ys, axis=(1, 2))
    first_x = xs.min(axis=(1, 2)) * PIXEL_M + PIXEL_M // 2
    first_y = ys.max(axis=(1, 2)) * PIXEL_M - PIXEL_M // 2

    target_x = first_x[:, None, None] + PIXEL_M * np.arange(n_cols.max())
    target_y = first_y[:, None, None] - PIXEL_M * np.arange(n_rows.max())[:, None]
    lon, lat = utm.to_wgs84(target_x, target_y, cols["target"])
    x, y = (
        np.broadcast_to(coords, lon.shape).astype(float)
        for coords in (target_x, target_y)
    )
    crs_differs = (cols["epsg"] != cols["target"]).ravel()
    x[crs_differs], y[crs_differs] = utm.to_utm(
        lon[crs_differs], lat[crs_differs], cols["epsg"][crs_differs]
    )

    row = np.floor((top - y) / PIXEL_M)
    col = np.floor((x - left) / PIXEL_M)
    in_block = (row >= 0) & (row < cols["height"]) & (col >= 0) & (col < cols["width"])
    in_bbox = (
        (cols["west"] <= lon)
        & (lon <= cols["east"])
        & (cols["south"] <= lat)
        & (lat <= cols["north"])
    )
    sources = np.where(in_block & in_bbox, row * cols["width"] + col, NO_SOURCE).astype(
        np.int16
    )
    warp_columns = {
        "first_x": first_x,
        "first_y": first_y,
        "n_across": n_cols.astype(np.int32),
        "sources": to_pixel_lists(sources, n_rows, n_cols),
    }
    warped = pa.record_batch(
        [*blocks.columns, *warp_columns.values()], [*blocks.schema.names, *warp_columns]
    )
    return warped.filter((sources != NO_SOURCE).any(axis=(1, 2)))


def target_pieces(images: ImageBatch) -> ImageBatch:
    """Resample clear-class pixels onto the target grid, returning one row per warped block and cell.

    ``places`` holds row-major pixel indices, counted from the cell's lower-left corner. The images must
    be integer-valued, and each becomes a list of integers aligned with ``places``.
    """
    blocks = images.windows
    first_x, first_y, n_cols, width = (
        column_to_numpy(blocks[name])
        for name in ("first_x", "first_y", "n_across", "width")
    )
    n_sources = column_to_numpy(blocks["sources"].value_lengths())
    sources = column_to_numpy(blocks["sources"].flatten())
    valid_idx = np.flatnonzero(sources != NO_SOURCE)
    block_idx = np.repeat(np.arange(len(blocks)), n_sources)[valid_idx]
    src_row, src_col = np.divmod(sources[valid_idx], width[block_idx])
    target_row, target_col = np.divmod(
        valid_idx - (np.cumsum(n_sources) - n_sources)[block_idx], n_cols[block_idx]
    )
    cell_x, offset_x = np.divmod(first_x[block_idx] // PIXEL_M + target_col, CELL_SIDE)
    cell_y, offset_y = np.divmod(first_y[block_idx] // PIXEL_M - target_row, CELL_SIDE)

    clear_idx = np.flatnonzero(
        imaging.in_classes(images, CLEAR_CLASSES)[block_idx, src_row, src_col]
    )
    clear_idx = clear_idx[
        np.lexsort((cell_y[clear_idx], cell_x[clear_idx], block_idx[clear_idx]))
    ]
    is_group_start = np.ones(len(clear_idx), bool)
    is_group_start[1:] = np.logical_or.reduce(
        [np.diff(key[clear_idx]) != 0 for key in (block_idx, cell_x, cell_y)]
    )
    group_starts = clear_idx[is_group_start]
    lengths = np.diff(np.flatnonzero(is_group_start), append=len(clear_idx))

    pixel_indices = to_list_array(
        (offset_y * CELL_SIDE + offset_x)[clear_idx].astype(np.int16), lengths
    )
    chunk_columns = {
        "cell_x": cell_x[group_starts],
        "cell_y": cell_y[group_starts],
        "places": pixel_indices,
    }
    for name, image in images.columns.items():
        chunk_columns[name] = to_list_array(
            image[block_idx[clear_idx], src_row[clear_idx], src_col[clear_idx]], lengths
        ).cast(pa.list_(pa.int32()))
    return ImageBatch(blocks.take(block_idx[group_starts]), chunk_columns)
