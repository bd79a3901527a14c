"""Bilinear interpolation of blocks with a one-pixel halo from neighbouring blocks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scenelake.kernels.arrays import (
    group_row_indices,
    to_image_stack,
    column_to_numpy,
    to_pixel_lists,
    unnest,
)
from scenelake.kernels.cutting import MISSING_PIXEL, calibrate

RESULT_COLUMNS = ["product_name", "band", "row0", "col0", "height", "width"]


def interpolate_blocks(blocks: pa.RecordBatch, side: int) -> Iterator[pa.RecordBatch]:
    """Interpolate 10 m ``reflectance`` for each block from the raw block and halo pixels in ``parts``."""
    for (step,), row_indices in group_row_indices(column_to_numpy(blocks["step"])):
        group = blocks.take(row_indices)
        source = calibrate(
            _pad_with_halo(group["parts"], side // step),
            group,
            "add_offset",
            np.float64,
        )
        reflectance = to_pixel_lists(
            _interpolate(source, step),
            column_to_numpy(group["height"]),
            column_to_numpy(group["width"]),
        )
        yield group.select(RESULT_COLUMNS).append_column("reflectance", reflectance)


def _pad_with_halo(part_lists: pa.ListArray, side: int) -> np.ndarray:
    """Assemble raw blocks with a one-pixel halo, using ``MISSING_PIXEL`` where a neighbour is missing."""
    padded = np.full((len(part_lists), side + 2, side + 2), MISSING_PIXEL, np.int32)
    block_indices, parts = unnest(part_lists)
    placements = [column_to_numpy(parts[name]) for name in ("row", "col", "width")]
    for (row, col, width, length), part_indices in group_row_indices(
        *placements, column_to_numpy(pc.list_value_length(parts["pixels"]))
    ):
        height = length // width
        values = to_image_stack(parts["pixels"].take(part_indices), height, width)
        padded[block_indices[part_indices], row : row + height, col : col + width] = (
            values
        )
    return padded


def _interpolate(source: np.ndarray, step: int) -> np.ndarray:
    """Upsample by ``step``, renormalising weights over valid neighbours, which also clamps at raster edges."""
    positions = (np.arange((source.shape[1] - 2) * step) + 0.5) / step + 0.5
    weights = np.maximum(1 - np.abs(positions[:, None] - np.arange(source.shape[1])), 0)
    valid_mask = ~np.isnan(source)
    with np.errstate(invalid="ignore"):
        values = (weights @ np.where(valid_mask, source, 0) @ weights.T) / (
            weights @ valid_mask @ weights.T
        )
    upsampled_mask = valid_mask[:, 1:-1, 1:-1].repeat(step, axis=2).repeat(step, axis=1)
    return np.where(upsampled_mask, values, np.nan).astype(np.float32)
