"""Mosaic a region's blocks and crop windows from the result."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from scenelake.functions.spectral import LAYERS, NO_DATA, SCL
from scenelake.kernels.arrays import (
    group_row_indices,
    to_list_array,
    column_to_numpy,
    to_pixel_lists,
    unnest,
    extent_mask,
)
from scenelake.kernels.imaging import ImageBatch

MISSING_PIXEL = -1
# Process regions and windows in batches of this many values to bound memory use per task.
MAX_VALUES_PER_BATCH = 2**22


@dataclass(frozen=True)
class CropSpec:
    """Output specification for windows of at most ``size`` by ``size`` 10 m pixels.

    The default output is one row-major array per layer: reflectance for a band, classes for SCL.
    The optional ``then`` callback transforms the images in NumPy, and ``returns`` is its output schema.
    """

    size: int
    layers: Sequence[str] = LAYERS
    double_precision: bool = False
    then: Callable[[ImageBatch], ImageBatch] | None = None
    returns: str | None = None

    @property
    def bands(self) -> list[str]:
        return [layer for layer in self.layers if layer != SCL]

    @property
    def ddl(self) -> str:
        float_type = "double" if self.double_precision else "float"
        return self.returns or ", ".join(
            f"{layer.lower()} array<{'int' if layer == SCL else float_type}>"
            for layer in self.layers
        )


def cut_regions(
    regions: pa.RecordBatch, cut: CropSpec, block: int, n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per cropped window: its fields, then the columns specified by ``cut``.

    A region spans ``n_blocks`` blocks of ``block`` pixels per axis, starting at the block containing
    (``top``, ``left``). Its ``parts`` column holds the raw blocks and ``windows`` the windows to crop.
    """
    n_layers = len(cut.layers)
    regions_per_batch = max(
        1, MAX_VALUES_PER_BATCH // (n_layers * (n_blocks * block) ** 2)
    )
    windows_per_batch = max(1, MAX_VALUES_PER_BATCH // (n_layers * cut.size**2))
    for region_start in range(0, len(regions), regions_per_batch):
        region_batch = regions.slice(region_start, regions_per_batch)
        views = sliding_window_view(
            _mosaic_blocks(region_batch, n_layers, block, n_blocks),
            (cut.size, cut.size),
            (2, 3),
        )
        region_indices, windows = unnest(region_batch["windows"])
        row_offsets = (
            column_to_numpy(windows["row0"])
            - column_to_numpy(region_batch["top"])[region_indices] // block * block
        )
        col_offsets = (
            column_to_numpy(windows["col0"])
            - column_to_numpy(region_batch["left"])[region_indices] // block * block
        )
        for window_start in range(0, len(windows), windows_per_batch):
            window_slice = slice(window_start, window_start + windows_per_batch)
            raw = views[
                region_indices[window_slice],
                :,
                row_offsets[window_slice],
                col_offsets[window_slice],
            ]
            yield _build_output_batch(windows[window_slice], raw, cut)


def calibrate(
    raw: np.ndarray, metadata: pa.RecordBatch, offset_column: str, dtype: type
) -> np.ndarray:
    """Convert one raw image per ``metadata`` row to reflectance. Missing, no-data and saturated pixels become NaN."""

    def get_image_param(name: str) -> np.ndarray:
        return column_to_numpy(metadata[name], missing=MISSING_PIXEL)[:, None, None]

    reflectance = np.divide(
        raw + get_image_param(offset_column),
        get_image_param("quantification"),
        dtype=dtype,
    )
    invalid_mask = (raw == get_image_param("nodata")) | (
        raw == get_image_param("saturated")
    )
    reflectance[invalid_mask | (raw == MISSING_PIXEL)] = np.nan
    return reflectance


def _mosaic_blocks(
    regions: pa.RecordBatch, n_layers: int, block: int, n_blocks: int
) -> np.ndarray:
    """Mosaic raw blocks on the 10 m grid as (region, layer, row, column), filling gaps with ``MISSING_PIXEL``."""
    region_indices, parts = unnest(regions["parts"])
    layer_indices = column_to_numpy(parts["layer"])
    block_rows = (
        column_to_numpy(parts["block_row"])
        - column_to_numpy(regions["top"])[region_indices] // block
    )
    block_cols = (
        column_to_numpy(parts["block_col"])
        - column_to_numpy(regions["left"])[region_indices] // block
    )
    offsets = column_to_numpy(parts["pixels"].offsets)
    values = column_to_numpy(parts["pixels"].values)

    mosaic = np.full(
        (len(regions), n_layers, n_blocks, block, n_blocks, block),
        MISSING_PIXEL,
        np.int32,
    )
    shapes = (column_to_numpy(parts[name]) for name in ("step", "height", "width"))
    for (step, height, width), part_indices in group_row_indices(*shapes):
        raw = sliding_window_view(values, height * width)[
            offsets[part_indices]
        ].reshape(-1, height, width)
        upsampled = raw.repeat(step, axis=2).repeat(step, axis=1) if step > 1 else raw
        rows = slice(height * step)
        cols = slice(width * step)
        mosaic[
            region_indices[part_indices],
            layer_indices[part_indices],
            block_rows[part_indices],
            rows,
            block_cols[part_indices],
            cols,
        ] = upsampled
    return mosaic.reshape(len(regions), n_layers, n_blocks * block, n_blocks * block)


def _build_output_batch(
    windows: pa.RecordBatch, raw: np.ndarray, cut: CropSpec
) -> pa.RecordBatch:
    dtype = np.float64 if cut.double_precision else np.float32
    layers = {}
    for index, layer in enumerate(cut.layers):
        name, values = layer.lower(), raw[:, index]
        if layer == SCL:
            in_bounds = extent_mask(
                values.shape,
                column_to_numpy(windows["height"]),
                column_to_numpy(windows["width"]),
            )
            layers[name] = np.where(
                in_bounds & (values != MISSING_PIXEL), values, NO_DATA
            )
        else:
            layers[name] = calibrate(values, windows, f"{name}_offset", dtype)
    images = (
        cut.then(ImageBatch(windows, layers))
        if cut.then
        else ImageBatch(windows, layers)
    )
    output_columns = [
        _to_arrow_column(values, images.windows, cut.size)
        for values in images.columns.values()
    ]
    return pa.record_batch(
        [*images.windows.columns, *output_columns],
        [*windows.schema.names, *images.columns],
    )


def _to_arrow_column(
    values: np.ndarray | pa.Array, windows: pa.RecordBatch, size: int
) -> pa.Array:
    if isinstance(values, pa.Array):
        return values
    if values.ndim == 1:
        return pa.array(values)
    if values.ndim == 2:
        return to_list_array(values.ravel(), np.full(len(values), values.shape[1]))
    step = size // values.shape[1]
    return to_pixel_lists(
        values,
        column_to_numpy(windows["height"]) // step,
        column_to_numpy(windows["width"]) // step,
    )
