"""Vectorised conversions of pixel lists between Arrow and NumPy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def unnest(lists: pa.ListArray) -> tuple[np.ndarray, pa.RecordBatch]:
    """Flatten a list-of-structs column, returning the parent row indices and the structs as a batch."""
    parent_indices = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return parent_indices, pa.RecordBatch.from_struct_array(lists.flatten())


def column_to_numpy(column: pa.Array, missing: float | None = None) -> np.ndarray:
    """Convert a numeric column to NumPy, filling nulls with ``missing`` (NaN by default)."""
    return (column if missing is None else column.fill_null(missing)).to_numpy(
        zero_copy_only=False
    )


def to_image_stack(lists: pa.ListArray, height: int, width: int) -> np.ndarray:
    """Convert equal-length pixel lists to an array of shape (rows, height, width). Nulls become NaN."""
    return column_to_numpy(lists.flatten()).reshape(len(lists), height, width)


def group_row_indices(*columns: np.ndarray) -> Iterator[tuple[list[int], np.ndarray]]:
    """Group by the given integer columns and yield each group's key and row indices."""
    keys = np.column_stack(columns)
    sort_order = np.lexsort(columns)
    group_boundaries = (
        np.flatnonzero((np.diff(keys[sort_order], axis=0) != 0).any(axis=1)) + 1
    )
    for row_indices in np.split(sort_order, group_boundaries):
        if len(row_indices):
            yield keys[row_indices[0]].tolist(), row_indices


def to_pixel_lists(
    stack: np.ndarray, heights: np.ndarray, widths: np.ndarray
) -> pa.ListArray:
    """Crop each image to its upper-left ``heights`` x ``widths`` and flatten it to a list. NaN becomes null."""
    lengths = heights * widths
    if lengths.sum() == stack.size:
        return to_list_array(stack.ravel(), lengths)
    return to_list_array(stack[extent_mask(stack.shape, heights, widths)], lengths)


def extent_mask(
    shape: tuple[int, ...], heights: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return a mask of the pixels in a stack that lie within each image's height and width."""
    row_mask = np.arange(shape[1])[:, None] < heights[:, None, None]
    return row_mask & (np.arange(shape[2]) < widths[:, None, None])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into lists of the given lengths. NaN becomes null."""
    validity = None
    if values.dtype.kind == "f":
        validity = pa.py_buffer(np.packbits(~np.isnan(values), bitorder="little"))
    buffers = [validity, pa.py_buffer(np.ascontiguousarray(values))]
    flat_values = pa.Array.from_buffers(
        pa.from_numpy_dtype(values.dtype), len(values), buffers
    )
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, flat_values)
