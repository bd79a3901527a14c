"""NumPy-backed image batches and the pixel operations that operators apply to them.

Spark interprets array lambdas element by element. Pixels already loaded into NumPy for mosaicking
can be masked, clamped or summed at a fraction of that cost, and less data is returned to the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from scenelake.functions.spectral import CLEAR_CLASSES, LAND_CLASSES, N_CLASSES
from scenelake.kernels.arrays import group_row_indices, column_to_numpy


@dataclass(frozen=True)
class ImageBatch:
    """A batch of ``windows`` with named columns holding one square image, vector or scalar per window."""

    windows: pa.RecordBatch
    columns: dict[str, np.ndarray | pa.Array]

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]

    @property
    def bands(self) -> dict[str, np.ndarray]:
        """The reflectance images, with nulls represented as NaN."""
        return {
            name: image
            for name, image in self.columns.items()
            if image.dtype.kind == "f"
        }

    def select(self, **columns: np.ndarray) -> Self:
        return ImageBatch(self.windows, columns)

    def with_columns(self, **columns: np.ndarray) -> Self:
        return ImageBatch(self.windows, self.columns | columns)

    def where(self, mask: np.ndarray) -> Self:
        columns = {name: values[mask] for name, values in self.columns.items()}
        return ImageBatch(self.windows.filter(mask), columns)

    def groups(self, key: Sequence[str]) -> list[np.ndarray]:
        """Group the windows by the ``key`` columns and return each group's row indices."""
        codes = (
            column_to_numpy(self.windows[name].dictionary_encode().indices, missing=-1)
            for name in key
        )
        return [row_indices for _, row_indices in group_row_indices(*codes)]

    def folded(self, key: Sequence[str], **reducers: np.ufunc) -> Self:
        """Group by ``key`` and aggregate pixel-wise. Columns without a reducer are summed.

        This is a partial aggregation over one batch, so Spark must still merge the results.
        """
        groups = self.groups(key)
        columns = {
            name: np.stack(
                [
                    reducers.get(name, np.add).reduce(values[row_indices])
                    for row_indices in groups
                ]
            )
            for name, values in self.columns.items()
        }
        return ImageBatch(
            self.windows.take([row_indices[0] for row_indices in groups]), columns
        )


def in_classes(images: ImageBatch, classes: Sequence[int]) -> np.ndarray:
    return np.logical_or.reduce([images["scl"] == value for value in classes])


def is_clear(images: ImageBatch) -> np.ndarray:
    """Return a mask of the vegetation, soil and water pixels that have a value in every band."""
    missing_mask = np.logical_or.reduce(
        [np.isnan(band) for band in images.bands.values()]
    )
    return in_classes(images, CLEAR_CLASSES) & ~missing_mask


def ndvi(images: ImageBatch) -> np.ndarray:
    """Compute NDVI, returning NaN where either band is missing or the denominator is zero."""
    denominator = images["b08"] + images["b04"]
    denominator[denominator == 0] = np.nan
    return (images["b08"] - images["b04"]) / denominator


def is_land(images: ImageBatch) -> np.ndarray:
    """Return a mask of the clear vegetation and soil pixels with a positive NDVI denominator."""
    return (
        is_clear(images)
        & in_classes(images, LAND_CLASSES)
        & (images["b08"] + images["b04"] > 0)
    )


def masked(
    images: ImageBatch,
    keep: Sequence[int] = CLEAR_CLASSES,
    only: np.ndarray | None = None,
) -> ImageBatch:
    """Set every band to NaN where ``scl`` is not in ``keep``. If given, ``only`` selects the images to mask."""
    keep_mask = in_classes(images, keep)
    if only is not None:
        keep_mask[~only] = True
    return images.with_columns(
        **{
            name: np.where(keep_mask, band, np.nan)
            for name, band in images.bands.items()
        }
    )


def clamped(images: ImageBatch) -> ImageBatch:
    """Clamp every band to [0, 1], preserving NaN."""
    return images.with_columns(
        **{name: np.clip(band, 0, 1) for name, band in images.bands.items()}
    )


def coarsened(images: ImageBatch, step: int) -> ImageBatch:
    """Downsample by a factor of ``step``, using the mean for bands and the mode for classes."""
    if step == 1:
        return images
    means = {}
    for name, band in images.bands.items():
        cells = _reshape_to_cells(band, step)
        n_valid = (~np.isnan(cells)).sum(axis=-1, dtype=band.dtype)
        with np.errstate(invalid="ignore"):
            means[name] = np.nansum(cells, axis=-1) / n_valid
    cells = _reshape_to_cells(images["scl"], step)
    modes = count_classes(cells.reshape(-1, step * step)).argmax(axis=1)
    return images.select(**means, scl=modes.astype(np.int32).reshape(cells.shape[:-1]))


def count_classes(classes: np.ndarray) -> np.ndarray:
    """Count the pixels per class in each image, ignoring values above the class range."""
    n_images, n_bins = len(classes), N_CLASSES + 1
    bins = (
        np.minimum(classes, N_CLASSES).reshape(n_images, -1)
        + n_bins * np.arange(n_images)[:, None]
    )
    counts = np.bincount(bins.ravel(), minlength=n_bins * n_images)
    return counts.reshape(-1, n_bins)[:, :N_CLASSES].astype(np.int32)


def total(stack: np.ndarray) -> np.ndarray:
    """Sum the pixel values of each image."""
    return stack.sum(axis=(1, 2))


def _reshape_to_cells(stack: np.ndarray, step: int) -> np.ndarray:
    """Reshape images into ``step`` x ``step`` cells, indexed as (image, cell row, cell column, pixel)."""
    n_images = len(stack)
    cells_per_side = stack.shape[1] // step
    cells = stack.reshape(n_images, cells_per_side, step, cells_per_side, step)
    return cells.swapaxes(2, 3).reshape(
        n_images, cells_per_side, cells_per_side, step * step
    )
