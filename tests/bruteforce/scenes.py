"""Reference implementation of scenes and patches, backed by in-memory NumPy arrays."""

import math
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from xml.etree import ElementTree

import numpy as np

from tests.bruteforce.mercator import project, unproject

BANDS = ("B04", "B08", "B11", "B12")
LAYERS = (*BANDS, "SCL")


@dataclass
class Radiometry:
    quantification: int
    offsets: dict
    special: dict
    baseline: str | None

    def reflectance(self, band, raw):
        special_values = [
            self.special.get(name, -1) for name in ("NODATA", "SATURATED")
        ]
        values = (
            np.asarray(raw, float) + self.offsets.get(band, 0)
        ) / self.quantification
        return np.where(np.isin(raw, special_values), np.nan, values)


def parse_radiometry(xml):
    try:
        product = ElementTree.fromstring(xml)
        quantification = int(product.findtext("radiometry/quantification"))
    except (TypeError, ValueError, ElementTree.ParseError):
        return None
    baseline = product.findtext("baseline")
    offsets = {
        entry.get("band"): int(entry.text)
        for entry in product.findall("radiometry/offset")
    }
    special_values = {
        entry.get("name"): int(entry.text)
        for entry in product.findall("radiometry/special")
    }
    radiometry = Radiometry(
        quantification, offsets, special_values, baseline and baseline.strip()
    )
    return radiometry if quantification > 0 else None


@dataclass(eq=False)
class Scene:
    name: str
    tile: str
    time: datetime
    cloud: float | None
    baseline: str | None
    epsg: int
    x: float
    y: float
    steps: dict
    values: np.ndarray
    classes: np.ndarray

    @cached_property
    def clear(self):
        return np.isin(self.classes, (4, 5, 6)) & ~np.isnan(self.values).any(axis=0)

    @cached_property
    def ndvi(self):
        red, nir = self.values[:2]
        return (nir - red) / np.where(nir + red == 0, np.nan, nir + red)

    @cached_property
    def land(self):
        """Mask of vegetation and soil pixels whose red and near-infrared reflectances sum to more than 0."""
        return np.isin(self.classes, (4, 5)) & (self.values[0] + self.values[1] > 0)

    @property
    def quarter(self):
        return date(self.time.year, (self.time.month - 1) // 3 * 3 + 1, 1)

    @property
    def month(self):
        return f"{self.time:%Y-%m}"

    @property
    def preference(self):
        return self.cloud is None, self.cloud or 0, -self.time.timestamp(), self.name

    def pieces(self, size=24):
        """Split the raster into blocks and return the (row, col, height, width) of each."""
        return split_window(0, 0, *self.classes.shape, size)

    def window(self, bbox, resolution_m=10):
        xs, ys = project(
            [bbox[0], bbox[2]] * 2, [bbox[1]] * 2 + [bbox[3]] * 2, self.epsg
        )
        top = math.floor((self.y - ys.max()) / resolution_m)
        left = math.floor((xs.min() - self.x) / resolution_m)
        bottom = math.ceil((self.y - ys.min()) / resolution_m)
        right = math.ceil((xs.max() - self.x) / resolution_m)
        return top, left, bottom - top, right - left

    def mask(self, row, col, height, width):
        """Return a boolean mask of the raster pixels inside a window."""
        rows, cols = np.indices(self.classes.shape)
        return (
            (row <= rows) & (rows < row + height) & (col <= cols) & (cols < col + width)
        )

    def fits(self, window):
        return self.mask(*window).sum() == window[2] * window[3]

    def cut(self, row, col, height, width):
        """Crop reflectances and classes to a window, padding out-of-bounds pixels with NaN and class 0."""
        values = np.full((len(self.values), height, width), np.nan)
        classes = np.zeros((height, width), int)
        rows, cols = np.nonzero(self.mask(row, col, height, width))
        values[:, rows - row, cols - col] = self.values[:, rows, cols]
        classes[rows - row, cols - col] = self.classes[rows, cols]
        return values, classes

    def patches(self, size=16):
        return [
            Patch(self, row // size, col // size, *self.cut(row, col, size, size))
            for row, col, _, _ in self.pieces(size)
        ]


@dataclass(eq=False)
class Patch:
    scene: Scene
    row: int
    col: int
    values: np.ndarray
    classes: np.ndarray

    @property
    def key(self):
        return self.scene.name, self.row, self.col

    @property
    def kept(self):
        return 100 - self.percent(4, 5, 6, 7) <= 20

    @property
    def clamped(self):
        return np.clip(self.values, 0, 1)

    @cached_property
    def box(self):
        size_m = 10 * len(self.classes)
        xs = self.scene.x + size_m * (self.col + np.array([0, 1, 0, 1]))
        ys = self.scene.y - size_m * (self.row + np.array([0, 0, 1, 1]))
        lons, lats = unproject(xs, ys, self.scene.epsg)
        return (
            float(lons.min()),
            float(lats.min()),
            float(lons.max()),
            float(lats.max()),
        )

    def percent(self, *classes):
        return 100 * np.isin(self.classes, classes).sum() / self.classes.size


def split_window(row, col, height, width, size):
    return [
        (
            row + row_offset,
            col + col_offset,
            min(size, height - row_offset),
            min(size, width - col_offset),
        )
        for row_offset in range(0, height, size)
        for col_offset in range(0, width, size)
    ]


def mean_of(values):
    """Return the mean of the non-NaN values, or None if there are none."""
    valid_values = np.asarray(values, float)[~np.isnan(values)]
    return valid_values.mean() if valid_values.size else None


def assemble_scenes(headers, blocks):
    """Return the valid scenes keyed by product name, with all bands upsampled to 10 m (nearest neighbour)."""
    blocks_by_product_band = defaultdict(list)
    for block in blocks:
        blocks_by_product_band[block["product_name"], block["band"]].append(block)

    scenes = {}
    for header in headers:
        name = header["product_name"]
        radiometry = parse_radiometry(header["metadata_xml"])
        grids = [grid for grid in header["grids"] if grid and grid["band"] in LAYERS]
        if radiometry is None or not _grids_are_consistent(grids):
            continue
        scale_factors = {grid["band"]: grid["resolution_m"] // 10 for grid in grids}
        layers = {}
        for grid in grids:
            band = grid["band"]
            image = np.full(
                (grid["height"], grid["width"]), 0 if band == "SCL" else np.nan
            )
            for block in blocks_by_product_band[name, band]:
                raw = np.reshape(block["pixels"], (block["height"], block["width"]))
                block_view = image[block["row0"] :, block["col0"] :][
                    : block["height"], : block["width"]
                ]
                block_view[:] = (
                    raw if band == "SCL" else radiometry.reflectance(band, raw)
                )
            layers[band] = image.repeat(scale_factors[band], axis=0).repeat(
                scale_factors[band], axis=1
            )
        scenes[name] = Scene(
            name,
            header["tile_id"],
            header["acquisition_time"],
            header["cloud_cover"],
            radiometry.baseline,
            grids[0]["epsg"],
            grids[0]["origin_x"],
            grids[0]["origin_y"],
            scale_factors,
            np.stack([layers[band] for band in BANDS]),
            layers["SCL"],
        )
    return scenes


def _grids_are_consistent(grids):
    if len(grids) != 5 or any(
        value is None or value != value for g in grids for value in g.values()
    ):
        return False
    origins = {(g["epsg"], g["origin_x"], g["origin_y"]) for g in grids}
    extents = {
        (g["width"] * g["resolution_m"], g["height"] * g["resolution_m"]) for g in grids
    }
    return len(origins) == len(extents) == 1 and all(
        g["pixel_size"] == g["resolution_m"] for g in grids
    )
