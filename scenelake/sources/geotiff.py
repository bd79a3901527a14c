"""Export scenes as GeoTIFF files for GIS tools, and read them back."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.batches import Batches, map_task
from scenelake.functions.spectral import BANDS, PIXEL_M, SCL, band_columns
from scenelake.kernels import tiff
from scenelake.kernels.arrays import column_to_numpy
from scenelake.kernels.cutting import CropSpec
from scenelake.operators.cutting import cut_scenes
from scenelake.operators.windows import WINDOW
from scenelake.scaling import checkpointed, repartition_across_cores
from scenelake.sources.files import FileStore
from scenelake.sources.per_row import flat_map_rows

# TIFF tile dimensions must be multiples of 16. This size also spans exactly two blocks.
TILE_SIZE = 48

_GRID_COLUMNS = ["raster_height", "raster_width", "epsg", "origin_x", "origin_y"]
_FILE_BAND_COLUMNS = [
    "file_name",
    "band",
    "width",
    "height",
    "epsg",
    "origin_x",
    "origin_y",
    "pixel_size",
]
_TILE_SCHEMA = """
    file_name string, band string, width int, height int, epsg int, origin_x double,
    origin_y double, pixel_size double, row0 int, col0 int"""


def export_geotiffs(
    scenes_df: DataFrame,
    blocks_df: DataFrame,
    store: FileStore,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Write a reflectance file and an SCL file for each scene and return their ``file_name``."""
    tiles_df = cut_scenes(
        scenes_df, blocks_df, CropSpec(tile_size), carry=_GRID_COLUMNS
    ).withColumn("stem", F.col("product_name"))
    return write_geotiffs(
        tiles_df, ["product_name"], store, BANDS, tile_size, PIXEL_M
    ).select("file_name")


def write_geotiffs(
    tiles_df: DataFrame,
    key: Sequence[str],
    store: FileStore,
    bands: Sequence[str],
    tile_size: int,
    pixel_size: int,
) -> DataFrame:
    """Write the raster of each ``key`` as ``{stem}_refl.tif`` and ``{stem}_scl.tif``.

    ``tiles_df`` holds square tiles of ``tile_size`` pixels per side, each with the raster's size and georeference.
    Returns ``stem`` and ``file_name``. Each file is written by a single task, but its tiles are streamed from
    a sort that can spill to disk, so a full raster is never held in memory.
    """
    if tile_size % 16:
        raise ValueError("tile must be a multiple of 16")
    band_cols = band_columns([*bands, SCL])
    file_specs = {"_refl.tif": (bands, "<f4"), "_scl.tif": ((SCL,), "u1")}
    sorted_df = tiles_df.repartition(*key).sortWithinPartitions(*key, "row0", "col0")

    def write_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(
            _batch_to_tile_rows(batch, band_cols) for batch in batches
        )
        for stem, raster_tiles in groupby(rows, key=lambda row: row["stem"]):
            file_names = _write_raster(
                store, raster_tiles, file_specs, tile_size, pixel_size
            )
            yield pa.record_batch(
                {"stem": [stem] * len(file_names), "file_name": file_names}
            )

    projected_df = sorted_df.select("stem", *_GRID_COLUMNS, *WINDOW, *band_cols)
    return checkpointed(
        map_task(projected_df, write_partition, "stem string, file_name string")
    )


def read_geotiffs(files_df: DataFrame, store: FileStore) -> DataFrame:
    """Read exported files into one row per band and tile, with NaN for missing ``values``."""

    def flatten_pixels(image: np.ndarray) -> dict:
        return {"values": image.astype(np.float32).ravel()}

    return _scan_tiles(files_df, store, flatten_pixels, "values array<float>")


def summarize_geotiffs(files_df: DataFrame, store: FileStore) -> DataFrame:
    """Return the georeference and the count and mean of non-NaN values for each exported file and band."""

    def compute_tile_stats(image: np.ndarray) -> dict:
        valid_pixels = image[~np.isnan(image)]
        return {"n": valid_pixels.size, "total": valid_pixels.sum(dtype=np.float64)}

    return (
        _scan_tiles(files_df, store, compute_tile_stats, "n bigint, total double")
        .groupBy(_FILE_BAND_COLUMNS)
        .agg(
            F.expr("sum(n) AS n_values"),
            F.expr("try_divide(sum(total), sum(n)) AS mean_value"),
        )
    )


def _batch_to_tile_rows(batch: pa.RecordBatch, band_cols: list[str]) -> list[dict]:
    """Convert a batch to row dicts, with pixel arrays as NumPy views instead of Python lists."""
    rows = batch.drop_columns(band_cols).to_pylist()
    for band_col in band_cols:
        offsets = column_to_numpy(batch[band_col].offsets)
        values = column_to_numpy(batch[band_col].values)
        for row, start, end in zip(rows, offsets, offsets[1:]):
            row[band_col] = values[start:end].reshape(row["height"], row["width"])
    return rows


def _write_raster(
    store: FileStore,
    tiles: Iterator[dict],
    file_specs: dict,
    tile_size: int,
    pixel_size: int,
) -> list[str]:
    """Write one raster's files and return their names. ``file_specs`` maps each suffix to its bands and dtype."""
    first_tile = next(tiles)
    height, width, epsg, origin_x, origin_y = (
        first_tile[name] for name in _GRID_COLUMNS
    )
    layouts = {
        first_tile["stem"]
        + suffix: tiff.Layout(
            bands,
            np.dtype(dtype),
            height,
            width,
            tile_size,
            epsg,
            origin_x,
            origin_y,
            pixel_size,
        )
        for suffix, (bands, dtype) in file_specs.items()
    }
    with ExitStack() as stack:
        sinks = {name: stack.enter_context(store.create(name)) for name in layouts}
        for name, layout in layouts.items():
            sinks[name].write(tiff.encode_header(layout))
        for row in chain([first_tile], tiles):
            for name, layout in layouts.items():
                padded = np.zeros(
                    (tile_size, tile_size, len(layout.bands)), layout.dtype
                )
                for index, band_col in enumerate(band_columns(layout.bands)):
                    padded[: row["height"], : row["width"], index] = row[band_col]
                sinks[name].write(padded.tobytes())
    return list(layouts)


def _scan_tiles(
    files_df: DataFrame,
    store: FileStore,
    extract_fields: Callable[[np.ndarray], dict],
    ddl: str,
) -> DataFrame:
    def read_tiles(file_row: dict) -> Iterator[dict]:
        with store.open(file_row["file_name"]) as source:
            layout, offsets = tiff.read_header(source)
            for (row0, col0), offset in zip(layout.tile_corners, offsets):
                data = source.read_at(layout.tile_bytes, offset)
                padded = np.frombuffer(data, layout.dtype).reshape(
                    layout.tile, layout.tile, -1
                )
                for index, band in enumerate(layout.bands):
                    image = padded[: layout.height - row0, : layout.width - col0, index]
                    tile_key = {"band": band, "row0": row0, "col0": col0}
                    yield file_row | vars(layout) | tile_key | extract_fields(image)

    return flat_map_rows(
        repartition_across_cores(files_df.select("file_name")),
        read_tiles,
        f"{_TILE_SCHEMA}, {ddl}",
    )
