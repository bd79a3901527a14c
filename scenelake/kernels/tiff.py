"""Encode and parse the header of an uncompressed, tiled, little-endian GeoTIFF file.

Without compression every tile's offset is known in advance, so a file can be streamed to object
storage tile by tile, header first.
"""

import re
import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# TIFF 6.0 field types with their NumPy dtypes, and the supported TIFF, GeoTIFF and GDAL tags.
ASCII, SHORT, LONG, DOUBLE = 2, 3, 4, 12
FIELD_TYPES = {ASCII: "u1", SHORT: "<u2", LONG: "<u4", DOUBLE: "<f8"}
WIDTH = 256
HEIGHT = 257
BITS_PER_SAMPLE = 258
COMPRESSION = 259
PHOTOMETRIC = 262
SAMPLES_PER_PIXEL, PLANAR_CONFIGURATION = 277, 284
TILE_WIDTH = 322
TILE_HEIGHT = 323
TILE_OFFSETS = 324
TILE_BYTE_COUNTS = 325
EXTRA_SAMPLES, SAMPLE_FORMAT = 338, 339
PIXEL_SCALE = 33550
TIEPOINT = 33922
GEO_KEYS = 34735
GDAL_METADATA = 42112
GDAL_NODATA = 42113
MODEL_TYPE_KEY = 1024
RASTER_TYPE_KEY = 1025
PROJECTED_SYSTEM_KEY = 3072
SAMPLE_FORMATS = {"u": 1, "f": 3}

_MAGIC = b"II*\0"


@dataclass(frozen=True)
class Layout:
    """GeoTIFF structure and georeferencing. Tiles follow the header in row-major order, with bands interleaved."""

    bands: tuple[str, ...]
    dtype: np.dtype
    height: int
    width: int
    tile: int
    epsg: int
    origin_x: float
    origin_y: float
    pixel_size: float

    @property
    def tile_corners(self) -> list[tuple[int, int]]:
        rows = range(0, self.height, self.tile)
        cols = range(0, self.width, self.tile)
        return [(row, col) for row in rows for col in cols]

    @property
    def tile_bytes(self) -> int:
        return self.tile**2 * len(self.bands) * self.dtype.itemsize


def encode_header(layout: Layout) -> bytes:
    """Encode all header bytes that precede the first tile."""
    return _encode_ifd(
        _build_ifd_fields(
            layout, first_tile=len(_encode_ifd(_build_ifd_fields(layout, first_tile=0)))
        )
    )


def read_header(source: BinaryIO) -> tuple[Layout, list[int]]:
    """Parse a GeoTIFF header and return the layout and tile offsets."""
    magic, ifd_offset = struct.unpack("<4sI", source.read(8))
    if magic != _MAGIC:
        raise ValueError("Not a little-endian TIFF file")
    source.seek(ifd_offset)
    (n_fields,) = struct.unpack("<H", source.read(2))
    fields = {}
    for tag, field_type, count, data in list(
        struct.iter_unpack("<HHI4s", source.read(12 * n_fields))
    ):
        n_bytes = count * np.dtype(FIELD_TYPES[field_type]).itemsize
        if n_bytes > 4:
            source.seek(int.from_bytes(data, "little"))
            data = source.read(n_bytes)
        fields[tag] = np.frombuffer(data[:n_bytes], FIELD_TYPES[field_type]).tolist()
    if fields[COMPRESSION] != [1]:
        raise ValueError("Compressed TIFF files are not supported")

    field_type = "f" if fields[SAMPLE_FORMAT][0] == SAMPLE_FORMATS["f"] else "u"
    layout = Layout(
        bands=tuple(
            re.findall(r">(\w+)</Item>", bytes(fields[GDAL_METADATA]).decode())
        ),
        dtype=np.dtype(f"<{field_type}{fields[BITS_PER_SAMPLE][0] // 8}"),
        height=fields[HEIGHT][0],
        width=fields[WIDTH][0],
        tile=fields[TILE_WIDTH][0],
        epsg=dict(zip(fields[GEO_KEYS][4::4], fields[GEO_KEYS][7::4]))[
            PROJECTED_SYSTEM_KEY
        ],
        origin_x=fields[TIEPOINT][3],
        origin_y=fields[TIEPOINT][4],
        pixel_size=fields[PIXEL_SCALE][0],
    )
    return layout, fields[TILE_OFFSETS]


def _build_ifd_fields(layout: Layout, first_tile: int) -> dict[int, tuple[int, list]]:
    n_bands = len(layout.bands)
    n_tiles = len(layout.tile_corners)
    band_descriptions = "".join(
        f'<Item name="DESCRIPTION" sample="{index}" role="description">{band}</Item>'
        for index, band in enumerate(layout.bands)
    )
    # GeoKey directory 1.1.0 with three keys: ModelTypeProjected, RasterPixelIsArea and the EPSG code.
    geo_keys = [1, 1, 0, 3, MODEL_TYPE_KEY, 0, 1, 1, RASTER_TYPE_KEY, 0, 1, 1]
    geo_keys += [PROJECTED_SYSTEM_KEY, 0, 1, layout.epsg]
    fields = {
        WIDTH: (LONG, [layout.width]),
        HEIGHT: (LONG, [layout.height]),
        BITS_PER_SAMPLE: (SHORT, [8 * layout.dtype.itemsize] * n_bands),
        COMPRESSION: (SHORT, [1]),
        PHOTOMETRIC: (SHORT, [1]),
        SAMPLES_PER_PIXEL: (SHORT, [n_bands]),
        PLANAR_CONFIGURATION: (SHORT, [1]),
        TILE_WIDTH: (LONG, [layout.tile]),
        TILE_HEIGHT: (LONG, [layout.tile]),
        TILE_OFFSETS: (
            LONG,
            [first_tile + index * layout.tile_bytes for index in range(n_tiles)],
        ),
        TILE_BYTE_COUNTS: (LONG, [layout.tile_bytes] * n_tiles),
        EXTRA_SAMPLES: (SHORT, [0] * (n_bands - 1)),
        SAMPLE_FORMAT: (SHORT, [SAMPLE_FORMATS[layout.dtype.kind]] * n_bands),
        PIXEL_SCALE: (DOUBLE, [layout.pixel_size, layout.pixel_size, 0]),
        TIEPOINT: (DOUBLE, [0, 0, 0, layout.origin_x, layout.origin_y, 0]),
        GEO_KEYS: (SHORT, geo_keys),
        GDAL_METADATA: (
            ASCII,
            list(f"<GDALMetadata>{band_descriptions}</GDALMetadata>\0".encode()),
        ),
        GDAL_NODATA: (ASCII, list(b"nan\0") if layout.dtype.kind == "f" else []),
    }
    return {tag: field for tag, field in fields.items() if field[1]}


def _encode_ifd(fields: dict[int, tuple[int, list]]) -> bytes:
    """Encode the TIFF header and a single image file directory (IFD), followed by values too large to inline."""
    directory = _MAGIC + struct.pack("<IH", 8, len(fields))
    overflow_data = b""
    overflow_start = len(directory) + 12 * len(fields) + 4
    for tag, (field_type, field_values) in sorted(fields.items()):
        data = np.array(field_values, FIELD_TYPES[field_type]).tobytes()
        if len(data) > 4:
            offset = struct.pack("<I", overflow_start + len(overflow_data))
            overflow_data = overflow_data + data + b"\0" * (len(data) % 2)
            data = offset
        directory += struct.pack("<HHI4s", tag, field_type, len(field_values), data)
    return directory + struct.pack("<I", 0) + overflow_data
