"""Bands, scene classes and per-pixel expressions.

The expression builders take and return SQL strings, so they work both on columns and inside array lambdas.
"""

from collections.abc import Sequence

# Red, near infrared and the two short-wave infrared bands, then the scene classification layer.
BANDS = ("B04", "B08", "B11", "B12")
NDVI_BANDS = ("B04", "B08")
SCL = "SCL"
LAYERS = (*BANDS, SCL)

# Scene classes: 0 no data, 1 defective, 2 terrain shadow, 3 cloud shadow, 4 vegetation,
# 5 bare soil, 6 water, 7 unclassified, 8 and 9 cloud, 10 cirrus, 11 snow.
N_CLASSES = 12
NO_DATA = 0
VEGETATION = 4
BARE_SOIL = 5
LAND_CLASSES = (4, 5)
CLEAR_CLASSES = (4, 5, 6)
PATCH_VALID_CLASSES = (4, 5, 6, 7)
CLOUD_CLASSES = (8, 9, 10)
CLOUD_OR_SNOW_CLASSES = (8, 9, 10, 11)

# All bands are resampled to 10 m pixels. A block covers a multiple of 240 m in every band, so that
# pixels of 10, 20 and 60 m never cross a block boundary.
PIXEL_M = 10
BLOCK_M = 240
BLOCK_PIXELS = BLOCK_M // PIXEL_M


def band_columns(bands: Sequence[str] = BANDS) -> list[str]:
    """Return the column names for the given bands."""
    return [band.lower() for band in bands]


def in_classes(scl: str, classes: Sequence[int]) -> str:
    """Check whether a scene class is one of ``classes``."""
    return f"{scl} IN ({', '.join(map(str, classes))})"


def is_clear(scl: str, band_values: Sequence[str]) -> str:
    """Check whether a pixel is classified as vegetation, soil or water and is non-null in every band."""
    not_null_checks = [f"{value} IS NOT NULL" for value in band_values]
    return " AND ".join([in_classes(scl, CLEAR_CLASSES), *not_null_checks])


def ndvi(red: str, nir: str) -> str:
    """Compute the normalized difference vegetation index; null where the reflectances sum to zero."""
    return f"try_divide({nir} - {red}, {nir} + {red})"


def array_mean(values: str) -> str:
    """Compute the mean of an array's non-null elements; null if there are none."""
    total = f"aggregate({values}, 0D, (total, value) -> total + coalesce(value, 0F))"
    return f"try_divide({total}, size(array_compact({values})))"
