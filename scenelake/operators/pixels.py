"""Rasters as one row per pixel. Until a result needs them so, pixels travel as arrays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scenelake.functions import spectral
from scenelake.functions.spectral import BANDS, LAYERS, band_columns

POSITION = ["pixel_row", "pixel_col"]


def pixels(
    rasters: DataFrame, columns: Sequence[str] = tuple(band_columns(LAYERS))
) -> DataFrame:
    """Explode the array ``columns`` into one row per pixel, adding ``pixel_row`` and ``pixel_col``."""
    return rasters.selectExpr(
        "*", f"posexplode({columns[0]}) AS (place, _value)"
    ).selectExpr(
        f"* EXCEPT ({', '.join(columns)}, place, _value)",
        "row0 + int(place DIV width) AS pixel_row",
        "col0 + place % width AS pixel_col",
        *(f"{column}[place] AS {column}" for column in columns),
    )


def clear(pixel_rows: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Keep pixels classified as vegetation, soil or water that have a value in every band."""
    return pixel_rows.where(spectral.is_clear("scl", band_columns(bands)))
