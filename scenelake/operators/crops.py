"""Per-AOI raster outputs: crops, overlapping patches and NDVI time series."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenelake.functions.spectral import BARE_SOIL, BLOCK_PIXELS, band_columns
from scenelake.kernels import imaging
from scenelake.kernels.cutting import CropSpec
from scenelake.kernels.imaging import ImageBatch
from scenelake.operators.cutting import cut_windows
from scenelake.operators.windows import (
    FITS_RASTER,
    SHARE_INSIDE,
    WINDOW,
    clip_to_raster,
    split_windows,
)


def crop(
    windows: DataFrame,
    blocks: DataFrame,
    min_overlap: float = 0.5,
    chunk_size: int = BLOCK_PIXELS,
) -> DataFrame:
    """Crop AOI windows from their scenes in chunks, padding pixels outside the scene bounds.

    A window is skipped if the fraction of it inside the raster is below ``min_overlap``.
    """
    chunks = split_windows(
        windows.where(F.expr(SHARE_INSIDE) >= min_overlap), chunk_size
    )
    rasters = cut_windows(chunks, blocks, CropSpec(chunk_size), owner=["aoi_id"])
    return rasters.select("product_name", "aoi_id", *WINDOW, *band_columns(), "scl")


def overlapping_patches(
    windows: DataFrame, blocks: DataFrame, size: int, stride: int
) -> DataFrame:
    """Extract full-size patches every ``stride`` pixels from each window that lies within its scene."""
    patches = split_windows(windows.where(FITS_RASTER), size, stride).where(
        f"least(height, width) = {size}"
    )
    rasters = cut_windows(patches, blocks, CropSpec(size), owner=["aoi_id"])
    return rasters.select(
        "product_name", "aoi_id", "row0", "col0", *band_columns(), "scl"
    )


def ndvi_series(windows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute mean NDVI and soil fraction of clear land per AOI and day, with the previous observed date and NDVI."""

    def compute_land_totals(images: ImageBatch) -> ImageBatch:
        land_mask = imaging.is_land(images)
        return images.select(
            n_land=imaging.total(land_mask),
            n_soil=imaging.total(land_mask & (images["scl"] == BARE_SOIL)),
            ndvi_sum=imaging.total(np.where(land_mask, imaging.ndvi(images), 0)),
        )

    schema = "n_land bigint, n_soil bigint, ndvi_sum double"
    crop_spec = CropSpec(
        BLOCK_PIXELS, double_precision=True, then=compute_land_totals, returns=schema
    )
    dated_windows = clip_to_raster(windows).withColumn(
        "acquisition_date", F.to_date("acquisition_time")
    )
    by_day = Window.partitionBy("aoi_id").orderBy("acquisition_date")
    return (
        cut_windows(
            split_windows(dated_windows, BLOCK_PIXELS),
            blocks,
            crop_spec,
            ["aoi_id"],
            ["acquisition_date"],
        )
        .where("n_land > 0")
        .groupBy("aoi_id", "acquisition_date")
        .agg(
            F.expr("sum(n_land) AS n_pixels"),
            F.expr("sum(ndvi_sum) / sum(n_land) AS mean_ndvi"),
            F.expr("sum(n_soil) / sum(n_land) AS soil_share"),
        )
        .withColumns(
            {
                "previous_date": F.lag("acquisition_date").over(by_day),
                "previous_ndvi": F.lag("mean_ndvi").over(by_day),
            }
        )
    )
