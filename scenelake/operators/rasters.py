"""Block-wise raster operations: reflectance calibration, scene class masking and NDVI."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scenelake.batches import Batches, map_batches
from scenelake.functions.spectral import BANDS, BLOCK_PIXELS, CLEAR_CLASSES, NDVI_BANDS
from scenelake.kernels import imaging
from scenelake.kernels.arrays import (
    group_row_indices,
    to_image_stack,
    to_list_array,
    column_to_numpy,
)
from scenelake.kernels.cutting import CropSpec, calibrate
from scenelake.kernels.imaging import ImageBatch
from scenelake.operators.cutting import cut_scenes
from scenelake.operators.headers import calibration_columns, with_radiometry
from scenelake.operators.windows import WINDOW
from scenelake.scaling import broadcast_if_small, checkpointed

_BLOCK_COLUMNS = ["product_name", "band", "resolution_m", *WINDOW]


def reflectance_blocks(
    headers: DataFrame, blocks: DataFrame, bands: Sequence[str] = BANDS
) -> DataFrame:
    """Deduplicate the blocks of readable products and convert them to float ``reflectance`` at native resolution."""
    calibration = checkpointed(
        with_radiometry(headers, bands)
        .where("readable")
        .select("product_name", *calibration_columns(bands))
    )
    offset_cases = " ".join(
        f"WHEN '{band}' THEN {band.lower()}_offset" for band in bands
    )
    raw_blocks = (
        blocks.where(F.col("band").isin(*bands))
        .dropDuplicates(["product_name", "band", "row0", "col0"])
        .join(broadcast_if_small(calibration), "product_name")
        .withColumn("add_offset", F.expr(f"CASE band {offset_cases} END"))
        .select(
            *_BLOCK_COLUMNS,
            "pixels",
            "add_offset",
            "quantification",
            "nodata",
            "saturated",
        )
    )
    schema = StructType(
        [
            *raw_blocks.select(_BLOCK_COLUMNS).schema,
            *StructType.fromDDL("reflectance array<float>"),
        ]
    )
    return map_batches(raw_blocks, _calibrate_blocks, schema)


def masked_blocks(
    scenes: DataFrame, blocks: DataFrame, keep: Sequence[int] = CLEAR_CLASSES
) -> DataFrame:
    """Upsample all bands and ``scl`` to 10 m (nearest neighbour), masking band pixels of classes not in ``keep``."""
    return cut_scenes(
        scenes, blocks, CropSpec(BLOCK_PIXELS, then=partial(imaging.masked, keep=keep))
    )


def ndvi_blocks(scenes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute the unmasked NDVI of every 10 m pixel, one row per block."""

    def compute_ndvi(bands: ImageBatch) -> ImageBatch:
        return bands.select(ndvi=imaging.ndvi(bands).astype(np.float32))

    spec = CropSpec(
        BLOCK_PIXELS,
        NDVI_BANDS,
        double_precision=True,
        then=compute_ndvi,
        returns="ndvi array<float>",
    )
    return cut_scenes(scenes, blocks, spec)


def _calibrate_blocks(batch: pa.RecordBatch) -> Batches:
    for (height, width), indices in group_row_indices(
        column_to_numpy(batch["height"]), column_to_numpy(batch["width"])
    ):
        group = batch.take(indices)
        values = calibrate(
            to_image_stack(group["pixels"], height, width),
            group,
            "add_offset",
            np.float32,
        )
        reflectance = to_list_array(values.ravel(), np.full(len(group), height * width))
        yield group.select(_BLOCK_COLUMNS).append_column("reflectance", reflectance)
