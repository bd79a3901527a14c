"""Extract, score and scale fixed-size patches for model input."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.spectral import (
    CLOUD_CLASSES,
    NO_DATA,
    PATCH_VALID_CLASSES,
    SCL,
)
from scenelake.kernels import imaging
from scenelake.kernels.cutting import CropSpec
from scenelake.kernels.imaging import ImageBatch
from scenelake.operators.cutting import cut_grid
from scenelake.operators.headers import calibration_columns
from scenelake.operators.windows import padded_squares
from scenelake.settings import PatchSettings

PATCH_KEY = ["product_name", "patch_row", "patch_col"]
GEOREFERENCE = ["epsg", "origin_x", "origin_y"]

_SOURCE_COLUMNS = ["tile_id", "acquisition_date", *GEOREFERENCE]


def cut_patches(
    scenes: DataFrame, blocks: DataFrame, settings: PatchSettings
) -> DataFrame:
    """Split rasters into patches with one array per band and ``scl``, without quality filtering.

    Patches start at the raster's upper-left corner; edge patches are padded with nodata.
    """
    return _extract_patches(scenes, blocks, CropSpec(settings.size))


def score_patches(
    scenes: DataFrame, blocks: DataFrame, settings: PatchSettings
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for every patch. Only SCL blocks are shuffled."""

    def score_batch(images: ImageBatch) -> ImageBatch:
        counts = imaging.count_classes(images["scl"])
        return images.select(
            class_counts=counts, kept=_meets_quality_thresholds(counts, settings)
        )

    crop_spec = CropSpec(
        settings.size,
        [SCL],
        then=score_batch,
        returns="class_counts array<int>, kept boolean",
    )
    return _with_percentages(_extract_patches(scenes, blocks, crop_spec))


def training_patches(
    scenes: DataFrame, blocks: DataFrame, settings: PatchSettings
) -> DataFrame:
    """Return patches that meet the quality thresholds, with metrics and reflectance clamped to [0, 1]."""

    def filter_and_clamp(images: ImageBatch) -> ImageBatch:
        counts = imaging.count_classes(images["scl"])
        return imaging.clamped(
            images.with_columns(class_counts=counts).where(
                _meets_quality_thresholds(counts, settings)
            )
        )

    crop_spec = CropSpec(
        settings.size,
        then=filter_and_clamp,
        returns=f"{CropSpec(settings.size).ddl}, class_counts array<int>",
    )
    return _with_percentages(_extract_patches(scenes, blocks, crop_spec))


def with_pixels(
    patches: DataFrame, scenes: DataFrame, blocks: DataFrame, size: int
) -> DataFrame:
    """Add band arrays, clamped to [0, 1], and ``scl`` to rows that reference patches of ``scenes``."""
    calibration = scenes.select("product_name", *calibration_columns())
    windows = patch_windows(patches, size).join(calibration, "product_name")
    return cut_grid(
        windows,
        blocks,
        CropSpec(size, then=imaging.clamped),
        patches.drop("product_name").columns,
    )


def patch_windows(patches: DataFrame, size: int) -> DataFrame:
    return patches.selectExpr(
        "*",
        f"patch_row * {size} AS row0",
        f"patch_col * {size} AS col0",
        f"{size} AS height",
        f"{size} AS width",
    )


def model_inputs(
    scenes: DataFrame, blocks: DataFrame, settings: PatchSettings
) -> DataFrame:
    """Return each valid patch as a band-sequential ``tensor`` in [0, 1], with its clamped value count."""

    def build_tensors(images: ImageBatch) -> ImageBatch:
        valid_images = images.where(
            _meets_quality_thresholds(imaging.count_classes(images["scl"]), settings)
        )
        values = np.hstack(
            [
                band.reshape(-1, settings.n_pixels)
                for band in valid_images.bands.values()
            ]
        )
        n_clamped = ((values < 0) | (values > 1)).sum(axis=1, dtype=np.int32)
        return valid_images.select(
            tensor=np.clip(values, 0, 1), scl=valid_images["scl"], n_clamped=n_clamped
        )

    crop_spec = CropSpec(
        settings.size,
        then=build_tensors,
        returns="tensor array<float>, scl array<int>, n_clamped int",
    )
    return _extract_patches(scenes, blocks, crop_spec).select(
        *PATCH_KEY, "tensor", "scl", "n_clamped"
    )


def count_class_pixels(classes: Sequence[int]) -> str:
    """Build a SQL expression that counts a scored patch's pixels in any of ``classes``."""
    return f"({' + '.join(f'class_counts[{class_id}]' for class_id in classes)})"


def _extract_patches(scenes: DataFrame, blocks: DataFrame, cut: CropSpec) -> DataFrame:
    dated_scenes = scenes.withColumn("acquisition_date", F.to_date("acquisition_time"))
    return cut_grid(
        padded_squares(dated_scenes, cut.size), blocks, cut, carry=_SOURCE_COLUMNS
    ).selectExpr(
        "*",
        f"int(row0 DIV {cut.size}) AS patch_row",
        f"int(col0 DIV {cut.size}) AS patch_col",
        "date_format(acquisition_date, 'yyyy-MM') AS year_month",
    )


def _meets_quality_thresholds(
    class_counts: np.ndarray, settings: PatchSettings
) -> np.ndarray:
    n_invalid = settings.n_pixels - class_counts[:, PATCH_VALID_CLASSES].sum(axis=1)
    within_invalid_limit = n_invalid <= settings.pixels_within(settings.max_invalid)
    return within_invalid_limit & (
        class_counts[:, NO_DATA] <= settings.pixels_within(settings.max_nodata)
    )


def _with_percentages(scored_patches: DataFrame) -> DataFrame:
    class_groups = {
        "valid": PATCH_VALID_CLASSES,
        "cloud": CLOUD_CLASSES,
        "nodata": [NO_DATA],
    }
    return scored_patches.selectExpr(
        "*",
        f"height * width - {count_class_pixels(PATCH_VALID_CLASSES)} AS n_invalid",
        *(
            f"100 * {count_class_pixels(classes)} / (height * width) AS {name}_pct"
            for name, classes in class_groups.items()
        ),
    )
