"""Cloud-free composites: each pixel's clear observations averaged over time."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.batches import map_groups
from scenelake.functions.spectral import LAYERS, band_columns
from scenelake.functions.values import scene_rank_key
from scenelake.kernels import imaging
from scenelake.kernels.arrays import to_list_array, column_to_numpy
from scenelake.kernels.imaging import ImageBatch
from scenelake.operators.folding import (
    PixelMeasure,
    partial_pixel_totals,
    partial_totals,
)
from scenelake.operators.pixels import POSITION
from scenelake.scaling import repartition_across_cores
from scenelake.settings import PatchSettings

TILE_QUARTER = ["tile_id", "quarter_start"]

_PATCH_CORNER = [*TILE_QUARTER, "row0", "col0"]


def composite(
    scenes: DataFrame, blocks: DataFrame, period: str | None = "quarter"
) -> DataFrame:
    """Compute the mean clear reflectance and observation count per tile, period and pixel.

    ``period`` is ``week``, ``month``, ``quarter`` or ``year`` and adds the column
    ``{period}_start``. If it is None, all dates are averaged together.
    """
    period_columns = (
        {f"{period}_start": F.trunc("acquisition_time", period)} if period else {}
    )
    group_columns = ["tile_id", *period_columns]
    means = [F.expr(f"sum({column}) / sum(n) AS {column}") for column in band_columns()]
    return (
        partial_pixel_totals(
            scenes.withColumns(period_columns),
            blocks,
            group_columns,
            _clear_reflectance(),
        )
        .groupBy(*group_columns, *POSITION)
        .agg(F.sum("n").alias("n_observations"), *means)
    )


def land_ndvi(layers: Sequence[str] = LAYERS) -> PixelMeasure:
    """Build a measure of ``n_observations`` and ``ndvi_sum`` for land pixels that are clear in ``layers``."""

    def compute(images: ImageBatch) -> ImageBatch:
        land_mask = imaging.is_land(images)
        return images.select(
            n_observations=land_mask,
            ndvi_sum=np.where(land_mask, imaging.ndvi(images), 0),
        )

    return PixelMeasure(
        compute, "n_observations array<bigint>, ndvi_sum array<double>", layers
    )


def partial_ndvi_totals(
    scenes: DataFrame,
    blocks: DataFrame,
    group_columns: Sequence[str],
    layers: Sequence[str] = LAYERS,
) -> DataFrame:
    """Return per-pixel partial sums of :func:`land_ndvi` for the caller to aggregate."""
    return partial_pixel_totals(scenes, blocks, group_columns, land_ndvi(layers))


def mean_land_ndvi(scenes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute the mean ``ndvi`` per tile and pixel over all clear vegetation and soil observations."""
    totals = partial_ndvi_totals(scenes, blocks, ["tile_id"]).groupBy(
        "tile_id", *POSITION
    )
    return totals.agg(F.expr("sum(ndvi_sum) / sum(n_observations) AS ndvi"))


def select_clearest_per_day(scenes: DataFrame) -> DataFrame:
    """Deduplicate to one scene per tile and day, so a reprocessed acquisition is not counted twice."""
    best_scene = F.min_by(F.struct("*"), scene_rank_key("product_name"))
    by_tile_day = scenes.groupBy("tile_id", F.to_date("acquisition_time"))
    return repartition_across_cores(
        by_tile_day.agg(best_scene.alias("best")).select("best.*")
    )


def composite_patches(
    scenes: DataFrame, blocks: DataFrame, settings: PatchSettings
) -> DataFrame:
    """Build quarterly composite patches clamped to [0, 1], dropping those with too many missing pixels.

    With one scene per day, a patch has at most as many partial aggregates as the quarter has days.
    """
    daily_scenes = select_clearest_per_day(scenes).withColumn(
        "quarter_start", F.trunc("acquisition_time", "quarter")
    )
    totals = partial_totals(
        daily_scenes, blocks, TILE_QUARTER, _clear_reflectance(), settings.size
    )
    band_fields = ", ".join(f"{column} array<float>" for column in band_columns())
    schema = f"tile_id string, quarter_start date, row0 int, col0 int, n_missing bigint, {band_fields}"
    return (
        map_groups(
            totals,
            _PATCH_CORNER,
            partial(_mean_patches, n_pixels=settings.n_pixels),
            schema,
        )
        .where(F.col("n_missing") <= settings.pixels_within(settings.max_invalid))
        .selectExpr(
            "tile_id",
            "quarter_start",
            f"int(row0 DIV {settings.size}) AS patch_row",
            f"int(col0 DIV {settings.size}) AS patch_col",
            "int(n_missing) AS n_missing",
            *band_columns(),
        )
    )


def _clear_reflectance() -> PixelMeasure:
    def compute(images: ImageBatch) -> ImageBatch:
        clear_mask = imaging.is_clear(images)
        return images.select(
            n=clear_mask,
            **{name: np.where(clear_mask, b, 0) for name, b in images.bands.items()},
        )

    sum_fields = ", ".join(f"{column} array<double>" for column in band_columns())
    return PixelMeasure(compute, f"n array<bigint>, {sum_fields}")


def _mean_patches(
    totals: pa.RecordBatch, starts: np.ndarray, n_pixels: int
) -> pa.RecordBatch:
    def sum_by_patch(column: str) -> np.ndarray:
        return np.add.reduceat(
            column_to_numpy(totals[column].flatten()).reshape(-1, n_pixels), starts
        )

    counts = sum_by_patch("n")
    patches = totals.select(_PATCH_CORNER).take(starts)
    patches = patches.append_column("n_missing", pa.array((counts == 0).sum(axis=1)))
    for column in band_columns():
        means = np.float32(
            np.clip(sum_by_patch(column) / np.where(counts > 0, counts, np.nan), 0, 1)
        )
        patches = patches.append_column(
            column, to_list_array(means.ravel(), np.full(len(starts), n_pixels))
        )
    return patches
