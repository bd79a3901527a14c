"""Raster preparation: crop each pending scene to its AOI, store it and log its quality metrics."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake import schemas
from scenelake.functions.spectral import PIXEL_M, SCL, band_columns
from scenelake.functions.values import hash_bucket
from scenelake.kernels import imaging
from scenelake.kernels.arrays import column_to_numpy
from scenelake.kernels.cutting import CropSpec
from scenelake.kernels.imaging import ImageBatch
from scenelake.operators.aois import filter_by_aoi, usable_aois
from scenelake.operators.blocks import prefilter_blocks, malformed_products
from scenelake.operators.cells import BOX
from scenelake.operators.cutting import cut_windows
from scenelake.operators.headers import get_valid_scenes
from scenelake.operators.progress import PRODUCT_AOI_KEY, pending_preparation
from scenelake.operators.windows import FITS_RASTER, WINDOW, aoi_windows, split_windows
from scenelake.scaling import (
    checkpointed,
    split_into_batches,
    repartition_across_cores,
    union_all,
)
from scenelake.schemas import FAILED_PERMANENT, SUCCESS
from scenelake.settings import RasterSettings
from scenelake.sources.lake import INGESTION_LOG, SCENE_CATALOG, SCENE_QA, Lake
from scenelake.sources.versioned import VersionedTable

# Side length of the chunks a window is stored in, in pixels at the target resolution.
CHUNK_SIZE = 48

# QA error messages use the format "<reason>: <explanation>".
_ERROR_MESSAGE_EXPR = f"""CASE
    WHEN NOT usable THEN 'bad_aoi: the area is unknown or has no proper box or dates'
    WHEN epsg IS NULL THEN 'bad_product: no header, unreadable metadata or grids that disagree'
    WHEN NOT ({FITS_RASTER}) THEN 'outside_raster: the window of the area leaves the scene' END"""
_MALFORMED_BLOCK_MESSAGE = "bad_product: a block does not have the shape that it states"
_MASK_COLUMN = "mask_scl_in_raster"
_QA_KEY = [*PRODUCT_AOI_KEY, "config_hash"]


def get_prepared_raster_table(
    lake: Lake, settings: RasterSettings = RasterSettings()
) -> VersionedTable:
    """Return the table of raster chunks for the given settings, with coordinates in target-resolution pixels."""
    return lake.dataset(f"rasters/{settings.config_hash}", key=PRODUCT_AOI_KEY)


def normalize_mask_variants(
    settings: RasterSettings | Sequence[RasterSettings],
) -> list[RasterSettings]:
    """Return the settings as a deduplicated list, validating that they differ only in masking."""
    variants = (
        [settings]
        if isinstance(settings, RasterSettings)
        else list(dict.fromkeys(settings))
    )
    if len({replace(variant, mask_scl_in_raster=False) for variant in variants}) != 1:
        raise ValueError(
            f"Give one set of settings, or several that differ only in {_MASK_COLUMN}"
        )
    return variants


def prepare_scenes(
    lake: Lake,
    aois: DataFrame,
    headers: DataFrame,
    blocks: DataFrame,
    settings: RasterSettings = RasterSettings(),
    aoi_id: str | None = None,
    batches: int = 1,
) -> DataFrame:
    """Prepare all pending product-AOI pairs, or only those for ``aoi_id``, and return their QA rows.

    A pair that cannot be prepared is logged as failed and stays pending. Results are committed in
    ``batches`` steps, each of which scans ``blocks``. To resume an interrupted job, rerun it: pairs
    without a logged success are reprocessed and their previous output is overwritten.
    """
    qa_batches = []
    for qa_rows in prepare_in_batches(
        lake, aois, headers, blocks, settings, aoi_id, batches
    ):
        lake.append(SCENE_QA, qa_rows)
        qa_batches.append(qa_rows)
    return union_all(lake.spark, qa_batches, schemas.SCENE_QA)


def prepare_in_batches(
    lake: Lake,
    aois: DataFrame,
    headers: DataFrame,
    blocks: DataFrame,
    settings: RasterSettings | Sequence[RasterSettings] = RasterSettings(),
    aoi_id: str | None = None,
    batches: int = 1,
) -> Iterator[DataFrame]:
    """Store rasters in batches, yielding each batch's QA rows for the caller to append.

    Masked and unmasked ``settings`` passed together share all input scans. Each variant has its own
    pending pairs, output table and QA rows.
    """
    variants = normalize_mask_variants(settings)
    shared_settings = variants[0]
    catalog = filter_by_aoi(lake.read(SCENE_CATALOG), aoi_id)
    pending = pending_preparation(
        catalog, lake.read(INGESTION_LOG), lake.read(SCENE_QA), variants
    )
    pairs = (
        pending.select(*_QA_KEY, _MASK_COLUMN)
        .join(usable_aois(aois).select("aoi_id", *BOX), "aoi_id", "left")
        .join(get_valid_scenes(headers, shared_settings.bands), "product_name", "left")
        .selectExpr("*", "west IS NOT NULL AS usable")
    )
    windows = aoi_windows(
        repartition_across_cores(pairs), shared_settings.target_resolution_m
    ).selectExpr("*", f"{_ERROR_MESSAGE_EXPR} AS error_message")
    tables = {variant: get_prepared_raster_table(lake, variant) for variant in variants}
    window_batches = split_into_batches(windows, hash_bucket(batches, "product_name"))
    if not window_batches and not all(table.version for table in tables.values()):
        window_batches = [
            windows.limit(0)
        ]  # An empty batch still creates the output tables.
    for batch in window_batches:
        batch_blocks = prefilter_blocks(batch.where("error_message IS NULL"), blocks)
        malformed = malformed_products(
            batch_blocks, (*shared_settings.bands, SCL)
        ).withColumn("damage", F.lit(_MALFORMED_BLOCK_MESSAGE))
        flagged = batch.join(malformed, "product_name", "left")
        validated = checkpointed(
            flagged.withColumn("error_message", F.coalesce("error_message", "damage"))
        )
        chunks = build_raster_chunks(
            validated.where("error_message IS NULL"),
            batch_blocks,
            shared_settings,
            ["aoi_id"],
            _MASK_COLUMN,
        )
        if len(tables) > 1:
            chunks = checkpointed(chunks)
        changes = []
        for variant, table in tables.items():
            table.upsert(
                chunks.where(F.col(_MASK_COLUMN) == variant.mask_scl_in_raster).drop(
                    _MASK_COLUMN
                )
            )
            changes.append(
                table.read_change().withColumn(
                    "config_hash", F.lit(variant.config_hash)
                )
            )
        metrics = _compute_quality_metrics(
            reduce(DataFrame.union, changes), shared_settings
        )
        yield checkpointed(
            _build_qa_rows(validated.join(metrics, _QA_KEY, "left"), shared_settings)
        )


def build_raster_chunks(
    windows: DataFrame,
    blocks: DataFrame,
    settings: RasterSettings,
    extra_keys: Sequence[str] = (),
    mask_column: str | None = None,
) -> DataFrame:
    """Split windows into reflectance and SCL chunks, with coordinates in target-resolution pixels.

    Each chunk includes ``n_clear`` and per-band ``clear_sums``, so quality metrics need not read pixel data.
    ``mask_column`` names a per-window masking flag that overrides ``settings`` and is included in the output.
    """
    downsample_factor = settings.target_resolution_m // PIXEL_M

    def postprocess(images: ImageBatch) -> ImageBatch:
        if mask_column:
            should_mask = column_to_numpy(images.windows[mask_column])
        else:
            should_mask = np.full(len(images.windows), settings.mask_scl_in_raster)
        images = imaging.coarsened(
            imaging.masked(images, only=should_mask) if should_mask.any() else images,
            downsample_factor,
        )
        clear_mask = imaging.is_clear(images)
        band_sums = [
            band.sum(axis=(1, 2), where=clear_mask, dtype=np.float64)
            for band in images.bands.values()
        ]
        return images.with_columns(
            n_clear=imaging.total(clear_mask), clear_sums=np.column_stack(band_sums)
        )

    base_spec = CropSpec(CHUNK_SIZE * downsample_factor, (*settings.bands, SCL))
    crop_spec = CropSpec(
        base_spec.size,
        base_spec.layers,
        then=postprocess,
        returns=f"{base_spec.ddl}, n_clear bigint, clear_sums array<double>",
    )
    georeference_columns = ["epsg", "origin_x", "origin_y"]
    passthrough_columns = (
        [*georeference_columns, mask_column] if mask_column else georeference_columns
    )
    return cut_windows(
        split_windows(windows, crop_spec.size),
        blocks,
        crop_spec,
        extra_keys,
        passthrough_columns,
    ).selectExpr(
        "product_name",
        *extra_keys,
        *passthrough_columns,
        f"{settings.target_resolution_m} AS resolution_m",
        *_window_in_target_pixels(settings),
        *band_columns(settings.bands),
        "scl",
        "n_clear",
        "clear_sums",
    )


def applied_offsets(settings: RasterSettings) -> str:
    """Return a SQL expression that maps each band to its offset for a valid scene."""
    entries = ", ".join(f"'{band}', {band.lower()}_offset" for band in settings.bands)
    return f"map({entries})"


def _compute_quality_metrics(chunks: DataFrame, settings: RasterSettings) -> DataFrame:
    mean_entries = ", ".join(
        f"'{band}', try_divide(sum(clear_sums[{index}]), sum(n_clear))"
        for index, band in enumerate(settings.bands)
    )
    return chunks.groupBy(_QA_KEY).agg(
        F.expr("sum(n_clear) / sum(height * width) AS valid_fraction"),
        F.expr(f"map({mean_entries}) AS band_means"),
    )


def _build_qa_rows(
    windows_with_metrics: DataFrame, settings: RasterSettings
) -> DataFrame:
    def null_on_error(expr: str) -> str:
        return f"IF(error_message IS NULL, {expr}, NULL)"

    window_expr = f"struct({', '.join(_window_in_target_pixels(settings))})"
    return windows_with_metrics.selectExpr(
        *_QA_KEY,
        f"IF(error_message IS NULL, '{SUCCESS}', '{FAILED_PERMANENT}') AS status",
        "error_message",
        f"{null_on_error(window_expr)} AS pixel_window",
        f"{null_on_error(str(settings.target_resolution_m))} AS resolution_m",
        f"{null_on_error(applied_offsets(settings))} AS offsets",
        f"{null_on_error('baseline')} AS baseline",
        "valid_fraction",
        "1 - valid_fraction AS invalid_fraction",
        "band_means",
        "current_timestamp() AS processed_at",
    )


def _window_in_target_pixels(settings: RasterSettings) -> list[str]:
    downsample_factor = settings.target_resolution_m // PIXEL_M
    return [f"int({column} DIV {downsample_factor}) AS {column}" for column in WINDOW]
