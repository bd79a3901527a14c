"""Plans for converting archives and raw blocks to reflectance rasters."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.functions.spectral import BANDS
from scenelake.jobs import ingestion, preparation, unpacking, window_export
from scenelake.operators import crops, headers, mosaic, rasters, resampling
from scenelake.operators.downloads import filter_successful
from scenelake.operators.pixels import pixels
from scenelake.operators.progress import PRODUCT_AOI_KEY
from scenelake.operators.windows import aoi_windows
from scenelake.plans.inputs import (
    MIRROR_SETTINGS,
    PRODUCT_ID_FROM_PATH_EXPR,
    stage_archives,
    imagery,
    load_imagery_by_aoi,
    create_indexed_lake,
    mirror,
)
from scenelake.scaling import checkpointed
from scenelake.session import new_scratch_path
from scenelake.settings import RasterSettings
from scenelake.sources import geotiff
from scenelake.sources.archives import unpack_archives
from scenelake.sources.files import FileStore
from scenelake.sources.lake import BAND_BLOCKS, INGESTION_LOG, SCENE_HEADERS, SCENE_QA
from scenelake.sources.snapshot import load

logger = logging.getLogger(__name__)


def read_band_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the highest-resolution image of each required band from every archive as georeferenced blocks."""
    store, manifest = stage_archives(spark, data_dir)
    unpacked = unpack_archives(manifest, store)
    n_unreadable, sample_error = unpacked.unreadable.selectExpr(
        "count(*)", "min(struct(*))"
    ).first()
    if n_unreadable:
        logger.warning(
            "%d archives are unreadable, such as %s: %s", n_unreadable, *sample_error
        )
    return unpacked.georeferenced_blocks().selectExpr(
        PRODUCT_ID_FROM_PATH_EXPR,
        "product_name",
        "band",
        "resolution_m",
        "epsg",
        "origin_x",
        "origin_y",
        "row0",
        "col0",
        "height",
        "width",
        "pixels",
    )


def unpack_ingested_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending scenes, unpack them into lake tables and return band and pixel counts per product."""
    lake = create_indexed_lake(spark, data_dir, INGESTION_LOG)
    ingestion.ingest_pending(lake, mirror(spark, data_dir), MIRROR_SETTINGS)
    unpacking.unpack_ingested(lake)

    readable_products = lake.read(SCENE_HEADERS).selectExpr(
        "product_name", "true AS readable"
    )
    unreadable_products = lake.read(unpacking.UNREADABLE_ARCHIVES_TABLE).selectExpr(
        "product_name", "false AS readable"
    )
    block_stats = (
        lake.read(BAND_BLOCKS)
        .groupBy("product_name")
        .agg(
            F.count_distinct("band").alias("n_bands"),
            F.expr("sum(height * width) AS n_values"),
        )
    )
    return (
        readable_products.union(unreadable_products)
        .join(block_stats, "product_name", "left")
        .fillna(0)
    )


def product_radiometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each product's quantification value, offsets, special values and baseline from its XML metadata."""
    return headers.band_radiometry(load(spark, data_dir, "scene_headers"))


def validate_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each scene's bands have a consistent CRS, origin, extent and pixel size."""
    return headers.grid_report(load(spark, data_dir, "scene_headers"))


def to_reflectance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw blocks to surface reflectance using per-product offsets."""
    blocks = load(spark, data_dir, "band_blocks")
    return rasters.reflectance_blocks(load(spark, data_dir, "scene_headers"), blocks)


def mask_scl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bands on the 10 m grid with cloud, shadow, snow and unclassified pixels masked."""
    return rasters.masked_blocks(*imagery(spark, data_dir))


def ndvi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-pixel NDVI for every scene."""
    return rasters.ndvi_blocks(*imagery(spark, data_dir))


def resample_bilinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bilinearly upsample the 20 m and 60 m bands to 10 m, without seams at block boundaries."""
    return resampling.upsample_bilinear(*imagery(spark, data_dir))


def coarsen_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample all bands to a common 60 m grid, using the mean for reflectance and the mode for classes."""
    return resampling.downsample(*imagery(spark, data_dir))


def crop_to_aoi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop each scene to its AOI windows, padding where a window extends beyond the scene bounds."""
    scene_aois, blocks = load_imagery_by_aoi(spark, data_dir)
    return crops.crop(aoi_windows(scene_aois), blocks)


def reproject_mosaic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each AOI's scenes into monthly cloud-free mosaics on a common grid."""
    return mosaic.monthly_mosaics(*load_imagery_by_aoi(spark, data_dir))


def export_geotiff_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every scene as GeoTIFF files, then read them back and summarize each file's bands."""
    store = FileStore(new_scratch_path(spark, "geotiff"))
    files = geotiff.export_geotiffs(*imagery(spark, data_dir), store)
    return geotiff.summarize_geotiffs(files, store)


def prepare_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run raster preparation with the default settings and return the QA rows that it logged."""
    lake = create_indexed_lake(spark, data_dir, INGESTION_LOG, SCENE_QA)
    return preparation.prepare_scenes(
        lake, *_preparation_inputs(spark, data_dir)
    ).selectExpr(
        *PRODUCT_AOI_KEY,
        "config_hash",
        "status",
        "substring_index(error_message, ':', 1) AS reason",
        "pixel_window.*",
        "valid_fraction",
        *(f"band_means['{band}'] AS mean_{band.lower()}" for band in BANDS),
    )


def reprepare_after_config_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: enable SCL masking, interrupt preparation midway and restart it.

    Returns stored per-band statistics and the logged success count for each newly prepared product-AOI pair.
    """
    settings = RasterSettings(mask_scl_in_raster=True)
    lake = create_indexed_lake(spark, data_dir, INGESTION_LOG, SCENE_QA)
    inputs = _preparation_inputs(spark, data_dir)
    stored_batches = list(
        preparation.prepare_in_batches(lake, *inputs, settings, batches=2)
    )
    for qa_rows in stored_batches[:-1]:
        lake.append(SCENE_QA, qa_rows)
    preparation.prepare_scenes(lake, *inputs, settings)

    successful_qa = filter_successful(lake.read(SCENE_QA)).where(
        F.col("config_hash") == settings.config_hash
    )
    band_stats_sql = ", ".join(
        f"""struct('{band}' AS band, count(*) AS n_pixels, count({band.lower()}) AS n_values,
            avg({band.lower()}) AS mean_reflectance)"""
        for band in BANDS
    )
    return (
        pixels(preparation.get_prepared_raster_table(lake, settings).read())
        .groupBy(PRODUCT_AOI_KEY)
        .agg(F.expr(f"array({band_stats_sql}) AS figures"))
        .selectExpr(*PRODUCT_AOI_KEY, "inline(figures)")
        .join(
            successful_qa.groupBy(PRODUCT_AOI_KEY).agg(
                F.count("*").alias("n_successes")
            ),
            PRODUCT_AOI_KEY,
        )
    )


def export_prepared_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and export all pending windows, unmasked and masked, then read them back and summarize each band."""
    lake = create_indexed_lake(spark, data_dir, INGESTION_LOG, SCENE_QA)
    store = FileStore(new_scratch_path(spark, "windows"))
    raster_variants = RasterSettings(), RasterSettings(mask_scl_in_raster=True)
    files = checkpointed(
        window_export.export_prepared_windows(
            lake, *_preparation_inputs(spark, data_dir), store, raster_variants
        )
    )
    return files.join(geotiff.summarize_geotiffs(files, store), "file_name").selectExpr(
        *PRODUCT_AOI_KEY,
        "config_hash",
        "band",
        "substring_index(file_name, '/', -1) AS file_name",
        "width",
        "height",
        "epsg",
        "bigint(origin_x) AS origin_x",
        "bigint(origin_y) AS origin_y",
        "pixel_size",
        "n_values",
        "mean_value",
    )


def _preparation_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        load(spark, data_dir, table)
        for table in ("aois", "scene_headers", "band_blocks")
    ]
