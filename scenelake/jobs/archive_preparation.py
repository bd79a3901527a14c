"""Prepare full scenes directly from a folder of archives, without the scene catalog or ingestion log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.spectral import SCL
from scenelake.jobs.preparation import applied_offsets, build_raster_chunks
from scenelake.operators.headers import get_valid_scenes, with_grid_check
from scenelake.operators.windows import full_raster_windows
from scenelake.scaling import checkpointed
from scenelake.schemas import FAILED_PERMANENT, SUCCESS
from scenelake.settings import RasterSettings
from scenelake.sources.archives import (
    Decoder,
    UnpackSettings,
    decode_npy,
    unpack_archives,
)
from scenelake.sources.files import FileStore
from scenelake.sources.lake import Lake
from scenelake.sources.listing import list_files
from scenelake.sources.versioned import VersionedTable

_ERROR_MESSAGE_EXPR = """CASE
    WHEN error_message IS NOT NULL THEN concat('bad_archive: ', error_message)
    WHEN problem IS NOT NULL THEN concat('bad_grids: ', problem)
    WHEN epsg IS NULL THEN 'bad_metadata: no readable quantification' END"""


def get_archive_raster_table(lake: Lake, settings: RasterSettings) -> VersionedTable:
    """Return the table of raster chunks for the given settings, keyed by source ``zip_path``."""
    return lake.dataset(f"archive_rasters/{settings.config_hash}", key=["zip_path"])


def prepare_archives(
    lake: Lake,
    folder: FileStore,
    settings: RasterSettings = RasterSettings(),
    decoder: Decoder = decode_npy,
) -> DataFrame:
    """Store the selected bands of every zip in ``folder`` as reflectance, along with the scene classification.

    Returns one row per archive with its ``status`` and either an error message or its georeference,
    per-band source ``resolutions`` and applied ``offsets``. A failed archive does not affect the
    others, and a rerun overwrites the previous output.
    """
    zip_files = list_files(lake.spark, folder).where("endswith(path, '.zip')")
    manifest = checkpointed(zip_files.selectExpr("path AS zip_path", "size_bytes"))
    unpacked = unpack_archives(
        manifest, folder, UnpackSettings(settings.bands, decoder)
    )

    # Key scenes by path, since two archives may contain products with the same name.
    path_key = {"product_name": F.col("zip_path")}
    null_columns = dict.fromkeys(
        ("tile_id", "acquisition_time", "cloud_cover"), F.lit(None)
    )
    headers = unpacked.headers.withColumns(path_key | null_columns)
    blocks = unpacked.blocks.withColumns(path_key)
    scenes = checkpointed(get_valid_scenes(headers, settings.bands))
    chunks = build_raster_chunks(full_raster_windows(scenes), blocks, settings)
    get_archive_raster_table(lake, settings).upsert(
        chunks.withColumnRenamed("product_name", "zip_path"), manifest
    )

    return (
        manifest.join(unpacked.unreadable, "zip_path", "left")
        .join(
            with_grid_check(headers, settings.bands).select("zip_path", "problem"),
            "zip_path",
            "left",
        )
        .join(scenes.withColumnRenamed("product_name", "zip_path"), "zip_path", "left")
        .selectExpr(
            "zip_path",
            f"IF(epsg IS NULL, '{FAILED_PERMANENT}', '{SUCCESS}') AS status",
            f"{_ERROR_MESSAGE_EXPR} AS error_message",
            "epsg",
            "origin_x",
            "origin_y",
            f"map_from_entries(filter(resolutions, entry -> entry.band != '{SCL}')) AS resolutions",
            f"IF(epsg IS NULL, NULL, {applied_offsets(settings)}) AS offsets",
        )
    )
