"""Export prepared AOI windows as GeoTIFF files, organised by config hash and AOI."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.jobs.preparation import (
    CHUNK_SIZE,
    normalize_mask_variants,
    prepare_in_batches,
    get_prepared_raster_table,
)
from scenelake.operators.downloads import filter_successful
from scenelake.operators.progress import PRODUCT_AOI_KEY
from scenelake.scaling import union_all
from scenelake.settings import RasterSettings
from scenelake.sources.files import FileStore
from scenelake.sources.geotiff import write_geotiffs
from scenelake.sources.lake import SCENE_QA, Lake

_FILE_STEM_EXPR = (
    "concat(config_hash, '/aoi=', url_encode(aoi_id), '/', product_name) AS stem"
)


def export_prepared_windows(
    lake: Lake,
    aois: DataFrame,
    headers: DataFrame,
    blocks: DataFrame,
    store: FileStore,
    settings: RasterSettings | Sequence[RasterSettings] = RasterSettings(),
    aoi_id: str | None = None,
    n_batches: int = 1,
) -> DataFrame:
    """Prepare pending product-AOI pairs, optionally only for ``aoi_id``, and write two files per new window.

    Returns the product, AOI, ``config_hash`` and ``file_name`` of every file written. Each batch writes its
    files before its QA rows, so rerunning after a failure exports any missing files.
    To export masked and unmasked files, pass both variants in ``settings`` so that they share input reads.
    """
    variants = normalize_mask_variants(settings)
    batch_manifests = []
    for qa_rows in prepare_in_batches(
        lake, aois, headers, blocks, variants, aoi_id, n_batches
    ):
        windows = filter_successful(qa_rows).selectExpr(
            *PRODUCT_AOI_KEY, "config_hash", "pixel_window AS whole", _FILE_STEM_EXPR
        )
        files = reduce(
            DataFrame.union,
            [_write_windows(lake, windows, store, variant) for variant in variants],
        )
        batch_manifests.append(
            windows.join(files, "stem").select(
                *PRODUCT_AOI_KEY, "config_hash", "file_name"
            )
        )
        lake.append(SCENE_QA, qa_rows)
    return union_all(
        lake.spark,
        batch_manifests,
        "product_name string, aoi_id string, config_hash string, file_name string",
    )


def _write_windows(
    lake: Lake, windows: DataFrame, store: FileStore, settings: RasterSettings
) -> DataFrame:
    """Export the windows just prepared with ``settings`` and return each file's ``stem`` and ``file_name``."""
    tiles = (
        get_prepared_raster_table(lake, settings)
        .read_change()
        .join(
            windows.where(F.col("config_hash") == settings.config_hash), PRODUCT_AOI_KEY
        )
        .selectExpr(
            "* EXCEPT (row0, col0, origin_x, origin_y)",
            "row0 - whole.row0 AS row0",
            "col0 - whole.col0 AS col0",
            "origin_x + whole.col0 * resolution_m AS origin_x",
            "origin_y - whole.row0 * resolution_m AS origin_y",
            "whole.height AS raster_height",
            "whole.width AS raster_width",
        )
    )
    return write_geotiffs(
        tiles,
        PRODUCT_AOI_KEY,
        store,
        settings.bands,
        CHUNK_SIZE,
        settings.target_resolution_m,
    )
