"""Shared settings, input loaders and scratch lake helpers for the plans."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scenelake.operators.headers import get_valid_scenes
from scenelake.operators.windows import join_scenes_to_aois
from scenelake.session import new_scratch_path
from scenelake.settings import (
    DatasetSettings,
    IngestSettings,
    PatchSettings,
    RetryPolicy,
)
from scenelake.sources.files import FileStore
from scenelake.sources.lake import CATALOG_PARTITIONS, SCENE_CATALOG, Lake
from scenelake.sources.providers import MirrorProvider
from scenelake.sources.snapshot import load
from scenelake.sources.transfer import write_files_or_raise

# A data directory holds small scene crops, so the patch size is 16 pixels instead of 256.
SMALL_PATCH_SETTINGS = PatchSettings(size=16)
STUDY_DATASET_SETTINGS = DatasetSettings(
    date(2021, 7, 1), date(2023, 6, 30), patches=SMALL_PATCH_SETTINGS
)
# Disable retry backoff: it lets a live service recover but has no effect on a mirror's responses.
MIRROR_SETTINGS = IngestSettings(retry=RetryPolicy(base_wait_seconds=0), batches=2)
PRODUCT_ID_FROM_PATH_EXPR = (
    "url_decode(regexp_extract(zip_path, '^product-(.*)[.]zip$', 1)) AS product_id"
)


def mirror(spark: SparkSession, data_dir: str, run_number: int = 1) -> MirrorProvider:
    """Create a provider that replays the responses recorded in the data directory for the given run."""
    return MirrorProvider(
        load(spark, data_dir, "odata_products"),
        load(spark, data_dir, "scene_archives"),
        load(spark, data_dir, "provider_faults"),
        url=data_dir,
        earlier_tries=(run_number - 1) * MIRROR_SETTINGS.retry.max_attempts,
    )


def create_scratch_lake(spark: SparkSession, data_dir: str, *tables: str) -> Lake:
    """Create a lake in scratch storage, seeded with copies of the given tables."""
    lake = Lake(spark, f"trial_{uuid.uuid4().hex}", new_scratch_path(spark, "lake"))
    for table in tables:
        partition_by = CATALOG_PARTITIONS if table == SCENE_CATALOG else ()
        lake.append(table, load(spark, data_dir, table), partition_by)
    return lake


def create_indexed_lake(spark: SparkSession, data_dir: str, *tables: str) -> Lake:
    """Call :func:`create_scratch_lake` and attach the scene index for read-only use, without copying it."""
    lake = create_scratch_lake(spark, data_dir, *tables)
    lake.attach(SCENE_CATALOG, load(spark, data_dir, SCENE_CATALOG))
    return lake


def stage_archives(spark: SparkSession, data_dir: str) -> tuple[FileStore, DataFrame]:
    """Write the provider's archives to scratch storage as zip files and return the store and manifest."""
    store = FileStore(new_scratch_path(spark, "archives"))
    files = load(spark, data_dir, "scene_archives").selectExpr(
        "concat('product-', url_encode(product_id), '.zip') AS zip_path", "content"
    )
    write_files_or_raise(files, store, "zip_path", "content")
    return store, files.selectExpr("zip_path", "length(content) AS size_bytes")


def imagery(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the valid scenes and all decoded blocks."""
    return get_valid_scenes(load(spark, data_dir, "scene_headers")), load(
        spark, data_dir, "band_blocks"
    )


def load_imagery_by_aoi(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the valid scenes, with one row per indexed scene-AOI pair, and all decoded blocks."""
    scenes, blocks = imagery(spark, data_dir)
    catalog = load(spark, data_dir, "scene_catalog")
    aois = load(spark, data_dir, "aois")
    return join_scenes_to_aois(scenes, catalog, aois), blocks
