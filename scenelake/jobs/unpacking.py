"""Unpack stored archives into the header and block tables that raster jobs read."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.names import FOLDER_DATE_FORMAT, product_name
from scenelake.functions.spectral import PIXEL_M
from scenelake.operators.blocks import block_side
from scenelake.operators.downloads import filter_successful
from scenelake.scaling import bloom_prefilter, stage_as_parquet
from scenelake.sources.archives import UnpackedArchives, UnpackSettings, unpack_archives
from scenelake.sources.lake import (
    BAND_BLOCKS,
    INGESTION_LOG,
    SCENE_CATALOG,
    SCENE_HEADERS,
    Lake,
)

UNREADABLE_ARCHIVES_TABLE = "unreadable_archives"
BLOCK_PARTITION_COLUMNS = ["tile_id", "year_month"]

logger = logging.getLogger(__name__)


def unpack_ingested(lake: Lake, settings: UnpackSettings = UnpackSettings()) -> None:
    """Append the headers and blocks of all unprocessed archives in the lake's store.

    Corrupt and missing archives are recorded in ``UNREADABLE_ARCHIVES_TABLE``. Blocks are written before
    headers, so a failure in between only causes duplicate blocks, which are deduplicated downstream.
    Blocks are partitioned by tile and month, and sorted by band and product within each file.
    """
    _check_block_size(lake, settings)
    pending_archives = filter_successful(lake.read(INGESTION_LOG))
    for table in filter(lake.exists, (SCENE_HEADERS, UNREADABLE_ARCHIVES_TABLE)):
        pending_archives = pending_archives.join(
            lake.read(table), "product_name", "left_anti"
        )
    unpacked = unpack_logged_archives(lake, pending_archives, settings)
    _append_blocks(lake, unpacked.blocks)
    lake.append(SCENE_HEADERS, unpacked.headers)
    lake.append(UNREADABLE_ARCHIVES_TABLE, unpacked.unreadable)


def add_missing_bands(lake: Lake, settings: UnpackSettings) -> int:
    """Backfill missing bands from previously unpacked archives and return the number of products updated.

    Existing blocks are not modified. The header table is replaced last, so an earlier failure only causes
    duplicate blocks. A product's header is unchanged if its archive lacks the band or is no longer readable.
    """
    _check_block_size(lake, settings)
    headers = stage_as_parquet(lake.read(SCENE_HEADERS))
    incomplete_headers = headers.where(
        F.size(F.array_except(F.lit(list(settings.bands)), "grids.band")) > 0
    )
    unpacked = unpack_logged_archives(
        lake,
        filter_successful(lake.read(INGESTION_LOG)).join(
            incomplete_headers, "product_name", "semi"
        ),
        settings,
    )
    if n_unreadable := unpacked.unreadable.count():
        logger.warning(
            "%d archives that were unpacked before cannot be read any more",
            n_unreadable,
        )

    join_keys = ["product_name", "band"]
    unpacked_grids, existing_grids = (
        df.selectExpr("product_name", "inline(grids)")
        for df in (unpacked.headers, incomplete_headers)
    )
    new_grids = stage_as_parquet(
        unpacked_grids.join(existing_grids, join_keys, "left_anti").distinct()
    )
    new_grids_by_product = new_grids.groupBy("product_name").agg(
        F.collect_list(F.struct(*new_grids.columns[1:])).alias("added")
    )
    if n_products := new_grids_by_product.count():
        _append_blocks(lake, bloom_prefilter(unpacked.blocks, new_grids, join_keys))
        merged_grids = F.coalesce(F.concat("grids", F.sort_array("added")), "grids")
        updated_headers = headers.join(
            new_grids_by_product, "product_name", "left"
        ).withColumn("grids", merged_grids)
        lake.replace(
            SCENE_HEADERS, stage_as_parquet(updated_headers.select(headers.columns))
        )
    return n_products


def unpack_logged_archives(
    lake: Lake, log_entries: DataFrame, settings: UnpackSettings = UnpackSettings()
) -> UnpackedArchives:
    """Unpack the archives of successful ``log_entries``, skipping those outside the lake's store with a warning.

    Product names come from the log, not from the folder inside the archive. Acquisition time and cloud cover
    come from the scene catalog. The time falls back to the log's date if it is null or in a different month.
    """
    root = lake.archives.uri("")
    zip_path = F.expr(
        f"concat(substr(storage_path, {len(root) + 1}), '/', product_name, '.zip')"
    )
    in_store = F.coalesce(F.col("storage_path").startswith(root), F.lit(False))
    if (
        n_external := log_entries.groupBy("product_name")
        .agg(F.bool_or(in_store).alias("here"))
        .where("NOT here")
        .count()
    ):
        logger.warning(
            "%d ingested products are not unpacked, as the log places them outside %s",
            n_external,
            root,
        )
    manifest = (
        log_entries.where(in_store)
        .groupBy("product_name", "tile_id")
        .agg(
            F.max(zip_path).alias("zip_path"),
            F.max("file_size_bytes").alias("size_bytes"),
            F.to_timestamp(F.max("acquisition_date"), FOLDER_DATE_FORMAT).alias("day"),
        )
    )
    catalog_metadata = (
        lake.read(SCENE_CATALOG)
        .groupBy(product_name())
        .agg(
            F.min("acquisition_time").alias("time"),
            F.min("cloud_cover").alias("cloud_cover"),
        )
    )
    unpacked = unpack_archives(manifest, lake.archives, settings)
    name_columns = {"product_name": F.regexp_extract("zip_path", "([^/]*)[.]zip$", 1)}
    metadata_columns = {
        "tile_id": F.expr("split_part(zip_path, '/', 1)"),
        "year_month": F.expr(
            "replace(left(split_part(zip_path, '/', 2), 7), '_', '-')"
        ),
        "decoded_at": F.current_timestamp(),
    }
    return UnpackedArchives(
        headers=manifest.join(unpacked.headers.drop("product_name"), "zip_path")
        .join(catalog_metadata, "product_name", "left")
        .selectExpr(
            "product_name",
            "tile_id",
            "IF(trunc(time, 'month') = trunc(day, 'month'), time, day) AS acquisition_time",
            "cloud_cover",
            "metadata_xml",
            "coalesce(grids, array()) AS grids",
        ),
        blocks=unpacked.blocks.withColumns(name_columns | metadata_columns).drop(
            "zip_path"
        ),
        unreadable=unpacked.unreadable.withColumns(name_columns),
    )


def _check_block_size(lake: Lake, settings: UnpackSettings) -> None:
    if (
        lake.exists(BAND_BLOCKS)
        and (existing_block_m := block_side(lake.read(BAND_BLOCKS)) * PIXEL_M)
        != settings.block_m
    ):
        raise ValueError(f"The lake's blocks are {existing_block_m} m a side")


def _append_blocks(lake: Lake, blocks: DataFrame) -> None:
    lake.append(
        BAND_BLOCKS,
        blocks.sortWithinPartitions(*BLOCK_PARTITION_COLUMNS, "band", "product_name"),
        BLOCK_PARTITION_COLUMNS,
    )
