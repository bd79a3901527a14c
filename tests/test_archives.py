"""Tests for archives in the provider and plain layouts. All archives are synthetic."""

import io
import json
import zipfile

import numpy as np
import pytest

from scenelake import cli
from scenelake.jobs.archive_preparation import (
    get_archive_raster_table,
    prepare_archives,
)
from scenelake.jobs.unpacking import (
    UNREADABLE_ARCHIVES_TABLE,
    add_missing_bands,
    unpack_ingested,
)
from scenelake.kernels.cutting import CropSpec
from scenelake.operators.blocks import prefilter_blocks
from scenelake.operators.cutting import cut_scenes, cut_windows
from scenelake.operators.headers import get_valid_scenes
from scenelake.operators.pixels import POSITION, pixels
from scenelake.operators.resampling import upsample_bilinear
from scenelake.operators.windows import padded_squares
from scenelake.settings import RasterSettings
from scenelake.sources.archives import UnpackSettings, unpack_archives
from scenelake.sources.lake import BAND_BLOCKS, INGESTION_LOG, SCENE_HEADERS, Lake
from tests.compare import assert_rows, physical_plan, collect_dicts
from tests.rows import SyntheticImagery, make_df, make_log_row, table

SIDE_M = 1320
BAND_RESOLUTION_M = {
    "B02": 10,
    "B04": 10,
    "B08": 10,
    "B8A": 20,
    "B11": 20,
    "B12": 20,
    "SCL": 20,
}
PRODUCT_XML = """<?xml version="1.0" encoding="UTF-8" standalone="no"?>
<n1:Level-2A_User_Product xmlns:n1="urn:example:product" xmlns:xsi="urn:example:xsi" xsi:schemaLocation="a b">
  <n1:General_Info>
    <Product_Info><PRODUCT_TYPE>S2MSI2A</PRODUCT_TYPE><PROCESSING_BASELINE>05.09</PROCESSING_BASELINE></Product_Info>
    <Product_Image_Characteristics>
      <Special_Values>
        <SPECIAL_VALUE_TEXT>NODATA</SPECIAL_VALUE_TEXT><SPECIAL_VALUE_INDEX>0</SPECIAL_VALUE_INDEX>
      </Special_Values>
      <QUANTIFICATION_VALUES_LIST>
        <BOA_QUANTIFICATION_VALUE unit="none">10000</BOA_QUANTIFICATION_VALUE>
        <AOT_QUANTIFICATION_VALUE unit="none">1000.0</AOT_QUANTIFICATION_VALUE>
      </QUANTIFICATION_VALUES_LIST>
      <BOA_ADD_OFFSET_VALUES_LIST>
        <BOA_ADD_OFFSET band_id="1">-1001</BOA_ADD_OFFSET><BOA_ADD_OFFSET band_id="8">-1008</BOA_ADD_OFFSET>
      </BOA_ADD_OFFSET_VALUES_LIST>
    </Product_Image_Characteristics>
  </n1:General_Info>
</n1:Level-2A_User_Product>"""
TILE_XML = """<t:Level-2A_Tile_ID xmlns:t="urn:example:tile"><t:Geometric_Info><Tile_Geocoding metadataLevel="Brief">
  <HORIZONTAL_CS_NAME>WGS84 / UTM zone 32N</HORIZONTAL_CS_NAME><HORIZONTAL_CS_CODE>EPSG:32632</HORIZONTAL_CS_CODE>
  <Size resolution="10"><NROWS>132</NROWS><NCOLS>132</NCOLS></Size>
  <Size resolution="20"><NROWS>66</NROWS><NCOLS>66</NCOLS></Size>
  <Geoposition resolution="10"><ULX>600000</ULX><ULY>5200020</ULY><XDIM>10</XDIM><YDIM>-10</YDIM></Geoposition>
  <Geoposition resolution="20"><ULX>600000</ULX><ULY>5200020</ULY><XDIM>20</XDIM><YDIM>-20</YDIM></Geoposition>
</Tile_Geocoding></t:Geometric_Info></t:Level-2A_Tile_ID>"""


def make_band_image(band, resolution_m):
    rng = np.random.default_rng([*band.encode(), resolution_m])
    return rng.integers(
        0, 12 if band == "SCL" else 3000, (SIDE_M // resolution_m,) * 2, np.uint16
    )


def make_zip(text_files, images):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in text_files.items():
            archive.writestr(f"a.SAFE/{name}", text)
        for name, image in images.items():
            with archive.open(f"a.SAFE/{name}", "w") as member:
                np.save(member, image)
    return buffer.getvalue()


def make_provider_archive(product_xml=PRODUCT_XML, tile_xml=TILE_XML, without=None):
    images = {
        f"GRANULE/L2A_T32TPT/IMG_DATA/R{res_m}m/T32TPT_20220315T101021_{band}_{res_m}m.npy": make_band_image(
            band, res_m
        )
        for band, native_res_m in BAND_RESOLUTION_M.items()
        for res_m in (native_res_m, 60)
        if band != without
    }
    return make_zip(
        {"MTD_MSIL2A.xml": product_xml, "GRANULE/L2A_T32TPT/MTD_TL.xml": tile_xml},
        images,
    )


def store_and_log(lake, archives):
    """Log each product as ingested and store its archive, unless the archive is None."""
    rows = []
    for name, content in archives.items():
        folder = f"T32TPT/2022_03_15/{name}"
        if content is not None:
            lake.archives.write_bytes(f"{folder}/{name}.zip", content)
        log_fields = {
            "tile_id": "T32TPT",
            "acquisition_date": "2022_03_15",
            "storage_path": lake.archives.uri(folder),
        }
        rows.append(make_log_row(name, **log_fields))
    lake.append(INGESTION_LOG, table(lake.spark, INGESTION_LOG, rows))


def test_prepares_selected_bands_from_provider_layout(lake):
    archives = {
        "good": make_provider_archive(),
        "cut": make_provider_archive()[:500],
        "no_band": make_provider_archive(without="B8A"),
        "askew": make_provider_archive(
            tile_xml=TILE_XML.replace("<NROWS>66", "<NROWS>60")
        ),
        "broken": make_provider_archive(product_xml=PRODUCT_XML[:-200]),
    }
    for name, content in archives.items():
        lake.archives.write_bytes(f"{name}.zip", content)
    settings = RasterSettings(("B02", "B8A", "B12"))
    for _ in "12":
        report = prepare_archives(lake, lake.archives, settings)
    reasons = [
        None,
        "bad_archive: BadZipFile",
        "bad_grids: missing_band",
        "bad_grids: extent",
    ]
    reasons.append("bad_metadata: no readable quantification")
    outcomes = report.selectExpr("zip_path", "substring_index(error_message, ':', 2)")
    assert_rows(
        outcomes, [(f"{name}.zip", reason) for name, reason in zip(archives, reasons)]
    )

    def make_expected_corner(band, offset):
        raw = (
            make_band_image(band, BAND_RESOLUTION_M[band])
            .repeat(BAND_RESOLUTION_M[band] // 10, 0)
            .repeat(BAND_RESOLUTION_M[band] // 10, 1)[96:, 96:]
        )
        return (
            raw
            if band == "SCL"
            else np.where(raw == 0, np.nan, (raw.astype(int) + offset) / 10000)
        )

    stored = (
        get_archive_raster_table(lake, settings).read().where("row0 = 96 AND col0 = 96")
    )
    images = (
        make_expected_corner("B02", -1001),
        make_expected_corner("B8A", -1008),
        make_expected_corner("B12", 0),
        make_expected_corner("SCL", 0),
    )
    columns = "zip_path", "epsg", "origin_y", "b02", "b8a", "b12", "scl"
    assert_rows(
        stored.select(*columns),
        [("good.zip", 32632, 5200020.0, *images)],
        tolerance=1e-6,
    )


def test_missing_zip_or_image_fails_only_affected_product(lake):
    header = SyntheticImagery().add("listed", 132, 132).headers[0]
    grids = [grid for grid in header["grids"] if grid["band"] != "B11"]
    images = {
        f"IMG_DATA/{g['band']}_{g['resolution_m']}m.npy": make_band_image(
            g["band"], g["resolution_m"]
        )
        for g in grids
    }
    no_b11 = make_zip(
        {
            "MTD_MSIL2A.xml": header["metadata_xml"],
            "grids.json": json.dumps(header["grids"]),
        },
        images,
    )
    store_and_log(
        lake, {"good": make_provider_archive(), "lost": None, "no_b11": no_b11}
    )

    unpack_ingested(lake, UnpackSettings(("B02", "B04", "B08", "B11", "B12")))
    assert_rows(
        lake.read(UNREADABLE_ARCHIVES_TABLE).select("product_name"), [("lost",)]
    )
    assert_rows(
        get_valid_scenes(lake.read(SCENE_HEADERS)).select("product_name", "baseline"),
        [("good", "05.09")],
    )
    assert lake.read(BAND_BLOCKS).where("band = 'B02'").count() == 36


def test_add_missing_bands_backfills_available_bands_idempotently(lake):
    archives = {
        "good": make_provider_archive(),
        "no_b02": make_provider_archive(without="B02"),
        "rotten": make_provider_archive(),
    }
    backfill_settings = UnpackSettings(("B02", "B04"))
    assert add_missing_bands(lake, backfill_settings) == 0
    store_and_log(lake, archives)
    unpack_ingested(lake)
    lake.archives.write_bytes("T32TPT/2022_03_15/rotten/rotten.zip", b"no zip")

    assert [add_missing_bands(lake, backfill_settings) for _ in "12"] == [1, 0]
    assert_rows(
        get_valid_scenes(lake.read(SCENE_HEADERS), backfill_settings.bands).select(
            "product_name"
        ),
        [("good",)],
    )
    assert get_valid_scenes(lake.read(SCENE_HEADERS)).count() == 3
    blocks = lake.read(BAND_BLOCKS)
    assert_rows(
        blocks.groupBy("product_name").count(),
        [("good", 216), ("no_b02", 180), ("rotten", 180)],
    )
    corner_block = blocks.where("band = 'B02' AND row0 = 0 AND col0 = 0").first()
    assert corner_block.pixels == make_band_image("B02", 10)[:24, :24].ravel().tolist()


def test_unpack_command_backfills_bands_with_reopen_flag(lake):
    store_and_log(lake, {"good": make_provider_archive()})
    unpack_ingested(lake)
    cli.main(
        [
            "unpack",
            "--root",
            lake.root,
            "--schema",
            lake.schema,
            "--bands",
            "B02",
            "--reopen",
        ]
    )
    assert lake.read(BAND_BLOCKS).where("band = 'B02'").count() == 36
    assert lake.read(SCENE_HEADERS).count() == 1


def test_larger_blocks_give_the_same_rasters_and_partitions_are_pruned(
    spark, lake, session_conf
):
    results = []
    for block_m, n_blocks in ((240, 180), (1200, 20)):
        isolated_lake = Lake(
            spark, f"{lake.schema}_{block_m}", f"{lake.root}/{block_m}"
        )
        store_and_log(isolated_lake, {"scene": make_provider_archive()})
        unpack_ingested(isolated_lake, UnpackSettings(block_m=block_m))
        scenes = get_valid_scenes(isolated_lake.read(SCENE_HEADERS))
        blocks = prefilter_blocks(scenes, isolated_lake.read(BAND_BLOCKS))
        assert blocks.count() == n_blocks
        overlapping = cut_windows(
            padded_squares(scenes, 50, stride=37), blocks, CropSpec(50)
        )
        upsampled = pixels(upsample_bilinear(scenes, blocks), ["reflectance"]).select(
            "band", *POSITION, "reflectance"
        )
        results.append(
            [cut_scenes(scenes, blocks, CropSpec(32)), overlapping, upsampled]
        )
    for small_block_df, large_block_df in zip(*results):
        assert_rows(large_block_df, collect_dicts(small_block_df))

    session_conf({"spark.sql.maxMetadataStringLength": 1000})
    partition_filters = (
        physical_plan(blocks).partition("PartitionFilters: [")[2].partition("]")[0]
    )
    assert "T32TPT" in partition_filters and "2022-03" in partition_filters
    with pytest.raises(ValueError):
        unpack_ingested(isolated_lake)


def test_task_count_scales_with_archives_and_header_scan_skips_pixels(spark, lake):
    n_archives = 3 * spark.sparkContext.defaultParallelism
    rows = [{"zip_path": f"{i}.zip", "size_bytes": 2**30} for i in range(n_archives)]
    unpacked = unpack_archives(
        make_df(spark, "zip_path string, size_bytes bigint", rows).coalesce(1),
        lake.archives,
    )
    assert (
        unpacked.unreadable.count()
        == len(unpacked.unreadable.inputFiles())
        == n_archives
    )
    assert "pixels" not in physical_plan(
        unpacked.headers
    ) and "= header" in physical_plan(unpacked.headers)


def test_block_file_count_scales_with_partitions_not_archives(spark, lake):
    n_tasks = spark.sparkContext.defaultParallelism
    content = make_provider_archive()
    rows = []
    tile_dates = [
        (tile, day)
        for tile in ("T32TPT", "T32TQT", "T33TUM")
        for day in ("2022_03_15", "2022_04_15")
    ]
    for i, (tile, day) in enumerate(tile_dates * n_tasks):
        folder = f"{tile}/{day}/scene{i}"
        lake.archives.write_bytes(f"{folder}/scene{i}.zip", content)
        log_fields = {
            "tile_id": tile,
            "acquisition_date": day,
            "storage_path": lake.archives.uri(folder),
        }
        rows.append(
            make_log_row(f"scene{i}", file_size_bytes=len(content), **log_fields)
        )
    lake.append(INGESTION_LOG, table(spark, INGESTION_LOG, rows))

    unpack_ingested(lake)
    blocks = lake.read(BAND_BLOCKS)
    assert_rows(
        blocks.groupBy("tile_id", "year_month").count().select("count"),
        [(180 * n_tasks,)] * len(tile_dates),
    )
    assert len(blocks.inputFiles()) < len(tile_dates) + n_tasks
