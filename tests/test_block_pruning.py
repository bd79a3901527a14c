"""Tests that blocks are pruned before the single pixel shuffle, regardless of how much data is selected."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from scenelake import scaling
from scenelake.jobs.tracking import filter_dataset_scenes
from scenelake.kernels.cutting import CropSpec
from scenelake.operators import cutting
from scenelake.operators.blocks import prefilter_blocks
from scenelake.operators.cutting import cut_windows
from scenelake.operators.patches import training_patches
from scenelake.operators.windows import split_windows, full_raster_windows
from scenelake.plans.lookup import get_all_plans
from scenelake.settings import DatasetSettings, PatchSettings
from tests.compare import assert_rows, collect_dicts
from tests.rows import NOON, SyntheticImagery


@pytest.fixture
def imagery(spark, tmp_path):
    synthetic = SyntheticImagery()
    for month in range(3):
        synthetic.add(
            f"scene{month}", 48, 48, acquisition_time=NOON + timedelta(days=31 * month)
        )
    scenes, blocks = synthetic.frames(spark)
    blocks.write.parquet(str(tmp_path / "blocks"))
    return scaling.checkpointed(scenes), spark.read.parquet(str(tmp_path / "blocks"))


def operators_above_block_scan(df):
    """Return the join and shuffle operators between the block scan and the MapInArrow that crops the blocks."""

    def find_scan_path(node):
        if node.nodeName().startswith("Scan parquet"):
            return []
        child_paths = (
            find_scan_path(node.children().apply(index))
            for index in range(node.children().size())
        )
        return next(
            ([*path, node.nodeName()] for path in child_paths if path is not None), None
        )

    operators = find_scan_path(df._jdf.queryExecution().executedPlan().initialPlan())
    return [
        op
        for op in operators[: operators.index("MapInArrow")]
        if re.search("Join|Exchange", op)
    ]


def test_patches_shuffle_only_blocks_of_selected_month(imagery):
    scenes = filter_dataset_scenes(
        imagery[0], DatasetSettings(date(2022, 3, 1), date(2022, 3, 31))
    )
    blocks = prefilter_blocks(scenes, imagery[1])
    assert_rows(blocks.select("product_name").distinct(), [("scene0",)])
    patches = training_patches(scenes, blocks, PatchSettings(size=16))
    assert operators_above_block_scan(patches) == [
        "BroadcastHashJoin",
        "Exchange",
        "SortMergeJoin",
    ]


@pytest.mark.parametrize("side", [48, 10980])
def test_cut_windows_plan_is_independent_of_raster_size(imagery, side):
    scenes, blocks = imagery
    resized = scenes.withColumns(
        {"raster_height": F.lit(side), "raster_width": F.lit(side)}
    )
    rasters = cut_windows(
        split_windows(full_raster_windows(resized), 48), blocks, CropSpec(48)
    )
    assert operators_above_block_scan(rasters) == [
        "BroadcastHashJoin",
        "BroadcastHashJoin",
        "Exchange",
        "SortMergeJoin",
    ]


def test_cut_windows_returns_pixels_for_every_overlapping_aoi(spark, imagery):
    scenes, blocks = imagery
    windows = full_raster_windows(scenes).selectExpr(
        "*", "explode(sequence(1, 200)) AS area"
    )
    raster_counts = (
        cut_windows(windows, blocks, CropSpec(48), ["area"])
        .drop("area")
        .groupBy("product_name", "b04")
        .count()
    )
    assert_rows(
        raster_counts.selectExpr("size(array_compact(b04)) > 0", "count"),
        [(True, 200)] * 3,
    )


@pytest.mark.parametrize("n_scenes", [8, 64])
def test_partition_size_stays_bounded_as_scene_count_grows(
    spark, session_conf, monkeypatch, n_scenes
):
    synthetic = SyntheticImagery()
    for i in range(n_scenes):
        synthetic.add(f"scene{i}", 24, 24)
    scenes, blocks = synthetic.frames(spark)
    expected = collect_dicts(
        cut_windows(full_raster_windows(scenes), blocks, CropSpec(24))
    )
    session_conf({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr(cutting, "VALUES_PER_TASK", 4 * 5 * 24**2, raising=False)
    rasters = cut_windows(
        full_raster_windows(scenes), blocks.union(blocks), CropSpec(24)
    )
    assert (
        max(
            n_rasters
            for _, n_rasters in rasters.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 10
    )
    assert_rows(rasters, expected)


@pytest.mark.parametrize("pages, most", [(scaling.SIEVE_PAGES, 50_010), (1, 100_000)])
def test_bloom_prefilter_has_no_false_negatives(spark, monkeypatch, pages, most):
    monkeypatch.setattr(scaling, "SIEVE_PAGES", pages)
    filtered_df = scaling.bloom_prefilter(
        spark.range(100_000), spark.range(50_000), ["id"]
    )
    assert (
        filtered_df.where("id < 50000").count() == 50_000
        and filtered_df.count() <= most
    )


@pytest.mark.parametrize(
    "name",
    [
        "crop_to_aoi",
        "reproject_mosaic",
        "to_reflectance",
        "read_band_blocks",
        "transfer_and_verify_archives",
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, data_dir, session_conf, monkeypatch, name
):
    expected = collect_dicts(get_all_plans()[name](spark, data_dir))
    session_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(scaling, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(scaling, "SIEVE_PAGES", 1)
    assert_rows(get_all_plans()[name](spark, data_dir), expected)
