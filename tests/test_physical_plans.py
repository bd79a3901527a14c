"""Test physical plan properties that results and timings on small datasets cannot reveal."""

import re

import pytest

from scenelake.plans.lookup import get_all_plans
from scenelake.scaling import broadcast_if_small

SPATIAL_AND_RASTER_PLANS = [
    "search_scenes_by_polygon",
    "aoi_coverage",
    "logged_aois",
    "ingestion_run_report",
    "mask_scl",
    "resample_bilinear",
    "temporal_composite",
    "composite_patches",
    "dataset_coverage",
    "patch_threshold_sweep",
]


@pytest.fixture
def explained(spark, data_dir, capsys):
    def explain(name_or_df):
        (
            get_all_plans()[name_or_df](spark, data_dir)
            if isinstance(name_or_df, str)
            else name_or_df
        ).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SPATIAL_AND_RASTER_PLANS)
def test_no_cross_joins_or_row_at_a_time_python_udfs(explained, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", explained(name)
    )


def test_pending_downloads_use_predicate_pushdown_and_column_pruning(explained):
    plan = explained("plan_pending_downloads")
    assert (
        "LessThanOrEqual(cloud_cover,90.0)" in plan
        and "EqualTo(status,success)" in plan
    )
    assert "assets" not in plan and "error_message" not in plan


def test_patch_scoring_pushes_down_scl_band_filter(explained):
    assert "EqualTo(band,SCL)" in explained("filter_patches")


def test_pixels_are_shuffled_once_and_never_broadcast(explained):
    plan = explained("make_patches")
    # One exchange repartitions the headers, one groups the windows and one groups the blocks.
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 3
    assert "Broadcast" not in plan


def test_filters_do_not_repeat_parsing(explained):
    assert explained("scene_quality").count("from_xml(") == 1
    # The page and the item are each parsed once, and again only if they have numbers or escapes to preserve.
    assert explained("normalize_stac_items").count("from_json(") == 4


def test_broadcasts_only_within_row_limit(spark, explained):
    keys_df = spark.range(10)
    assert "BroadcastHashJoin" in explained(
        spark.range(99).join(broadcast_if_small(keys_df, 10), "id")
    )
    assert "Broadcast" not in explained(
        spark.range(99).join(broadcast_if_small(keys_df, 9), "id")
    )
