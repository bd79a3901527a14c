"""Test that mosaics shuffle pixels as arrays of raw values and that task size does not grow with the area."""

import re

import numpy as np
import pytest

from scenelake.operators import mosaic
from scenelake.operators.windows import join_scenes_to_aois
from tests.bruteforce.mercator import unproject
from tests.compare import assert_rows, physical_plan
from tests.rows import SyntheticImagery, aoi, window_bbox, indexed, metadata_xml, table


def build_mosaics(spark, synthetic, bbox, aoi_ids=("field",)):
    scenes_df, blocks_df = synthetic.frames(spark)
    catalog_rows = [
        indexed(header["product_name"], aoi_id)
        for header in synthetic.headers
        for aoi_id in aoi_ids
    ]
    pairs_df = join_scenes_to_aois(
        scenes_df,
        table(spark, "scene_catalog", catalog_rows),
        table(spark, "aois", [aoi("field", bbox)]),
    )
    return mosaic.monthly_mosaics(pairs_df, blocks_df)


def expected_mosaic(ranked_scenes, bbox):
    """Return the expected mosaic rows for scenes in the same CRS and month, given in priority order."""
    candidates_by_pixel = {}
    for scene in ranked_scenes:
        for row, col in np.argwhere(scene.clear):
            x = int(scene.x + 10 * col + 5)
            y = int(scene.y - 10 * row - 5)
            lon, lat = unproject(x, y, scene.epsg)
            if bbox[0] <= lon <= bbox[2] and bbox[1] <= lat <= bbox[3]:
                pixel = ("field", scene.month, x, y, scene.epsg)
                candidates_by_pixel.setdefault(pixel, []).append(
                    (scene.name, *scene.values[:, row, col])
                )
    return [
        (*pixel, *candidates[0], len(candidates))
        for pixel, candidates in candidates_by_pixel.items()
    ]


def test_explodes_after_last_shuffle_and_scales_partitions_with_pixel_count(
    spark, monkeypatch
):
    synthetic = SyntheticImagery().add("a", 48, 48).add("b", 48, 48)
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(mosaic, "PIXELS_PER_TASK", 2 * 48**2 // n_tasks, raising=False)
    plan = physical_plan(
        build_mosaics(
            spark, synthetic, window_bbox(synthetic.arrays()["a"], -9, -9, 66, 66)
        )
    )

    downstream_plan = plan.partition("MapInArrow")[0]
    assert re.findall("Generate|Exchange", downstream_plan) == ["Generate", "Exchange"]
    assert (
        int(re.search(r"hashpartitioning\(.*, (\d+)\)", downstream_plan)[1]) >= n_tasks
    )


def test_applies_per_scene_scaling_and_ignores_invalid_rows(spark):
    synthetic = (
        SyntheticImagery()
        .add(
            "best",
            60,
            66,
            cloudy=0.5,
            cloud_cover=1.0,
            metadata_xml=metadata_xml(-7, 3),
        )
        .add("shifted", 54, 60, x=600_130.0, y=5_199_930.0)
        .add("unrated", 60, 66, cloud_cover=None)
    )
    # Inject bad data: values exceeding 16 bits, a missing block and duplicate blocks.
    synthetic.blocks[0]["pixels"] = [2**24 + 1] * 24**2
    del synthetic.blocks[4]
    synthetic.blocks += synthetic.blocks[::3]
    scenes = synthetic.arrays()
    synthetic.headers.append(synthetic.headers[1])
    bbox = window_bbox(scenes["best"], 2.2, 3.2, 70, 66)

    ranked_scenes = [scenes[name] for name in ("best", "shifted", "shifted", "unrated")]
    assert_rows(
        build_mosaics(spark, synthetic, bbox, ("field", "field", None)),
        expected_mosaic(ranked_scenes, bbox),
        tolerance=0,
    )


def test_counts_all_overlapping_scenes_for_one_aoi(spark):
    synthetic = SyntheticImagery()
    for i in range(150):
        synthetic.add(f"pass{i:03}", 12, 12, cloudy=0.8)
    scenes = synthetic.arrays()
    bbox = window_bbox(scenes["pass000"], 1.2, 1.2, 6, 6)
    assert_rows(
        build_mosaics(spark, synthetic, bbox),
        expected_mosaic([scenes[name] for name in sorted(scenes)], bbox),
    )


@pytest.mark.parametrize("aoi_id", ["field", "unknown"])
def test_mosaic_is_empty_for_overcast_or_unknown_aoi(spark, aoi_id):
    synthetic = SyntheticImagery().add("overcast", 24, 24)
    synthetic.blocks[-1]["pixels"] = [9] * 12**2
    assert build_mosaics(
        spark,
        synthetic,
        window_bbox(synthetic.arrays()["overcast"], 2, 2, 10, 10),
        [aoi_id],
    ).isEmpty()
