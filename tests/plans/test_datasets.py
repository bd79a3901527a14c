import hashlib
from collections import Counter
from datetime import UTC, date, datetime
from itertools import combinations

import numpy as np

from scenelake.plans import datasets
from tests.bruteforce import plane
from tests.bruteforce.scenes import BANDS, assemble_scenes, mean_of
from tests.bruteforce.tables import group_by, within_cloud_limit
from tests.compare import assert_rows, collect_dicts

FLOAT32_TOLERANCE = 1e-7
MONTHS = [f"{2021 + index // 12}-{index % 12 + 1:02d}" for index in range(6, 30)]


def assert_valid_split(patches, split_by_key):
    """Assert no spatial leakage between splits, and usable split ratios when the patch layout allows them."""
    patches_by_box = group_by(patches, lambda patch: patch.box)
    splits_by_box = {
        box: {split_by_key[patch.key] for patch in box_patches}
        for box, box_patches in patches_by_box.items()
    }
    assert all(len(splits) == 1 for splits in splits_by_box.values())
    for box_a, box_b in combinations(splits_by_box, 2):
        if plane.boxes_intersect(box_a, box_b, margin=1e-7):
            assert len((splits_by_box[box_a] | splits_by_box[box_b]) - {"buffer"}) <= 1

    boxes = list(patches_by_box)
    component_sizes = [
        sum(len(patches_by_box[boxes[index]]) for index in component)
        for component in plane.connected_box_groups(boxes)
    ]
    counts = Counter(split_by_key.values())
    assert set(counts) <= {"train", "val", "test", "buffer"}
    if len(component_sizes) >= 10 and max(component_sizes) <= len(patches) / 4:
        assert counts["train"] >= 0.5 * len(patches) and counts["buffer"] <= 0.25 * len(
            patches
        )
        assert min(counts["val"], counts["test"]) >= 0.03 * len(patches)


def collect_splits(result):
    return {tuple(row[:3]): row.split for row in result.collect()}


def test_make_patches(spark, data_dir, tables):
    expected = [
        (*p.key, p.scene.tile, p.scene.time.date(), *p.box, *p.values, p.classes)
        for p in tables.patches
    ]
    result = datasets.make_patches(spark, data_dir)
    assert_rows(result, expected, FLOAT32_TOLERANCE)
    assert_rows(
        result.select(result.columns[:9]),
        [row[:9] for row in expected],
        tolerance=1e-11,
    )


def test_overlapping_aoi_patches(spark, data_dir, tables):
    expected = []
    for scene, aoi in tables.scene_aois:
        top, left, height, width = window = scene.window(aoi["bbox"])
        if scene.fits(window):
            for row in range(top, top + height - 15, 8):
                for col in range(left, left + width - 15, 8):
                    values, classes = scene.cut(row, col, 16, 16)
                    expected.append(
                        (scene.name, aoi["aoi_id"], row, col, *values, classes)
                    )
    assert_rows(
        datasets.overlapping_aoi_patches(spark, data_dir), expected, FLOAT32_TOLERANCE
    )


def test_filter_patches(spark, data_dir, tables):
    expected = [
        (
            *p.key,
            np.count_nonzero(~np.isin(p.classes, (4, 5, 6, 7))),
            p.percent(4, 5, 6, 7),
        )
        + (p.percent(8, 9, 10), p.percent(0), p.kept)
        for p in tables.patches
    ]
    assert_rows(datasets.filter_patches(spark, data_dir), expected)


def test_normalize_patches(spark, data_dir, tables):
    expected = [
        (
            *p.key,
            p.clamped,
            p.classes,
            np.count_nonzero((p.values < 0) | (p.values > 1)),
        )
        for p in tables.kept_patches
    ]
    assert_rows(
        datasets.normalize_patches(spark, data_dir), expected, FLOAT32_TOLERANCE
    )


def test_composite_patches(spark, data_dir, tables):
    scenes_by_tile_day = group_by(
        tables.scenes.values(), lambda scene: (scene.tile, scene.time.date())
    )
    best_scenes = [
        min(scenes, key=lambda scene: scene.preference)
        for scenes in scenes_by_tile_day.values()
    ]
    patches = [patch for scene in best_scenes for patch in scene.patches()]
    expected = []
    for key, patch_group in group_by(
        patches, lambda p: (p.scene.tile, p.scene.quarter, p.row, p.col)
    ).items():
        clear_masks = [
            np.isin(p.classes, (4, 5, 6)) & ~np.isnan(p.values).any(axis=0)
            for p in patch_group
        ]
        total = sum(
            np.where(mask, p.values, 0) for mask, p in zip(clear_masks, patch_group)
        )
        count = np.sum(clear_masks, axis=0)
        if (n_missing := np.count_nonzero(count == 0)) <= 0.2 * 256:
            expected.append(
                (
                    *key,
                    n_missing,
                    *np.clip(total / np.where(count, count, np.nan), 0, 1),
                )
            )
    assert_rows(
        datasets.composite_patches(spark, data_dir), expected, FLOAT32_TOLERANCE
    )


def test_spatial_split(spark, data_dir, tables):
    result = datasets.spatial_split(spark, data_dir)
    assert_rows(
        result.drop("split"),
        [(*patch.key, *patch.box) for patch in tables.kept_patches],
    )
    assert_valid_split(tables.kept_patches, collect_splits(result))


def test_split_leakage_audit(spark, data_dir, tables):
    def assign_split(hash_key):
        return (["train"] * 8 + ["val", "test"])[
            int(hashlib.md5(hash_key.encode()).hexdigest()[:8], 16) % 10
        ]

    expected = []
    for scheme, key_fn in (
        ("random", lambda p: "{}:{}:{}".format(*p.key)),
        ("tile", lambda p: p.scene.tile),
    ):
        patches_by_split = group_by(
            tables.kept_patches,
            lambda patch, key_fn=key_fn: assign_split(key_fn(patch)),
        )
        train_boxes = {patch.box for patch in patches_by_split.pop("train", [])}
        expected += [
            (
                scheme,
                *patch.key,
                split,
                any(
                    plane.boxes_intersect(patch.box, box, 0.0001) for box in train_boxes
                ),
            )
            for split, patches in patches_by_split.items()
            for patch in patches
        ]
    assert_rows(datasets.split_leakage_audit(spark, data_dir), expected)


def test_patch_threshold_sweep(spark, data_dir, tables):
    expected = []
    for rule, valid_classes in {
        "standard": (4, 5, 6, 7),
        "strict": (4, 5, 6),
        "land": (4, 5),
    }.items():
        invalid_pcts = [100 - patch.percent(*valid_classes) for patch in tables.patches]
        for threshold in (0, 5, 10, 20, 30, 50):
            kept_scene_names = [
                patch.scene.name
                for patch, pct in zip(tables.patches, invalid_pcts)
                if pct <= threshold
            ]
            expected.append(
                (
                    rule,
                    threshold,
                    len(tables.patches),
                    len(kept_scene_names),
                    len(set(kept_scene_names)),
                )
            )
    assert_rows(datasets.patch_threshold_sweep(spark, data_dir), expected)


def test_band_statistics(spark, data_dir, tables):
    band_values = np.stack([patch.clamped for patch in tables.kept_patches], axis=1)
    expected = [
        (
            band,
            np.count_nonzero(~np.isnan(values)),
            np.nanmean(values),
            np.nanstd(values),
        )
        for band, values in zip(BANDS, band_values)
    ]
    assert_rows(datasets.band_statistics(spark, data_dir), expected, tolerance=1e-8)


def test_cloud_histogram(spark, data_dir, tables):
    cloud_pcts_by_level = {
        "scene": [
            s.cloud
            for s in tables.scenes.values()
            if s.cloud is not None and 0 <= s.cloud <= 100
        ],
        "patch": [patch.percent(8, 9, 10) for patch in tables.patches],
    }
    expected = [
        (level, 10 * index, n)
        for level, values in cloud_pcts_by_level.items()
        for index, n in enumerate(np.histogram(values, bins=range(0, 101, 10))[0])
    ]
    assert_rows(datasets.cloud_histogram(spark, data_dir), expected)


def test_dataset_coverage(spark, data_dir, tables):
    patches_by_tile_month = group_by(
        tables.kept_patches, lambda patch: (patch.scene.tile, patch.scene.month)
    )
    expected = [
        (
            tile,
            month,
            len(patches_by_tile_month[tile, month]),
            len({p.scene.time.date() for p in patches_by_tile_month[tile, month]}),
        )
        + (
            100
            * np.mean(
                [
                    bool(patches_by_tile_month[tile, other_month])
                    for other_month in MONTHS
                ]
            ),
        )
        for tile in {scene.tile for scene in tables.scenes.values()}
        for month in MONTHS
    ]
    assert_rows(datasets.dataset_coverage(spark, data_dir), expected)


def test_dataset_lineage(spark, data_dir, tables):
    fields = ("run_id", "storage_path", "checksum")

    def latest_first_key(row):
        return -row["ingestion_completed_at"].timestamp(), *(
            (row[f] is None, row[f] or "") for f in fields
        )

    log_by_product_status = group_by(
        tables["ingestion_log"], lambda row: (row["product_name"], row["status"])
    )
    aois_by_product = group_by(tables.listed, lambda pair: pair[0])
    expected = [
        (
            scene.name,
            scene.time.date(),
            len(patches),
            [aoi_id for _, aoi_id in aois_by_product[scene.name]],
        )
        + tuple(
            map(
                min(
                    log_by_product_status[scene.name, "success"],
                    key=latest_first_key,
                    default={},
                ).get,
                fields,
            )
        )
        for scene, patches in group_by(
            tables.kept_patches, lambda patch: patch.scene
        ).items()
    ]
    assert_rows(datasets.dataset_lineage(spark, data_dir), expected)


def test_build_training_set(spark, data_dir, tables):
    result = datasets.build_training_set(spark, data_dir)
    expected = [
        (
            *p.key,
            p.scene.tile,
            p.scene.month,
            p.percent(8, 9, 10),
            p.percent(4, 5, 6, 7),
        )
        + tuple(map(mean_of, p.clamped))
        for p in tables.kept_patches
    ]
    assert_rows(result.drop("split"), expected, FLOAT32_TOLERANCE)
    assert_valid_split(tables.kept_patches, collect_splits(result))


def test_grow_training_set(spark, data_dir, tables):
    result = datasets.grow_training_set(spark, data_dir)
    initial_patches = [
        patch
        for patch in tables.kept_patches
        if patch.scene.time < datetime(2022, 7, 1, tzinfo=UTC)
    ]
    expected = [
        (*patch.key, *patch.box, 1 if patch in initial_patches else 2)
        for patch in tables.kept_patches
    ]
    assert_rows(result.drop("first_split", "split"), expected)
    assert_valid_split(
        initial_patches,
        collect_splits(result.where("run_number = 1 AND split = first_split")),
    )
    assert_valid_split(tables.kept_patches, collect_splits(result))


def test_refresh_patch_table(spark, data_dir, tables):
    def count_clear_pixels(patch):
        return np.count_nonzero(
            np.isin(patch.classes, (4, 5, 6)) & ~np.isnan(patch.values).any(axis=0)
        )

    blocks = group_by(
        tables["band_blocks"],
        lambda b: b["decoded_at"] < datetime(2022, 7, 1, tzinfo=UTC),
    )
    initial_scenes = assemble_scenes(tables["scene_headers"], blocks[True]).values()
    initial_clear_counts = {
        p.key: count_clear_pixels(p)
        for scene in initial_scenes
        for p in scene.patches()
        if p.kept
    }
    changed_products = {block["product_name"] for block in blocks[False]}
    expected = []
    for patch in tables.kept_patches:
        change_type = (
            "replaced" if patch.scene.name in changed_products else "untouched"
        )
        change_type = change_type if patch.key in initial_clear_counts else "added"
        expected.append(
            (
                *patch.key,
                change_type,
                initial_clear_counts.get(patch.key),
                count_clear_pixels(patch),
            )
        )
    assert_rows(datasets.refresh_patch_table(spark, data_dir), expected)


def test_record_dataset_run(spark, data_dir, tables):
    candidate_patches = [
        patch
        for patch in tables.patches
        if within_cloud_limit(patch.scene.cloud)
        and date(2021, 7, 1) <= patch.scene.time.date() <= date(2023, 6, 30)
    ]
    kept_patch_scenes = [patch.scene for patch in candidate_patches if patch.kept]
    counts = (
        len({patch.scene for patch in candidate_patches}),
        len(candidate_patches),
        len(candidate_patches) - len(kept_patch_scenes),
    )
    coverage = (
        len({scene.tile for scene in kept_patch_scenes}),
        100 * len({scene.month for scene in kept_patch_scenes}) / 24,
    )
    result = datasets.record_dataset_run(spark, data_dir)
    assert_rows(result.select(result.columns[3:]), [(16, 0.2, *counts, *coverage)])
    assert all(result.first()[:3])


def test_train_segmentation_model(spark, data_dir):
    metrics_by_split = {
        row["split"]: row
        for row in collect_dicts(datasets.train_segmentation_model(spark, data_dir))
    }
    assert "train" in metrics_by_split and set(metrics_by_split) <= {
        "train",
        "val",
        "test",
    }
    assert all(
        row["dataset_run_id"] and row["accuracy"] >= 0.9
        for row in metrics_by_split.values()
    )


def test_segment_scenes(spark, data_dir, tables):
    probability_maps = {
        (
            row["product_name"],
            row["row0"],
            row["col0"],
            row["height"],
            row["width"],
        ): row["arid_probability"]
        for row in collect_dicts(datasets.segment_scenes(spark, data_dir))
    }
    assert set(probability_maps) == {
        (s.name, *window) for s in tables.scenes.values() for window in s.pieces()
    }
    probabilities = np.concatenate(
        [np.array(values, float) for values in probability_maps.values()]
    )
    classes = np.concatenate(
        [
            tables.scenes[name].cut(*window)[1].ravel()
            for name, *window in probability_maps
        ]
    )
    land_mask = np.isin(classes, (4, 5))
    assert (np.isnan(probabilities) == ~land_mask).all()
    labels_by_block = {
        (row["product_name"], row["row0"], row["col0"]): row["labels"]
        for row in tables["aridity_labels"]
    }
    labels = np.concatenate(
        [
            labels_by_block.get(block_key[:3], [255] * len(values))
            for block_key, values in probability_maps.items()
        ]
    )
    assert ((probabilities > 0.5) == labels)[land_mask & (labels <= 1)].mean() >= 0.9
