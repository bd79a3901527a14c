import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from scenelake.plans import analysis, streams
from tests.bruteforce.mercator import project
from tests.bruteforce.scenes import BANDS, LAYERS
from tests.bruteforce.tables import group_by
from tests.compare import assert_rows


def group_values_by_pixel(tables, key_fn, mask_fn, value_fn):
    """Collect the values of pixels selected by `mask_fn` across scenes, keyed by (*group key, row, col)."""
    values_by_pixel = defaultdict(list)
    for scene in tables.scenes.values():
        values, key = value_fn(scene), key_fn(scene)
        for row, col in np.argwhere(mask_fn(scene)).tolist():
            values_by_pixel[(*key, row, col)].append(values[..., row, col])
    return values_by_pixel


@pytest.fixture(scope="module")
def spectra(tables):
    """Pair each sounding with its clear overpasses as (time difference, product, reflectances), closest first."""
    soundings = {row["sounding_id"]: row for row in tables["field_soundings"]}
    valid_soundings = [
        row
        for row in soundings.values()
        if None not in (row["lon"], row["lat"], row["measured_at"])
    ]
    overpasses = {sounding_id: [] for sounding_id in soundings}
    for epsg, scenes in group_by(
        tables.scenes.values(), lambda scene: scene.epsg
    ).items():
        nearby_soundings = [
            row
            for row in valid_soundings
            if abs((row["lon"] - epsg % 100 * 6 + 3) % 360 - 180) < 45
        ]
        xs, ys = project(
            [row["lon"] for row in nearby_soundings],
            [row["lat"] for row in nearby_soundings],
            epsg,
        )
        for scene in scenes:
            rows = ((scene.y - ys) // 10).astype(int)
            cols = ((xs - scene.x) // 10).astype(int)
            height, width = scene.classes.shape
            for index in np.flatnonzero(
                (rows >= 0) & (rows < height) & (cols >= 0) & (cols < width)
            ):
                time_diff = abs(scene.time - nearby_soundings[index]["measured_at"])
                if (
                    time_diff <= timedelta(days=30)
                    and scene.clear[rows[index], cols[index]]
                ):
                    values = scene.values[:, rows[index], cols[index]].tolist()
                    overpasses[nearby_soundings[index]["sounding_id"]].append(
                        (time_diff, scene.name, values)
                    )
    return [
        (soundings[sounding_id], sorted(matches))
        for sounding_id, matches in overpasses.items()
    ]


def test_scene_quality(spark, data_dir, tables):
    expected = []
    for scene in tables.scenes.values():
        observed_classes = scene.classes[scene.classes != 0]
        local_cloud_pct = (
            100 * np.isin(observed_classes, (8, 9, 10)).sum() / observed_classes.size
            if observed_classes.size
            else None
        )
        cloud_underreported = (
            None not in (local_cloud_pct, scene.cloud)
            and scene.cloud <= 20 < local_cloud_pct
        )
        fractions = (
            scene.clear.mean(),
            1 - scene.clear.mean(),
            (scene.classes == 0).mean(),
        )
        expected.append(
            (
                scene.name,
                scene.classes.size,
                *fractions,
                local_cloud_pct,
                scene.cloud,
                cloud_underreported,
            )
        )
    assert_rows(analysis.scene_quality(spark, data_dir), expected)


def test_persistent_mask_pixels(spark, data_dir, tables):
    daily_values = group_values_by_pixel(
        tables,
        lambda scene: (scene.time.date(), scene.tile),
        lambda scene: scene.classes != 0,
        lambda scene: np.stack([scene.classes, scene.values[0]]),
    )
    expected = []
    for pixel, keys in group_by(daily_values, lambda key: key[1:]).items():
        n_flagged = sum(
            all(8 <= scl <= 11 for scl, _ in daily_values[key]) for key in keys
        )
        if len(keys) >= 5 and 5 * n_flagged >= 4 * len(keys):
            red_values = [
                red
                for key in keys
                for _, red in daily_values[key]
                if not math.isnan(red)
            ]
            expected.append(
                (*pixel, len(keys), n_flagged, min(red_values, default=None))
            )
    assert_rows(analysis.persistent_mask_pixels(spark, data_dir), expected)


def test_band_quantiles(spark, data_dir, tables):
    expected = []
    for baseline, scenes in group_by(
        tables.scenes.values(), lambda scene: scene.baseline
    ).items():
        sorted_values = np.sort(
            np.concatenate([scene.values[:, scene.clear] for scene in scenes], axis=1)
        )
        ranks = [
            math.ceil(percentile * sorted_values.shape[1] / 100) - 1
            for percentile in (2, 50, 98)
        ]
        expected += [
            (baseline, band, len(v), *v[ranks])
            for band, v in zip(BANDS, sorted_values)
            if len(v)
        ]
    assert_rows(analysis.band_quantiles(spark, data_dir), expected)


def test_temporal_composite(spark, data_dir, tables):
    values_by_pixel = group_values_by_pixel(
        tables, lambda s: (s.tile, s.quarter), lambda s: s.clear, lambda s: s.values
    )
    expected = [
        (*key, len(values), *(sum(values) / len(values)))
        for key, values in values_by_pixel.items()
    ]
    assert_rows(analysis.temporal_composite(spark, data_dir), expected)


def test_stream_ndvi_composite(spark, data_dir, tables):
    ndvi_by_pixel = group_values_by_pixel(
        tables, lambda s: (s.tile, s.quarter), lambda s: s.land, lambda s: s.ndvi
    )
    expected = [
        (*key, len(values), sum(values) / len(values))
        for key, values in ndvi_by_pixel.items()
    ]
    assert_rows(streams.stream_ndvi_composite(spark, data_dir), expected)


def test_stream_scene_completeness(spark, data_dir, tables):
    blocks = [
        b
        for b in tables["band_blocks"]
        if b["band"] in LAYERS and b["product_name"] in tables.scenes
    ]
    expected = []
    for name, received_blocks in group_by(
        blocks, lambda block: block["product_name"]
    ).items():
        n_expected = 5 * len(tables.scenes[name].pieces())
        n_received = len(
            {(block["band"], block["row0"], block["col0"]) for block in received_blocks}
        )
        ready_at = (
            max(block["decoded_at"] for block in received_blocks)
            if n_received == n_expected
            else None
        )
        expected.append(
            (name, n_expected, n_received, n_received == n_expected, ready_at)
        )
    assert_rows(streams.stream_scene_completeness(spark, data_dir), expected)


def test_aoi_ndvi_series(spark, data_dir, tables):
    pixels_by_aoi_day = defaultdict(list)
    for scene, aoi in tables.scene_aois:
        valid_mask = scene.clear & scene.land & scene.mask(*scene.window(aoi["bbox"]))
        pixels_by_aoi_day[aoi["aoi_id"], scene.time.date()] += zip(
            scene.ndvi[valid_mask], scene.classes[valid_mask] == 5
        )
    expected, previous_by_aoi = [], {}
    for (aoi_id, day), pixels in sorted(pixels_by_aoi_day.items()):
        if pixels:
            mean_ndvi, soil_fraction = np.mean(pixels, axis=0)
            previous = previous_by_aoi.get(aoi_id, (None, None))
            expected.append(
                (aoi_id, day, len(pixels), mean_ndvi, soil_fraction, *previous)
            )
            previous_by_aoi[aoi_id] = day, mean_ndvi
    assert_rows(analysis.aoi_ndvi_series(spark, data_dir), expected)


def test_arid_zones(spark, data_dir, tables):
    ndvi_by_pixel = group_values_by_pixel(
        tables, lambda s: (s.tile,), lambda s: s.clear & s.land, lambda s: s.ndvi
    )
    mean_ndvi = {
        key: float(sum(values) / len(values)) for key, values in ndvi_by_pixel.items()
    }
    unvisited_arid = {key for key, mean in mean_ndvi.items() if round(mean, 6) < 0.2}
    expected = []
    for seed_pixel in sorted(unvisited_arid):
        if seed_pixel in unvisited_arid:
            zone = [seed_pixel]
            unvisited_arid.remove(seed_pixel)
            for tile, row, col in zone:
                neighbors = {
                    (tile, row + r, col + c)
                    for r, c in ((1, 0), (-1, 0), (0, 1), (0, -1))
                }
                zone += neighbors & unvisited_arid
                unvisited_arid -= neighbors
            expected.append(
                (*seed_pixel, len(zone), np.mean([mean_ndvi[key] for key in zone]))
            )
    assert_rows(analysis.arid_zones(spark, data_dir), expected)


def test_spectra_at_soundings(spark, data_dir, spectra):
    expected = [
        (row["sounding_id"], row["resistivity_ohm_m"], len(overpasses))
        + ((overpasses[0][1], *overpasses[0][2]) if overpasses else (None,) * 5)
        for row, overpasses in spectra
    ]
    assert_rows(analysis.spectra_at_soundings(spark, data_dir), expected)


def test_resistivity_regression(spark, data_dir, spectra):
    result = analysis.resistivity_regression(spark, data_dir)
    valid_soundings = [
        row
        for row, overpasses in spectra
        if overpasses and (row["resistivity_ohm_m"] or 0) > 0
    ]
    held_out = [row for row in valid_soundings if row["sounding_id"] % 5 == 0]
    expected = [
        (row["sounding_id"], math.log10(row["resistivity_ohm_m"])) for row in held_out
    ]
    assert_rows(result.drop("predicted"), expected)
    errors = result.selectExpr("predicted - log_resistivity AS error").toPandas().error
    assert np.isfinite(errors).all()
    assert len(held_out) < 30 or np.sqrt((errors**2).mean()) <= 0.33


def test_soil_vegetation_classifier(spark, data_dir, tables):
    result = analysis.soil_vegetation_classifier(spark, data_dir).toPandas()
    expected = [
        (scene.name, row, col, scene.classes[row, col])
        for scene in tables.scenes.values()
        for row, col in np.argwhere(scene.clear & (scene.classes != 6)).tolist()
        if (scene.x + 10 * col) // 100 % 5 == 0
    ]
    assert sorted(result.iloc[:, :4].itertuples(index=False, name=None)) == sorted(
        expected
    )
    assert result.p_vegetation.between(0, 1).all()
    assert (result.predicted == np.where(result.p_vegetation > 0.5, 4, 5)).all()
    assert (result.predicted == result.label).mean() >= 0.9


def test_spectral_clusters(spark, data_dir, tables):
    result = analysis.spectral_clusters(spark, data_dir)
    values_by_pixel = group_values_by_pixel(
        tables, lambda s: (s.tile,), lambda s: s.clear, lambda s: s.values
    )
    assert_rows(
        result.drop("cluster_id"),
        [(*key, *(sum(v) / len(v))) for key, v in values_by_pixel.items()],
    )

    clustered_pdf = result.toPandas()
    points = clustered_pdf[["b04", "b08", "b11", "b12"]].to_numpy()
    cluster_ids = clustered_pdf.cluster_id.to_numpy()
    assert set(cluster_ids) == set(range(5))
    centroids = np.stack(
        [points[cluster_ids == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 2]) > 0).all()
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.25 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
