import hashlib
import math
from collections import Counter

import numpy as np

from scenelake.plans import monitoring, rasters
from tests.bruteforce.mercator import project, unproject
from tests.bruteforce.plane import boxes_intersect
from tests.bruteforce.scenes import BANDS, mean_of, split_window, parse_radiometry
from tests.bruteforce.tables import group_by
from tests.compare import assert_rows

FLOAT32_TOLERANCE = 1e-7


def settings_hash(mask_flag):
    settings_json = f'{{"bands":["B04","B08","B11","B12"],"mask_scl_in_raster":{mask_flag},"target_resolution_m":10}}'
    return hashlib.sha256(settings_json.encode()).hexdigest()


def pending_pairs(tables, config_hash):
    """Yield each pending (product, AOI) pair with its scene, window and failure reason, if any."""
    prepared_pairs = {
        (row["product_name"], row["aoi_id"])
        for row in tables["scene_qa"]
        if (row["status"], row["config_hash"]) == ("success", config_hash)
    }
    for name, aoi_id in tables.listed:
        if name in tables.ingested and (name, aoi_id) not in prepared_pairs:
            scene = tables.scenes.get(name)
            aoi = tables.usable_aois.get(aoi_id)
            if aoi is None or scene is None:
                yield name, aoi_id, scene, None, "bad_product" if aoi else "bad_aoi"
            else:
                window = scene.window(aoi["bbox"])
                yield name, aoi_id, scene, window, (
                    None if scene.fits(window) else "outside_raster"
                )


def upsample_bilinear(source, step):
    def get_weighted_neighbours(length):
        position = np.clip((np.arange(length * step) + 0.5) / step - 0.5, 0, length - 1)
        low = np.floor(position).astype(int)
        return (low, 1 - (position - low)), (
            np.minimum(low + 1, length - 1),
            position - low,
        )

    weighted_sum = total_weight = 0
    for rows, row_weights in get_weighted_neighbours(source.shape[0]):
        for cols, col_weights in get_weighted_neighbours(source.shape[1]):
            values = source[np.ix_(rows, cols)]
            weights = np.outer(row_weights, col_weights) * ~np.isnan(values)
            weighted_sum = weighted_sum + weights * np.nan_to_num(values)
            total_weight = total_weight + weights
    return weighted_sum / np.where(
        np.isnan(source.repeat(step, 0).repeat(step, 1)), np.nan, total_weight
    )


def test_product_radiometry(spark, data_dir, tables):
    expected = []
    for header in tables["scene_headers"]:
        radiometry = parse_radiometry(header["metadata_xml"])
        for band in BANDS:
            values = [None] * 5
            if radiometry:
                special_values = map(radiometry.special.get, ("NODATA", "SATURATED"))
                values = [
                    radiometry.quantification,
                    radiometry.offsets.get(band, 0),
                    *special_values,
                    radiometry.baseline,
                ]
            expected.append(
                (header["product_name"], band, radiometry is not None, *values)
            )
    assert_rows(rasters.product_radiometry(spark, data_dir), expected)


def test_offset_audit(spark, data_dir, tables):
    radiometry_by_product = {
        h["product_name"]: parse_radiometry(h["metadata_xml"])
        for h in tables["scene_headers"]
    }
    expected = set()
    for row in tables["scene_qa"]:
        if row["status"] == "success" and (
            radiometry := radiometry_by_product.get(row["product_name"])
        ):
            for band in BANDS:
                applied = (row["offsets"] or {}).get(band) or 0
                declared = radiometry.offsets.get(band, 0)
                key = row["product_name"], row["aoi_id"], row["config_hash"], band
                if applied != declared:
                    expected.add(
                        (
                            *key,
                            applied,
                            declared,
                            (applied - declared) / radiometry.quantification,
                        )
                    )
    assert_rows(monitoring.offset_audit(spark, data_dir), expected)


def test_to_reflectance(spark, data_dir, tables):
    radiometry_by_product = {
        h["product_name"]: parse_radiometry(h["metadata_xml"])
        for h in tables["scene_headers"]
    }
    key_fields = (
        "product_name",
        "band",
        "resolution_m",
        "row0",
        "col0",
        "height",
        "width",
    )
    reflectance_by_block = {
        tuple(map(block.get, key_fields)): radiometry.reflectance(
            block["band"], block["pixels"]
        )
        for block in tables["band_blocks"]
        if block["band"] in BANDS
        and (radiometry := radiometry_by_product.get(block["product_name"]))
    }
    expected = [(*key, values) for key, values in reflectance_by_block.items()]
    assert_rows(rasters.to_reflectance(spark, data_dir), expected, FLOAT32_TOLERANCE)


def test_mask_scl(spark, data_dir, tables):
    expected = []
    for scene in tables.scenes.values():
        for block in scene.pieces():
            values, classes = scene.cut(*block)
            masked = np.where(np.isin(classes, (4, 5, 6)), values, np.nan)
            expected.append((scene.name, *block, *masked, classes))
    assert_rows(rasters.mask_scl(spark, data_dir), expected, FLOAT32_TOLERANCE)


def test_ndvi(spark, data_dir, tables):
    expected = [
        (scene.name, *block, scene.ndvi[scene.mask(*block)])
        for scene in tables.scenes.values()
        for block in scene.pieces()
    ]
    assert_rows(rasters.ndvi(spark, data_dir), expected, FLOAT32_TOLERANCE)


def test_resample_bilinear(spark, data_dir, tables):
    expected = []
    for scene in tables.scenes.values():
        for band, values in zip(BANDS, scene.values):
            if (step := scene.steps[band]) > 1:
                upsampled = upsample_bilinear(values[::step, ::step], step)
                expected += [
                    (scene.name, band, *block, upsampled[scene.mask(*block)])
                    for block in scene.pieces()
                ]
    assert_rows(rasters.resample_bilinear(spark, data_dir), expected, FLOAT32_TOLERANCE)


def test_coarsen_bands(spark, data_dir, tables):
    expected = []
    for scene in tables.scenes.values():
        for row, col, _, _ in scene.pieces(6):
            cell = np.s_[..., row : row + 6, col : col + 6]
            counts = Counter(scene.classes[cell].ravel().tolist())
            modal_class = min(counts, key=lambda value: (-counts[value], value))
            expected.append(
                (
                    scene.name,
                    row // 6,
                    col // 6,
                    *map(mean_of, scene.values[cell]),
                    modal_class,
                )
            )
    assert_rows(rasters.coarsen_bands(spark, data_dir), expected)


def test_crop_to_aoi(spark, data_dir, tables):
    expected = []
    for scene, aoi in tables.scene_aois:
        window = scene.window(aoi["bbox"])
        if 2 * scene.mask(*window).sum() >= window[2] * window[3]:
            for block in split_window(*window, 24):
                values, classes = scene.cut(*block)
                expected.append((scene.name, aoi["aoi_id"], *block, *values, classes))
    assert_rows(rasters.crop_to_aoi(spark, data_dir), expected, FLOAT32_TOLERANCE)


def test_reproject_mosaic(spark, data_dir, tables):
    def get_wgs84_corners(scene):
        height, width = scene.classes.shape
        corners = (
            scene.x + np.array([0, 10, 0, 10]) * width,
            scene.y - np.array([0, 0, 10, 10]) * height,
        )
        return unproject(*corners, scene.epsg)

    def get_bbox(scene):
        return [
            *np.min(get_wgs84_corners(scene), axis=1),
            *np.max(get_wgs84_corners(scene), axis=1),
        ]

    def iter_candidate_pixels(scene, bbox, epsg):
        height, width = scene.classes.shape
        xs, ys = project(*get_wgs84_corners(scene), epsg)
        centres = (
            np.arange(math.floor(v.min() / 10) * 10 - 15, v.max() + 20, 10, int)
            for v in (xs, ys)
        )
        x, y = np.meshgrid(*centres)
        lon, lat = unproject(x, y, epsg)
        source_x, source_y = (
            (x, y) if epsg == scene.epsg else project(lon, lat, scene.epsg)
        )
        rows = ((scene.y - source_y) // 10).astype(int)
        cols = ((source_x - scene.x) // 10).astype(int)
        in_bounds = (
            (bbox[0] <= lon) & (lon <= bbox[2]) & (bbox[1] <= lat) & (lat <= bbox[3])
        )
        in_bounds &= (rows >= 0) & (rows < height) & (cols >= 0) & (cols < width)
        for target_x, target_y, row, col in zip(
            x[in_bounds], y[in_bounds], rows[in_bounds], cols[in_bounds]
        ):
            if scene.clear[row, col]:
                yield (scene.month, int(target_x), int(target_y)), scene, scene.values[
                    :, row, col
                ]

    expected = []
    for aoi_id, pairs in group_by(
        tables.scene_aois, lambda pair: pair[1]["aoi_id"]
    ).items():
        epsg = min(
            (
                scene.epsg
                for scene, aoi in pairs
                if boxes_intersect(get_bbox(scene), aoi["bbox"])
            ),
            default=None,
        )
        candidates = [
            candidate
            for scene, aoi in pairs
            if epsg
            for candidate in iter_candidate_pixels(scene, aoi["bbox"], epsg)
        ]
        for pixel, pixel_candidates in group_by(
            candidates, lambda candidate: candidate[0]
        ).items():
            _, scene, values = min(
                pixel_candidates, key=lambda candidate: candidate[1].preference
            )
            expected.append(
                (aoi_id, *pixel, epsg, scene.name, *values, len(pixel_candidates))
            )
    assert_rows(rasters.reproject_mosaic(spark, data_dir), expected)


def test_export_geotiff_rasters(spark, data_dir, tables):
    expected = []
    for scene in tables.scenes.values():
        grid = (*scene.classes.shape[::-1], scene.epsg, scene.x, scene.y, 10.0)
        images = [("refl", band, image) for band, image in zip(BANDS, scene.values)]
        for kind, band, image in [*images, ("scl", "SCL", scene.classes)]:
            stats = np.count_nonzero(~np.isnan(image)), mean_of(image)
            expected.append((f"{scene.name}_{kind}.tif", band, *grid, *stats))
    assert_rows(
        rasters.export_geotiff_rasters(spark, data_dir), expected, FLOAT32_TOLERANCE
    )


def test_prepare_scenes(spark, data_dir, tables):
    config_hash, expected = settings_hash("false"), []
    for name, aoi_id, scene, window, reason in pending_pairs(tables, config_hash):
        if reason:
            expected.append(
                (name, aoi_id, config_hash, "failed_permanent", reason, *[None] * 9)
            )
        else:
            clear_mask = scene.clear & scene.mask(*window)
            stats = clear_mask.sum() / (window[2] * window[3]), *map(
                mean_of, scene.values[:, clear_mask]
            )
            expected.append(
                (name, aoi_id, config_hash, "success", None, *window, *stats)
            )
    assert_rows(rasters.prepare_scenes(spark, data_dir), expected, FLOAT32_TOLERANCE)


def test_export_prepared_windows(spark, data_dir, tables):
    expected = []
    for mask_flag, unmasked_classes in (("false", range(12)), ("true", (4, 5, 6))):
        for name, aoi_id, scene, window, reason in pending_pairs(
            tables, settings_hash(mask_flag)
        ):
            if reason:
                continue
            values, classes = scene.cut(*window)
            images = [
                ("refl", *band)
                for band in zip(
                    BANDS, np.where(np.isin(classes, unmasked_classes), values, np.nan)
                )
            ]
            origin = int(scene.x + 10 * window[1]), int(scene.y - 10 * window[0])
            expected += [
                (
                    name,
                    aoi_id,
                    settings_hash(mask_flag),
                    band,
                    f"{name}_{kind}.tif",
                    window[3],
                    window[2],
                    scene.epsg,
                )
                + (*origin, 10.0, np.count_nonzero(~np.isnan(image)), mean_of(image))
                for kind, band, image in [*images, ("scl", "SCL", classes)]
            ]
    assert_rows(
        rasters.export_prepared_windows(spark, data_dir), expected, FLOAT32_TOLERANCE
    )


def test_reprepare_after_config_change(spark, data_dir, tables):
    expected = []
    for name, aoi_id, scene, window, reason in pending_pairs(
        tables, settings_hash("true")
    ):
        if not reason:
            values, classes = scene.cut(*window)
            for band, unmasked_values in zip(
                BANDS, values[:, np.isin(classes, (4, 5, 6))]
            ):
                n_values = np.count_nonzero(~np.isnan(unmasked_values))
                expected.append(
                    (
                        name,
                        aoi_id,
                        band,
                        classes.size,
                        n_values,
                        mean_of(unmasked_values),
                        1,
                    )
                )
    assert_rows(
        rasters.reprepare_after_config_change(spark, data_dir),
        expected,
        FLOAT32_TOLERANCE,
    )
