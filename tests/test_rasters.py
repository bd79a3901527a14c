import io
import json
import struct
import zipfile
from datetime import timedelta

import numpy as np
import pytest

from scenelake.models.resistivity import predict_held_out
from scenelake.operators import composites, patches, quality
from scenelake.operators.crops import crop
from scenelake.operators.cutting import cut_windows
from scenelake.operators.headers import band_radiometry
from scenelake.operators.soundings import nearest_spectra
from scenelake.operators.windows import aoi_windows, join_scenes_to_aois
from scenelake.operators.zones import arid_zones
from scenelake.settings import PatchSettings
from scenelake.sources.archives import UnpackSettings, decode_npy, unpack_archives
from scenelake.sources.files import FileStore
from scenelake.sources.geotiff import export_geotiffs, read_geotiffs
from tests.bruteforce.mercator import unproject
from tests.bruteforce.scenes import LAYERS, split_window
from tests.compare import assert_rows
from tests.rows import (
    NOON,
    SyntheticImagery,
    aoi,
    window_bbox,
    make_df,
    indexed,
    metadata_xml,
    table,
)

FLOAT32_TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def imagery():
    """Build an empty scene and a skewed one with missing blocks, where one block makes up a third of all rows."""
    synthetic = SyntheticImagery().add("empty", 12, 6).add("wide", 264, 318)
    synthetic.blocks = [
        b
        for index, b in enumerate(synthetic.blocks)
        if b["product_name"] == "wide" and index % 41
    ]
    synthetic.blocks += [synthetic.blocks[7]] * (len(synthetic.blocks) // 2)
    return synthetic


@pytest.mark.parametrize("size", [10, 35, 256])
def test_patches_match_source_raster_at_any_size(spark, imagery, size):
    patches_df = patches.cut_patches(*imagery.frames(spark), PatchSettings(size))
    expected = [
        (*p.key, *p.values, p.classes)
        for s in imagery.arrays().values()
        for p in s.patches(size)
    ]
    assert_rows(
        patches_df.select(*patches.PATCH_KEY, *map(str.lower, LAYERS)),
        expected,
        FLOAT32_TOLERANCE,
    )


def test_patch_quality_thresholds_are_inclusive(spark):
    synthetic = SyntheticImagery()
    invalid_classes = {
        "at_limit": [9] * 5,
        "over": [9] * 6,
        "some_no_data": [0] * 2,
        "much_no_data": [0] * 3,
    }
    for name, classes in invalid_classes.items():
        synthetic.add(name, 12, 12, cloudy=0)
        for pixel_index, value in zip((0, 1, 2, 3, 4, 6), classes):
            synthetic.blocks[-1]["pixels"][pixel_index] = value
    settings = PatchSettings(size=10, max_invalid=0.2, max_nodata=0.08)
    expected = [("at_limit",), ("some_no_data",)]
    scored_df = patches.score_patches(*synthetic.frames(spark), settings)
    assert_rows(scored_df.where("kept").select("product_name"), expected)
    assert_rows(
        patches.training_patches(*synthetic.frames(spark), settings).select(
            "product_name"
        ),
        expected,
    )
    assert PatchSettings().pixels_within(0.2) == 13_107


def test_overcast_scene_returns_empty_results(spark):
    synthetic = SyntheticImagery().add("overcast", 24, 24)
    synthetic.blocks[-1]["pixels"] = [9] * 144
    inputs = synthetic.frames(spark)
    settings = PatchSettings(size=12)
    for extract_patches in (
        patches.training_patches,
        patches.model_inputs,
        composites.composite_patches,
    ):
        assert_rows(extract_patches(*inputs, settings), [], may_be_empty=True)
    assert_rows(quality.band_quantiles(*inputs), [], may_be_empty=True)
    assert_rows(arid_zones(composites.mean_land_ndvi(*inputs)), [], may_be_empty=True)


def test_crops_many_aois_per_scene_and_skips_out_of_range_aois(spark, imagery):
    scene = imagery.arrays()["wide"]
    bboxes = [window_bbox(scene, 80.3 + k, 70.6 + k / 2, 30, 27) for k in range(40)]
    bboxes += [
        window_bbox(scene, -9.5, -6.5, 60, 60),
        window_bbox(scene, 240.5, 290.5, 30, 30),
    ]
    out_of_range_bboxes = [
        window_bbox(scene, -20.5, 5.5, 30, 30),
        [99, 0, 100, 1],
        [-180, -90, 180, 90],
    ]
    aois = [aoi(str(i), bbox) for i, bbox in enumerate(bboxes + out_of_range_bboxes)]
    catalog_df = table(
        spark, "scene_catalog", [indexed("wide", aoi_row["aoi_id"]) for aoi_row in aois]
    )
    scenes_df, blocks_df = imagery.frames(spark)

    expected = [
        ("wide", str(i), *chunk, *scene.cut(*chunk)[0], scene.cut(*chunk)[1])
        for i, bbox in enumerate(bboxes)
        for chunk in split_window(*scene.window(bbox), 24)
    ]
    windows_df = aoi_windows(
        join_scenes_to_aois(scenes_df, catalog_df, table(spark, "aois", aois))
    )
    assert_rows(crop(windows_df, blocks_df), expected, FLOAT32_TOLERANCE)


def test_radiometry_requires_well_formed_xml_and_valid_quantification(spark):
    # Synthetic metadata: all but the first two documents are deliberately invalid.
    valid_xml = metadata_xml(offset=" -7\n", quantification="\t100 ")
    xml_docs = [
        valid_xml,
        valid_xml + "<!-- end -->\n",
        valid_xml[:-2],
        valid_xml + "junk",
        valid_xml * 2,
    ]
    xml_docs += [valid_xml.replace("</baseline>", "")]
    xml_docs += [
        metadata_xml(quantification=0),
        metadata_xml(quantification="many"),
        "<product/>",
        "",
        None,
    ]
    rows = [
        {"product_name": str(i), "metadata_xml": xml} for i, xml in enumerate(xml_docs)
    ]
    headers_df = table(spark, "scene_headers", rows)
    readable = (True, 100, -7, 0, 65535, "04.00")
    unreadable = (False, *[None] * 5)
    expected = [
        (str(i), "B04", *(readable if i < 2 else unreadable))
        for i in range(len(xml_docs))
    ]
    assert_rows(band_radiometry(headers_df, ["B04"]), expected)


def test_unpack_selects_highest_resolution_and_reports_corrupt_archives(
    spark, tmp_path
):
    def make_npy_bytes(value, size):
        buffer = io.BytesIO()
        np.save(buffer, np.full((size, size), value, np.uint16))
        return buffer.getvalue()

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "P.SAFE/grids.json", json.dumps([{"band": "B04", "epsg": 32632}])
        )
        archive.writestr("P.SAFE/IMG_DATA/B04_60m.npy", b"never decoded")
        archive.writestr(
            "P.SAFE/GRANULE/L2A/IMG_DATA/R20m/T32TPT_2022_B04_20m.npy",
            make_npy_bytes(257, 15),
        )
        archive.writestr("P.SAFE/IMG_DATA/B02_10m.npy", b"never decoded")
        archive.writestr("P.SAFE/IMG_DATA/SCL_60m.npy", make_npy_bytes(4, 2))
    store = FileStore(str(tmp_path))
    valid_zip = buffer.getvalue()
    # Deliberately corrupt copies of the synthetic archive.
    corrupt_zip = valid_zip.replace(b"\1\1\1\1", b"\2\1\1\1", 1)
    files = {
        "whole": valid_zip,
        "cut": valid_zip[:-30],
        "altered": corrupt_zip,
        "text": b"?",
    }
    for name, data in files.items():
        store.write_bytes(name, data)

    manifest_df = make_df(
        spark,
        "zip_path string, size_bytes bigint",
        [{"zip_path": name} for name in files],
    )
    unpacked = unpack_archives(
        manifest_df, store, UnpackSettings(decoder=lambda data: decode_npy(data) + 1)
    )
    assert_rows(
        unpacked.unreadable.select("zip_path"), [("cut",), ("altered",), ("text",)]
    )
    expected = [
        ("P", "B04", 32632, r, c, [258] * (h * w))
        for r, c, h, w in split_window(0, 0, 15, 15, 12)
    ]
    blocks_df = unpacked.georeferenced_blocks().select(
        "product_name", "band", "epsg", "row0", "col0", "pixels"
    )
    assert_rows(blocks_df, [*expected, ("P", "SCL", None, 0, 0, [5] * 4)])


def test_geotiff_export_follows_spec_and_round_trips(spark, tmp_path):
    synthetic = SyntheticImagery().add("scene", 54, 102)
    store = FileStore(str(tmp_path))
    scene = synthetic.arrays()["scene"]
    store.write_bytes("scene_refl.tif", b"an older export")
    files_df = export_geotiffs(*synthetic.frames(spark), store)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "scene_refl.tif",
        "scene_scl.tif",
    ]
    expected = [
        (band, row, col, image[scene.mask(row, col, *size)].astype(np.float32))
        for band, image in zip(LAYERS, [*scene.values, scene.classes])
        for row, col, *size in scene.pieces(48)
    ]
    nan_to_null_expr = "transform(values, value -> nanvl(value, NULL))"
    tiles_df = read_geotiffs(files_df, store).selectExpr(
        "band", "row0", "col0", nan_to_null_expr
    )
    assert_rows(tiles_df, expected, tolerance=0)

    data = store.read_bytes("scene_refl.tif")
    magic, ifd_offset = struct.unpack_from("<4sI", data)
    entries = [
        struct.unpack_from("<HHII", data, ifd_offset + 2 + 12 * i)
        for i in range(data[ifd_offset])
    ]
    tags = {tag: value_or_offset for tag, _, _, value_or_offset in entries}
    assert magic == b"II*\0" and list(tags) == sorted(tags)
    assert (tags[256], tags[257], tags[277], tags[322]) == (102, 54, 4, 48)
    assert struct.unpack_from("<6d", data, tags[33922]) == (
        0,
        0,
        0,
        scene.x,
        scene.y,
        0,
    )
    assert struct.unpack_from("<16H", data, tags[34735])[-4:] == (3072, 0, 1, 32632)
    last_tile_offset = struct.unpack_from("<6I", data, tags[324])[-1]
    assert len(data) == last_tile_offset + 48 * 48 * 16
    first_pixel = struct.unpack_from("<4f", data, last_tile_offset)
    np.testing.assert_array_equal(first_pixel, np.float32(scene.values[:, 48, 96]))


def test_matches_nearest_acquisition_within_thirty_days_inclusive(spark):
    synthetic = SyntheticImagery()
    for name, days in {"d": -30, "c": -2, "b": 2, "a": 2, "late": 61}.items():
        synthetic.add(
            name,
            6,
            6,
            32760,
            819_000.0,
            8_064_760.0,
            0,
            acquisition_time=NOON + timedelta(days),
        )
    for block in synthetic.blocks:
        block["pixels"] = [5 if block["band"] == "SCL" else 3500] * len(block["pixels"])
    lon, lat = map(float, unproject(819_035, 8_064_735, 32760))
    assert lon < -179

    time_offsets = [
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(-1),
        timedelta(-60),
        timedelta(-60, -1),
    ]
    rows = [
        {"lon": lon, "lat": lat, "measured_at": NOON + offset}
        for offset in time_offsets
    ]
    rows += [
        {"lon": float("nan"), "lat": lat, "measured_at": NOON},
        {"lon": lon, "lat": lat},
    ]
    soundings_df = table(
        spark,
        "field_soundings",
        [row | {"sounding_id": i} for i, row in enumerate(rows)] * 2,
    )
    expected_matches = [
        (4, "a", 0.25),
        (3, "a", 0.25),
        (4, "c", 0.25),
        (1, "d", 0.25),
        *[(0, None, None)] * 3,
    ]
    spectra_df = nearest_spectra(soundings_df, *synthetic.frames(spark))
    assert_rows(
        spectra_df.select("sounding_id", "n_candidates", "product_name", "b04"),
        [(sounding_id, *row) for sounding_id, row in enumerate(expected_matches)],
    )


def make_dense_site(spark, n_passes, n_soundings):
    """Return inputs and expected spectra for soundings at one site with shifted, cloudy scenes and many time ties."""
    rng = np.random.default_rng(1)
    synthetic = SyntheticImagery()
    rows = []
    expected = []
    for name, (east, south, step) in enumerate(
        rng.integers(0, 20, (n_passes, 3)).tolist()
    ):
        origin = {"x": 600_000.0 + 10 * east, "y": 5_200_000.0 - 10 * south}
        synthetic.add(
            f"pass{name}",
            36,
            42,
            **origin,
            cloudy=0.6,
            acquisition_time=NOON + timedelta(6 * step),
        )
    synthetic.blocks = [
        block for index, block in enumerate(synthetic.blocks) if index % 37
    ]
    scenes = synthetic.arrays()
    times = {
        header["product_name"]: header["acquisition_time"]
        for header in synthetic.headers
    }
    for sounding_id, (east, south, day) in enumerate(
        rng.integers([-2, -2, -40], [64, 58, 160], (n_soundings, 3)).tolist()
    ):
        x = 600_005 + 10 * east
        y = 5_199_995 - 10 * south
        measured_at = NOON + timedelta(day)
        candidates = []
        lon, lat = map(float, unproject(x, y, 32632))
        rows.append(
            {
                "sounding_id": sounding_id,
                "lon": lon,
                "lat": lat,
                "measured_at": measured_at,
            }
        )
        for name, scene in scenes.items():
            row = int((scene.y - y) // 10)
            col = int((x - scene.x) // 10)
            if (
                0 <= row < 36
                and 0 <= col < 42
                and scene.clear[row, col]
                and abs(times[name] - measured_at) <= timedelta(30)
            ):
                candidates.append(
                    (
                        abs(times[name] - measured_at),
                        name,
                        *scene.values[:, row, col].tolist(),
                    )
                )
        _, name, *spectrum = min(candidates, default=[None] * 6)
        rows[-1]["resistivity_ohm_m"] = 10 ** (1 + (spectrum[2] or 0.0))
        expected.append(
            (
                sounding_id,
                rows[-1]["resistivity_ohm_m"],
                len(candidates),
                name,
                *spectrum,
            )
        )
    return (table(spark, "field_soundings", rows), *synthetic.frames(spark)), expected


@pytest.fixture
def windows_cut(monkeypatch):
    """Record the number of windows passed to each `cut_windows` call during the spectra lookup."""
    counts = []

    def spy_cut_windows(windows_df, *args, **kwargs):
        counts.append(windows_df.count())
        return cut_windows(windows_df, *args, **kwargs)

    monkeypatch.setattr("scenelake.operators.soundings.cut_windows", spy_cut_windows)
    return counts


def test_dense_site_avoids_sounding_scene_join_explosion(spark, windows_cut):
    inputs, expected = make_dense_site(spark, n_passes=60, n_soundings=800)
    assert_rows(nearest_spectra(*inputs), expected)
    assert sum(windows_cut) <= 9 * 60 + 800


def test_spectra_are_unchanged_when_pixels_exceed_shuffle_partition_capacity(
    spark, session_conf, monkeypatch
):
    session_conf({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr("scenelake.operators.cutting.VALUES_PER_TASK", 50_000)
    inputs, expected = make_dense_site(spark, n_passes=60, n_soundings=800)
    assert_rows(nearest_spectra(*inputs), expected)


def test_resistivity_model_fits_dense_site_without_join_explosion(spark, windows_cut):
    inputs, spectra = make_dense_site(spark, n_passes=60, n_soundings=800)
    held_out = [
        (sounding_id, np.log10(resistivity))
        for sounding_id, resistivity, n, *_ in spectra
        if n and sounding_id % 5 == 0
    ]
    predictions_df = predict_held_out(nearest_spectra(*inputs))
    assert_rows(
        predictions_df,
        [(sounding_id, target, target) for sounding_id, target in held_out],
        tolerance=0.01,
    )
    assert sum(windows_cut) <= 9 * 60 + 800


def test_zones_connect_across_grid_cells_but_not_diagonally(spark):
    arid_mask = [
        "#######.#",
        "......#..",
        "#####.#.#",
        "#...#.#..",
        "#.#...##.",
        "#.#####.#",
    ]
    rows = [
        {
            "tile_id": tile,
            "pixel_row": row,
            "pixel_col": col,
            "ndvi": 0.1 if char == "#" else 0.1999996,
        }
        for tile in "ab"
        for row, line in enumerate(arid_mask)
        for col, char in enumerate(line)
    ]
    ndvi_df = make_df(
        spark, "tile_id string, pixel_row int, pixel_col int, ndvi double", rows
    )
    expected_zones = [(0, 0, 18), (0, 8, 1), (2, 0, 9), (2, 8, 1), (5, 8, 1)]
    assert_rows(
        arid_zones(ndvi_df, square=2),
        [(tile, *zone, 0.1) for tile in "ab" for zone in expected_zones],
    )
