import hashlib
import io
import json
import re
import zipfile
from collections import Counter

import numpy as np
import pytest

from scenelake.plans import datasets, ingestion, rasters
from tests.bruteforce.ingestion import Ingestion
from tests.bruteforce.scenes import LAYERS, assemble_scenes, mean_of, split_window
from tests.bruteforce.tables import group_by, parse_product_name, parse_tile_id
from tests.compare import assert_rows, collect_dicts


@pytest.fixture(scope="module")
def model(tables):
    return Ingestion(tables)


def unzip_archive(content):
    """Return the product name, archive members by path and each band's finest (resolution, image) pair."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    members = {
        name.partition("/")[2]: archive.read(name) for name in archive.namelist()
    }
    images = {}
    for path in sorted(members, reverse=True):
        if (match := re.fullmatch(r"IMG_DATA/(...)_(\d+)m\.npy", path)) and match[
            1
        ] in LAYERS:
            images[match[1]] = int(match[2]), np.load(io.BytesIO(members[path]))
    return archive.namelist()[0].partition(".SAFE/")[0], members, images


def test_ingest_pending_scenes(spark, data_dir, model):
    result = ingestion.ingest_pending_scenes(spark, data_dir)
    outcomes = {name: model.outcome(name) for name in model.pending}
    expected = [
        (
            name,
            o.aoi_id,
            o.status,
            o.tile,
            o.day,
            o.folder,
            None if o.content is None else len(o.content),
        )
        for name, o in outcomes.items()
    ]
    assert_rows(result.drop("error_message"), expected)
    for row in collect_dicts(result):
        assert (row["error_message"] is None) == (row["status"] == "success")
        assert len(row["error_message"] or "") <= 500


def test_resume_ingestion(spark, data_dir, tables, model):
    prior_row_counts = Counter(row["product_name"] for row in tables["ingestion_log"])
    statuses = {name: model.outcome(name).status for name in model.pending}
    expected = [
        (
            name,
            prior_row_counts[name],
            int(name in statuses),
            statuses.get(name),
            name in tables.ingested or statuses.get(name) == "success",
            int(statuses.get(name) == "success"),
        )
        for name in {*prior_row_counts, *statuses}
    ]
    assert_rows(ingestion.resume_ingestion(spark, data_dir), expected)


def test_ingestion_retries_until_no_progress(spark, data_dir, model):
    history, run_number, new_statuses = (
        {name: [] for name in model.pending},
        0,
        ["success"],
    )
    while "success" in new_statuses:
        run_number, new_statuses = run_number + 1, []
        for name, statuses in history.items():
            if "success" not in statuses:
                statuses.append(model.outcome(name, run_number).status)
                new_statuses.append(statuses[-1])
    expected = [
        (name, len(attempts), attempts[0], attempts[-1], run_number)
        for name, attempts in history.items()
    ]
    assert_rows(ingestion.ingest_until_settled(spark, data_dir), expected)


def test_write_scene_sidecars(spark, data_dir, tables, model):
    sidecars = {
        parse_product_name(row["product_name"]): row
        for row in collect_dicts(ingestion.write_scene_sidecars(spark, data_dir))
    }
    products = group_by(
        tables["scene_catalog"], lambda row: parse_product_name(row["id"])
    )
    assert set(sidecars) <= set(products)
    for name, rows in products.items():
        record, sidecar = model.records.get(name + ".SAFE"), sidecars.get(name)
        sort_keys = [(-row["ingested_at"].timestamp(), row["id"]) for row in rows]
        latest_rows = [
            row for row, sort_key in zip(rows, sort_keys) if sort_key == min(sort_keys)
        ]
        if not (record and parse_tile_id(name) and model.verifies(record)):
            assert sidecar is None
        elif sidecar is None:
            assert any(row["acquisition_time"] is None for row in latest_rows)
        else:
            content = model.contents[record["product_id"]]
            allowed = [
                [
                    row["id"],
                    row["collection"],
                    parse_tile_id(name),
                    row["acquisition_time"],
                    row["bbox"],
                ]
                + [
                    record["product_id"],
                    record["content_length"],
                    record["checksum"],
                    len(content),
                ]
                + [hashlib.md5(content).hexdigest(), row["source_catalog"]]
                for row in latest_rows
            ]
            assert repr(list(sidecar.values())[:11]) in map(repr, allowed)
            assert len(sidecar) == 14 and None not in list(sidecar.values())[11:]


def test_read_band_blocks(spark, data_dir, tables):
    expected = []
    for archive in tables["scene_archives"]:
        if zipfile.is_zipfile(io.BytesIO(archive["content"])):
            name, members, images = unzip_archive(archive["content"])
            grids = {
                grid["band"]: grid
                for grid in json.loads(members.get("grids.json", "[]"))
            }
            for band, (resolution_m, image) in images.items():
                origin = [
                    grids.get(band, {}).get(field)
                    for field in ("epsg", "origin_x", "origin_y")
                ]
                for row, col, height, width in split_window(
                    0, 0, *image.shape, 240 // resolution_m
                ):
                    block = (
                        row,
                        col,
                        height,
                        width,
                        image[row : row + height, col : col + width],
                    )
                    expected.append(
                        (
                            archive["product_id"],
                            name,
                            band,
                            resolution_m,
                            *origin,
                            *block,
                        )
                    )
    assert_rows(rasters.read_band_blocks(spark, data_dir), expected)


def test_unpack_ingested_scenes(spark, data_dir, model):
    expected = []
    for name in model.pending:
        if (content := model.outcome(name).content) is not None:
            is_readable = zipfile.is_zipfile(io.BytesIO(content))
            images = unzip_archive(content)[2].values() if is_readable else []
            expected.append(
                (name, is_readable, len(images), sum(image.size for _, image in images))
            )
    assert_rows(rasters.unpack_ingested_scenes(spark, data_dir), expected)


def test_archives_to_dataset(spark, data_dir, model):
    def read_scene(name, content):
        if not zipfile.is_zipfile(io.BytesIO(content)):
            return None
        _, members, images = unzip_archive(content)
        header = dict.fromkeys(["tile_id", "acquisition_time", "cloud_cover"]) | {
            "product_name": name,
            "metadata_xml": members.get("MTD_MSIL2A.xml"),
            "grids": json.loads(members.get("grids.json", "[]")),
        }
        blocks = [
            {"product_name": name, "band": band, "row0": 0, "col0": 0, "pixels": image}
            | {"height": image.shape[0], "width": image.shape[1]}
            for band, (_, image) in images.items()
        ]
        return assemble_scenes([header], blocks).get(name) if len(images) == 5 else None

    expected = []
    for name in model.pending:
        outcome = model.outcome(name)
        if outcome.status != "success":
            expected.append((name, "not_ingested", 0, 0, None, None))
        elif scene := read_scene(name, outcome.content):
            valid_patches = [patch.clamped for patch in scene.patches() if patch.kept]
            means = [
                mean_of([values[band] for values in valid_patches]) for band in (0, 2)
            ]
            expected.append(
                (name, "prepared", len(scene.patches()), len(valid_patches), *means)
            )
        else:
            expected.append((name, "unusable", 0, 0, None, None))
    assert_rows(datasets.archives_to_dataset(spark, data_dir), expected, tolerance=1e-7)
