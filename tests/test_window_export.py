"""Test that a combined masked and unmasked export matches two separate runs with only the input scans of one."""

import uuid
from dataclasses import replace

import pytest

from scenelake.jobs.preparation import get_prepared_raster_table
from scenelake.jobs.window_export import export_prepared_windows
from scenelake.plans import rasters
from scenelake.settings import RasterSettings
from scenelake.sources.files import FileStore
from scenelake.sources.lake import INGESTION_LOG, SCENE_CATALOG, SCENE_QA, Lake
from tests.compare import assert_rows, collect_dicts
from tests.rows import (
    NOON,
    SyntheticImagery,
    aoi,
    window_bbox,
    with_read_counter,
    indexed,
    make_log_row,
    table,
)

INPUT_TABLES = ("aois", "scene_headers", "band_blocks")


def make_edge_case_tables(unmasked_settings, masked_settings):
    """Build synthetic rows with duplicates, null keys, a corrupt block and one prior success per configuration."""
    synthetic = SyntheticImagery().add("good", 60, 72, cloudy=0.4).add("bad", 60, 72)
    scene = synthetic.arrays()["good"]
    synthetic.blocks[-1]["pixels"] = [4]
    windows = {
        "a": (2.5, 3.5, 52, 60),
        "b": (20.5, 30.5, 9, 7),
        "c": (5.5, 5.5, 8, 8),
        "edge": (50, 50, 20, 30),
    }
    pairs = [("good", aoi_id) for aoi_id in (*windows, "a", "unknown", None)] + [
        ("bad", "c"),
        ("headless", "a"),
    ]
    success_row = {"product_name": "good", "status": "success", "processed_at": NOON}
    return {
        "aois": [
            aoi(aoi_id, window_bbox(scene, *window))
            for aoi_id, window in windows.items()
        ],
        "scene_headers": synthetic.headers,
        "band_blocks": synthetic.blocks + synthetic.blocks[::4],
        SCENE_CATALOG: [indexed(*pair) for pair in pairs],
        INGESTION_LOG: [
            make_log_row(name) for name in ("good", "good", "bad", "headless")
        ],
        SCENE_QA: [
            success_row | {"aoi_id": a, "config_hash": s.config_hash}
            for a, s in (("b", unmasked_settings), ("c", masked_settings))
        ],
    }


def test_combined_export_adds_no_input_scans(spark, tmp_path, monkeypatch):
    tables = make_edge_case_tables(
        RasterSettings(), RasterSettings(mask_scl_in_raster=True)
    )
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    inputs, read_counters = zip(
        *(with_read_counter(table(spark, name, tables[name])) for name in INPUT_TABLES)
    )
    monkeypatch.setattr(rasters, "_preparation_inputs", lambda *_: inputs)

    assert len(rasters.export_prepared_windows(spark, str(tmp_path)).collect()) == 4 * 5
    # Blocks are scanned twice: once to validate their shapes and once to crop them.
    assert [
        counter.value / len(tables[name])
        for name, counter in zip(INPUT_TABLES, read_counters)
    ] == [1, 1, 2]


def test_combined_export_matches_sequential_exports(spark, tmp_path):
    unmasked_settings = RasterSettings(("B08", "B11"), target_resolution_m=20)
    all_settings = unmasked_settings, replace(
        unmasked_settings, mask_scl_in_raster=True
    )
    tables = {
        name: table(spark, name, rows)
        for name, rows in make_edge_case_tables(*all_settings).items()
    }

    def run_exports(base_dir, *settings_per_run):
        lake = Lake(spark, f"test_{uuid.uuid4().hex}", str(base_dir / "lake"))
        output_dir = base_dir / "out"
        for name in (SCENE_CATALOG, INGESTION_LOG, SCENE_QA):
            lake.append(name, tables[name])
        for settings in settings_per_run:
            export_prepared_windows(
                lake,
                *map(tables.get, INPUT_TABLES),
                FileStore(str(output_dir)),
                settings,
            )
        output_tables = [
            lake.read(SCENE_QA).drop("processed_at"),
            *(get_prepared_raster_table(lake, s).read() for s in all_settings),
        ]
        return output_tables, {
            path.relative_to(output_dir): path.read_bytes()
            for path in output_dir.rglob("*.tif")
        }

    expected_tables, expected_files = run_exports(tmp_path / "in_turn", *all_settings)
    actual_tables, actual_files = run_exports(tmp_path / "together", all_settings)
    assert actual_files == expected_files and len(actual_files) == 8
    for actual_df, expected_df in zip(actual_tables, expected_tables):
        assert actual_df.schema == expected_df.schema
        assert_rows(actual_df, collect_dicts(expected_df))


def test_combined_export_settings_may_differ_only_in_masking(spark, lake, tmp_path):
    inputs = [table(spark, name, []) for name in INPUT_TABLES]
    incompatible_settings = [RasterSettings(), RasterSettings(("B04",))]
    with pytest.raises(ValueError, match="differ only"):
        export_prepared_windows(
            lake, *inputs, FileStore(str(tmp_path / "out")), incompatible_settings
        )


def test_empty_catalog_produces_no_files_and_an_empty_table_per_configuration(
    spark, lake, tmp_path
):
    all_settings = RasterSettings(), RasterSettings(mask_scl_in_raster=True)
    inputs = [table(spark, name, []) for name in INPUT_TABLES]
    assert export_prepared_windows(
        lake, *inputs, FileStore(str(tmp_path / "out")), all_settings
    ).isEmpty()
    assert all(
        get_prepared_raster_table(lake, settings).read().isEmpty()
        for settings in all_settings
    )
