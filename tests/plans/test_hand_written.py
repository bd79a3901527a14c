"""Test tie-breaking, null handling and precedence rules in reports against hand-computed results."""

import json
from datetime import date, timedelta

import pytest

from scenelake import schemas
from scenelake.plans.lookup import get_all_plans
from scenelake.settings import RasterSettings
from tests.compare import assert_rows
from tests.rows import (
    NOON,
    SyntheticImagery,
    aoi,
    indexed,
    make_log_row,
    make_page,
    make_product_record,
    table,
)

RETRYABLE = "failed_retryable"
PERMANENT = "failed_permanent"


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(name, **tables):
        for table_name, rows in tables.items():
            table(spark, table_name, rows).write.parquet(
                f"{tmp_path}/{table_name}.parquet"
            )
        return get_all_plans()[name](spark, str(tmp_path))

    return run_plan


def make_assets(*keys, href=None):
    return {key: {"href": href and f"{href}/{key}"} for key in keys}


def make_qa_row(
    name,
    aoi_id="field",
    status=schemas.SUCCESS,
    config_hash=RasterSettings().config_hash,
    **columns,
):
    return {
        "product_name": name,
        "aoi_id": aoi_id,
        "status": status,
        "config_hash": config_hash,
        **columns,
    }


def test_failure_causes_requires_strictly_later_success_for_recovery(run):
    def make_failure(name, message, hours=0, status=RETRYABLE):
        return make_log_row(name, status, hours, error_message=message)

    log = [make_failure("later", "Download x")] * 2 + [
        make_failure("tied", "Download y"),
        make_failure("between", "Download"),
    ]
    log += [
        make_log_row("later", hours=1),
        make_log_row("tied"),
        make_log_row("between", hours=1),
        make_failure("between", "Download", 2),
    ]
    log += [
        make_failure("a", "download"),
        make_failure("a", None),
        make_failure("later", "Size mismatch", status=PERMANENT),
    ]
    expected = [
        (RETRYABLE, "download", 4, 3, 1),
        (RETRYABLE, "other", 2, 1, 0),
        (PERMANENT, "size", 1, 1, 1),
    ]
    assert_rows(run("failure_causes", ingestion_log=log), expected)


def test_quota_is_exceeded_only_above_limit_and_resets_monthly(run):
    log = [make_log_row("a", file_size_bytes=10**13)] * 2 + [
        make_log_row("b"),
        make_log_row("c", RETRYABLE, file_size_bytes=5),
    ]
    log += [
        make_log_row("a", hours=12, file_size_bytes=1),
        make_log_row("d", hours=24 * 17),
    ]
    expected = [
        (date(2022, 3, 15), 2, 10**13, 10**13, 1.0, False),
        (date(2022, 3, 16), 1, 1, 10**13 + 1, 1.0, True),
        (date(2022, 4, 1), 1, 0, 0, 0.0, False),
    ]
    assert_rows(run("download_quota_usage", ingestion_log=log), expected)


def test_target_crs_prefers_most_products_then_lowest_epsg(run):
    def make_scene(scene_id, aoi_id, epsg):
        return indexed(scene_id, aoi_id, properties={"proj:epsg": epsg})

    rows = [
        make_scene("a_T32AAA", "tie", "32633"),
        make_scene("a_T32AAA.SAFE", "tie", "32633"),
        make_scene("b", "tie", "32632"),
    ]
    rows += [
        make_scene("a", "most", "32633"),
        make_scene("b", "most", "32633"),
        make_scene("c", "most", "32632"),
    ]
    rows += [
        make_scene("a_T32AAA", "none", "32632.0"),
        make_scene("b", "none", None),
        make_scene("c", None, "32632"),
    ]
    expected = [
        ("tie", 1, 2, 32632, 1, True),
        ("most", 0, 2, 32633, 1, True),
        ("none", 1, 0, None, 0, False),
    ]
    assert_rows(run("multi_zone_aois", scene_catalog=rows), expected)


def test_band_availability_includes_products_without_assets(run):
    rows = [
        indexed("a", assets=make_assets("B04")),
        indexed("a.SAFE", assets=make_assets("B04", "b04")),
        indexed("b", assets={}),
    ]
    rows += [
        indexed("c", None, assets=make_assets("B04")),
        indexed("d", acquisition_time=None, assets=make_assets("B04")),
    ]
    expected = [("field", date(2022, 1, 1), key, 2, 1, 0.5) for key in ("B04", "b04")]
    assert_rows(run("band_availability", scene_catalog=rows), expected)


def test_aoi_progress_tracks_downloads_globally_and_preparation_per_aoi(run):
    cloud_covers = {
        "done": 90.0,
        "done.SAFE": 99.0,
        "stale": 0.0,
        "open": 5.0,
        "cloudy": 90.1,
        "unknown": None,
    }
    result = run(
        "aoi_progress",
        aois=[aoi("field"), aoi("idle")],
        scene_catalog=[
            indexed(scene_id, cloud_cover=cloud_cover)
            for scene_id, cloud_cover in cloud_covers.items()
        ],
        ingestion_log=[
            make_log_row("done", aoi_id="hill"),
            make_log_row("stale"),
            make_log_row("cloudy"),
            make_log_row("open", PERMANENT),
        ],
        scene_qa=[
            make_qa_row("done"),
            make_qa_row("done"),
            make_qa_row("cloudy"),
            make_qa_row("stale", "idle"),
            make_qa_row("stale", config_hash="other"),
        ],
    )
    assert_rows(result, [("field", 5, 3, 2, 1, 1), ("idle", 0, 0, 0, 0, 0)])


def test_qa_summary_counts_duplicates_and_ignores_missing_fractions(run):
    rows = [
        make_qa_row("a", valid_fraction=value)
        for value in (0.2, 0.2, 0.8, None, float("nan"))
    ]
    rows.append(make_qa_row("b", status=PERMANENT))
    expected = [
        ("field", "success", 5, 1, 0.4, 0.2, 0.8),
        ("field", PERMANENT, 1, 1, None, None, None),
    ]
    assert_rows(run("qa_summary", scene_qa=rows), expected)


def test_validate_grids_reports_first_failed_check(run):
    header = SyntheticImagery().add("ok", 12, 18).headers[0]
    first_grid, *other_grids = header["grids"]
    faults = {
        "extent": {"width": 1},
        "pixel_size": {"pixel_size": 11.0},
        "origin": {"origin_y": 0.0},
        "crs": {"epsg": 32633},
        "incomplete": {"height": None},
        "missing_band": {"band": "B02"},
    }
    headers = [
        header | {"grids": [*header["grids"], {"band": "B01"}], "metadata_xml": None}
    ]
    for reason, fault in faults.items():
        first_grid = first_grid | fault
        headers.append(
            header | {"product_name": reason, "grids": [first_grid, *other_grids]}
        )
    expected = [
        ("ok", "ok", None, 32632, 180, 120),
        *((name, PERMANENT, name, None, None, None) for name in faults),
    ]
    assert_rows(run("validate_grids", scene_headers=headers), expected)


def test_scl_class_shares_weights_pixels_by_area_and_deduplicates_blocks(run):
    def make_block(name, resolution_m, pixels, band="SCL"):
        raster_fields = {
            "row0": 0,
            "col0": 0,
            "height": 1,
            "width": len(pixels),
            "pixels": pixels,
        }
        return {
            "product_name": name,
            "tile_id": "T",
            "band": band,
            "resolution_m": resolution_m,
            **raster_fields,
        }

    blocks = [make_block("a", 20, [4, 5])] * 2 + [
        make_block("b", 10, [4, 4]),
        make_block("b", 10, [9], "B04"),
    ]
    assert_rows(
        run("scl_class_shares", band_blocks=blocks),
        [("T", 4, 600, 0.6, 2), ("T", 5, 400, 0.4, 1)],
    )


def test_download_is_skipped_only_on_exact_archive_path_match(run):
    def build_path(name):
        return f"/lake/bronze/T32AAA/2022_03_15/{name}/{name}.zip"

    complete, truncated, temporary, unknown, ingested = (
        f"{name}_T32AAA" for name in ("whole", "short", "draft", "unknown", "done")
    )
    sizes = {
        build_path(complete): 3,
        build_path(truncated): 0,
        f"{build_path(temporary)}.tmp": 3,
        build_path(unknown): 3,
    }
    extra_rows = [
        indexed(complete, acquisition_time=NOON - timedelta(days=1), cloud_cover=95.0),
        indexed("no_tile"),
    ]
    result = run(
        "skip_stored_archives",
        scene_catalog=[
            *map(indexed, (complete, truncated, temporary, unknown, ingested)),
            *extra_rows,
        ],
        ingestion_log=[make_log_row(ingested)],
        odata_products=[
            make_product_record(name, b"zip")
            for name in (complete, truncated, temporary)
        ],
        stored_files=[
            {"file_path": path, "size_bytes": size} for path, size in sizes.items()
        ],
    )
    outcomes = {
        complete: ("skip", 3, True),
        truncated: ("skip", 0, False),
        unknown: ("skip", 3, None),
    }
    outcomes[temporary] = "download", None, None
    assert_rows(
        result,
        [(name, build_path(name), *outcome) for name, outcome in outcomes.items()],
    )


def test_collection_title_uses_latest_entry_even_if_null(run):
    def make_listing(page_id, *entries):
        return make_page(
            page_id,
            body=json.dumps(
                {"collections": [{"id": i, "title": title} for i, title in entries]}
            ),
        )

    pages = [
        make_listing(
            2,
            ("Sentinel", "first"),
            ("Sentinel", None),
            ("a-sentinel", "new"),
            (None, "sentinel"),
        )
    ]
    pages += [
        make_listing(1, ("a-sentinel", "old"), ("sentinel", "own"), ("other", "x")),
        make_page(3, body='{"collections":['),
    ]
    expected = [("Sentinel", None), ("a-sentinel", "new"), ("sentinel", "own")]
    assert_rows(run("filter_collections", stac_pages=pages), expected)


def test_wasted_bytes_sums_all_downloads_except_largest(run):
    log = [make_log_row("a", file_size_bytes=5)] * 2 + [
        make_log_row("a", hours=1, file_size_bytes=9),
        make_log_row("a", hours=2),
    ]
    log += [
        make_log_row("a", PERMANENT, 3),
        make_log_row("b"),
        make_log_row("c", "Success"),
    ]
    end_times = [NOON + timedelta(hours=hours, seconds=1) for hours in range(3)]
    assert_rows(
        run("ingested_products", ingestion_log=log),
        [
            ("a", 3, end_times[0], end_times[2], 5),
            ("b", 1, end_times[0], end_times[0], 0),
        ],
    )


def test_resolve_products_uses_first_hit_even_if_incomplete(run):
    checksums = [
        {"algorithm": "BLAKE3", "value": "1"},
        {"algorithm": "md5", "value": "AB"},
        {"algorithm": "MD5"},
    ]
    products = [
        make_product_record("a", b"", product_id="3", hit_rank=1),
        make_product_record(
            "a", b"", product_id="2", hit_rank=1, content_length=None, checksum=None
        ),
        make_product_record("a", b"", product_id="1", hit_rank=2),
        make_product_record("b", b"xy", checksum=checksums),
        make_product_record("c", b"") | {"name": "c"},
    ]
    result = run(
        "resolve_products",
        scene_catalog=map(indexed, ("a", "a.SAFE", "b", "c")),
        odata_products=products,
    )
    not_found = "c", 0, None, None, None, "Product not found in OData: c.SAFE"
    assert_rows(
        result,
        [("a", 3, "2", None, None, None), ("b", 1, "id-b", 2, "ab", None), not_found],
    )


def test_asset_keys_are_merged_by_exact_id(run):
    rows = [
        indexed("a", assets=make_assets("b", "Z")),
        indexed("a", assets=make_assets("b", "a")),
        indexed("a.SAFE", assets={}),
    ]
    assert_rows(
        run("asset_keys", scene_catalog=rows),
        [("a", ["Z", "a", "b"], 3), ("a.SAFE", [], 0)],
    )


def test_band_hrefs_does_not_fall_back_to_other_resolutions(run):
    assets = make_assets("B04_10m", "B08_20m", "SCL_20m", href="x") | make_assets(
        "B11_20m"
    )
    result = run(
        "band_hrefs", scene_catalog=[indexed("a", assets=assets, cloud_cover=None)] * 2
    )
    assert_rows(result, [("a", None, "x/B04_10m", None, None, None, "x/SCL_20m")] * 2)


def test_status_summary_counts_all_log_rows_and_sorts_null_aoi_first(run):
    log = [
        make_log_row("a", aoi_id="field"),
        *[make_log_row("a", RETRYABLE, aoi_id="field")] * 2,
        make_log_row("b"),
    ]
    summary = run("status_summary", ingestion_log=log).collect()
    assert summary == [
        (None, "success", 1),
        ("field", RETRYABLE, 2),
        ("field", "success", 1),
    ]


def test_catalog_distinct_counts_returns_total_row_for_empty_catalog(run):
    assert_rows(run("catalog_distinct_counts", scene_catalog=[]), [("all", 0, 0, 0, 0)])
