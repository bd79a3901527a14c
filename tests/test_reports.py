import math
from datetime import date, timedelta

import pytest

from scenelake.operators import catalog, log_reports
from scenelake.operators.downloads import download_plan, pending_scenes
from scenelake.settings import (
    DatasetSettings,
    IngestSettings,
    PatchSettings,
    RasterSettings,
)
from tests.compare import assert_rows
from tests.rows import NOON, aoi, indexed, make_log_row, table


def test_pending_scenes_exclude_cloudy_and_ingested_products(spark):
    rows = [
        indexed("limit_T32TPT", cloud_cover=90.0),
        indexed("over_T32TPT", cloud_cover=90.1),
        indexed("nan_T32TPT", cloud_cover=math.nan),
        indexed("done_T32TPT.SAFE"),
        indexed("failed_TABCDE_T32TPT"),
        indexed("a_t32tpt"),
    ]
    log_rows = [
        make_log_row("done_T32TPT", aoi_id="other"),
        make_log_row("failed_TABCDE_T32TPT", "failed_permanent"),
    ]
    pending_df = pending_scenes(
        table(spark, "scene_catalog", rows), table(spark, "ingestion_log", log_rows)
    )
    assert_rows(
        download_plan(pending_df, "/store/").select("product_name", "product_dir"),
        [
            ("limit_T32TPT", "/store/T32TPT/2022_03_15/limit_T32TPT"),
            ("failed_TABCDE_T32TPT", "/store/TABCDE/2022_03_15/failed_TABCDE_T32TPT"),
            ("a_t32tpt", None),
        ],
    )


def test_native_bands_compare_resolution_numerically_and_require_href(spark):
    hrefs = {"B04_100m": "a", "B04_20m": "c", "B04_020m": "b", "B04_10m": None}
    hrefs |= {"b08_10m": "d", "B11_20m\n": "e"}
    rows = [indexed("a", assets={key: {"href": href} for key, href in hrefs.items()})]
    bands_df = catalog.native_bands(
        table(spark, "scene_catalog", rows), ["B04", "B08", "B11"]
    )
    missing = None, None, True
    assert_rows(
        bands_df.drop("id"),
        [("B04", 20, "b", False), ("B08", *missing), ("B11", *missing)],
    )


def test_nan_cloud_cover_ties_with_null(spark):
    later = NOON + timedelta(hours=1)
    rows = [
        indexed("a_T32TPT", cloud_cover=math.nan),
        indexed("b_T32TPT", cloud_cover=None, acquisition_time=later),
    ]
    best_scenes_df = catalog.best_daily_scenes(table(spark, "scene_catalog", rows))
    assert_rows(
        best_scenes_df.select("id", "cloud_cover", "n_candidates"),
        [("b_T32TPT", None, 2)],
    )


def test_revisit_gaps_include_range_boundaries_and_break_ties_by_earliest(spark):
    def make_march_aoi(aoi_id, start_day, end_day):
        return aoi(
            aoi_id,
            [0, 0, 1, 1],
            start=date(2022, 3, start_day),
            end=date(2022, 3, end_day),
        )

    aois = [
        make_march_aoi("tie", 13, 17),
        make_march_aoi("full", 15, 15),
        make_march_aoi("never", 1, 10),
    ]
    catalog_df = table(
        spark, "scene_catalog", [indexed("a", aoi_row["aoi_id"]) for aoi_row in aois]
    )
    assert_rows(
        catalog.revisit_gaps(catalog_df, table(spark, "aois", aois)),
        [
            ("tie", 1, None, 2, date(2022, 3, 13)),
            ("full", 1, None, 0, None),
            ("never", 0, None, 10, date(2022, 3, 1)),
        ],
    )


def test_approx_distinct_counts_are_accurate_and_ignore_duplicates_and_order(spark):
    catalog_df = spark.range(150_000).selectExpr(
        "string(id) AS id",
        "string(id % 40000) AS aoi_id",
        "timestamp_seconds(id * 60) AS acquisition_time",
    )
    duplicated_df = catalog_df.union(
        catalog_df.selectExpr("concat(id, '.SAFE')", "aoi_id", "acquisition_time")
    )
    counts_df = catalog.distinct_counts(catalog_df).drop("n_rows")
    assert_rows(
        catalog.distinct_counts(duplicated_df.repartition(3)).drop("n_rows"),
        counts_df.collect(),
    )
    total = counts_df.where("period = 'all'").first()
    assert (total.n_products, total.n_aois) == pytest.approx(
        (150_000, 40_000), rel=0.03
    )


def test_session_ends_only_when_gap_exceeds_six_hours(spark):
    start_hours = {"a": 0, "b": 6, "c": 11.9, "d": 17.9001}
    rows = [
        make_log_row(name, "failed_retryable", start)
        for name, start in start_hours.items()
    ]
    log_df = table(spark, "ingestion_log", rows * 2)
    assert_rows(
        log_reports.sessionize_runs(log_df).select("n_scenes", "first_failure"),
        [(3, "a"), (1, "d")],
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: IngestSettings(max_cloud_cover=101),
        lambda: RasterSettings(bands=("B04", "B04")),
        lambda: RasterSettings(bands=("B04'); --",)),
        lambda: RasterSettings(target_resolution_m=15),
        lambda: PatchSettings(max_invalid=20),
        lambda: DatasetSettings(date(2022, 2, 1), date(2022, 1, 1)),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError):
        build()
