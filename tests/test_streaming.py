from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from scenelake import schemas
from scenelake.sources.versioned import VersionedTable
from scenelake.streaming import blocks, catalog, log
from tests.compare import assert_rows
from tests.rows import NOON, SyntheticImagery, aoi, item, make_log_row, make_page, table


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Append source rows and run a streaming query, optionally crashing once after its n-th commit and restarting."""
    source_dir = str(tmp_path / "inbox")
    commit = VersionedTable._publish

    def append_and_run(table_name, rows, start_query, crash_after=None):
        table(spark, table_name, rows).write.mode("append").parquet(source_dir)
        stream_df = spark.readStream.schema(schemas.TABLES[table_name]).parquet(
            source_dir
        )
        commits = []

        def commit_then_crash(*args, **kwargs):
            commits.append(commit(*args, **kwargs))
            if len(commits) == crash_after:
                raise OSError("made-up crash")

        if crash_after:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(VersionedTable, "_publish", commit_then_crash)
                start_query(stream_df).awaitTermination()
        start_query(stream_df).awaitTermination()

    return append_and_run


def test_late_page_does_not_overwrite_newer_revision(spark, lake, deliver):
    aois_df = table(spark, "aois", [aoi("field", [0, 0, 1, 1])])
    for pages in (
        [make_page(5, item("a", cloud=5))],
        [make_page(1, item("a"), item("b")), make_page(6, body="{")],
    ):
        deliver(
            "stac_pages",
            pages,
            lambda stream_df: catalog.start_index_stream(lake, stream_df, aois_df),
        )
    index_df = catalog.live_index_table(lake).read()
    assert_rows(
        index_df.select("id", "page_id", "cloud_cover"), [("a", 5, 5.0), ("b", 1, 10.0)]
    )


def test_health_stream_counts_late_rows_exactly_once_after_crash(lake, deliver):
    def start_query(stream_df):
        return log.start_health_stream(lake, stream_df)

    first_batch = [
        make_log_row("a", file_size_bytes=7),
        make_log_row("b", hours=2400, aoi_id="hill"),
    ]
    deliver("ingestion_log", first_batch, start_query)
    deliver(
        "ingestion_log",
        [*first_batch, make_log_row("c", "failed_retryable")],
        start_query,
        crash_after=1,
    )
    metrics_df = log.health_table(lake).read().drop("window_start")
    assert_rows(metrics_df, [(None, 1, 1, 0, 7, 1.0), ("hill", 1, 0, 0, 0, 1.0)])


def test_scene_is_marked_ready_exactly_once(spark, lake, deliver):
    synthetic = SyntheticImagery().add("scene", 24, 30)
    scenes_df, _ = synthetic.frames(spark)
    last_block = synthetic.blocks.pop() | {"decoded_at": NOON + timedelta(days=200)}

    def start_query(stream_df):
        return blocks.start_completeness_stream(lake, stream_df, scenes_df)

    deliver("band_blocks", synthetic.blocks * 2, start_query)
    assert_rows(blocks.completeness_table(lake).read(), [("scene", 10, 9, False, None)])
    deliver("band_blocks", [last_block], start_query, crash_after=2)
    deliver("band_blocks", [last_block, *synthetic.blocks], start_query)
    assert_rows(
        blocks.ready_scenes_table(lake).read(), [("scene", last_block["decoded_at"])]
    )


def test_bands_are_joined_exactly_once_regardless_of_arrival_order(
    spark, lake, deliver
):
    synthetic = SyntheticImagery().add("a", 24, 30).add("b", 30, 24)
    scenes_df, _ = synthetic.frames(spark)

    def start_query(stream_df):
        return blocks.start_ndvi_stream(lake, stream_df, scenes_df)

    def select_blocks(*product_bands):
        return [
            block
            for block in synthetic.blocks
            if (block["product_name"], block["band"]) in product_bands
        ]

    deliver(
        "band_blocks",
        select_blocks(("a", "B04"), ("a", "SCL"), ("b", "B08")) * 2,
        start_query,
    )
    deliver(
        "band_blocks",
        select_blocks(("a", "B08"), ("b", "SCL"), ("b", "B08")),
        start_query,
        crash_after=1,
    )
    deliver(
        "band_blocks",
        [b for b in synthetic.blocks if b not in select_blocks(("b", "B08"))],
        start_query,
        crash_after=2,
    )

    ndvi_by_pixel = {}
    for scene in synthetic.arrays().values():
        for row, col in np.argwhere(scene.land).tolist():
            ndvi_by_pixel.setdefault((row, col), []).append(scene.ndvi[row, col])
    expected = [
        (*pixel, len(values), np.mean(values))
        for pixel, values in ndvi_by_pixel.items()
    ]
    assert_rows(
        blocks.read_ndvi_composite(lake).drop("tile_id", "quarter_start"), expected
    )


def test_product_state_recovers_from_crash_and_keeps_success_after_later_failures(
    lake, deliver
):
    def start_query(stream_df):
        return log.start_product_state_stream(lake, stream_df)

    first_batch = [
        make_log_row("a", hours=1),
        make_log_row("b", "failed_retryable", hours=5),
    ]
    second_batch = [
        make_log_row("a", "failed_permanent", hours=9),
        make_log_row("b", "failed_permanent", hours=5),
        make_log_row("a"),
    ]
    deliver("ingestion_log", first_batch, start_query, crash_after=1)
    deliver("ingestion_log", first_batch + second_batch * 2, start_query, crash_after=1)
    timestamps = {
        hours: NOON + timedelta(hours=hours, seconds=1) for hours in (0, 5, 9)
    }
    expected = [
        ("a", "success", 3, 1, timestamps[9], timestamps[0]),
        ("b", "failed_permanent", 2, 2, timestamps[5], None),
    ]
    assert_rows(log.product_state_table(lake).read(), expected)


def test_blocks_are_buffered_until_late_header_arrives(spark, lake, deliver):
    synthetic = SyntheticImagery().add("scene", 24, 24)
    scenes_df, _ = synthetic.frames(spark)
    deliver(
        "band_blocks",
        synthetic.blocks,
        lambda stream_df: blocks.start_ndvi_stream(lake, stream_df, scenes_df.limit(0)),
    )
    deliver(
        "band_blocks",
        synthetic.blocks[:1],
        lambda stream_df: blocks.start_ndvi_stream(lake, stream_df, scenes_df),
    )
    assert (
        blocks.read_ndvi_composite(lake).count()
        == synthetic.arrays()["scene"].land.sum()
    )


def test_composite_is_merged_and_stored_per_grid_cell_not_per_pixel(
    spark, lake, deliver
):
    synthetic = SyntheticImagery().add("a", 48, 48).add("b", 24, 30)
    scenes_df, _ = synthetic.frames(spark)
    for name in "ab":
        batch = [block for block in synthetic.blocks if block["product_name"] == name]
        deliver(
            "band_blocks",
            batch,
            lambda stream_df: blocks.start_ndvi_stream(lake, stream_df, scenes_df),
        )
    n_observations = sum(scene.land.sum() for scene in synthetic.arrays().values())
    assert_rows(
        blocks.read_ndvi_composite(lake).selectExpr("sum(n_observations)"),
        [(n_observations,)],
    )
    assert blocks.ndvi_totals_table(lake).read().count() == 4


def test_rejects_composite_with_per_pixel_schema(spark, lake):
    blocks.ndvi_totals_table(lake).replace(spark.range(1).selectExpr("0 AS pixel_row"))
    with pytest.raises(ValueError, match="one row per pixel"):
        blocks.read_ndvi_composite(lake)
