"""Test that a patch refresh reuses intermediate results instead of recomputing them."""

from datetime import timedelta

from scenelake.jobs import training_set
from scenelake.operators.patches import with_pixels
from scenelake.plans import datasets
from scenelake.settings import PatchSettings
from tests.compare import assert_rows
from tests.rows import NOON, SyntheticImagery, with_read_counter

PATCH_SETTINGS = PatchSettings(size=12)


def with_overcast(synthetic):
    synthetic.add("overcast", 24, 24).blocks[-1]["pixels"] = [9] * 12**2
    return synthetic


def test_both_versions_share_one_scan_of_scenes(spark, monkeypatch):
    synthetic = (
        SyntheticImagery()
        .add("early", 18, 18, cloudy=0)
        .add("mixed", 18, 18, cloudy=0)
        .add("late", 18, 18, cloudy=0)
    )
    for block in synthetic.blocks:
        if block["product_name"] == "late" or (
            block["product_name"],
            block["band"],
        ) == ("mixed", "B04"):
            block["decoded_at"] = NOON + timedelta(days=365)
    scenes_df, blocks_df = synthetic.frames(spark)
    scenes_df, read_counter = with_read_counter(scenes_df)
    monkeypatch.setattr(
        datasets, "imagery", lambda *_: (scenes_df, blocks_df.union(blocks_df))
    )

    clear_counts = {
        name: scene.clear[:16, :16].sum() for name, scene in synthetic.arrays().items()
    }
    changes = {
        "early": ("untouched", clear_counts["early"]),
        "mixed": ("replaced", 0),
        "late": ("added", None),
    }
    expected = [
        (name, 0, 0, *change, clear_counts[name]) for name, change in changes.items()
    ]
    assert_rows(datasets.refresh_patch_table(spark, "unused"), expected)
    assert read_counter.value == 3


def test_fetches_bands_only_for_products_with_valid_patches(spark, lake, monkeypatch):
    fetched_products = set()

    def spy_with_pixels(patches_df, scenes_df, blocks_df, size):
        fetched_products.update(
            name for (name,) in blocks_df.select("product_name").collect()
        )
        return with_pixels(patches_df, scenes_df, blocks_df, size)

    monkeypatch.setattr(training_set, "with_pixels", spy_with_pixels)
    scenes_df, blocks_df = with_overcast(
        SyntheticImagery().add("clear", 24, 24, cloudy=0)
    ).frames(spark)
    blocks_with_month_df = blocks_df.selectExpr("*", "'2022-03' AS year_month")
    result = training_set.upsert_patches(
        training_set.get_patch_table(lake),
        scenes_df,
        blocks_with_month_df,
        PATCH_SETTINGS,
    )
    assert fetched_products == {"clear"} and result.scored.count() == 8


def test_reported_split_sizes_match_table_for_malformed_and_empty_batches(spark, lake):
    synthetic = with_overcast(SyntheticImagery().add("wide", 48, 240, cloudy=0))
    synthetic.add(
        "undated",
        24,
        24,
        x=700_000.0,
        cloudy=0,
        acquisition_time=None,
        tile_id=None,
        cloud_cover=None,
    )
    # Inject duplicate blocks and one block with a null product name.
    synthetic.blocks += [
        *synthetic.blocks[::2],
        synthetic.blocks[0] | {"product_name": None},
    ]
    (scenes_df, blocks_df), patch_table = synthetic.frames(
        spark
    ), training_set.get_patch_table(lake)

    for product_name, n_patches in (
        ("overcast", 0),
        ("wide", 80),
        ("undated", 84),
        ("nothing", 84),
    ):
        new_blocks_df = blocks_df.where(f"product_name = '{product_name}'")
        result = training_set.refresh_patches(
            patch_table, scenes_df, blocks_df, new_blocks_df, PATCH_SETTINGS
        )
        assert result.sizes == dict(
            patch_table.read().groupBy("split").count().collect()
        )
        assert sum(result.sizes.values()) == n_patches
