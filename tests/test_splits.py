from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scenelake.operators.splits import allocate_buckets, assign_spatial_splits
from scenelake.settings import PatchSettings
from tests.rows import make_df

PATCH_SIDE_M = 2560


def square_cells(side, top=0, left=0):
    return list(product(range(top, top + side), range(left, left + side)))


def make_patches(spark, cells):
    rows = [
        {
            "epsg": 32632,
            "easting": 200_000.0 + c * PATCH_SIDE_M,
            "northing": 5e6 - r * PATCH_SIDE_M,
        }
        for r, c in cells
    ]
    return make_df(spark, "epsg int, easting double, northing double", rows)


def collect_checked_splits(splits_df):
    """Return the split for each (row, col), asserting that adjacent non-buffer cells share a split."""
    split_by_cell = {
        (
            (5e6 - row.northing) // PATCH_SIDE_M,
            (row.easting - 200_000) // PATCH_SIDE_M,
        ): row.split
        for row in splits_df.collect()
    }
    for (row, col), split in split_by_cell.items():
        adjacent_splits = {
            split_by_cell.get((row + dr, col + dc), split)
            for dr, dc in product((-1, 0, 1), repeat=2)
        }
        assert split == "buffer" or adjacent_splits <= {split, "buffer"}
    return split_by_cell


@pytest.mark.parametrize(
    "places, least_train",
    [
        (square_cells(15), 0.6),
        (square_cells(16), 0.6),
        (
            [
                cell
                for top, left in product((0, 100), repeat=2)
                for cell in square_cells(40, top, left)
            ],
            0.75,
        ),
        (square_cells(200), 0.77),
    ],
)
def test_val_and_test_each_get_about_ten_percent_across_area_sizes(
    spark, places, least_train
):
    split_by_cell = collect_checked_splits(
        assign_spatial_splits(make_patches(spark, places), PatchSettings())
    )
    fractions = {
        split: n / len(places) for split, n in Counter(split_by_cell.values()).items()
    }
    assert fractions["train"] >= least_train and [
        fractions["val"],
        fractions["test"],
    ] == pytest.approx([0.1, 0.1], abs=0.025)


def test_area_too_small_to_split_is_assigned_to_train(spark):
    assert set(
        collect_checked_splits(
            assign_spatial_splits(make_patches(spark, square_cells(3)), PatchSettings())
        ).values()
    ) == {"train"}


def test_splits_ignore_row_order_and_duplicate_locations(spark):
    patches_df = make_patches(spark, square_cells(30))
    duplicated_df = make_patches(spark, square_cells(30)[::-1] * 2).repartition(5)
    assert collect_checked_splits(
        assign_spatial_splits(patches_df, PatchSettings())
    ) == collect_checked_splits(assign_spatial_splits(duplicated_df, PatchSettings()))


def test_new_cells_preserve_existing_assignments_and_split_separation(spark):
    splits_df, previous_splits = None, {}
    for side in (12, 30, 80):
        splits_df = assign_spatial_splits(
            make_patches(spark, square_cells(side, -side // 2, -side // 2)),
            PatchSettings(),
            splits_df,
        )
        current_splits = collect_checked_splits(splits_df)
        assert previous_splits.items() <= current_splits.items()
        previous_splits = current_splits
    counts = Counter(current_splits.values())
    assert (
        counts["train"] > 0.7 * 80**2
        and min(counts["val"], counts["test"]) > 0.06 * 80**2
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 30), min_size=6, max_size=40),
    st.lists(st.integers(30, 3000), min_size=1, max_size=2),
)
def test_bucket_allocation_stays_within_bounds_for_skewed_weights(
    small_weights, large_weights
):
    weights = dict(enumerate(small_weights + large_weights * 4))
    (full_buckets, partial_buckets), total = allocate_buckets(weights, {}, {}), sum(
        weights.values()
    )
    allocations = {
        split: full_buckets[split] | partial_buckets[split] for split in full_buckets
    }
    assert all(
        0.05 * total <= sum(allocation.values()) <= 0.1001 * total
        for allocation in allocations.values()
    )
    assert all(
        sum(allocation.get(bucket, 0) for allocation in allocations.values())
        <= weights[bucket]
        for bucket in weights
    )
