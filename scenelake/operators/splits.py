"""Spatial train/val/test splits for patches, and leakage checks for naive splits.

Tiles overlap and every pass revisits the same locations, so splitting by patch, product or tile
leaks training locations into the held-out sets and inflates validation scores.
"""

from collections import Counter
from collections.abc import Collection, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scenelake.functions.spectral import PIXEL_M
from scenelake.functions.values import hash_bucket
from scenelake.operators.cells import (
    BOX,
    CELL,
    cell_index,
    intersects_box,
    nest_box,
    with_cells,
)
from scenelake.operators.coordinates import with_wgs84_box
from scenelake.operators.patches import GEOREFERENCE, PATCH_KEY
from scenelake.operators.windows import WINDOW, with_window_box
from scenelake.scaling import checkpointed, prevent_broadcast
from scenelake.settings import PatchSettings

TRAIN = "train"
VAL = "val"
TEST = "test"
BUFFER = "buffer"
HELD_OUT_SHARES = {TEST: 0.1, VAL: 0.1}

# A patch's window in its raster, and the UTM position of its upper-left corner. All passes over the
# same location share the latter, regardless of tile.
PATCH_LOCATION_COLUMNS = [*GEOREFERENCE, *WINDOW]
LOCATION_KEY = ["epsg", "easting", "northing"]

# Districts are hashed into this many buckets (the ``lot`` column), so the bucket table is bounded for any dataset.
N_BUCKETS = 2**16
# Limits that keep strips (partial buckets) from taking too much training data: the maximum share of patches
# at a location added only to make a strip non-empty, and the minimum share that must remain in train.
MAX_LOCATION_SHARE = 0.25
MIN_TRAIN_SHARE = 1 / 3

# Maps each held-out split to the number of patches allocated to it from each bucket.
BucketAllocations = dict[str, dict[int, float]]

_METRES_PER_DEGREE = 111_320
_FLOAT_TOLERANCE_DEGREES = 2e-6


def with_location(patches: DataFrame) -> DataFrame:
    corner_exprs = (
        f"origin_x + col0 * {PIXEL_M} AS easting",
        f"origin_y - row0 * {PIXEL_M} AS northing",
    )
    return patches.selectExpr("*", *corner_exprs)


def assign_spatial_splits(
    patches: DataFrame,
    settings: PatchSettings,
    existing_splits: DataFrame | None = None,
    other_patch_counts: Mapping[str, int] | None = None,
    with_counts: bool = False,
) -> DataFrame:
    """Return the bounding box and ``split`` per ``LOCATION_KEY``, including ``existing_splits`` rows unchanged.

    The same rule applies at every dataset size. Val and test receive whole districts while those fit their
    target share, then a strip along the edge of one more. New locations that touch another split are marked
    as ``buffer``, so touching patches never end up in two of train, val and test. Strips are skipped if they
    and their buffers would leave train below ``MIN_TRAIN_SHARE``, as in regions only a few patches wide.

    ``existing_splits`` is the result of a previous run. ``other_patch_counts`` counts the dataset's remaining
    patches by split, so that new locations rebalance the overall shares. ``with_counts`` adds
    ``n_patches``, the number of ``patches`` at each location.
    """
    locations = _aggregate_locations(patches, settings, existing_splits)
    bucket_counts = locations.groupBy("lot", "split").agg(F.sum("n_patches")).collect()
    existing_counts = Counter(other_patch_counts)
    splits_by_bucket = {}
    new_counts = {}
    for bucket, split, n_patches in bucket_counts:
        if split is None:
            new_counts[bucket] = n_patches
        else:
            existing_counts[split] += n_patches
            splits_by_bucket.setdefault(bucket, set()).add(split)
    total = sum(new_counts.values()) + existing_counts.total()
    full_buckets, strips = allocate_buckets(
        new_counts, existing_counts, splits_by_bucket
    )
    assigned = checkpointed(
        _apply_allocations(
            locations,
            {split: full_buckets[split] | strips[split] for split in full_buckets},
            total,
            settings,
        )
    )
    (n_train,) = (
        assigned.where(f"split = '{TRAIN}'")
        .selectExpr("nvl(sum(n_patches), 0)")
        .first()
    )
    if (
        any(strips.values())
        and n_train + Counter(other_patch_counts)[TRAIN] < MIN_TRAIN_SHARE * total
    ):
        assigned = _apply_allocations(locations, full_buckets, total, settings)
    return assigned if with_counts else assigned.drop("n_patches")


def allocate_buckets(
    new_counts: Mapping[int, int],
    existing_counts: Mapping[str, int],
    splits_by_bucket: Mapping[int, Collection[str]],
) -> tuple[BucketAllocations, BucketAllocations]:
    """Return the full-bucket and strip (partial-bucket) allocations for val and test.

    ``new_counts`` counts patches at new locations per bucket, ``existing_counts`` counts already assigned
    patches per split, and ``splits_by_bucket`` lists the splits already present in each bucket. If a bucket
    contains only val or only test (ignoring buffer), its new locations go to that split.
    """
    total = sum(new_counts.values()) + sum(existing_counts.values())
    remaining = dict(sorted(new_counts.items()))
    full_buckets = {}
    for split in HELD_OUT_SHARES:
        full_buckets[split] = {
            bucket: remaining.pop(bucket)
            for bucket in list(remaining)
            if {*splits_by_bucket.get(bucket, ())} - {BUFFER} == {split}
        }
    deficits = {
        split: share * total
        - existing_counts.get(split, 0)
        - sum(full_buckets[split].values())
        for split, share in HELD_OUT_SHARES.items()
    }
    for bucket in [bucket for bucket in remaining if bucket not in splits_by_bucket]:
        target_split = max(deficits, key=deficits.get)
        if remaining[bucket] <= deficits[target_split]:
            full_buckets[target_split][bucket] = remaining.pop(bucket)
            deficits[target_split] -= new_counts[bucket]
    strips = {split: {} for split in deficits}
    for split, deficit in deficits.items():
        # A strip loses patches to the buffer along its edge, so skip it when the deficit is small.
        if deficit > HELD_OUT_SHARES[split] * total / 8 and remaining:
            strip_buckets = {
                bucket for allocation in strips.values() for bucket in allocation
            }
            bucket = min(
                remaining,
                key=lambda b: (
                    -min(remaining[b], deficit),
                    b in strip_buckets,
                    b in splits_by_bucket,
                    remaining[b],
                ),
            )
            strips[split][bucket] = min(deficit, remaining[bucket])
    return full_buckets, strips


def _aggregate_locations(
    patches: DataFrame, settings: PatchSettings, existing_splits: DataFrame | None
) -> DataFrame:
    """Return each location's bounding box, ``n_patches``, ``district``, ``lot`` and ``split`` (null if new)."""
    records = patches.selectExpr(
        *LOCATION_KEY, "1 AS n_patches", "string(NULL) AS split"
    )
    if existing_splits is not None:
        records = records.union(existing_splits.selectExpr(*LOCATION_KEY, "0", "split"))
    counts = records.groupBy(LOCATION_KEY).agg(
        F.sum("n_patches").alias("n_patches"), F.max("split").alias("split")
    )
    patch_metres = settings.size * PIXEL_M
    district_degrees = _degrees(settings.size * settings.district_side)
    locations = with_wgs84_box(
        counts,
        left="easting",
        bottom=f"northing - {patch_metres}",
        right=f"easting + {patch_metres}",
        top="northing",
    )
    district = f"struct({cell_index('west', district_degrees)}, {cell_index('south', district_degrees)}) AS district"
    bucket = hash_bucket(N_BUCKETS, "district", str(settings.split_seed))
    return checkpointed(locations.selectExpr("*", district).withColumn("lot", bucket))


def _apply_allocations(
    locations: DataFrame,
    allocations: BucketAllocations,
    total: int,
    settings: PatchSettings,
) -> DataFrame:
    """Return all locations with their split, filling test from the west of each bucket and val from the east."""
    buckets = sorted(
        {bucket for allocation in allocations.values() for bucket in allocation}
    )
    quota_data = {
        "lot": buckets,
        **{
            split: [allocation.get(bucket) for bucket in buckets]
            for split, allocation in allocations.items()
        },
    }
    schema = pa.schema({"lot": pa.int32(), **dict.fromkeys(allocations, pa.float64())})
    quotas = F.broadcast(
        locations.sparkSession.createDataFrame(pa.table(quota_data, schema))
    )

    def is_within_quota(split: str, order: list) -> Column:
        n_preceding = F.sum("n_patches").over(
            Window.partitionBy("lot").orderBy(*order)
        ) - F.col("n_patches")
        # A strip gets at least one location, unless that would take too many patches from train.
        is_eligible_first = (n_preceding == 0) & (
            F.col("n_patches") <= MAX_LOCATION_SHARE * total
        )
        return (F.col(split) > 0) & (
            is_eligible_first | (n_preceding + F.col("n_patches") / 2 <= F.col(split))
        )

    west_to_east = ["district", *LOCATION_KEY]
    split = F.when(is_within_quota(TEST, west_to_east), TEST).when(
        is_within_quota(VAL, list(map(F.desc, west_to_east))), VAL
    )
    new_locations = locations.where("split IS NULL").join(quotas, "lot", "left")
    new_locations = checkpointed(
        new_locations.select(
            *LOCATION_KEY, *BOX, "n_patches", split.otherwise(TRAIN).alias("split")
        )
    )
    existing_locations = locations.where("split IS NOT NULL").select(
        new_locations.columns
    )
    return _apply_split_buffer(new_locations, existing_locations, settings.size).union(
        existing_locations
    )


def _apply_split_buffer(
    new_locations: DataFrame, existing_locations: DataFrame, patch_size: int
) -> DataFrame:
    """Mark new locations as ``buffer`` if they touch a higher-priority location in another split.

    Existing locations have the highest priority, followed by test, val and train.
    """
    priority = f"array_position(array('{TEST}', '{VAL}', '{TRAIN}'), split)"
    cell_degrees = 4 * _degrees(patch_size)
    neighbours = new_locations.where(f"split != '{TRAIN}'").selectExpr(
        "*", f"{priority} AS rival_claim"
    )
    neighbours = neighbours.union(
        existing_locations.where(f"split != '{BUFFER}'").selectExpr("*", "0")
    )
    neighbours = nest_box(with_cells(neighbours, cell_degrees), "rival").selectExpr(
        "rival",
        "rival_claim",
        *(f"{name} AS rival_{name}" for name in ("split", *CELL)),
    )
    same_cell = " AND ".join(f"{name} = rival_{name}" for name in CELL)
    join_condition = f"{same_cell} AND split != rival_split AND rival_claim < {priority} AND {intersects_box('rival')}"
    conflicts = with_cells(
        _expand_boxes(new_locations, _FLOAT_TOLERANCE_DEGREES), cell_degrees
    ).join(prevent_broadcast(neighbours), F.expr(join_condition), "left_semi")
    flagged = new_locations.join(
        conflicts.selectExpr(*LOCATION_KEY, f"'{BUFFER}' AS instead").distinct(),
        LOCATION_KEY,
        "left",
    )
    return flagged.selectExpr(
        *LOCATION_KEY, *BOX, "n_patches", "coalesce(instead, split) AS split"
    )


def naive_split_leaks(
    patches: DataFrame, patch_size: int, margin: float = 0.0001
) -> DataFrame:
    """Flag spatial leakage for each held-out patch under naive per-patch and per-tile splits.

    ``leaks`` is true if a training patch lies within ``margin`` degrees. Passes over the same
    location are deduplicated first, so the spatial join does not grow with the number of dates.
    """
    hash_keys = "map('random', concat_ws(':', product_name, patch_row, patch_col), 'tile', tile_id)"
    bucket = "bigint(conv(left(md5(text), 8), 16, 10)) % 10"
    split = f"CASE {bucket} WHEN 8 THEN '{VAL}' WHEN 9 THEN '{TEST}' ELSE '{TRAIN}' END"
    assigned = (
        checkpointed(patches.select(*PATCH_KEY, "tile_id", *PATCH_LOCATION_COLUMNS))
        .selectExpr("*", f"explode({hash_keys}) AS (scheme, text)")
        .selectExpr("scheme", *PATCH_KEY, *PATCH_LOCATION_COLUMNS, f"{split} AS split")
    )
    distinct_windows = assigned.selectExpr(
        "scheme", *PATCH_LOCATION_COLUMNS, f"split = '{TRAIN}' AS trains"
    ).distinct()
    locations = checkpointed(with_window_box(distinct_windows))

    cell_degrees = 2 * (_degrees(patch_size) + margin)
    train_locations = nest_box(
        with_cells(locations.where("trains"), cell_degrees), "train"
    ).selectExpr("train", *(f"{name} AS train_{name}" for name in ("scheme", *CELL)))
    same_cell = " AND ".join(f"{name} = train_{name}" for name in ("scheme", *CELL))
    leaked_locations = (
        with_cells(_expand_boxes(locations.where("NOT trains"), margin), cell_degrees)
        .join(
            prevent_broadcast(train_locations),
            F.expr(f"{same_cell} AND {intersects_box('train')}"),
            "left_semi",
        )
        .selectExpr("scheme", *PATCH_LOCATION_COLUMNS, "true AS leaks")
        .distinct()
    )
    return (
        assigned.where(f"split != '{TRAIN}'")
        .join(leaked_locations, ["scheme", *PATCH_LOCATION_COLUMNS], "left")
        .selectExpr("scheme", *PATCH_KEY, "split", "coalesce(leaks, false) AS leaks")
    )


def _expand_boxes(boxes: DataFrame, degrees: float) -> DataFrame:
    """Expand each bounding box by ``degrees`` on every side, keeping the original bounds in the ``box`` struct."""
    return nest_box(boxes, "box").selectExpr(
        "*",
        *(
            f"box.{side} {sign} {degrees!r}D AS {side}"
            for side, sign in zip(BOX, "--++")
        ),
    )


def _degrees(n_pixels: int) -> float:
    return n_pixels * PIXEL_M / _METRES_PER_DEGREE
