"""Build, upsert and refresh the patch tables used for model training.

A patch table persists the split assignment of every location it has ever contained, so a held-out
field cannot leak into the training split in a later version.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from scenelake.functions.spectral import band_columns
from scenelake.operators.blocks import prefilter_blocks
from scenelake.operators.cells import BOX
from scenelake.operators.patches import PATCH_KEY, score_patches, with_pixels
from scenelake.operators.splits import (
    LOCATION_KEY,
    HELD_OUT_SHARES,
    assign_spatial_splits,
    with_location,
)
from scenelake.scaling import checkpointed
from scenelake.settings import PatchSettings
from scenelake.sources.lake import Lake
from scenelake.sources.versioned import VersionedTable

PATCHES_TABLE = "patches"
TRAINING_SET_TABLE = "training_set"
TILE_AND_MONTH = ("tile_id", "year_month")

_PATCH_METADATA_COLUMNS = [
    *PATCH_KEY,
    *TILE_AND_MONTH,
    "acquisition_date",
    *BOX,
    "cloud_pct",
    "valid_pct",
    "split",
]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PatchRun:
    """Result of a run: the ``version`` written, all ``scored`` patches and the table's patch count per split."""

    version: int
    scored: DataFrame
    sizes: dict[str, int]


def get_patch_table(
    lake: Lake,
    name: str = PATCHES_TABLE,
    partition_by: tuple[str, ...] = TILE_AND_MONTH,
) -> VersionedTable:
    """Return a versioned patch table with ``product_name`` as its upsert key."""
    return lake.dataset(name, key=["product_name"], partition_by=partition_by)


def build_training_set(
    table: VersionedTable,
    scenes: DataFrame,
    blocks: DataFrame,
    settings: PatchSettings = PatchSettings(),
) -> PatchRun:
    """Write a new version containing only the scenes' valid patches, scaled to [0, 1] and split spatially."""
    return _write_patches(table, scenes, blocks, settings, keep_others=False)


def upsert_patches(
    table: VersionedTable,
    scenes: DataFrame,
    blocks: DataFrame,
    settings: PatchSettings = PatchSettings(),
) -> PatchRun:
    """Atomically replace all patches of the given scenes, leaving other scenes unchanged."""
    return _write_patches(table, scenes, blocks, settings, keep_others=True)


def add_new_products(
    table: VersionedTable,
    scenes: DataFrame,
    blocks: DataFrame,
    settings: PatchSettings = PatchSettings(),
) -> PatchRun:
    """Add patches for scenes that have not been processed yet, creating the table if needed."""
    if (processed_products := _read_state(table, "products")) is not None:
        scenes = scenes.join(processed_products, "product_name", "left_anti")
    return upsert_patches(table, scenes, blocks, settings)


def refresh_patches(
    table: VersionedTable,
    scenes: DataFrame,
    blocks: DataFrame,
    new_blocks: DataFrame,
    settings: PatchSettings = PatchSettings(),
) -> PatchRun:
    """Rebuild the patches of every product in ``new_blocks``, using all of its ``blocks``."""
    changed_scenes = scenes.join(
        new_blocks.select("product_name").distinct(), "product_name"
    )
    return upsert_patches(table, changed_scenes, blocks, settings)


def _write_patches(
    table: VersionedTable,
    scenes: DataFrame,
    blocks: DataFrame,
    settings: PatchSettings,
    keep_others: bool,
) -> PatchRun:
    """Assign splits from SCL blocks alone, then extract and write bands for products with a valid patch."""
    if table.notes.get("patch_size", settings.size) != settings.size:
        raise ValueError(
            f"{table.root} holds patches of {table.notes['patch_size']} pixels a side"
        )
    keep_others = keep_others and table.version > 0
    scenes = checkpointed(scenes)
    products = scenes.select("product_name")
    scored_patches = checkpointed(
        score_patches(scenes, prefilter_blocks(scenes, blocks), settings)
    )
    valid_patches = with_location(scored_patches.where("kept"))

    retained_counts = (
        _count_by_split(table.read().join(products, "product_name", "left_anti"))
        if keep_others
        else {}
    )
    split_assignments = assign_spatial_splits(
        valid_patches,
        settings,
        _read_state(table, "ground"),
        retained_counts,
        with_counts=True,
    )
    processed_products = (
        products.union(_read_state(table, "products")).distinct()
        if keep_others
        else products
    )
    commit_metadata = {
        "patch_size": settings.size,
        "ground": _get_state_table(table, "ground").replace(
            split_assignments.drop("n_patches")
        ),
        "products": _get_state_table(table, "products").replace(processed_products),
    }
    assigned_patches = valid_patches.join(
        _get_state_table(table, "ground").read(commit_metadata["ground"]), LOCATION_KEY
    )
    required_blocks = prefilter_blocks(
        valid_patches.withColumnRenamed("acquisition_date", "acquisition_time"), blocks
    )
    patches = with_pixels(
        assigned_patches.select(_PATCH_METADATA_COLUMNS),
        scenes,
        required_blocks,
        settings.size,
    )
    clustered_patches = _cluster_for_write(
        patches.select(*_PATCH_METADATA_COLUMNS, *band_columns(), "scl"), table
    )
    version = (
        table.upsert(clustered_patches, products, commit_metadata)
        if keep_others
        else table.replace(clustered_patches, commit_metadata)
    )

    added_counts = dict(
        split_assignments.where("n_patches > 0")
        .groupBy("split")
        .sum("n_patches")
        .collect()
    )
    split_sizes = {
        split: retained_counts.get(split, 0) + added_counts.get(split, 0)
        for split in sorted(retained_counts | added_counts)
    }
    logger.info(
        "Version %d of %s has these patches per split: %s",
        version,
        table.root,
        split_sizes,
    )
    for split in HELD_OUT_SHARES.keys() - split_sizes.keys():
        logger.warning(
            "The %s set of %s is empty: there is too little separate ground",
            split,
            table.root,
        )
    return PatchRun(version, scored_patches, split_sizes)


def _get_state_table(table: VersionedTable, name: str) -> VersionedTable:
    return VersionedTable(table.spark, f"{table.root}/{name}")


def _read_state(table: VersionedTable, name: str) -> DataFrame | None:
    """Read the state version referenced by the patch table, if any. State from failed runs is never visible."""
    version = table.notes.get(name)
    return _get_state_table(table, name).read(version) if version else None


def _count_by_split(patches: DataFrame) -> dict[str, int]:
    return dict(patches.groupBy("split").count().collect())


def _cluster_for_write(patches: DataFrame, table: VersionedTable) -> DataFrame:
    """Rebalance to avoid small files, then sort by date and cloud cover. AQE splits skewed partitions."""
    return patches.hint(
        "rebalance", *(table.partition_by or TILE_AND_MONTH)
    ).sortWithinPartitions(*table.partition_by, "acquisition_date", "cloud_pct")
