"""Helpers for the decoded block table: block size, grid indexing and scan pruning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.functions.spectral import BLOCK_M, PIXEL_M
from scenelake.scaling import bloom_prefilter

BLOCK_KEY = ["product_name", "block_row", "block_col"]


def block_side(blocks: DataFrame) -> int:
    """Return the block side length in 10 m pixels from the schema metadata, assuming 240 m if unset."""
    return blocks.schema["pixels"].metadata.get("block_m", BLOCK_M) // PIXEL_M


def with_block_side(blocks: DataFrame, side: int) -> DataFrame:
    return blocks.withMetadata("pixels", {"block_m": side * PIXEL_M})


def index_valid_blocks(blocks: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Return well-formed blocks of the given bands with resolution-independent ``block_row`` and ``block_col``."""
    return blocks.where(
        F.col("band").isin(*layers) & _is_well_formed(blocks)
    ).withColumns(block_indexes(blocks))


def block_indexes(blocks: DataFrame) -> dict[str, Column]:
    side_m = block_side(blocks) * PIXEL_M
    return {
        f"block_{axis}": F.expr(f"int({axis}0 * resolution_m DIV {side_m})")
        for axis in ("row", "col")
    }


def malformed_products(blocks: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Return the products with a block that :func:`index_valid_blocks` rejects as malformed."""
    malformed = blocks.where(F.col("band").isin(*layers) & ~_is_well_formed(blocks))
    return malformed.select("product_name").distinct()


def prefilter_blocks(scenes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Bloom-filter blocks to the scenes' products before any shuffle; a few false positives may remain.

    The lake's own block table is partitioned by tile and month, so partitions are pruned to the scenes'
    tiles and months. The collected tile list is bounded, as there are fewer than 60,000 tiles worldwide.
    """
    if "year_month" in blocks.columns:
        month = F.date_format("acquisition_time", "yyyy-MM")
        tiles, months = scenes.agg(
            F.collect_set("tile_id"), F.collect_set(month)
        ).first()
        blocks = blocks.where(
            F.col("tile_id").isin(tiles) & F.col("year_month").isin(months)
        )
    return bloom_prefilter(blocks, scenes, ["product_name"])


def _is_well_formed(blocks: DataFrame) -> Column:
    side_m = block_side(blocks) * PIXEL_M
    return F.expr(
        f"""coalesce(resolution_m IN (10, 20, 60) AND least(height, width) > 0 AND least(row0, col0) >= 0
        AND size(pixels) = bigint(height) * width AND bigint(greatest(height, width)) * resolution_m <= {side_m}
        AND bigint(row0) * resolution_m % {side_m} = 0 AND bigint(col0) * resolution_m % {side_m} = 0, false)"""
    )
