"""Read calibrated 10 m rasters from raw blocks for any set of windows.

Windows are grouped into regions of a few blocks. A single shuffle collects each region's raw blocks
for all bands at native resolution, then NumPy mosaics them and crops the windows. Regions have a
fixed size, so group size is independent of scene or tile size. Pixels without a well-formed block
are read as null with class 0, and duplicate blocks are counted once.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scenelake.batches import map_batches
from scenelake.functions.spectral import PIXEL_M
from scenelake.kernels.cutting import CropSpec, cut_regions
from scenelake.operators.blocks import block_side, index_valid_blocks
from scenelake.operators.headers import calibration_columns
from scenelake.operators.windows import (
    WINDOW,
    clip_to_raster,
    split_windows,
    full_raster_windows,
    with_blocks,
)
from scenelake.scaling import (
    KeySalter,
    checkpointed,
    get_shuffle_partitions,
    prevent_broadcast,
    bloom_prefilter,
)

# Minimum region side length in 10 m pixels, chosen as a multiple of common window sizes. Regions
# are enlarged only as needed to fit one block or one window.
MIN_REGION = 96
# A region whose windows cover it more than this many times is salted, with its blocks replicated per salt.
MAX_REGIONS_PER_BLOCK = 8
# Each task sorts all raw values needed by its windows. This many values take about 130 MB.
VALUES_PER_TASK = 2**25

_REGION_KEY = ["product_name", "top", "left"]
_REGION_BLOCK_KEY = [*_REGION_KEY, "block_row", "block_col"]


def cut_scenes(
    scenes: DataFrame, blocks: DataFrame, cut: CropSpec, carry: Sequence[str] = ()
) -> DataFrame:
    """Read full rasters in square windows of ``cut.size``, truncated at the right and bottom edges."""
    return cut_grid(
        split_windows(full_raster_windows(scenes), cut.size), blocks, cut, carry
    )


def cut_grid(
    windows: DataFrame, blocks: DataFrame, cut: CropSpec, carry: Sequence[str] = ()
) -> DataFrame:
    """Read windows that are aligned to multiples of ``cut.size`` and cover most of ``blocks``.

    Returns the product, the window, the ``carry`` columns and the output columns of ``cut``. No window
    spans two regions, so blocks are assigned to regions from their indices alone. To read only a few of
    a table's scenes, filter it with ``prefilter_blocks`` first.
    """
    return _cut_regions(
        _build_grid_regions(windows, blocks, cut, carry, "left"),
        cut,
        _max_region_extent(cut, blocks),
        blocks,
    )


def cut_grid_by_group(
    windows: DataFrame, blocks: DataFrame, cut: CropSpec, group: Sequence[str]
) -> DataFrame:
    """Read windows like :func:`cut_grid`, for a ``cut`` that aggregates each ``group`` of scenes.

    A group's acquisitions of a region are processed consecutively. This is only an optimization, so
    adaptive query execution may safely split skewed partitions. Regions without blocks are skipped.
    """
    partition_key = [*group, "top", "left"]
    regions = (
        _build_grid_regions(windows, blocks, cut, group, "inner")
        .selectExpr("*", *(f"windows[0].{name} AS {name}" for name in group))
        .hint("rebalance", *partition_key)
        .sortWithinPartitions(partition_key)
    )
    return _cut_regions(regions, cut, _max_region_extent(cut, blocks), blocks)


def cut_windows(
    windows: DataFrame,
    blocks: DataFrame,
    cut: CropSpec,
    owner: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Read windows like :func:`cut_grid`, allowing arbitrary positions and overlaps.

    Unused blocks are filtered out in the scan stage and the rest are shuffled once. The partition count
    is raised above the session's shuffle partitions if tasks would otherwise exceed ``VALUES_PER_TASK``.
    ``owner`` lists the columns that distinguish sets of windows at the same location, such as the AOI
    ID. They are included in the output.
    """
    block_size = block_side(blocks)
    side = block_size * math.ceil(max(MIN_REGION, cut.size) / block_size)
    extent = side + cut.size - 1
    join_key = [*_REGION_KEY, "salt"]
    carry = [*owner, *carry]
    required_columns = dict.fromkeys(
        [*_window_fields(cut, carry), "raster_height", "raster_width"]
    )
    region_windows = checkpointed(
        _with_region_origin(windows.select(*required_columns), side)
    )
    windows_per_salt = MAX_REGIONS_PER_BLOCK * math.ceil(side / cut.size) ** 2
    salter = KeySalter(
        region_windows.groupBy(_REGION_KEY).count(),
        _REGION_KEY,
        rows_per_salt=windows_per_salt,
    )

    required_blocks = with_blocks(clip_to_raster(region_windows), block_size)
    salted_blocks = salter.copied(
        bloom_prefilter(
            _replicate_to_regions(blocks, cut, side, extent),
            required_blocks,
            _REGION_BLOCK_KEY,
        )
    )
    salted_windows = salter.dealt(region_windows, *(owner or WINDOW))
    n_values = (
        salter.copied(required_blocks.select(_REGION_BLOCK_KEY).distinct()).count()
        * len(cut.layers)
        * block_size**2
    )
    n_tasks = math.ceil(n_values / VALUES_PER_TASK)
    if n_tasks > get_shuffle_partitions(blocks):
        salted_blocks = salted_blocks.repartition(n_tasks, *join_key)
        salted_windows = salted_windows.repartition(n_tasks, *join_key)
    else:
        salted_windows = salted_windows.repartition(*join_key)
    grouped_blocks = _collect_block_parts(salted_blocks, cut, join_key)
    grouped_windows = _collect_windows(salted_windows, cut, carry, [*join_key, *owner])
    return _cut_regions(
        grouped_windows.join(prevent_broadcast(grouped_blocks), join_key, "left"),
        cut,
        extent,
        blocks,
    )


def _region_size(cut: CropSpec, blocks: DataFrame) -> int:
    return cut.size * math.ceil(max(MIN_REGION, block_side(blocks)) / cut.size)


def _max_region_extent(cut: CropSpec, blocks: DataFrame) -> int:
    """Return a region's maximum extent in pixels, measured from the origin of its first block."""
    side = _region_size(cut, blocks)
    block_size = block_side(blocks)
    return side + block_size - math.gcd(side, block_size)


def _build_grid_regions(
    windows: DataFrame, blocks: DataFrame, cut: CropSpec, carry: Sequence[str], how: str
) -> DataFrame:
    side = _region_size(cut, blocks)
    grouped_windows = _collect_windows(
        _with_region_origin(windows, side), cut, carry, _REGION_KEY
    )
    grouped_blocks = _collect_block_parts(
        _replicate_to_regions(blocks, cut, side, side), cut, _REGION_KEY
    )
    return grouped_windows.join(prevent_broadcast(grouped_blocks), _REGION_KEY, how)


def _replicate_to_regions(
    blocks: DataFrame, cut: CropSpec, side: int, extent: int
) -> DataFrame:
    """Replicate each block to every region it overlaps, where a region spans ``extent`` pixels from its origin."""
    block_size = block_side(blocks)
    region_blocks = index_valid_blocks(blocks, cut.layers)
    for origin_column, index_column in (("top", "block_row"), ("left", "block_col")):
        first, last = (
            f"int(greatest({index_column} * {block_size} + {offset}, 0) DIV {side} * {side})"
            for offset in (side - extent, block_size - 1)
        )
        if extent > side:
            first = (
                f"IF({index_column} * {block_size} < {extent - side}, -{side}, {first})"
            )
        origin_expr = (
            f"explode(sequence({first}, {last}, {side}))"
            if side % block_size or extent > side
            else first
        )
        region_blocks = region_blocks.selectExpr(
            "*", f"{origin_expr} AS {origin_column}"
        )
    return region_blocks


def _with_region_origin(windows: DataFrame, side: int) -> DataFrame:
    return windows.selectExpr(
        "*", f"row0 - pmod(row0, {side}) AS top", f"col0 - pmod(col0, {side}) AS left"
    )


def _window_fields(cut: CropSpec, carry: Sequence[str]) -> list[str]:
    return ["product_name", *WINDOW, *carry, *calibration_columns(cut.bands)]


def _collect_windows(
    region_windows: DataFrame, cut: CropSpec, carry: Sequence[str], key: list[str]
) -> DataFrame:
    fields = ", ".join(_window_fields(cut, carry))
    return region_windows.groupBy(key).agg(
        F.expr(f"collect_list(struct({fields})) AS windows")
    )


def _collect_block_parts(
    region_blocks: DataFrame, cut: CropSpec, key: list[str]
) -> DataFrame:
    """Collect distinct blocks per key, deduplicating before the shuffle unless the input is already partitioned."""
    layer_cases = " ".join(
        f"WHEN '{band}' THEN {index}" for index, band in enumerate(cut.layers)
    )
    block_struct = f"""struct(CASE band {layer_cases} END AS layer, block_row, block_col,
        int(resolution_m DIV {PIXEL_M}) AS step, height, width, pixels)"""
    return region_blocks.groupBy(key).agg(
        F.expr(f"collect_set({block_struct}) AS parts")
    )


def _cut_regions(
    regions: DataFrame, cut: CropSpec, extent: int, blocks: DataFrame
) -> DataFrame:
    block_size = block_side(blocks)
    crop_batch = partial(
        cut_regions, cut=cut, block=block_size, n_blocks=math.ceil(extent / block_size)
    )
    window_type = regions.schema["windows"].dataType.elementType
    schema = StructType([*window_type, *StructType.fromDDL(cut.ddl)]).toNullable()
    rasters = map_batches(
        regions.select("top", "left", "windows", "parts"), crop_batch, schema
    )
    return rasters.drop(*calibration_columns(cut.bands))
