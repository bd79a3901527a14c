"""Raster resampling: bilinear upsampling to 10 m and downsampling by averaging."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.batches import map_batches
from scenelake.functions.spectral import BANDS, BLOCK_PIXELS, PIXEL_M, band_columns
from scenelake.kernels import imaging
from scenelake.kernels.bilinear import RESULT_COLUMNS, interpolate_blocks
from scenelake.kernels.cutting import CropSpec
from scenelake.operators.blocks import BLOCK_KEY, block_side, index_valid_blocks
from scenelake.operators.cutting import cut_scenes
from scenelake.operators.pixels import pixels
from scenelake.operators.windows import split_windows, full_raster_windows, with_blocks
from scenelake.scaling import prevent_broadcast

_INTERPOLATED_SCHEMA = """
    product_name string, band string, row0 int, col0 int, height int, width int,
    reflectance array<float>"""


def upsample_bilinear(
    scenes: DataFrame, blocks: DataFrame, bands: Sequence[str] = BANDS
) -> DataFrame:
    """Bilinearly upsample the bands coarser than 10 m, returning one row per band and block.

    Each block shares only a one-pixel halo with its eight neighbours, which is enough to avoid
    seams. An output pixel is null if and only if the source pixel that covers it is null.
    """
    join_key = [*BLOCK_KEY, "band"]
    offset_cases = " ".join(
        f"WHEN '{band}' THEN {band.lower()}_offset" for band in bands
    )
    coarse_bands = (
        scenes.selectExpr("*", "inline(resolutions)")
        .where(F.col("band").isin(*bands) & (F.col("resolution_m") > PIXEL_M))
        .selectExpr(
            "*",
            f"int(resolution_m DIV {PIXEL_M}) AS step",
            f"CASE band {offset_cases} END AS add_offset",
        )
    )
    block_size = block_side(blocks)
    parts = _blocks_with_halos(
        index_valid_blocks(blocks, bands).where(f"resolution_m > {PIXEL_M}")
    )
    parts_by_block = parts.groupBy(join_key).agg(F.collect_set("part").alias("parts"))
    target_blocks = (
        with_blocks(
            split_windows(full_raster_windows(coarse_bands), block_size), block_size
        )
        .join(prevent_broadcast(parts_by_block), join_key, "left")
        .select(
            *RESULT_COLUMNS,
            "step",
            "parts",
            "add_offset",
            "quantification",
            "nodata",
            "saturated",
        )
    )
    return map_batches(
        target_blocks,
        partial(interpolate_blocks, side=block_size),
        _INTERPOLATED_SCHEMA,
    )


def downsample(
    scenes: DataFrame, blocks: DataFrame, resolution_m: int = 60
) -> DataFrame:
    """Return one row per cell of a coarser grid, with mean reflectances and the most frequent scene class."""
    factor, remainder = divmod(resolution_m, PIXEL_M)
    if remainder or factor < 1 or 6 % factor:
        raise ValueError(
            "resolution_m must be 10, 20, 30 or 60, so that cells fill every raster"
        )
    spec = CropSpec(
        BLOCK_PIXELS,
        double_precision=True,
        then=partial(imaging.coarsened, step=factor),
    )
    scaled_columns = {
        name: F.expr(f"int({name} DIV {factor})") for name in ("row0", "col0", "width")
    }
    return pixels(
        cut_scenes(scenes, blocks, spec).withColumns(scaled_columns)
    ).selectExpr(
        "product_name",
        "pixel_row AS cell_row",
        "pixel_col AS cell_col",
        *band_columns(),
        "scl",
    )


def _blocks_with_halos(indexed_blocks: DataFrame) -> DataFrame:
    """Emit each block under its own key, and its adjacent edge or corner under each neighbour's key.

    Each ``part`` holds its pixels and their offset in the target block, measured from the start of the halo.
    """
    far_halo_offset = (
        f"int({block_side(indexed_blocks) * PIXEL_M} DIV resolution_m) + 1"
    )

    def build_axis_exprs(shift: str, length: str) -> tuple[str, str, str]:
        start = f"IF({shift} = 1, {length} - 1, 0)"
        count = f"IF({shift} = 0, {length}, 1)"
        return start, count, f"IF({shift} = -1, {far_halo_offset}, 1 - {shift})"

    source_row, n_rows, target_row = build_axis_exprs("down", "height")
    source_col, n_cols, target_col = build_axis_exprs("across", "width")
    start_index = f"{source_row} * width + {source_col}"
    stride = "IF(down = 0, width, 1)"
    halo_pixels = f"transform(sequence(0, {n_rows} * {n_cols} - 1), i -> pixels[first + i * stride])"
    return (
        indexed_blocks.selectExpr(
            "*", "explode(sequence(IF(block_row = 0, 0, -1), 1)) AS down"
        )
        .selectExpr("*", "explode(sequence(IF(block_col = 0, 0, -1), 1)) AS across")
        .selectExpr("*", f"{start_index} AS first", f"{stride} AS stride")
        .selectExpr(
            "product_name",
            "band",
            "block_row + down AS block_row",
            "block_col + across AS block_col",
            f"""struct({target_row} AS row, {target_col} AS col, {n_cols} AS width,
                IF(down = 0 AND across = 0, pixels, {halo_pixels}) AS pixels) AS part""",
        )
    )
