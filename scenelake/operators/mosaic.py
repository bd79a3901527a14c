"""Monthly cloud-free mosaics of an AOI across tiles and UTM zones."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scenelake.batches import Batches, map_batches
from scenelake.functions.spectral import BLOCK_PIXELS, LAYERS, PIXEL_M, band_columns
from scenelake.functions.values import scene_rank_key
from scenelake.kernels.cutting import CropSpec
from scenelake.kernels.warping import (
    CELL_SIDE,
    CHUNK_COLUMNS,
    WARP_COLUMNS,
    target_pieces,
    warp_blocks,
)
from scenelake.operators.cells import BOX, intersects_box, nest_box
from scenelake.operators.coordinates import to_wgs84
from scenelake.operators.cutting import cut_windows
from scenelake.operators.pixels import clear
from scenelake.operators.windows import (
    split_windows,
    full_raster_windows,
    with_window_box,
)
from scenelake.scaling import (
    broadcast_if_small,
    checkpointed,
    prevent_broadcast,
    repartition_across_cores,
)

# Approximate number of input pixels per merge task, including cloudy ones.
PIXELS_PER_TASK = 2**19

_GRID_COLUMNS = ["epsg", "origin_x", "origin_y", "raster_height", "raster_width"]
_WARP_COLUMNS = ["first_x", "first_y", "n_across", "sources"]
_CELL_KEY = ["aoi_id", "year_month", "cell_x", "cell_y"]
# Rasters are pruned against the AOI in squares of this side length in pixels, then block by block.
_SEARCH_SQUARE_SIZE = 32 * BLOCK_PIXELS
_BLOCKS_PER_BATCH = 64
_MIN_METRES_PER_DEGREE = 110_000


def monthly_mosaics(aoi_scenes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Mosaic the scenes of each AOI and month onto a 10 m grid in a single UTM CRS.

    ``aoi_scenes`` holds scenes with an AOI's id and bounding box. The target CRS is the lowest EPSG code
    among rasters that intersect the box, so a scene assigned to the wrong AOI cannot determine it. Each
    target pixel in the box takes its values from the least cloudy scene that is clear at that pixel.
    Reprojection depends only on the grid, so it is computed once for all acquisitions of a tile. Pixels
    are shuffled as arrays of raw values and exploded only in the task that merges their target grid cell.
    """
    # Rank scenes from best to worst so pixels are compared by one integer and need no product name.
    ranked = aoi_scenes.orderBy(scene_rank_key("product_name")).selectExpr(
        "*",
        "monotonically_increasing_id() AS rank",
        "date_format(acquisition_time, 'yyyy-MM') AS year_month",
    )
    aoi_scenes = checkpointed(ranked)
    grids = full_raster_windows(
        aoi_scenes.select("aoi_id", *BOX, *_GRID_COLUMNS).distinct()
    )
    intersecting_grids = with_window_box(nest_box(grids, "area")).where(
        intersects_box("area")
    )
    target_crs = intersecting_grids.groupBy("aoi_id").agg(F.min("epsg").alias("target"))
    squares = _filter_near_box(
        split_windows(grids.join(target_crs, "aoi_id"), _SEARCH_SQUARE_SIZE)
    )
    squares = checkpointed(squares.selectExpr("*", "struct(row0, col0) AS square"))
    # Add the square to the join key to avoid skew: otherwise one key holds a tile's acquisitions times its blocks.
    scene_squares = aoi_scenes.drop(*BOX).join(
        squares.select("aoi_id", *_GRID_COLUMNS, "square"), ["aoi_id", *_GRID_COLUMNS]
    )
    windows = scene_squares.join(
        prevent_broadcast(_warped_blocks(squares)), ["aoi_id", *_GRID_COLUMNS, "square"]
    )

    candidate_pixels = (
        _warp_raw_pixels(windows, blocks)
        .repartition(_estimate_merge_partitions(aoi_scenes), *_CELL_KEY)
        .selectExpr("*", "posexplode(places) AS (index, place)")
        .selectExpr(
            *_CELL_KEY,
            "place",
            "target",
            "rank",
            "scl[index] AS scl",
            *(
                f"(bigint({b}[index]) + scale.{b}_offset) / scale.quantification AS {b}"
                for b in band_columns()
            ),
        )
    )
    best_band_values = [
        F.min_by(column, "rank").alias(column) for column in band_columns()
    ]
    return (
        clear(candidate_pixels)
        .groupBy(*_CELL_KEY, "place", F.col("target").alias("epsg"))
        .agg(
            F.min("rank").alias("rank"),
            *best_band_values,
            F.count("*").alias("n_offers"),
        )
        .join(broadcast_if_small(aoi_scenes.select("rank", "product_name")), "rank")
        .selectExpr(
            "aoi_id",
            "year_month",
            f"(cell_x * {CELL_SIDE} + place % {CELL_SIDE}) * {PIXEL_M} + {PIXEL_M // 2} AS x",
            f"(cell_y * {CELL_SIDE} + place DIV {CELL_SIDE}) * {PIXEL_M} + {PIXEL_M // 2} AS y",
            "epsg",
            "product_name",
            *band_columns(),
            "n_offers",
        )
    )


def _warp_raw_pixels(windows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Warp each scene's raw values to target grid cells, carrying the reflectance calibration in ``scale``.

    Cropping with an identity calibration nulls special values and keeps the rest as integers, which are
    half the size of doubles.
    """
    identity_scale = {"quantification": F.lit(1)} | {
        f"{column}_offset": F.lit(0) for column in band_columns()
    }
    unscaled = windows.withColumn("scale", F.struct(*identity_scale)).withColumns(
        identity_scale
    )
    layers_ddl = ", ".join(f"{column} array<int>" for column in band_columns(LAYERS))
    crop_spec = CropSpec(
        BLOCK_PIXELS,
        double_precision=True,
        then=target_pieces,
        returns=f"{CHUNK_COLUMNS}, {layers_ddl}",
    )
    chunks = cut_windows(
        unscaled,
        blocks,
        crop_spec,
        ["aoi_id"],
        ["year_month", "target", "rank", "scale", *_WARP_COLUMNS],
    )
    return chunks.select(
        *_CELL_KEY, "target", "rank", "scale", "places", *band_columns(LAYERS)
    )


def _estimate_merge_partitions(aoi_scenes: DataFrame) -> int:
    """Estimate the partition count from an upper bound on input pixels, with at least two per core.

    Spark would size partitions by the shuffled arrays, which are far smaller than the exploded rows.
    """
    pixels_per_degree = _MIN_METRES_PER_DEGREE // PIXEL_M
    box_pixels = f"(east - west) * cos(radians((south + north) / 2)) * (north - south) * {pixels_per_degree**2}"
    (n_pixels,) = aoi_scenes.selectExpr(
        f"nvl(sum(least({box_pixels}, bigint(raster_height) * raster_width)), 0)"
    ).first()
    return max(
        math.ceil(n_pixels / PIXELS_PER_TASK),
        2 * aoi_scenes.sparkSession.sparkContext.defaultParallelism,
    )


def _warped_blocks(squares: DataFrame) -> DataFrame:
    """Return the blocks of each square that overlap the AOI, with their mapping to the target grid."""
    candidate_blocks = _filter_near_box(
        split_windows(repartition_across_cores(squares), BLOCK_PIXELS)
    )

    def warp_batch(batch: pa.RecordBatch) -> Batches:
        for start in range(0, len(batch), _BLOCKS_PER_BATCH):
            yield warp_blocks(batch.slice(start, _BLOCKS_PER_BATCH))

    schema = StructType([*candidate_blocks.schema, *StructType.fromDDL(WARP_COLUMNS)])
    return map_batches(candidate_blocks, warp_batch, schema).drop(*BOX)


def _filter_near_box(windows: DataFrame) -> DataFrame:
    """Drop windows whose centre is too far from the row's bounding box for them to intersect it."""
    centre = (
        f"origin_x + (col0 + width / 2) * {PIXEL_M}",
        f"origin_y - (row0 + height / 2) * {PIXEL_M}",
    )
    lat_radius = f"hypot(height, width) * {PIXEL_M} / 2 / {_MIN_METRES_PER_DEGREE}"
    lon_radius = (
        f"{lat_radius} / cos(radians(least(abs(centre_lat) + {lat_radius}, 89.99D)))"
    )
    return (
        to_wgs84(windows, centre=centre)
        .where(
            f"centre_lat + {lat_radius} >= south AND centre_lat - {lat_radius} <= north"
        )
        .where(f"""abs(pmod(centre_lon - (west + east) / 2 + 180, 360) - 180)
                <= (east - west) / 2 + {lon_radius}""")
        .drop("centre_lon", "centre_lat")
    )
