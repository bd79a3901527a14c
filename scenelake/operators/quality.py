"""Pixel-level quality checks for scenes, cloud masks and radiometry."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenelake.functions.spectral import (
    BANDS,
    BLOCK_PIXELS,
    CLOUD_CLASSES,
    CLOUD_OR_SNOW_CLASSES,
    NO_DATA,
    SCL,
)
from scenelake.kernels import imaging
from scenelake.kernels.arrays import to_list_array
from scenelake.kernels.cutting import CropSpec
from scenelake.kernels.imaging import ImageBatch
from scenelake.operators.cutting import cut_scenes
from scenelake.operators.folding import PixelMeasure, partial_pixel_totals
from scenelake.operators.pixels import POSITION
from scenelake.scaling import checkpointed, repartition_across_cores

# Maximum reported cloud percentage for a scene to be considered clear.
CLEAR_SCENE_PCT = 20


def scene_quality(scenes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute clear, nodata and cloudy pixel proportions per scene, with the provider's cloud cover."""

    def count_pixels(images: ImageBatch) -> ImageBatch:
        return images.select(
            n_clear=imaging.total(imaging.is_clear(images)),
            n_seen=imaging.total(images["scl"] != NO_DATA),
            n_cloud=imaging.total(imaging.in_classes(images, CLOUD_CLASSES)),
        )

    crop_spec = CropSpec(
        BLOCK_PIXELS,
        then=count_pixels,
        returns="n_clear bigint, n_seen bigint, n_cloud bigint",
    )
    counts = (
        cut_scenes(scenes, blocks, crop_spec, carry=["cloud_cover"])
        .groupBy("product_name", "cloud_cover")
        .agg(
            F.expr("sum(height * width) AS n_pixels"),
            *(F.sum(name).alias(name) for name in ("n_clear", "n_seen", "n_cloud")),
        )
    )
    local_cloud_pct = "try_divide(100 * n_cloud, n_seen)"
    return counts.selectExpr(
        "product_name",
        "n_pixels",
        "n_clear / n_pixels AS valid_fraction",
        "(n_pixels - n_clear) / n_pixels AS invalid_fraction",
        "(n_pixels - n_seen) / n_pixels AS nodata_fraction",
        f"{local_cloud_pct} AS local_cloud_pct",
        "cloud_cover",
        f"""coalesce(cloud_cover <= {CLEAR_SCENE_PCT} AND {local_cloud_pct} > {CLEAR_SCENE_PCT}, false)
            AS misleading""",
    )


def class_shares(blocks: DataFrame) -> DataFrame:
    """Compute the area and share of each SCL class per tile, across all decoded SCL blocks."""
    tile_area = F.sum("area_m2").over(Window.partitionBy("tile_id"))
    return (
        blocks.where(f"band = '{SCL}'")
        .select("product_name", "row0", "col0", "tile_id", "resolution_m", "pixels")
        .distinct()
        .selectExpr("*", "explode(pixels) AS scl_class")
        .groupBy("tile_id", "scl_class", "product_name")
        .agg(F.expr("sum(resolution_m * resolution_m) AS area_m2"))
        .groupBy("tile_id", "scl_class")
        .agg(F.sum("area_m2").alias("area_m2"), F.count("*").alias("n_products"))
        .withColumn("share", F.col("area_m2") / tile_area)
        .select("tile_id", "scl_class", "area_m2", "share", "n_products")
    )


def find_persistently_masked(
    scenes: DataFrame, blocks: DataFrame, min_days: int = 5, min_flagged_pct: int = 80
) -> DataFrame:
    """Find pixels classified as cloud or snow on nearly every observed day, such as salt flats.

    A day is flagged only if all its observations are. Nearly all days have a single acquisition,
    so they skip the per-day aggregation and are summed directly.
    """

    def flag_observations(images: ImageBatch) -> ImageBatch:
        observed = images["scl"] != NO_DATA
        flagged = imaging.in_classes(images, CLOUD_OR_SNOW_CLASSES)
        return images.select(
            seen=observed,
            flagged=flagged,
            b04=np.where(observed, images["b04"], np.nan),
        )

    dated_scenes = checkpointed(scenes.withColumn("day", F.to_date("acquisition_time")))
    tile_days = dated_scenes.groupBy("tile_id", "day").agg(
        F.expr("IF(count(*) > 1, day, NULL) AS shared_day")
    )
    group_key = ["tile_id", "shared_day"]
    output_schema = "seen array<bigint>, flagged array<bigint>, b04 array<double>"
    measure = PixelMeasure(
        flag_observations, output_schema, layers=("B04", SCL), reducers={"b04": np.fmin}
    )
    partial_totals = partial_pixel_totals(
        repartition_across_cores(dated_scenes.join(tile_days, ["tile_id", "day"])),
        blocks,
        group_key,
        measure,
    )
    return (
        partial_totals.groupBy(*group_key, *POSITION)
        .agg(
            F.sum("seen").alias("seen"),
            F.sum("flagged").alias("flagged"),
            F.min("b04").alias("b04"),
        )
        .groupBy("tile_id", *POSITION)
        .agg(
            F.expr("sum(IF(shared_day IS NULL, seen, 1)) AS n_days"),
            F.expr(
                "sum(IF(shared_day IS NULL, flagged, int(flagged = seen))) AS n_flagged"
            ),
            F.min("b04").alias("min_b04"),
        )
        .where(
            f"n_days >= {min_days} AND 100 * n_flagged >= {min_flagged_pct} * n_days"
        )
    )


def band_quantiles(
    scenes: DataFrame, blocks: DataFrame, percentiles: Sequence[int] = (2, 50, 98)
) -> DataFrame:
    """Compute clear-pixel reflectance percentiles per processing baseline and band.

    Raw values are 16-bit integers, so the full histogram stays small regardless of pixel count
    and yields exact percentiles.
    """
    group_key = ["baseline", "band"]
    cumulative_window = Window.partitionBy(group_key).orderBy("value")
    output_schema = "band string, values array<double>, counts array<bigint>"
    crop_spec = CropSpec(
        BLOCK_PIXELS,
        double_precision=True,
        then=_partial_histograms,
        returns=output_schema,
    )
    histogram = (
        cut_scenes(scenes, blocks, crop_spec, carry=["baseline"])
        .selectExpr(*group_key, "posexplode(values) AS (place, value)", "counts")
        .groupBy(*group_key, "value")
        .agg(F.expr("sum(counts[place]) AS count"))
        .withColumns(
            {
                "rank": F.sum("count").over(cumulative_window),
                "n_values": F.sum("count").over(Window.partitionBy(group_key)),
            }
        )
    )
    return histogram.groupBy(*group_key, "n_values").agg(
        *(
            F.expr(
                f"min(value) FILTER (WHERE 100 * rank >= {p} * n_values) AS p{p:02d}"
            )
            for p in percentiles
        )
    )


def _partial_histograms(images: ImageBatch) -> ImageBatch:
    """Return a batch's distinct clear-pixel values and their counts, one row per baseline and band."""
    clear_mask = imaging.is_clear(images)
    histograms = [
        (
            indices[0],
            band,
            *np.unique(
                images[band.lower()][indices][clear_mask[indices]], return_counts=True
            ),
        )
        for indices in images.groups(["baseline"])
        for band in BANDS
    ]
    first_indices, bands, values, counts = zip(*histograms)
    lengths = list(map(len, values))
    return ImageBatch(
        images.windows.take(list(first_indices)),
        {
            "band": np.array(bands),
            "values": to_list_array(np.concatenate(values), lengths),
            "counts": to_list_array(np.concatenate(counts), lengths),
        },
    )
