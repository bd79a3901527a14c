"""Data-parallel training and scene-level inference for the aridity segmentation network.

The network is trained on the vegetation and soil pixels of patches. Labels come from aridity masks
when provided; otherwise bare soil is treated as arid.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.batches import Batches, map_task
from scenelake.functions.spectral import (
    BARE_SOIL,
    LAND_CLASSES,
    LAYERS,
    PIXEL_M,
    SCL,
    VEGETATION,
    band_columns,
)
from scenelake.functions.values import hash_bucket
from scenelake.kernels import imaging, network
from scenelake.kernels.arrays import (
    to_image_stack,
    column_to_numpy,
    to_pixel_lists,
    unnest,
)
from scenelake.kernels.cutting import CropSpec
from scenelake.kernels.imaging import ImageBatch
from scenelake.operators.cutting import cut_grid, cut_windows
from scenelake.operators.patches import PATCH_KEY, patch_windows
from scenelake.operators.windows import WINDOW, clip_to_raster, padded_squares
from scenelake.scaling import checkpointed, prevent_broadcast

# Patches are loaded in chunks of about this many pixels. Smaller chunks still get the full step count.
PIXELS_PER_CHUNK = 2**16
STEPS_PER_CHUNK = 40
CHUNKS_PER_SHARD = 64
LEARNING_RATE = 0.2

_PROBABILITY_MAP_SCHEMA = "product_name string, row0 int, col0 int, height int, width int, arid_probability array<float>"


def with_targets(
    patches: DataFrame, size: int, masks: DataFrame | None = None
) -> DataFrame:
    """Add ``target``, encoding arid pixels as the bare soil class and non-arid pixels as vegetation.

    ``masks`` are 24-pixel blocks whose ``labels`` are 1 or 0; all other pixels are ignored in training.
    """
    if masks is None:
        return patches.withColumn("target", F.col("scl"))
    class_expr = f"transform(labels, label -> CASE label WHEN 1 THEN {BARE_SOIL} WHEN 0 THEN {VEGETATION} ELSE 0 END)"
    blocks = masks.selectExpr(
        "*", f"'{SCL}' AS band", f"{PIXEL_M} AS resolution_m", f"{class_expr} AS pixels"
    )
    targets = cut_grid(
        patch_windows(patches.select(PATCH_KEY), size),
        blocks,
        CropSpec(size, [SCL]),
        PATCH_KEY[1:],
    )
    return patches.join(
        prevent_broadcast(targets.selectExpr(*PATCH_KEY, "scl AS target")), PATCH_KEY
    )


def train_network(
    patches: DataFrame, size: int, epochs: int = 4, seed: int = 0
) -> np.ndarray:
    """Train on patches labelled by :func:`with_targets` and return the weights.

    Patches are hashed into shards of a fixed size and order, so the result is independent of file layout
    and core count. In each epoch, every shard runs gradient descent from the same weights, and Spark
    averages the results, weighted by pixel count. Tasks return only weight vectors and pixel counts.
    """
    patches = patches.select(*PATCH_KEY, *band_columns(LAYERS), "target")
    chunk_id = hash_bucket(
        patches.count() * size**2 // PIXELS_PER_CHUNK + 1, *PATCH_KEY, str(seed)
    )
    examples = checkpointed(
        patches.withColumn("load", chunk_id)
        .repartition(F.expr(f"load DIV {CHUNKS_PER_SHARD}"))
        .sortWithinPartitions("load", *PATCH_KEY)
    )
    weights = network.init_weights(seed)
    for epoch in range(epochs):
        train_partition = partial(
            _train_shards, start=weights, size=size, seed=seed + epoch
        )
        shard_weights = map_task(
            examples, train_partition, "n_pixels bigint, weights array<float>"
        )
        mean_weights = (
            shard_weights.selectExpr(
                "n_pixels", "posexplode(weights) AS (place, weight)"
            )
            .groupBy("place")
            .agg(F.expr("sum(weight * n_pixels) / sum(n_pixels)"))
        )
        weights = weights.copy()
        for index, weight in mean_weights.collect():
            weights[index] = weight
    return weights


def evaluate_network(weights: np.ndarray, patches: DataFrame, size: int) -> DataFrame:
    """Compute the patch and labelled pixel counts, accuracy and arid-class IoU for each ``split``."""

    def count_pixels(batches: Batches) -> Batches:
        chunk_size = max(1, PIXELS_PER_CHUNK // size**2)
        for chunk in (
            batch.slice(i, chunk_size)
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            is_labelled, is_arid, inputs = _prepare_examples(chunk, size)
            predicted_arid = _predict_probabilities(weights, is_labelled, inputs) > 0.5
            masks = {
                "labelled": is_labelled,
                "both": is_arid & predicted_arid,
                "either": is_arid | predicted_arid,
            }
            counts = {name: imaging.total(mask) for name, mask in masks.items()}
            yield pa.record_batch({"split": chunk["split"], **counts})

    examples = patches.select("split", *band_columns(LAYERS), "target")
    return (
        map_task(
            examples,
            count_pixels,
            "split string, labelled bigint, both bigint, either bigint",
        )
        .groupBy("split")
        .agg(
            F.expr("count(*) AS n_patches"),
            F.expr("sum(labelled) AS n_pixels"),
            F.expr("1 - try_divide(sum(either - both), sum(labelled)) AS accuracy"),
            F.expr("try_divide(sum(both), sum(either)) AS arid_iou"),
        )
    )


def predict_segmentation(
    weights: np.ndarray, scenes: DataFrame, blocks: DataFrame, size: int
) -> DataFrame:
    """Predict each scene's ``arid_probability`` in windows of side ``size / 2``; non-land pixels are null.

    Patches overlap by 50%. Predictions are down-weighted towards patch edges, where the network has the
    least context, and the up to four quadrants covering each window are blended to avoid seams.
    """
    half, remainder = divmod(size, 2)
    if remainder:
        raise ValueError("size must be even")

    def predict_quadrants(patches: ImageBatch) -> ImageBatch:
        is_land = imaging.in_classes(patches, LAND_CLASSES)
        inputs = network.extract_neighbourhoods(list(patches.bands.values()), is_land)
        quadrants = _predict_probabilities(weights, is_land, inputs).reshape(
            -1, 2, half, 2, half
        )
        return patches.select(
            **{
                f"q{i}": quadrants[:, i // 2, :, i % 2].reshape(-1, half * half)
                for i in range(4)
            }
        )

    crop_spec = CropSpec(
        size,
        then=predict_quadrants,
        returns=", ".join(f"q{i} array<float>" for i in range(4)),
    )
    windows = padded_squares(scenes, size, stride=half)
    quadrants = (
        cut_windows(windows, blocks, crop_spec, carry=["raster_height", "raster_width"])
        .selectExpr("*", "stack(4, 0, q0, 1, q1, 2, q2, 3, q3) AS (quarter, values)")
        .withColumns(
            {
                "row0": F.expr(f"row0 + int(quarter DIV 2) * {half}"),
                "col0": F.expr(f"col0 + quarter % 2 * {half}"),
                "height": F.lit(half),
                "width": F.lit(half),
            }
        )
    )
    window_predictions = (
        clip_to_raster(quadrants)
        .groupBy("product_name", *WINDOW)
        .agg(F.expr("collect_list(struct(quarter, values)) AS quarters"))
    )
    return map_task(
        window_predictions,
        partial(_blend_predictions, half=half),
        _PROBABILITY_MAP_SCHEMA,
    )


def _blend_predictions(batches: Batches, half: int) -> Batches:
    ramps = np.arange(half) + 0.5, np.arange(half)[::-1] + 0.5
    tapers = np.float32(
        [np.outer(row_ramp, col_ramp) for row_ramp in ramps for col_ramp in ramps]
    )
    for batch in batches:
        row_indices, quadrants = unnest(batch["quarters"])
        quad_ids = column_to_numpy(quadrants["quarter"])
        weighted_probs, blend_weights = np.zeros(
            (2, 4, len(batch), half, half), np.float32
        )
        blend_weights[quad_ids, row_indices] = tapers[quad_ids]
        weighted_probs[quad_ids, row_indices] = tapers[quad_ids] * to_image_stack(
            quadrants["values"], half, half
        )
        blended = weighted_probs.sum(axis=0) / blend_weights.sum(axis=0)
        pixel_lists = to_pixel_lists(
            blended, column_to_numpy(batch["height"]), column_to_numpy(batch["width"])
        )
        yield batch.drop_columns("quarters").append_column(
            "arid_probability", pixel_lists
        )


def _train_shards(batches: Batches, start: np.ndarray, size: int, seed: int) -> Batches:
    for shard_id, chunks in groupby(
        _iter_chunks(batches), key=lambda chunk: chunk[0] // CHUNKS_PER_SHARD
    ):
        weights = start.copy()
        n_pixels = 0
        rng = np.random.default_rng([seed, shard_id])
        for _, patches in chunks:
            is_labelled, is_arid, inputs = _prepare_examples(patches, size)
            labels = is_arid[is_labelled]
            order = rng.permutation(len(inputs))
            for minibatch in filter(len, np.array_split(order, STEPS_PER_CHUNK)):
                weights -= LEARNING_RATE * network.compute_gradient(
                    weights, inputs[minibatch], labels[minibatch]
                )
            n_pixels += len(order)
        if n_pixels:
            yield pa.record_batch({"n_pixels": [n_pixels], "weights": [weights]})


def _iter_chunks(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each chunk's id and patches, reassembling chunks that span batch boundaries."""

    def split_by_chunk(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
        chunk_ids, starts = np.unique(column_to_numpy(batch["load"]), return_index=True)
        return zip(
            chunk_ids.tolist(),
            (batch[start:end] for start, end in pairwise([*starts, len(batch)])),
        )

    for chunk_id, parts in groupby(
        (item for batch in batches for item in split_by_chunk(batch)), key=itemgetter(0)
    ):
        yield chunk_id, pa.concat_batches([part for _, part in parts])


def _prepare_examples(
    patches: pa.RecordBatch, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the labelled-pixel mask, the arid-pixel mask and the network inputs for the labelled pixels."""
    *bands, classes, target = (
        to_image_stack(patches[name], size, size)
        for name in (*band_columns(LAYERS), "target")
    )
    is_land = np.isin(classes, LAND_CLASSES)
    labelled = is_land & np.isin(target, LAND_CLASSES)
    return (
        labelled,
        labelled & (target == BARE_SOIL),
        network.extract_neighbourhoods(bands, is_land)[labelled[is_land]],
    )


def _predict_probabilities(
    weights: np.ndarray, mask: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    probabilities = np.full(mask.shape, np.nan, np.float32)
    probabilities[mask] = network.predict(weights, inputs)
    return probabilities
