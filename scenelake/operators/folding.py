"""Per-pixel totals over all acquisitions of a tile, pre-aggregated as arrays before exploding to rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scenelake.batches import map_groups
from scenelake.functions.spectral import BLOCK_PIXELS, LAYERS
from scenelake.kernels.arrays import to_list_array, column_to_numpy
from scenelake.kernels.cutting import CropSpec
from scenelake.kernels.imaging import ImageBatch
from scenelake.operators.cutting import cut_grid_by_group
from scenelake.operators.pixels import POSITION, pixels
from scenelake.operators.windows import padded_squares


@dataclass(frozen=True)
class PixelMeasure:
    """Per-pixel values to compute for each acquisition, and how to aggregate them.

    ``compute`` maps the images of ``layers`` to the array columns in the ``returns`` schema, the first
    of which counts observations. Columns are summed unless ``reducers`` specifies another operation.
    """

    compute: Callable[[ImageBatch], ImageBatch]
    returns: str
    layers: Sequence[str] = LAYERS
    reducers: Mapping[str, np.ufunc] = field(default_factory=dict)


def partial_totals(
    scenes: DataFrame,
    blocks: DataFrame,
    group_columns: Sequence[str],
    measure: PixelMeasure,
    size: int = BLOCK_PIXELS,
) -> DataFrame:
    """Partially aggregate ``measure`` by ``group_columns`` in square windows of ``size`` pixels.

    A window produces multiple rows if its acquisitions span more than one batch.
    """

    def aggregate_batch(images: ImageBatch) -> ImageBatch:
        return measure.compute(images).folded(
            [*group_columns, "row0", "col0"], **measure.reducers
        )

    crop_spec = CropSpec(
        size,
        measure.layers,
        double_precision=True,
        then=aggregate_batch,
        returns=measure.returns,
    )
    return cut_grid_by_group(
        padded_squares(scenes, size), blocks, crop_spec, group_columns
    ).drop("product_name")


def sum_partial_totals(totals: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum the equal-length array ``columns`` element-wise, grouping by all other columns."""
    key = totals.drop(*columns).columns

    def sum_groups(batch: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
        result = batch.select(key).take(starts)
        for column in columns:
            sums = np.add.reduceat(
                column_to_numpy(batch[column].flatten()).reshape(len(batch), -1), starts
            )
            result = result.append_column(
                column, to_list_array(sums.ravel(), np.full(len(sums), sums.shape[1]))
            )
        return result

    # Group by the JSON-serialized key, which is never null even when its columns are.
    keyed_totals = totals.withColumn("_square", F.to_json(F.struct(*key)))
    return map_groups(
        keyed_totals,
        ["_square"],
        sum_groups,
        totals.select(*key, *columns).schema.toNullable(),
    )


def partial_pixel_totals(
    scenes: DataFrame,
    blocks: DataFrame,
    group_columns: Sequence[str],
    measure: PixelMeasure,
) -> DataFrame:
    """Explode :func:`partial_totals` into rows for observed pixels. The caller does the final aggregation."""
    columns = StructType.fromDDL(measure.returns).names
    totals = pixels(partial_totals(scenes, blocks, group_columns, measure), columns)
    return totals.where(f"{columns[0]} > 0").select(*group_columns, *POSITION, *columns)
