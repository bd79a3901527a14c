"""A per-pixel baseline that classifies bare soil versus vegetation from the four reflectance bands.

It uses linear discriminant analysis. Training needs only class means and covariances, computed in a
single aggregation, whereas an iterative learner would cache and rescan every pixel many times.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.spectral import (
    BARE_SOIL,
    BLOCK_PIXELS,
    LAND_CLASSES,
    PIXEL_M,
    VEGETATION,
    band_columns,
    in_classes,
)
from scenelake.kernels.cutting import CropSpec
from scenelake.operators.cutting import cut_scenes
from scenelake.operators.pixels import clear, pixels

# Every fifth north-south strip of this width is held out, on all dates.
STRIP_M = 100
HOLDOUT_INTERVAL = 5

_RIDGE = 1e-9


@dataclass(frozen=True)
class LandCoverModel:
    """Models the log-odds of vegetation as a linear function of the reflectances."""

    weights: tuple[float, ...]
    intercept: float

    def predict(self, samples: DataFrame) -> DataFrame:
        """Add ``p_vegetation`` and the ``predicted`` class."""
        terms = [
            f"{weight!r}D * {column}"
            for weight, column in zip(self.weights, band_columns())
        ]
        probability = f"1 / (1 + exp(-({self.intercept!r}D + {' + '.join(terms)})))"
        return samples.selectExpr("*", f"{probability} AS p_vegetation").selectExpr(
            "*", f"IF(p_vegetation > 0.5D, {VEGETATION}, {BARE_SOIL}) AS predicted"
        )


def land_samples(scenes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return clear vegetation and soil pixels with their class as ``label`` and a ``held_out`` flag."""
    strip_index = f"floor((origin_x + pixel_col * {PIXEL_M}) / {STRIP_M})"
    return (
        clear(
            pixels(
                cut_scenes(scenes, blocks, CropSpec(BLOCK_PIXELS), carry=["origin_x"])
            )
        )
        .where(in_classes("scl", LAND_CLASSES))
        .selectExpr(
            "*", "scl AS label", f"{strip_index} % {HOLDOUT_INTERVAL} = 0 AS held_out"
        )
    )


def fit_land_cover(samples: DataFrame) -> LandCoverModel:
    """Fit the model. If one class has no samples, the model always predicts the other."""
    columns = band_columns()
    products = [
        f"avg(double({a}) * {b})" for a, b in combinations_with_replacement(columns, 2)
    ]
    moments = samples.groupBy("label").agg(
        F.count("*").alias("n"),
        F.array(*map(F.avg, columns)).alias("mean"),
        F.array(*map(F.expr, products)).alias("products"),
    )
    class_stats = {
        row.label: row
        for row in moments.where(in_classes("label", LAND_CLASSES)).collect()
    }
    n_vegetation, n_soil = (
        class_stats[label].n if label in class_stats else 0
        for label in (VEGETATION, BARE_SOIL)
    )
    prior_log_odds = float(np.log((n_vegetation + 1) / (n_soil + 1)))
    if not (n_vegetation and n_soil):
        return LandCoverModel((0.0,) * len(columns), prior_log_odds)

    covariance = _RIDGE * np.eye(len(columns))
    for row in class_stats.values():
        upper = np.zeros_like(covariance)
        upper[np.triu_indices(len(columns))] = row.products
        class_covariance = upper + np.triu(upper, 1).T - np.outer(row.mean, row.mean)
        covariance += class_covariance * row.n / (n_vegetation + n_soil)
    vegetation_mean = np.array(class_stats[VEGETATION].mean)
    soil_mean = np.array(class_stats[BARE_SOIL].mean)
    weights = np.linalg.solve(covariance, vegetation_mean - soil_mean)
    return LandCoverModel(
        tuple(weights.tolist()),
        float(prior_log_odds - weights @ (vegetation_mean + soil_mean) / 2),
    )
