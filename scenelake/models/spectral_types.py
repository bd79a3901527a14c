"""Unsupervised clustering of surface spectra into spectral types."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.spectral import band_columns
from scenelake.scaling import checkpointed

Centres = Sequence[Sequence[float]]


def cluster_spectra(points: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Add ``cluster_id`` using k-means on the four reflectances, numbered by ascending mean ``b11``.

    Dry ground has high reflectance in that band, so clusters with higher ids are more likely to be arid.
    """
    points = checkpointed(points)
    if points.isEmpty():
        return points.withColumn("cluster_id", F.lit(0))
    vectors = points.select(array_to_vector(F.array(*band_columns())).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-4).fit(vectors)
    centres = [centre.tolist() for centre in model.clusterCenters()]

    # K-means can leave clusters empty when most points are identical; reseed each from the farthest point.
    while True:
        assigned = _with_nearest_centre(points, centres)
        farthest = F.max(F.struct("distance", F.array(*band_columns()).alias("point")))
        summary = assigned.groupBy("nearest").agg(
            F.avg("b11").alias("b11"), farthest.alias("far")
        )
        clusters = sorted(
            summary.collect(), key=lambda cluster: (cluster.b11, cluster.nearest)
        )
        distance, outlier = max(cluster.far for cluster in clusters)
        if len(clusters) == k or distance == 0:
            break
        centres = [*(centres[cluster.nearest] for cluster in clusters), outlier]

    ids_by_brightness = F.lit([cluster.nearest for cluster in clusters])
    cluster_id = F.array_position(ids_by_brightness, F.col("nearest")).cast("int") - 1
    return assigned.select(*points.columns, cluster_id.alias("cluster_id"))


def _with_nearest_centre(points: DataFrame, centres: Centres) -> DataFrame:
    squared_distances = ", ".join(
        " + ".join(
            f"({c} - {v!r}D) * ({c} - {v!r}D)" for c, v in zip(band_columns(), centre)
        )
        for centre in centres
    )
    return points.selectExpr(
        "*", f"array({squared_distances}) AS distances"
    ).selectExpr(
        "*",
        "array_min(distances) AS distance",
        "int(array_position(distances, array_min(distances))) - 1 AS nearest",
    )
