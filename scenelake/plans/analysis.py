"""Pixel-level analysis: quality, composites, time series, field data and baseline models."""

from pyspark.sql import DataFrame, SparkSession

from scenelake.models import land_cover, resistivity, spectral_types
from scenelake.operators import composites, crops, quality, soundings, zones
from scenelake.operators.pixels import POSITION
from scenelake.operators.windows import aoi_windows
from scenelake.plans.inputs import imagery, load_imagery_by_aoi
from scenelake.sources.snapshot import load


def scene_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pixel-level quality metrics per scene and flag misleading provider cloud cover values."""
    return quality.scene_quality(*imagery(spark, data_dir))


def scl_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scene class's coverage per tile, to show how much data masking it would remove."""
    return quality.class_shares(load(spark, data_dir, "band_blocks"))


def persistent_mask_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pixels classified as cloud or snow on nearly every date, as a check on the cloud mask."""
    return quality.find_persistently_masked(*imagery(spark, data_dir))


def band_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reflectance percentiles per band and processing baseline, to reveal systematic shifts."""
    return quality.band_quantiles(*imagery(spark, data_dir))


def temporal_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each pixel's clear observations per quarter."""
    return composites.composite(*imagery(spark, data_dir))


def aoi_ndvi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a time series of NDVI and bare soil share for each AOI."""
    scene_aoi_pairs, blocks = load_imagery_by_aoi(spark, data_dir)
    return crops.ndvi_series(aoi_windows(scene_aoi_pairs), blocks)


def arid_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected zones of low vegetation in each tile."""
    return zones.arid_zones(composites.mean_land_ndvi(*imagery(spark, data_dir)))


def spectra_at_soundings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each field measurement to the clear spectrum at its location that is nearest in time."""
    return soundings.nearest_spectra(
        load(spark, data_dir, "field_soundings"), *imagery(spark, data_dir)
    )


def soil_vegetation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the per-pixel baseline classifier and return its predictions for held-out locations."""
    samples = land_cover.land_samples(*imagery(spark, data_dir))
    model = land_cover.fit_land_cover(samples.where("NOT held_out"))
    predictions = model.predict(samples.where("held_out"))
    return predictions.select(
        "product_name", *POSITION, "label", "p_vegetation", "predicted"
    )


def spectral_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all pixels into five spectral types by their mean clear reflectance."""
    mean_spectra = composites.composite(*imagery(spark, data_dir), period=None).drop(
        "n_observations"
    )
    return spectral_types.cluster_spectra(mean_spectra)


def resistivity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measured and predicted log resistivity for the soundings held out from a spectral model."""
    return resistivity.predict_held_out(spectra_at_soundings(spark, data_dir))
