"""Report raster preparation progress from the catalog index, ingestion log and QA table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.names import product_name
from scenelake.functions.spectral import BANDS
from scenelake.functions.values import nan_to_null
from scenelake.operators.downloads import ingested_names, filter_successful
from scenelake.operators.headers import band_radiometry
from scenelake.settings import MAX_CLOUD_COVER, RasterSettings

PRODUCT_AOI_KEY = ["product_name", "aoi_id"]


def get_product_aoi_pairs(catalog: DataFrame) -> DataFrame:
    """Return the distinct (product, AOI) pairs in the catalog."""
    return (
        catalog.where("aoi_id IS NOT NULL").select(product_name(), "aoi_id").distinct()
    )


def pending_preparation(
    catalog: DataFrame,
    log: DataFrame,
    scene_qa: DataFrame,
    configs: Sequence[RasterSettings],
) -> DataFrame:
    """Return ingested products that have no prepared raster yet, per AOI and configuration.

    AOIs come from the catalog because the log records only the AOI that downloaded a shared scene.
    """
    config_structs = [
        F.struct(
            F.lit(config.config_hash).alias("config_hash"),
            F.lit(config.mask_scl_in_raster).alias("mask_scl_in_raster"),
            F.lit(config.target_resolution_m).alias("target_resolution_m"),
        )
        for config in configs
    ]
    join_key = [*PRODUCT_AOI_KEY, "config_hash"]
    return (
        get_product_aoi_pairs(catalog)
        .join(ingested_names(log), "product_name", "left_semi")
        .select(*PRODUCT_AOI_KEY, F.inline(F.array(*config_structs)))
        .join(
            filter_successful(scene_qa).select(join_key).distinct(),
            join_key,
            "left_anti",
        )
    )


def aoi_progress(
    aois: DataFrame,
    catalog: DataFrame,
    log: DataFrame,
    scene_qa: DataFrame,
    settings: RasterSettings = RasterSettings(),
    max_cloud_cover: float = MAX_CLOUD_COVER,
) -> DataFrame:
    """Count indexed, eligible (by cloud cover), ingested, pending and prepared products per AOI."""
    prepared = filter_successful(scene_qa).where(
        F.col("config_hash") == settings.config_hash
    )
    stage_conditions = {
        "n_indexed": "true",
        "n_wanted": "wanted",
        "n_ingested": "wanted AND ingested",
        "n_pending": "wanted AND ingested IS NULL",
        "n_prepared": "wanted AND ingested AND prepared",
    }
    counts = (
        catalog.groupBy(product_name(), "aoi_id")
        .agg(F.bool_or(F.col("cloud_cover") <= max_cloud_cover).alias("wanted"))
        .join(
            ingested_names(log).selectExpr("*", "true AS ingested"),
            "product_name",
            "left",
        )
        .join(
            prepared.selectExpr(*PRODUCT_AOI_KEY, "true AS prepared").distinct(),
            PRODUCT_AOI_KEY,
            "left",
        )
        .groupBy("aoi_id")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in stage_conditions.items()
            )
        )
    )
    return aois.select("aoi_id").join(counts, "aoi_id", "left").fillna(0)


def qa_summary(scene_qa: DataFrame) -> DataFrame:
    """Return attempt counts, product counts and valid pixel fraction statistics per AOI and status."""
    return (
        scene_qa.withColumn("valid_fraction", nan_to_null("valid_fraction"))
        .groupBy("aoi_id", "status")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("product_name").alias("n_products"),
            F.avg("valid_fraction").alias("mean_valid_fraction"),
            F.min("valid_fraction").alias("min_valid_fraction"),
            F.max("valid_fraction").alias("max_valid_fraction"),
        )
    )


def offset_errors(
    scene_qa: DataFrame, headers: DataFrame, bands: Sequence[str] = BANDS
) -> DataFrame:
    """Find prepared bands whose applied offset differs from the metadata, with the reflectance shift."""
    expected_offsets = band_radiometry(headers, bands).where("readable")
    return (
        filter_successful(scene_qa)
        .join(expected_offsets, "product_name")
        .selectExpr("*", "coalesce(offsets[band], 0) AS applied_offset")
        .where("applied_offset != add_offset")
        .selectExpr(
            *PRODUCT_AOI_KEY,
            "config_hash",
            "band",
            "applied_offset",
            "add_offset AS true_offset",
            "(double(applied_offset) - add_offset) / quantification AS reflectance_shift",
        )
        .distinct()
    )
