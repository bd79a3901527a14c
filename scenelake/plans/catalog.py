"""Reports on the areas of interest (AOIs) and the scene catalog."""

from pyspark.sql import DataFrame, SparkSession

from scenelake.operators import aois, catalog, coverage, overlaps
from scenelake.sources.snapshot import load


def validate_aois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each AOI's bounding box and date range, reporting the reason for any failure."""
    return aois.check_aois(load(spark, data_dir, "aois")).selectExpr(
        "aoi_id",
        "problem IS NULL AS usable",
        "problem",
        "IF(problem IS NULL, datediff(end_date, start_date) + 1, NULL) AS n_days",
    )


def pad_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad the bounding boxes of all AOIs and scenes, for use as search buffers and map extents."""
    aoi_boxes = load(spark, data_dir, "aois").selectExpr(
        "'aoi' AS kind", "aoi_id AS box_id", "bbox"
    )
    scene_boxes = (
        _load_scene_catalog(spark, data_dir)
        .selectExpr("'scene' AS kind", "id AS box_id", "bbox")
        .distinct()
    )
    return aois.pad_extents(aoi_boxes.unionByName(scene_boxes))


def aoi_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping AOIs so that they can be fetched together and kept in the same split."""
    return overlaps.aoi_groups(load(spark, data_dir, "aois"))


def aoi_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog scenes that cover at least half of their AOI, with the fraction covered."""
    return coverage.scene_coverage(
        _load_scene_catalog(spark, data_dir), load(spark, data_dir, "aois")
    )


def aoi_union_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each AOI is covered by the union of each day's scenes."""
    return coverage.daily_union_coverage(
        _load_scene_catalog(spark, data_dir), load(spark, data_dir, "aois")
    )


def asset_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the assets available for each catalog scene."""
    return catalog.asset_keys(_load_scene_catalog(spark, data_dir))


def band_hrefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download URLs of each catalog scene's four bands and scene classification layer."""
    return catalog.band_hrefs(_load_scene_catalog(spark, data_dir))


def select_native_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest-resolution asset available for each requested band, per scene."""
    return catalog.native_bands(_load_scene_catalog(spark, data_dir))


def band_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the available bands and resolutions vary by AOI or over time."""
    return catalog.band_availability(_load_scene_catalog(spark, data_dir))


def dedup_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate scenes, keeping one per AOI, tile and day."""
    return catalog.best_daily_scenes(_load_scene_catalog(spark, data_dir))


def multi_zone_aois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which AOIs span multiple tiles or UTM zones and therefore need a mosaic."""
    return catalog.mosaic_requirements(_load_scene_catalog(spark, data_dir))


def revisit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each AOI's actual revisit frequency and longest gap between observations."""
    return catalog.revisit_gaps(
        _load_scene_catalog(spark, data_dir), load(spark, data_dir, "aois")
    )


def catalog_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of products, tiles and AOIs in the catalog, per month and overall."""
    return catalog.distinct_counts(_load_scene_catalog(spark, data_dir))


def _load_scene_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "scene_catalog")
