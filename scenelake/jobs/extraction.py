"""Extraction: search by AOI polygon, then index and download the scenes that meet the coverage threshold."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions.names import product_name, with_storage_paths
from scenelake.jobs.discovery import index_matches
from scenelake.jobs.ingestion import ingest_pending
from scenelake.operators.aois import check_aois, filter_by_aoi
from scenelake.operators.catalog import find_unindexed_scenes
from scenelake.operators.coverage import scene_coverage
from scenelake.operators.downloads import ingested_names
from scenelake.operators.items import get_latest_items, page_items
from scenelake.operators.search import search_scenes
from scenelake.scaling import checkpointed, prevent_broadcast
from scenelake.settings import ExtractionSettings
from scenelake.sources.lake import INGESTION_LOG, SCENE_CATALOG, Lake
from scenelake.sources.listing import list_files
from scenelake.sources.providers import Provider

_MATCH_KEY = ["aoi_id", "id"]

logger = logging.getLogger(__name__)


def extract_scenes(
    lake: Lake,
    pages: DataFrame,
    aois: DataFrame,
    provider: Provider,
    source_catalog: str,
    settings: ExtractionSettings = ExtractionSettings(),
    stored_paths: DataFrame | None = None,
) -> DataFrame:
    """Run the extraction and return ``coverage``, ``appended`` and ``outcome`` for each AOI and matching item.

    The outcome is ``low_coverage``, ``ingested`` or ``stored`` if no download is needed, and otherwise
    the logged download status. Only accepted products are downloaded, once each regardless of how many
    AOIs they match. ``stored_paths`` lists the store's files by relative ``path`` and defaults to a
    listing of the lake's archive store. Invalid AOIs are skipped with a warning.
    """
    aois = filter_by_aoi(aois, settings.ingest.aoi_id)
    _log_invalid_aois(aois)
    items = checkpointed(
        get_latest_items(page_items(pages))
        .where(F.col("properties")["product:type"] == settings.product_type)
        .where(F.col("cloud_cover") <= settings.ingest.max_cloud_cover)
    )
    footprints = items.selectExpr(
        "id", "geometry", "acquisition_time", "geometry AS outline_text"
    )
    matches = checkpointed(
        search_scenes(footprints, aois, use_geometry=True).distinct()
    )
    coverage = scene_coverage(
        matches.withColumnRenamed("outline_text", "geometry"),
        aois,
        settings.min_coverage,
    )
    accepted = checkpointed(coverage.select("*", product_name()))
    new_matches = checkpointed(
        find_unindexed_scenes(
            accepted.select(_MATCH_KEY), lake.read(SCENE_CATALOG), _MATCH_KEY
        )
    )
    if not new_matches.isEmpty():
        index_matches(lake, items, new_matches, source_catalog)

    required_scenes = accepted.join(
        prevent_broadcast(
            items.select("id", "collection", "bbox", "acquisition_time", "cloud_cover")
        ),
        "id",
    )
    stored_files = (
        list_files(lake.spark, lake.archives) if stored_paths is None else stored_paths
    )
    stored_products = checkpointed(
        _find_stored_products(required_scenes, lake.read(INGESTION_LOG), stored_files)
    )
    metadata_columns = {
        "source_catalog": F.lit(source_catalog),
        "ingested_at": F.current_timestamp(),
    }
    missing_scenes = (
        required_scenes.join(stored_products, "product_name", "left_anti")
        .drop("product_name")
        .withColumns(metadata_columns)
    )
    run_log = ingest_pending(lake, provider, settings.ingest, scenes=missing_scenes)

    outcomes = stored_products.union(run_log.select("product_name", "status"))
    return (
        matches.select(_MATCH_KEY)
        .join(accepted.join(outcomes, "product_name"), _MATCH_KEY, "left")
        .join(new_matches.withColumn("appended", F.lit(True)), _MATCH_KEY, "left")
        .select(*_MATCH_KEY, "coverage", "appended", "outcome")
        .fillna({"appended": False, "outcome": "low_coverage"})
    )


def _find_stored_products(
    scenes: DataFrame, ingestion_log: DataFrame, stored_paths: DataFrame
) -> DataFrame:
    """Return the products that are already ingested or stored, with ``outcome`` indicating which."""
    products = scenes.groupBy("product_name").agg(
        F.min("acquisition_time").alias("acquisition_time")
    )
    return (
        with_storage_paths(products)
        .join(
            ingested_names(ingestion_log).selectExpr("*", "'ingested' AS logged"),
            "product_name",
            "left",
        )
        .join(
            stored_paths.selectExpr(
                "path AS zip_path", "'stored' AS listed"
            ).distinct(),
            "zip_path",
            "left",
        )
        .selectExpr("product_name", "coalesce(logged, listed) AS outcome")
        .where("outcome IS NOT NULL")
    )


def _log_invalid_aois(aois: DataFrame) -> None:
    invalid_by_problem = (
        check_aois(aois).where("problem IS NOT NULL").groupBy("problem")
    )
    for problem, n_aois, example_id in invalid_by_problem.agg(
        F.count("*"), F.min("aoi_id")
    ).collect():
        logger.warning(
            "%d areas are left out for %s, such as %r", n_aois, problem, example_id
        )
