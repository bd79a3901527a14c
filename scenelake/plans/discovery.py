"""Plans for harvesting STAC catalog pages and building the scene index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.jobs import discovery, harvest
from scenelake.operators.items import find_collections, get_latest_items, page_items
from scenelake.operators.search import search_scenes
from scenelake.plans.inputs import create_scratch_lake
from scenelake.session import new_scratch_path
from scenelake.settings import DEFAULT_COLLECTION, LEVEL_2A, MAX_CLOUD_COVER
from scenelake.sources.lake import SCENE_CATALOG
from scenelake.sources.pages import land_pages, read_pages
from scenelake.sources.snapshot import load

PROMOTED_PROPERTIES = {"platform": "platform", "baseline": "processing:version"}

_SEARCH_COLUMNS = ["id", "geometry", "acquisition_time", "cloud_cover"]


def harvest_remote_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page through recorded catalog responses for every AOI and month and return each search's outcome."""
    aois = load(spark, data_dir, "aois")
    responses = load(spark, data_dir, "catalog_replies")
    return harvest.harvest_recorded_responses(
        aois, responses, new_scratch_path(spark, "pages")
    )


def read_stac_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read STAC pages from JSON files and return each item with its property and asset counts."""
    return (
        page_items(_read_pages_from_files(spark, data_dir))
        .selectExpr(
            "page_id",
            "item_index",
            "id",
            "collection",
            "size(properties) AS n_properties",
            "size(assets) AS n_assets",
        )
        .distinct()
    )


def normalize_stac_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each item in typed columns, with properties and assets as sorted arrays."""
    asset_expr = "struct(entry.key, entry.value.href, entry.value.type, entry.value.title, entry.value.roles)"
    return get_latest_items(
        page_items(load(spark, data_dir, "stac_pages"))
    ).withColumns(
        {
            "properties": F.expr("sort_array(map_entries(properties))"),
            "assets": F.expr(
                f"transform(sort_array(map_entries(assets)), entry -> {asset_expr})"
            ),
        }
    )


def quarantine_stac_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid pages and items and return them with their rejection reasons."""
    pages = load(spark, data_dir, "stac_pages")
    return discovery.quarantine_input(create_scratch_lake(spark, data_dir), pages).drop(
        "raw"
    )


def filter_collections(
    spark: SparkSession, data_dir: str, text: str = "sentinel"
) -> DataFrame:
    """Return the catalog collections whose ID contains ``text``."""
    return find_collections(load(spark, data_dir, "stac_pages"), text)


def search_scenes_by_box(
    spark: SparkSession, data_dir: str, collection: str = DEFAULT_COLLECTION
) -> DataFrame:
    """Find a collection's scenes, indexed or not, that intersect each AOI's bounding box within its date range."""
    items = get_latest_items(page_items(load(spark, data_dir, "stac_pages")))
    candidate_scenes = items.where(F.col("collection") == collection).select(
        _SEARCH_COLUMNS
    )
    return search_scenes(candidate_scenes, load(spark, data_dir, "aois")).distinct()


def search_scenes_by_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Level-2A scenes within the cloud cover limit that intersect each AOI's polygon."""
    candidate_scenes = (
        get_latest_items(page_items(load(spark, data_dir, "stac_pages")))
        .where(F.col("properties")["product:type"] == LEVEL_2A)
        .where(F.col("cloud_cover") <= MAX_CLOUD_COVER)
        .select(_SEARCH_COLUMNS)
    )
    return search_scenes(
        candidate_scenes, load(spark, data_dir, "aois"), use_geometry=True
    ).distinct()


def discover_and_index_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run discovery for all AOIs and return the rows added to the scene index."""
    lake = create_scratch_lake(spark, data_dir, SCENE_CATALOG)
    pages = _read_pages_from_files(spark, data_dir)
    aois = load(spark, data_dir, "aois")
    report = discovery.discover_scenes(lake, pages, aois, source_catalog=data_dir)
    return (
        lake.read(SCENE_CATALOG)
        .where(F.col("ingested_at") == report.ingested_at)
        .selectExpr(
            "aoi_id",
            "id",
            "acquisition_time",
            "cloud_cover",
            "size(assets) AS n_assets",
        )
    )


def rebuild_scene_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the scene index from the STAC pages and summarize it per collection."""
    lake = create_scratch_lake(spark, data_dir, SCENE_CATALOG)
    discovery.rebuild_catalog(
        lake, load(spark, data_dir, "stac_pages"), source_catalog=data_dir
    )
    catalog = lake.read(SCENE_CATALOG)
    return catalog.groupBy("collection").agg(
        F.count("*").alias("n_scenes"),
        F.expr("count_if(acquisition_time IS NULL) AS n_without_time"),
        F.min("acquisition_time").alias("first_time"),
        F.max("acquisition_time").alias("last_time"),
        F.avg("cloud_cover").alias("mean_cloud_cover"),
        F.lit(len(catalog.columns)).alias("n_columns"),
    )


def evolve_catalog_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new scenes, evolving the schema with platform and baseline columns, and return grouped counts."""
    lake = create_scratch_lake(spark, data_dir, SCENE_CATALOG)
    pages = load(spark, data_dir, "stac_pages")
    discovery.append_with_properties(lake, pages, data_dir, PROMOTED_PROPERTIES)
    return (
        lake.read(SCENE_CATALOG)
        .groupBy("collection", *PROMOTED_PROPERTIES)
        .agg(F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_ids"))
    )


def _read_pages_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    landing_dir = new_scratch_path(spark, "pages")
    land_pages(load(spark, data_dir, "stac_pages"), landing_dir)
    return read_pages(spark, landing_dir)
