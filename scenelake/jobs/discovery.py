"""Jobs that populate the scene catalog from harvested STAC pages."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.operators.aois import check_aois, filter_by_aoi
from scenelake.operators.catalog import find_unindexed_scenes
from scenelake.operators.items import (
    BAD_PAGE,
    deduplicate_entries,
    get_latest_items,
    page_entries,
    page_items,
    rejected_entries,
)
from scenelake.operators.search import search_scenes
from scenelake.scaling import checkpointed, prevent_broadcast
from scenelake.settings import DEFAULT_COLLECTION
from scenelake.sources.lake import CATALOG_PARTITIONS, SCENE_CATALOG, Lake

QUARANTINE_TABLE = "stac_quarantine"

logger = logging.getLogger(__name__)


class NoScenesFound(LookupError):
    """Raised when a search matches nothing, usually because of a wrong bounding box, date or collection."""


@dataclass(frozen=True)
class DiscoveryReport:
    """Counts of rows added and inputs skipped by a discovery run. Added rows are stamped with ``ingested_at``."""

    ingested_at: datetime
    n_added: int
    n_unusable_aois: int
    n_unreadable_pages: int
    n_items_without_id: int


def discover_scenes(
    lake: Lake,
    pages: DataFrame,
    aois: DataFrame,
    source_catalog: str,
    collection: str = DEFAULT_COLLECTION,
    table: str = SCENE_CATALOG,
    aoi_id: str | None = None,
) -> DiscoveryReport:
    """Match harvested items to every AOI, or only ``aoi_id``, and append new matches to the catalog."""
    aois = filter_by_aoi(aois, aoi_id)
    entries = checkpointed(deduplicate_entries(page_entries(pages)))
    items = entries.where(
        F.col("id").isNotNull() & (F.col("collection") == collection)
    ).drop("position")
    matches = search_scenes(items.select("id", "geometry", "acquisition_time"), aois)
    join_key = ["aoi_id", "id"]
    new_matches = checkpointed(
        find_unindexed_scenes(
            matches.select(join_key).distinct(),
            lake.read(table, SCENE_CATALOG),
            join_key,
        )
    )

    dfs_to_count = [
        new_matches,
        check_aois(aois).where("problem IS NOT NULL"),
        entries.where(f"position.item_index = {BAD_PAGE}"),
        entries.where(f"position.item_index != {BAD_PAGE}"),
    ]
    counts = lake.spark.range(1).select(
        *(df.groupBy().count().scalar() for df in dfs_to_count)
    )
    report = DiscoveryReport(datetime.now(UTC), *counts.first())
    if report.n_added:
        index_matches(
            lake, items, new_matches, source_catalog, table, report.ingested_at
        )
    elif matches.isEmpty():
        raise NoScenesFound(f"No scene of {collection} matches any area: {report}")
    logger.info("%s", report)
    return report


def index_matches(
    lake: Lake,
    items: DataFrame,
    matches: DataFrame,
    source_catalog: str,
    table: str = SCENE_CATALOG,
    ingested_at: datetime | None = None,
) -> None:
    """Append each item to the catalog once per AOI it is paired with in ``matches`` (``aoi_id``, ``id``)."""
    _append_sorted(
        lake,
        table,
        _with_ingestion_metadata(
            items, source_catalog, ingested_at or datetime.now(UTC)
        ).join(prevent_broadcast(matches), "id"),
    )


def rebuild_catalog(
    lake: Lake, pages: DataFrame, source_catalog: str, table: str = SCENE_CATALOG
) -> None:
    """Overwrite the catalog's data and schema with one row per harvested item, without AOI assignments.

    The pages are parsed before the existing table is modified, so bad input cannot leave it empty.
    """
    items = _with_ingestion_metadata(
        get_latest_items(page_items(pages)), source_catalog, datetime.now(UTC)
    )
    lake.replace(table, checkpointed(items), CATALOG_PARTITIONS)


def append_with_properties(
    lake: Lake,
    pages: DataFrame,
    source_catalog: str,
    promoted_properties: Mapping[str, str],
    table: str = SCENE_CATALOG,
) -> int:
    """Append items not yet in the catalog, promoting properties to columns, and return the number added.

    ``promoted_properties`` maps each new column to its property key. Existing rows are null in the new columns.
    """
    catalog = lake.read(table, SCENE_CATALOG)
    new_items = find_unindexed_scenes(
        get_latest_items(page_items(pages)), catalog, ["id"]
    )
    property_columns = {
        name: F.col("properties")[key] for name, key in promoted_properties.items()
    }
    new_rows = checkpointed(
        _with_ingestion_metadata(
            new_items, source_catalog, datetime.now(UTC)
        ).withColumns({"aoi_id": F.lit(None).cast("string"), **property_columns})
    )
    n_added = new_rows.count()
    if n_added or not set(promoted_properties) <= set(catalog.columns):
        _append_sorted(lake, table, new_rows)
    return n_added


def quarantine_input(
    lake: Lake, pages: DataFrame, table: str = QUARANTINE_TABLE
) -> DataFrame:
    """Quarantine invalid pages and items with their raw text, skipping existing entries, and return the table."""
    rejected = rejected_entries(page_entries(pages))
    if lake.exists(table):
        rejected = checkpointed(
            rejected.join(lake.read(table), ["page_id", "item_index"], "left_anti")
        )
    lake.append(table, rejected)
    return lake.read(table)


def _with_ingestion_metadata(
    items: DataFrame, source_catalog: str, ingested_at: datetime
) -> DataFrame:
    return items.withColumns(
        {"ingested_at": F.lit(ingested_at), "source_catalog": F.lit(source_catalog)}
    )


def _append_sorted(lake: Lake, table: str, df: DataFrame) -> None:
    """Append rows sorted by AOI and time, so that later single-AOI runs can skip most row groups."""
    sorted_df = df.sortWithinPartitions(
        *CATALOG_PARTITIONS, "aoi_id", "acquisition_time"
    )
    lake.append(table, sorted_df, CATALOG_PARTITIONS)
