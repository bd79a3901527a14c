"""A per-AOI scene index, updated incrementally as catalog pages arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scenelake.operators.items import page_items
from scenelake.operators.search import search_scenes
from scenelake.settings import DEFAULT_COLLECTION
from scenelake.sources.lake import Lake
from scenelake.sources.versioned import VersionedTable
from scenelake.streaming.runner import start_upsert_stream


def live_index_table(lake: Lake) -> VersionedTable:
    return lake.dataset("live_index", key=["aoi_id", "id"])


def start_index_stream(
    lake: Lake,
    pages: DataFrame,
    aois: DataFrame,
    collection: str = DEFAULT_COLLECTION,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest matching record for each AOI and scene into :func:`live_index_table`.

    Records are ranked by page rather than arrival order, so a late page never overwrites a newer
    revision. Malformed pages are skipped.
    """
    revision_columns = ["page_id", "item_index", "acquisition_time", "cloud_cover"]
    items = page_items(pages).where(
        F.col("id").isNotNull() & (F.col("collection") == collection)
    )
    latest = (
        search_scenes(items.select("id", "geometry", *revision_columns), aois)
        .groupBy("aoi_id", "id")
        .agg(F.max(F.struct(*revision_columns)).alias("copy"))
        .select(
            "aoi_id", "id", "copy.page_id", "copy.acquisition_time", "copy.cloud_cover"
        )
    )
    return start_upsert_stream(live_index_table(lake), latest, trigger_interval)
