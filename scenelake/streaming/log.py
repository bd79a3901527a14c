"""Streaming aggregations over the ingestion log."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scenelake.operators.log_reports import daily_health, product_states
from scenelake.sources.lake import Lake
from scenelake.sources.versioned import VersionedTable
from scenelake.streaming.runner import start_upsert_stream


def product_state_table(lake: Lake) -> VersionedTable:
    return lake.dataset("product_state", key=["product_name"])


def health_table(lake: Lake) -> VersionedTable:
    return lake.dataset("ingestion_health", key=["aoi_id", "window_start"])


def start_product_state_stream(
    lake: Lake, log: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each product's current ingestion state into :func:`product_state_table`."""
    return start_upsert_stream(
        product_state_table(lake), product_states(log), trigger_interval
    )


def start_health_stream(
    lake: Lake, log: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each AOI's daily throughput and failure metrics into :func:`health_table`."""
    return start_upsert_stream(health_table(lake), daily_health(log), trigger_interval)
