"""Plans that backfill the streaming jobs from a table's history, restarting the query for each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.plans.inputs import imagery, create_scratch_lake
from scenelake.scaling import checkpointed
from scenelake.sources.lake import INGESTION_LOG
from scenelake.sources.snapshot import load
from scenelake.streaming import blocks as block_streams
from scenelake.streaming import catalog as catalog_streams
from scenelake.streaming import log as log_streams
from scenelake.streaming.runner import backfill


def stream_catalog_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all catalog pages and return the per-AOI scene index."""
    lake = create_scratch_lake(spark, data_dir)
    pages = load(spark, data_dir, "stac_pages")
    aois = load(spark, data_dir, "aois")
    backfill(
        pages,
        "fetched_at",
        lambda stream: catalog_streams.start_index_stream(lake, stream, aois),
    )
    return catalog_streams.live_index_table(lake).read()


def stream_product_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full ingestion log and return each product's ingestion state."""
    lake = create_scratch_lake(spark, data_dir)
    log = load(spark, data_dir, INGESTION_LOG)
    backfill(
        log,
        "ingestion_started_at",
        lambda stream: log_streams.start_product_state_stream(lake, stream),
    )
    return log_streams.product_state_table(lake).read()


def stream_ingestion_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full ingestion log and return daily throughput and failures per AOI."""
    lake = create_scratch_lake(spark, data_dir)
    log = load(spark, data_dir, INGESTION_LOG)
    backfill(
        log,
        "ingestion_started_at",
        lambda stream: log_streams.start_health_stream(lake, stream),
    )
    return log_streams.health_table(lake).read()


def stream_scene_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all blocks and return each scene's completeness status and completion time."""
    lake, (scenes, blocks) = create_scratch_lake(spark, data_dir), imagery(
        spark, data_dir
    )
    scenes, block_metadata = checkpointed(scenes), blocks.withColumn(
        "pixels", F.lit(None).cast("array<int>")
    )
    backfill(
        block_metadata,
        "decoded_at",
        lambda stream: block_streams.start_completeness_stream(lake, stream, scenes),
    )
    return block_streams.completeness_table(lake).read()


def stream_ndvi_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all blocks and return the quarterly NDVI composites."""
    lake, (scenes, blocks) = create_scratch_lake(spark, data_dir), imagery(
        spark, data_dir
    )
    scenes = checkpointed(scenes)
    backfill(
        blocks,
        "decoded_at",
        lambda stream: block_streams.start_ndvi_stream(lake, stream, scenes),
    )
    return block_streams.read_ndvi_composite(lake)
