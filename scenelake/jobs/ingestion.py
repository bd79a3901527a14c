"""Ingestion: download, verify and store every pending archive and log one outcome for each."""

import itertools
import logging
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions import outcomes
from scenelake.functions.names import with_storage_paths
from scenelake.functions.values import hash_bucket
from scenelake.operators.aois import filter_by_aoi
from scenelake.operators.downloads import (
    deduplicate_products,
    pending_scenes,
    filter_successful,
)
from scenelake.scaling import checkpointed, split_into_batches
from scenelake.schemas import FAILED_PERMANENT, SUCCESS
from scenelake.settings import IngestSettings
from scenelake.sources.files import FileStore
from scenelake.sources.lake import INGESTION_LOG, SCENE_CATALOG, Lake
from scenelake.sources.providers import Provider
from scenelake.sources.sidecars import sidecar_json
from scenelake.sources.transfer import fetch_archives, write_files

logger = logging.getLogger(__name__)

_ERROR_MESSAGE_EXPR = f"""CASE
    WHEN fault IS NOT NULL THEN {outcomes.format_error_message('fault')}
    WHEN record IS NULL THEN {outcomes.NOT_FOUND_MESSAGE}
    WHEN tile_id IS NULL THEN {outcomes.NO_TILE_MESSAGE}
    WHEN acquisition_date IS NULL THEN {outcomes.NO_TIME_MESSAGE}
    ELSE {outcomes.mismatch_message('record.content_length', 'record.expected_md5')} END"""


def new_run_id() -> str:
    return uuid.uuid4().hex


def ingest_pending(
    lake: Lake,
    provider: Provider,
    settings: IngestSettings = IngestSettings(),
    run_id: str | None = None,
    scenes: DataFrame | None = None,
) -> DataFrame:
    """Download all pending products to the lake's archive store and return the run's log rows.

    To resume an interrupted run, pass its ``run_id`` again. Products it already logged are skipped,
    and archives it stored without logging are kept if they pass verification. ``scenes`` holds the
    catalog rows to consider and defaults to the full catalog.
    """
    run_id = run_id or new_run_id()
    logger.info("Ingestion run %s", run_id)
    for log_rows in fetch_in_batches(lake, provider, settings, run_id, scenes):
        lake.append(INGESTION_LOG, log_rows)
    return read_run_log(lake, run_id)


def ingest_until_no_progress(
    lake: Lake,
    provider_factory: Callable[[int], Provider],
    settings: IngestSettings = IngestSettings(),
) -> list[str]:
    """Rerun ingestion until a run stores nothing new, and return the run IDs in order.

    ``provider_factory`` is called with each run's 1-based number.
    """
    run_id_prefix, run_ids = new_run_id(), []
    for run_number in itertools.count(1):
        run_ids.append(f"{run_id_prefix}-{run_number}")
        run_log = ingest_pending(
            lake, provider_factory(run_number), settings, run_ids[-1]
        )
        if filter_successful(run_log).isEmpty():
            return run_ids


def read_run_log(lake: Lake, run_id: str) -> DataFrame:
    """Return the ingestion log rows for one run."""
    return lake.read(INGESTION_LOG).where(F.col("run_id") == run_id)


def fetch_in_batches(
    lake: Lake,
    provider: Provider,
    settings: IngestSettings,
    run_id: str,
    scenes: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Store archives and sidecars in batches, yielding each batch's log rows for the caller to append."""
    catalog = filter_by_aoi(
        lake.read(SCENE_CATALOG) if scenes is None else scenes, settings.aoi_id
    )
    pending = pending_scenes(
        catalog, lake.read(INGESTION_LOG), settings.max_cloud_cover
    )
    unattempted = pending.join(read_run_log(lake, run_id), "product_name", "left_anti")
    products = with_storage_paths(deduplicate_products(unattempted, earliest_time=True))
    products_with_metadata = provider.describe(products, settings.retry.max_attempts)
    sidecar = F.when(F.isnull("problem"), sidecar_json(provider.url, lake.archives))

    for batch in split_into_batches(
        products_with_metadata, hash_bucket(settings.batches, "product_name")
    ):
        download_inputs = provider.supply(batch)
        # Finish downloading before writing sidecars, so each task needs one Python worker instead of two.
        downloads = checkpointed(
            fetch_archives(
                download_inputs,
                provider.client,
                lake.archives,
                settings.retry,
                keep=products.columns,
            )
        )
        validated = downloads.selectExpr(
            "*", f"{_ERROR_MESSAGE_EXPR} AS problem"
        ).withColumn("sidecar", sidecar)
        results = write_files(validated, lake.archives, "sidecar_path", "sidecar")
        yield checkpointed(_build_log_rows(results, lake.archives, run_id))


def _build_log_rows(results: DataFrame, store: FileStore, run_id: str) -> DataFrame:
    """Convert download results to log rows. Tile, date and path are null unless the product lookup succeeded."""
    error_expr = f"coalesce(problem, {outcomes.unexpected_message('write_error')})"
    status_expr = f"""CASE
        WHEN error IS NULL THEN '{SUCCESS}'
        WHEN fault IS NOT NULL THEN {outcomes.status_for_error('fault')}
        ELSE '{FAILED_PERMANENT}' END"""
    checksum_expr = (
        "to_json(CAST(record.checksum AS array<struct<Algorithm:string,Value:string>>))"
    )
    return (
        results.withColumn("folder", F.concat(F.lit(store.uri("")), "product_dir"))
        .selectExpr(
            "*",
            f"{error_expr} AS error",
            "record IS NOT NULL AND folder IS NOT NULL AS placed",
        )
        .selectExpr(
            "product_name",
            f"IF(error IS NULL, {checksum_expr}, NULL) AS checksum",
            "IF(record IS NULL, NULL, tile_id) AS tile_id",
            "IF(placed, acquisition_date, NULL) AS acquisition_date",
            f"{status_expr} AS status",
            f"left(error, {outcomes.MAX_MESSAGE_LENGTH}) AS error_message",
            "IF(error IS NULL, bytes_written, NULL) AS file_size_bytes",
            "IF(placed, folder, NULL) AS storage_path",
            "started_at AS ingestion_started_at",
            "completed_at AS ingestion_completed_at",
            "aoi_id",
        )
        .withColumn("run_id", F.lit(run_id))
    )
