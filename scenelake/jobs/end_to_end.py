"""End-to-end pipeline: download pending scenes, build training patches and record the run."""

import logging
import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.jobs.ingestion import ingest_pending, new_run_id
from scenelake.jobs.tracking import DATASET_SOURCES_TABLE, record_dataset_run
from scenelake.jobs.training_set import PATCHES_TABLE, get_patch_table, upsert_patches
from scenelake.jobs.unpacking import unpack_logged_archives
from scenelake.operators.downloads import filter_successful
from scenelake.operators.headers import get_valid_scenes
from scenelake.scaling import checkpointed
from scenelake.schemas import SUCCESS
from scenelake.settings import DatasetSettings, IngestSettings, RetryPolicy
from scenelake.sources.archives import Decoder, UnpackSettings, decode_npy
from scenelake.sources.lake import Lake
from scenelake.sources.providers import Provider

STAGE_RETRY = RetryPolicy(max_attempts=3, base_wait_seconds=120)

logger = logging.getLogger(__name__)

Result = TypeVar("Result")


def archives_to_dataset(
    lake: Lake,
    provider: Provider,
    dataset_settings: DatasetSettings,
    ingest_settings: IngestSettings = IngestSettings(),
    decoder: Decoder = decode_npy,
    run_id: str | None = None,
    stage_retry: RetryPolicy = STAGE_RETRY,
) -> DataFrame:
    """Download all pending archives, upsert only their patches into the patch table and record the run.

    Returns each pending product with its ``outcome`` and counts of extracted and retained patches. Month
    coverage is recorded against the dataset's date range. Each stage starts only after the previous one
    succeeds. It is safe to retry any stage, or the whole run with the same ``run_id``.
    """
    if dataset_settings.max_cloud_cover != ingest_settings.max_cloud_cover:
        raise ValueError("The dataset and the ingestion must have the same cloud limit")
    run_id = run_id or new_run_id()
    patch_table = get_patch_table(lake)

    def run_stage(name: str, stage_fn: Callable[[], Result]) -> Result:
        for attempt in range(1, stage_retry.max_attempts):
            try:
                return stage_fn()
            except Exception:
                logger.exception(
                    "Run %s: try %d of stage %s failed", run_id, attempt, name
                )
                time.sleep(stage_retry.wait_after(attempt))
        return stage_fn()

    run_log = run_stage(
        "fetch", lambda: ingest_pending(lake, provider, ingest_settings, run_id)
    )
    unpacked = run_stage(
        "unpack",
        lambda: unpack_logged_archives(
            lake, filter_successful(run_log), UnpackSettings(decoder=decoder)
        ),
    )
    scenes = run_stage(
        "check", lambda: checkpointed(get_valid_scenes(unpacked.headers))
    )
    blocks = unpacked.blocks
    upsert_result = run_stage(
        "patch",
        lambda: upsert_patches(patch_table, scenes, blocks, dataset_settings.patches),
    )
    new_patches = patch_table.read_change(upsert_result.version)
    data_version = f"{PATCHES_TABLE}@{upsert_result.version}"
    run_stage(
        "record",
        lambda: record_dataset_run(
            lake,
            run_id,
            dataset_settings,
            upsert_result.scored,
            new_patches,
            data_version,
        ),
    )

    sources = lake.read(DATASET_SOURCES_TABLE).where(F.col("run_id") == run_id)
    return run_log.join(sources, "product_name", "left").selectExpr(
        "product_name",
        f"""CASE WHEN status != '{SUCCESS}' THEN 'not_ingested'
            WHEN n_patches IS NULL THEN 'unusable' ELSE 'prepared' END AS outcome""",
        "nvl(n_patches, 0) AS n_patches",
        "nvl(n_kept, 0) AS n_kept",
    )
