"""Record dataset sources, lineage and parameters for traceability and reproducibility."""

import hashlib
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import scenelake
from scenelake.jobs.ingestion import new_run_id
from scenelake.jobs.training_set import (
    TILE_AND_MONTH,
    TRAINING_SET_TABLE,
    build_training_set,
    get_patch_table,
)
from scenelake.operators import dataset_reports
from scenelake.operators.blocks import prefilter_blocks
from scenelake.operators.patches import score_patches, training_patches
from scenelake.scaling import checkpointed
from scenelake.session import PACKAGE_DIR
from scenelake.settings import DatasetSettings
from scenelake.sources.lake import INGESTION_LOG, SCENE_CATALOG, Lake

DATASET_RUNS_TABLE = "dataset_runs"
DATASET_SOURCES_TABLE = "dataset_sources"
DATASET_LINEAGE_TABLE = "dataset_lineage"


@cache
def code_version() -> str:
    """Return the package version plus a source hash, which distinguishes unreleased changes."""
    digest = hashlib.sha256()
    for source_file in sorted(PACKAGE_DIR.rglob("*.py")):
        digest.update(source_file.read_bytes())
    return f"{scenelake.__version__}+{digest.hexdigest()[:12]}"


def filter_dataset_scenes(scenes: DataFrame, settings: DatasetSettings) -> DataFrame:
    """Filter scenes by the dataset's date range and cloud limit. Scenes with null cloud cover are dropped."""
    in_date_range = F.to_date("acquisition_time").between(
        settings.start_date, settings.end_date
    )
    return scenes.where(
        in_date_range & (F.col("cloud_cover") <= settings.max_cloud_cover)
    )


def build_and_record_dataset(
    lake: Lake,
    scenes: DataFrame,
    blocks: DataFrame,
    settings: DatasetSettings,
    partition_by: tuple[str, ...] = TILE_AND_MONTH,
) -> str:
    """Build the training set from the scenes matching ``settings``, record the run and return its ID."""
    table_name = f"{TRAINING_SET_TABLE}_{settings.patches.size}"
    table = get_patch_table(lake, table_name, partition_by)
    run_id = new_run_id()
    patch_run = build_training_set(
        table, filter_dataset_scenes(scenes, settings), blocks, settings.patches
    )
    record_dataset_run(
        lake,
        run_id,
        settings,
        patch_run.scored,
        table.read(patch_run.version),
        f"{table_name}@{patch_run.version}",
    )
    return run_id


def record_dataset_metadata(
    lake: Lake, scenes: DataFrame, blocks: DataFrame, settings: DatasetSettings
) -> str:
    """Record dataset metadata for the given scenes without writing patches, and return the run ID."""
    scenes = checkpointed(scenes)
    run_id = new_run_id()
    patch_args = scenes, prefilter_blocks(scenes, blocks), settings.patches
    record_dataset_run(
        lake,
        run_id,
        settings,
        score_patches(*patch_args),
        training_patches(*patch_args),
    )
    return run_id


def record_dataset_run(
    lake: Lake,
    run_id: str,
    settings: DatasetSettings,
    scored_patches: DataFrame,
    valid_patches: DataFrame,
    data_version: str | None = None,
) -> DataFrame:
    """Append a run's sources and lineage, then append and return its record of parameters and metrics.

    ``scored_patches`` holds all candidates; ``valid_patches`` holds the accepted ones with their pixel arrays.
    ``data_version`` defaults to a fingerprint of the sources. Writes are idempotent per ``run_id``.
    """
    scored_patches = checkpointed(
        scored_patches.select(
            "product_name", "tile_id", "acquisition_date", "cloud_pct", "kept"
        )
    )
    sources = _append_idempotent(
        lake,
        DATASET_SOURCES_TABLE,
        run_id,
        dataset_reports.source_products(scored_patches),
    )
    lineage = dataset_reports.lineage(
        sources, lake.read(SCENE_CATALOG), lake.read(INGESTION_LOG)
    )
    _append_idempotent(lake, DATASET_LINEAGE_TABLE, run_id, lineage)
    fingerprint_expr = (
        "lower(hex(nvl(bit_xor(xxhash64(product_name, n_patches, n_kept)), 0)))"
    )
    parameters = {
        "code_version": code_version(),
        "start_date": settings.start_date,
        "end_date": settings.end_date,
        "max_cloud_cover": float(settings.max_cloud_cover),
        "patch_size": settings.patches.size,
        "max_invalid": float(settings.patches.max_invalid),
        "max_nodata": float(settings.patches.max_nodata),
    }
    run_record = dataset_reports.dataset_metrics(sources, settings.months).withColumns(
        {
            **{name: F.lit(value) for name, value in parameters.items()},
            "data_version": (
                F.lit(data_version)
                if data_version
                else sources.selectExpr(fingerprint_expr).scalar()
            ),
            "band_statistics": _collect_as_array(
                dataset_reports.band_statistics(valid_patches)
            ),
            "cloud_histogram": _collect_as_array(
                dataset_reports.cloud_histogram(scored_patches, "cloud_pct")
            ),
            "recorded_at": F.current_timestamp(),
        }
    )
    return _append_idempotent(lake, DATASET_RUNS_TABLE, run_id, run_record)


def _append_idempotent(lake: Lake, table: str, run_id: str, df: DataFrame) -> DataFrame:
    run_filter = F.col("run_id") == run_id
    if not lake.exists(table) or lake.read(table).where(run_filter).isEmpty():
        lake.append(table, df.select(F.lit(run_id).alias("run_id"), "*"))
    return lake.read(table).where(run_filter)


def _collect_as_array(report: DataFrame) -> Column:
    """Collect a report into one sorted array of structs. The report must have a small, fixed row count."""
    return report.select(F.sort_array(F.collect_list(F.struct("*")))).scalar()
