"""Reports on the ingestion log and the QA table."""

from pyspark.sql import DataFrame, SparkSession

from scenelake.operators import log_reports, progress
from scenelake.settings import RasterSettings
from scenelake.sources.lake import INGESTION_LOG, SCENE_CATALOG, SCENE_QA
from scenelake.sources.snapshot import load

RASTER_VARIANTS = [
    RasterSettings(mask_scl_in_raster=mask_scl, target_resolution_m=resolution_m)
    for mask_scl in (False, True)
    for resolution_m in (10, 20)
]


def ingested_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ingested products and identify those downloaded more than once."""
    return log_reports.ingested_products(load(spark, data_dir, INGESTION_LOG))


def log_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the ingestion log."""
    return log_reports.log_row_count(load(spark, data_dir, INGESTION_LOG))


def logged_aois(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the AOIs in the ingestion log along with the log's row count."""
    return log_reports.logged_aois(load(spark, data_dir, INGESTION_LOG))


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion log by AOI and status."""
    return log_reports.status_summary(load(spark, data_dir, INGESTION_LOG))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion failures by cause, including how often the affected products recover."""
    return log_reports.failure_causes(load(spark, data_dir, INGESTION_LOG))


def download_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily download volume against the provider's monthly quota."""
    return log_reports.quota_usage(load(spark, data_dir, INGESTION_LOG))


def ingestion_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the timing, results and first failure of each ingestion run."""
    return log_reports.sessionize_runs(load(spark, data_dir, INGESTION_LOG))


def aoi_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the indexed, eligible, downloaded and prepared scenes for each AOI."""
    return progress.aoi_progress(
        load(spark, data_dir, "aois"), *_load_control_tables(spark, data_dir)
    )


def silver_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingested scenes pending raster preparation, per AOI and raster configuration."""
    return progress.pending_preparation(
        *_load_control_tables(spark, data_dir), RASTER_VARIANTS
    )


def qa_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raster preparation statuses and valid-pixel fractions per AOI."""
    return progress.qa_summary(load(spark, data_dir, SCENE_QA))


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prepared scenes whose applied radiometric offset differs from the product metadata."""
    scene_qa = load(spark, data_dir, SCENE_QA)
    headers = load(spark, data_dir, "scene_headers")
    return progress.offset_errors(scene_qa, headers)


def _load_control_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        load(spark, data_dir, table)
        for table in (SCENE_CATALOG, INGESTION_LOG, SCENE_QA)
    ]
