"""Download planning and ingestion against the provider tables in a data directory."""

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.jobs import extraction, ingestion, reset, store_upkeep
from scenelake.operators import downloads
from scenelake.plans.inputs import (
    MIRROR_SETTINGS,
    create_indexed_lake,
    mirror,
    create_scratch_lake,
)
from scenelake.scaling import checkpointed
from scenelake.schemas import SUCCESS
from scenelake.settings import ExtractionSettings, IngestSettings
from scenelake.sources.lake import INGESTION_LOG, SCENE_CATALOG, Lake
from scenelake.sources.sidecars import list_stored_files, read_sidecars
from scenelake.sources.snapshot import load

ARCHIVE_ROOT = "/lake/bronze"


def plan_pending_downloads(
    spark: SparkSession, data_dir: str, root: str = ARCHIVE_ROOT
) -> DataFrame:
    """Return the pending scenes for each AOI with their target storage paths."""
    return downloads.download_plan(_get_pending_scenes(spark, data_dir), root)


def resolve_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up provider metadata for every indexed product, including its expected size and checksum."""
    catalog = load(spark, data_dir, SCENE_CATALOG)
    products = load(spark, data_dir, "odata_products")
    return downloads.resolve_products(catalog, products)


def skip_stored_archives(
    spark: SparkSession, data_dir: str, root: str = ARCHIVE_ROOT
) -> DataFrame:
    """Flag pending scenes whose download can be skipped because the archive is already in storage."""
    stored_files = load(spark, data_dir, "stored_files")
    products = load(spark, data_dir, "odata_products")
    return downloads.mark_stored(
        _get_pending_scenes(spark, data_dir), stored_files, products, root
    )


def reconcile_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ingestion log with storage to find missing, corrupt and unlogged archives."""
    log = load(spark, data_dir, INGESTION_LOG)
    stored_files = load(spark, data_dir, "stored_files")
    return downloads.reconcile_storage(log, stored_files)


def classify_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map provider errors to the resulting status, attempt count, backoff time and message."""
    return downloads.classify_faults(load(spark, data_dir, "provider_faults"))


def transfer_and_verify_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all archives to a store, keeping only those that pass size and MD5 verification."""
    return store_upkeep.import_archives(
        load(spark, data_dir, "scene_archives"),
        load(spark, data_dir, "odata_products"),
        create_scratch_lake(spark, data_dir).archives,
    )


def write_scene_sidecars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a metadata sidecar for every verified archive and read the sidecars back."""
    store = create_scratch_lake(spark, data_dir).archives
    store_upkeep.write_sidecars(
        load(spark, data_dir, SCENE_CATALOG),
        load(spark, data_dir, "odata_products"),
        load(spark, data_dir, "scene_archives"),
        store,
        provider_url=data_dir,
    )
    return read_sidecars(spark, store)


def ingest_pending_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion once and return its log rows, with paths relative to the archive store."""
    lake = create_indexed_lake(spark, data_dir, INGESTION_LOG)
    log_rows = ingestion.ingest_pending(lake, mirror(spark, data_dir), MIRROR_SETTINGS)
    return log_rows.selectExpr(
        "product_name",
        "aoi_id",
        "status",
        "tile_id",
        "acquisition_date",
        f"substr(storage_path, {len(lake.archives.uri('')) + 1}) AS storage_path",
        "file_size_bytes",
        "error_message",
    )


def extract_scenes_by_polygon(
    spark: SparkSession, data_dir: str, root: str = ARCHIVE_ROOT
) -> DataFrame:
    """Index and download scenes covering at least half of an AOI polygon and return each match's outcome."""
    stored_files = load(spark, data_dir, "stored_files").where(
        F.col("file_path").startswith(f"{root}/")
    )
    return extraction.extract_scenes(
        create_scratch_lake(spark, data_dir, SCENE_CATALOG, INGESTION_LOG),
        load(spark, data_dir, "stac_pages"),
        load(spark, data_dir, "aois"),
        mirror(spark, data_dir),
        source_catalog=data_dir,
        settings=ExtractionSettings(ingest=MIRROR_SETTINGS),
        stored_paths=stored_files.selectExpr(
            f"substr(file_path, {len(root) + 2}) AS path"
        ),
    )


def resume_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: interrupt a run between storing a batch and logging it, then restart it.

    Returns each product's ingestion status and its counts of existing log rows, new log rows and stored archives.
    """
    lake = create_indexed_lake(spark, data_dir, INGESTION_LOG)
    provider = mirror(spark, data_dir)
    run_id = ingestion.new_run_id()
    stored_batches = list(
        ingestion.fetch_in_batches(lake, provider, MIRROR_SETTINGS, run_id)
    )
    for log_rows in stored_batches[:-1]:
        lake.append(INGESTION_LOG, log_rows)
    ingestion.ingest_pending(lake, provider, MIRROR_SETTINGS, run_id)

    archive_counts = (
        list_stored_files(spark, lake.archives)
        .where("endswith(file_path, '.zip')")
        .groupBy(F.expr("split_part(file_path, '/', -2) AS product_name"))
        .agg(F.count("*").cast("int").alias("archives_stored"))
    )
    is_current_run = F.col("run_id") == run_id
    log_by_product = lake.read(INGESTION_LOG).groupBy("product_name")
    return (
        log_by_product.agg(
            F.count_if(~is_current_run).alias("old_rows"),
            F.count_if(is_current_run).alias("new_rows"),
            F.max(F.when(is_current_run, F.col("status"))).alias("new_status"),
            F.bool_or(F.col("status") == SUCCESS).alias("ingested"),
        )
        .join(archive_counts, "product_name", "left")
        .fillna({"archives_stored": 0})
    )


def ingest_until_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun ingestion until a run makes no progress and return each product's run count and first and final status."""
    lake = create_indexed_lake(spark, data_dir, INGESTION_LOG)
    settings = IngestSettings(retry=MIRROR_SETTINGS.retry, batches=1)
    run_ids = ingestion.ingest_until_no_progress(
        lake, partial(mirror, spark, data_dir), settings
    )
    run_number = F.array_position(F.lit(run_ids), F.col("run_id"))
    return (
        lake.read(INGESTION_LOG)
        .where(F.col("run_id").isin(run_ids))
        .groupBy("product_name")
        .agg(
            F.count("*").cast("int").alias("n_runs"),
            F.min_by("status", run_number).alias("first_status"),
            F.max_by("status", run_number).alias("final_status"),
            F.lit(len(run_ids)).alias("total_runs"),
        )
    )


def reset_bronze_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return index and log table sizes before a reset, after an unconfirmed reset and after a confirmed one."""
    tables = (SCENE_CATALOG, INGESTION_LOG)
    lake = create_scratch_lake(spark, data_dir, *tables)
    table_sizes = [_count_table_rows(lake, tables, "before")]
    for phase, confirmation in (
        ("unconfirmed", ""),
        ("confirmed", reset.CONFIRMATION_PHRASE),
    ):
        with suppress(reset.ResetNotConfirmed):
            reset.reset_tables(lake, confirmation, [*tables, "stac_quarantine"])
        table_sizes.append(_count_table_rows(lake, tables, phase))
    return reduce(DataFrame.unionByName, table_sizes)


def _get_pending_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = load(spark, data_dir, SCENE_CATALOG)
    log = load(spark, data_dir, INGESTION_LOG)
    return downloads.pending_scenes(catalog, log)


def _count_table_rows(lake: Lake, tables: tuple[str, ...], phase: str) -> DataFrame:
    def get_table_size(table: str) -> DataFrame:
        df = lake.read(table)
        return df.selectExpr(
            f"'{phase}' AS phase",
            f"'{table}' AS table_name",
            "count(*) AS n_rows",
            f"{len(df.columns)} AS n_columns",
        )

    return checkpointed(reduce(DataFrame.unionByName, map(get_table_size, tables)))
