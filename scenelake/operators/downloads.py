"""Download planning: pending products, provider metadata lookups and storage reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.functions import outcomes
from scenelake.functions.names import (
    SAFE_SUFFIX,
    SIDECAR_FILE,
    product_name,
    with_storage_paths,
)
from scenelake.functions.values import latest_first, rank_key
from scenelake.schemas import SUCCESS
from scenelake.settings import MAX_CLOUD_COVER, RetryPolicy


def filter_successful(history: DataFrame) -> DataFrame:
    """Filter the ingestion log or QA table to rows with a success status."""
    return history.where(f"status = '{SUCCESS}'")


def ingested_names(ingestion_log: DataFrame) -> DataFrame:
    """Return the distinct names of successfully ingested products across all runs and AOIs."""
    return filter_successful(ingestion_log).select("product_name").distinct()


def pending_scenes(
    catalog: DataFrame,
    ingestion_log: DataFrame,
    max_cloud_cover: float = MAX_CLOUD_COVER,
) -> DataFrame:
    """Return catalog rows within the cloud cover limit that are not yet ingested, adding ``product_name``.

    Rows with null cloud cover are excluded. Both transient and permanent failures leave a product pending.
    """
    candidates = catalog.where(F.col("cloud_cover") <= max_cloud_cover).select(
        "*", product_name()
    )
    return candidates.join(ingested_names(ingestion_log), "product_name", "left_anti")


def deduplicate_products(scenes: DataFrame, earliest_time: bool = False) -> DataFrame:
    """Keep the most recently indexed row per product, with the product's minimum ``aoi_id``.

    If ``earliest_time`` is set, use the earliest acquisition time across the product's rows instead.
    """
    metadata = F.struct(
        "id", "collection", "bbox", "source_catalog", "acquisition_time"
    )
    latest_record = F.min_by(metadata, rank_key(latest_first("ingested_at"), "id"))
    products = scenes.groupBy("product_name").agg(
        latest_record.alias("newest"),
        F.min("aoi_id").alias("aoi_id"),
        F.min("acquisition_time").alias("earliest"),
    )
    return products.selectExpr(
        "product_name",
        "aoi_id",
        "newest.id",
        "newest.collection",
        "newest.bbox",
        "newest.source_catalog",
        f"{'earliest' if earliest_time else 'newest.acquisition_time'} AS acquisition_time",
    )


def download_plan(pending: DataFrame, root: str) -> DataFrame:
    """Return one row per AOI and pending product, with its destination paths under ``root``."""
    aoi_products = (
        pending.where("aoi_id IS NOT NULL")
        .groupBy("aoi_id", "product_name")
        .agg(F.min("acquisition_time").alias("acquisition_time"))
    )
    return with_storage_paths(aoi_products, root).drop("acquisition_time")


def provider_records(odata_products: DataFrame) -> DataFrame:
    """Return the number of OData hits per product name, with the top-ranked hit as ``record``."""
    record = f"""struct(
        product_id, content_length, checksum, {outcomes.expected_md5('checksum')} AS expected_md5)"""
    return (
        odata_products.where(f"endswith(name, '{SAFE_SUFFIX}')")
        .groupBy(
            F.expr(f"left(name, length(name) - {len(SAFE_SUFFIX)}) AS product_name")
        )
        .agg(
            F.expr("count(*) AS n_hits"),
            F.expr(f"min_by({record}, struct(hit_rank, product_id)) AS record"),
        )
    )


def resolve_products(catalog: DataFrame, odata_products: DataFrame) -> DataFrame:
    """Look up each indexed product's provider ID, expected size and MD5, with an error message if not found."""
    names = catalog.select(product_name()).distinct()
    return names.join(
        provider_records(odata_products), "product_name", "left"
    ).selectExpr(
        "product_name",
        "coalesce(n_hits, 0) AS n_hits",
        "record.product_id",
        "record.content_length",
        "record.expected_md5",
        f"IF(n_hits IS NULL, {outcomes.NOT_FOUND_MESSAGE}, NULL) AS error_message",
    )


def mark_stored(
    pending: DataFrame, stored_files: DataFrame, odata_products: DataFrame, root: str
) -> DataFrame:
    """Mark each pending product as ``skip`` if its archive is already stored, otherwise ``download``."""
    products = pending.groupBy("product_name").agg(
        F.min("acquisition_time").alias("acquisition_time")
    )
    return (
        with_storage_paths(products, root)
        .where("zip_path IS NOT NULL")
        .join(_stored_archives(stored_files), "zip_path", "left")
        .join(provider_records(odata_products), "product_name", "left")
        .selectExpr(
            "product_name",
            "zip_path",
            "IF(stored_bytes IS NULL, 'download', 'skip') AS action",
            "stored_bytes",
            "stored_bytes = record.content_length AS size_matches",
        )
    )


def reconcile_storage(ingestion_log: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Reconcile the archives in the ingestion log with those in storage, returning one row per path."""
    logged_archives = (
        filter_successful(ingestion_log)
        .where("storage_path IS NOT NULL")
        .groupBy(F.expr("concat(storage_path, '/', product_name, '.zip') AS zip_path"))
        .agg(F.expr("max(struct(ingestion_completed_at, file_size_bytes)) AS logged"))
    )
    parent_dir = (
        "left(zip_path, length(zip_path) - length(substring_index(zip_path, '/', -1)))"
    )
    sidecars = stored_files.where(f"endswith(file_path, '{SIDECAR_FILE}')")
    finding = """CASE
        WHEN logged IS NULL THEN 'unlogged'
        WHEN stored_bytes IS NULL THEN 'missing'
        WHEN logged.file_size_bytes != stored_bytes THEN 'wrong_size'
        WHEN file_path IS NULL THEN 'no_sidecar'
        ELSE 'ok' END"""
    return (
        logged_archives.join(_stored_archives(stored_files), "zip_path", "full")
        .join(
            sidecars,
            F.expr(f"file_path = concat({parent_dir}, '{SIDECAR_FILE}')"),
            "left",
        )
        .selectExpr(
            "zip_path",
            f"{finding} AS finding",
            "logged.file_size_bytes AS logged_bytes",
            "stored_bytes",
        )
    )


def classify_faults(
    faults: DataFrame, retry_policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Determine each product's final outcome under ``retry_policy`` from its per-attempt faults."""
    attempts = range(1, retry_policy.max_attempts + 1)
    attempt_faults = ", ".join(
        f"max(struct(stage, http_status, message)) FILTER (WHERE attempt = {attempt})"
        for attempt in attempts
    )
    terminal_flags = f"transform(met, fault -> fault IS NULL OR {outcomes.is_permanent_error('fault')})"
    cumulative_waits = [
        sum(retry_policy.wait_after(attempt) for attempt in range(1, last))
        for last in attempts
    ]
    return (
        faults.groupBy("product_name")
        .agg(F.expr(f"array({attempt_faults}) AS met"))
        .selectExpr(
            "*",
            f"int(nvl(nullif(array_position({terminal_flags}, true), 0), size(met))) AS tries",
        )
        .selectExpr("*", "element_at(met, tries) AS last")
        .selectExpr(
            "product_name",
            f"IF(last IS NULL, '{SUCCESS}', {outcomes.status_for_error('last')}) AS status",
            "tries",
            f"int(element_at(array({', '.join(map(str, cumulative_waits))}), tries)) AS waited_seconds",
            f"IF(last IS NULL, NULL, {outcomes.format_error_message('last')}) AS error_message",
        )
    )


def _stored_archives(stored_files: DataFrame) -> DataFrame:
    return stored_files.where("endswith(file_path, '.zip')").selectExpr(
        "file_path AS zip_path", "size_bytes AS stored_bytes"
    )
