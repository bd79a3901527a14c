"""Populate an archive store from archives already loaded into a table."""

from pyspark.sql import DataFrame

from scenelake.functions import outcomes
from scenelake.functions.names import product_name, with_storage_paths
from scenelake.operators.downloads import deduplicate_products, provider_records
from scenelake.scaling import broadcast_if_small, checkpointed, repartition_across_cores
from scenelake.sources.files import FileStore
from scenelake.sources.sidecars import sidecar_json
from scenelake.sources.transfer import copy_archives, write_files_or_raise


def import_archives(
    archives: DataFrame, odata_products: DataFrame, store: FileStore
) -> DataFrame:
    """Store archives as ``{product_id}.zip`` if they match the provider's size and MD5.

    Returns one result row per archive that has a provider record.
    """
    expected = odata_products.selectExpr(
        "product_id",
        "content_length",
        f"{outcomes.expected_md5('checksum')} AS expected_md5",
    )
    archives_to_copy = archives.join(
        broadcast_if_small(expected), "product_id"
    ).selectExpr("*", "concat(url_encode(product_id), '.zip') AS zip_path")
    copy_results = copy_archives(archives_to_copy, store)
    return checkpointed(
        copy_results.select(
            "product_id", "bytes_written", "actual_md5", "stored", "error_message"
        )
    )


def write_sidecars(
    catalog: DataFrame,
    odata_products: DataFrame,
    archives: DataFrame,
    store: FileStore,
    provider_url: str,
) -> None:
    """Write or overwrite the metadata sidecar for every catalog product whose archive passes verification."""
    archive_stats = archives.selectExpr(
        "product_id",
        "bigint(length(content)) AS bytes_written",
        "md5(content) AS actual_md5",
    )
    mismatch_expr = outcomes.mismatch_message(
        "record.content_length", "record.expected_md5"
    )
    verified = (
        with_storage_paths(deduplicate_products(catalog.select("*", product_name())))
        .where("sidecar_path IS NOT NULL")
        .join(provider_records(odata_products), "product_name")
        .selectExpr("*", "record.product_id")
        .join(archive_stats, "product_id")
        .where(f"{mismatch_expr} IS NULL")
    )
    sidecars = verified.select(
        "sidecar_path", sidecar_json(provider_url, store).alias("sidecar")
    )
    write_files_or_raise(
        repartition_across_cores(sidecars), store, "sidecar_path", "sidecar"
    )
