"""Build and read archive metadata sidecars, and list the files in a store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake import schemas
from scenelake.functions.names import SIDECAR_FILE
from scenelake.sources.files import FileStore
from scenelake.sources.listing import list_files
from scenelake.sources.per_row import flat_map_rows

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def sidecar_json(provider_url: str, store: FileStore) -> Column:
    """Build the sidecar JSON from a row's index entry, provider ``record``, and downloaded size and MD5."""
    document = F.struct(
        F.col("id").alias("product_name"),
        "collection",
        "tile_id",
        "acquisition_time",
        "bbox",
        F.col("record.product_id").alias("odata_product_id"),
        F.col("record.content_length").alias("content_length_bytes"),
        F.col("record.checksum").alias("checksum"),
        F.col("bytes_written").alias("downloaded_bytes"),
        F.col("actual_md5").alias("downloaded_md5"),
        F.col("source_catalog").alias("source_catalog_stac"),
        F.lit(provider_url).alias("source_catalog_odata"),
        F.lit(store.backend).alias("storage_backend"),
        F.current_timestamp().alias("ingested_at"),
    )
    return F.to_json(document, _JSON_OPTIONS)


def read_sidecars(spark: SparkSession, store: FileStore) -> DataFrame:
    """Load all sidecars in an archive store into a DataFrame, listing and reading them on executors."""
    files = (
        list_files(spark, store)
        .where(F.col("path").endswith(f"/{SIDECAR_FILE}"))
        .select("path")
    )
    raw_json = flat_map_rows(
        files,
        lambda row: [{"text": store.read_bytes(row["path"]).decode()}],
        "text string",
    )
    return raw_json.select(F.inline(F.array(F.from_json("text", schemas.SIDECAR))))


def list_stored_files(spark: SparkSession, store: FileStore) -> DataFrame:
    """List each file's path, size and modification time, using the same path format as the ingestion log."""
    file_path = F.concat(F.lit(store.uri("")), "path").alias("file_path")
    return list_files(spark, store).select(file_path, "size_bytes", "modified_at")
