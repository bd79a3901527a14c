"""Expressions for product names, tile ids and archive storage paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAFE_SUFFIX = ".SAFE"
SIDECAR_FILE = "metadata.json"
FOLDER_DATE_FORMAT = "yyyy_MM_dd"


def product_name(scene_id: str = "id") -> Column:
    """Strip ``.SAFE`` from a scene id. Catalogs are inconsistent about the suffix; logs omit it."""
    return F.expr(f"replace({scene_id}, '{SAFE_SUFFIX}', '')").alias("product_name")


def tile_id(name: str = "product_name") -> Column:
    """Extract the first six-character token starting with ``T`` from an id or name; null if there is none."""
    pattern = "(?:^|_)(T[^_]{5})(?![^_])"
    token = f"regexp_extract(replace({name}, '{SAFE_SUFFIX}', ''), '{pattern}', 1)"
    return F.expr(f"nullif({token}, '')").alias("tile_id")


def with_storage_paths(products: DataFrame, root: str | None = None) -> DataFrame:
    """Add ``tile_id``, ``acquisition_date``, ``product_dir``, ``zip_path`` and ``sidecar_path``.

    Requires the ``product_name`` and ``acquisition_time`` columns. Paths are relative to the store
    unless ``root`` is given, and are null if the tile id or acquisition time is missing.
    """
    prefix = "" if root is None else root.rstrip("/") + "/"
    relative_dir = F.expr("concat(tile_id, '/', acquisition_date, '/', product_name)")
    acquisition_date = F.date_format("acquisition_time", FOLDER_DATE_FORMAT)
    return (
        products.withColumns(
            {"tile_id": tile_id(), "acquisition_date": acquisition_date}
        )
        .withColumn("product_dir", F.concat(F.lit(prefix), relative_dir))
        .selectExpr(
            "*",
            "concat(product_dir, '/', product_name, '.zip') AS zip_path",
            f"concat(product_dir, '/{SIDECAR_FILE}') AS sidecar_path",
        )
    )
