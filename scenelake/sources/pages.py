"""Read and write scene catalog API responses as files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake import schemas


def land_pages(pages: DataFrame, landing_dir: str) -> None:
    """Append pages to a landing directory as JSON Lines, one page per line.

    Each body is stored as a raw string with its id, so a malformed response cannot corrupt other
    pages, and millions of pages fit in a few splittable files.
    """
    pages.select("page_id", "fetched_at", "body").write.mode("append").json(landing_dir)


def read_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a landing directory written by :func:`land_pages`."""
    return spark.read.schema(schemas.STAC_PAGES).json(landing_dir)


def read_page_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read responses that another tool saved one per file, named ``{prefix}{page number}.json``."""
    return spark.read.text(
        input_dir, wholetext=True, pathGlobFilter="*[0-9].json"
    ).selectExpr(
        "bigint(regexp_extract(_metadata.file_name, '([0-9]+)[.]json$', 1)) AS page_id",
        "_metadata.file_modification_time AS fetched_at",
        "value AS body",
    )


def read_item_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a catalog export with one item per line, wrapping each item in its own page.

    An export is unordered, so page ids are line hashes and identical lines count as duplicates.
    """
    lines = spark.read.text(input_dir).where("trim(value) != ''")
    return lines.select(
        F.xxhash64("value").alias("page_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.format_string('{"features":[%s]}', "value").alias("body"),
    )
