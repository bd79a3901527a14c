"""Schemas and loader for the text tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from scenelake.session import configure_session

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``{table}.parquet`` with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(SCHEMAS[table])
        .parquet(f"{data_dir}/{table}.parquet")
    )
