"""Read a data directory containing one Parquet dataset per table, named ``{table}.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from scenelake import schemas
from scenelake.session import configure_session


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return (
        configure_session(spark)
        .read.schema(schemas.TABLES[table])
        .parquet(f"{data_dir}/{table}.parquet")
    )
