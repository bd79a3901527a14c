"""Data lake access: a catalog schema for tables and a root directory for files and datasets."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from scenelake import schemas
from scenelake.session import configure_session
from scenelake.sources.control_files import qualify_path
from scenelake.sources.files import FileStore
from scenelake.sources.versioned import VersionedTable

SCENE_CATALOG = "scene_catalog"
INGESTION_LOG = "ingestion_log"
SCENE_HEADERS = "scene_headers"
BAND_BLOCKS = "band_blocks"
SCENE_QA = "scene_qa"

CATALOG_PARTITIONS = ["collection"]


class Lake:
    """Storage for job outputs. Concurrent writes to the same table are not supported.

    ``schema`` names a schema in the session's catalog, optionally as ``catalog.schema``. ``root``
    is a directory shared by all executors; without a scheme it resolves to Spark's default file system.
    ``table_format`` is any table format available on the cluster.
    """

    def __init__(
        self, spark: SparkSession, schema: str, root: str, table_format: str = "parquet"
    ):
        self.spark = configure_session(spark)
        self.schema = _validate_identifier(schema)
        self.root = qualify_path(spark, root).rstrip("/")
        self.table_format = table_format
        self.archives = FileStore(f"{self.root}/archives")
        self._attached: dict[str, DataFrame] = {}

    def attach(self, table: str, df: DataFrame) -> None:
        """Register externally stored data as a read-only table."""
        self._attached[table] = df

    def create_schema(self) -> None:
        """Create the schema if it does not exist."""
        location = re.sub(r"(['\\])", r"\\\1", f"{self.root}/tables")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION '{location}'"
        )

    def exists(self, table: str) -> bool:
        return table in self._attached or self.spark.catalog.tableExists(
            self._qualified(table)
        )

    def read(self, table: str, like: str | None = None) -> DataFrame:
        """Read a table. A missing table reads as empty if ``like`` (default: ``table``) has a declared schema."""
        if table in self._attached:
            return self._attached[table]
        if (schema := schemas.TABLES.get(like or table)) and not self.exists(table):
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.table(self._qualified(table))

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows by column name, creating the table or evolving its schema with new columns as needed.

        Existing files are never rewritten; their rows are null in columns added later.
        """
        if self.exists(table):
            existing_df = self.spark.table(self._qualified(table))
            existing_cols = {name.lower() for name in existing_df.columns}
            new_cols = [
                name for name in df.columns if name.lower() not in existing_cols
            ]
            if new_cols:
                columns_ddl = ", ".join(
                    f"`{name}` {dtype}" for name, dtype in df.select(new_cols).dtypes
                )
                self.spark.sql(
                    f"ALTER TABLE {self._qualified(table)} ADD COLUMNS ({columns_ddl})"
                )
            df = df.unionByName(existing_df.limit(0), allowMissingColumns=True)
        self._writer(df, partition_by).mode("append").saveAsTable(
            self._qualified(table)
        )

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite a table's data and schema, creating it if needed."""
        writer = self._writer(df, partition_by).option("overwriteSchema", True)
        writer.mode("overwrite").saveAsTable(self._qualified(table))

    def truncate(self, table: str) -> None:
        """Delete all rows from a table, preserving its schema."""
        self.spark.sql(f"TRUNCATE TABLE {self._qualified(table)}")

    def dataset(
        self, name: str, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> VersionedTable:
        """Return a dataset under the root whose changes are committed atomically as numbered versions."""
        return VersionedTable(
            self.spark, f"{self.root}/datasets/{name}", key, partition_by
        )

    def _writer(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
        self.create_schema()
        writer = df.write.format(self.table_format)
        return writer.partitionBy(*partition_by) if partition_by else writer

    def _qualified(self, table: str) -> str:
        if table in self._attached:
            raise PermissionError(f"{table} is attached to the lake for reading only")
        return f"{self.schema}.{_validate_identifier(table)}"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)?", name, re.ASCII):
        raise ValueError(f"Not a plain SQL name: {name!r}")
    return name
