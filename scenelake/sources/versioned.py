"""Versioned Parquet datasets with atomic commits and time travel."""

import json
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scenelake.sources.control_files import ControlFileStore

# Each write gets a directory named with this prefix plus an id, which Spark reads as an extra partition column.
_WRITE_DIR_PREFIX = "written_as=w"


class VersionedTable:
    """A dataset whose versions are manifests listing plain Parquet directories and files.

    Spark writes each change to a new directory; a small JSON manifest, written last, commits the next
    version. A failed write is therefore never visible, and nothing is deleted or modified in place.
    ``key`` lists the columns that :meth:`upsert` matches on. Keys need not be unique: for example, all
    patches of a product share one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.partition_by = list(partition_by)
        self._data = f"{self.root}/data"
        self._versions = ControlFileStore(spark, f"{self.root}/versions")

    @property
    def version(self) -> int:
        """The latest version number (1-based), or 0 before the first write."""
        file_names = self._versions.names()
        return int(file_names[-1].removesuffix(".json")) if file_names else 0

    @property
    def notes(self) -> dict:
        """Custom metadata that writers committed with the data, as of the latest version."""
        return self._pointer()["notes"]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (the latest by default)."""
        manifest = self._pointer(version)
        return self._scan(manifest["paths"], manifest["schema"])

    def read_change(self, version: int | None = None) -> DataFrame:
        """Read only the rows inserted or updated in ``version`` (the latest by default)."""
        manifest = self._pointer(version)
        return self._scan(manifest["paths"][-1:], manifest["schema"])

    def replace(self, df: DataFrame, notes: Mapping | None = None) -> int:
        """Overwrite the table with ``df`` and return the new version."""
        return self._publish([self._write(df)], df.schema, notes)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the new version."""
        return self._publish([*self._pointer()["paths"], self._write(df)], df.schema)

    def upsert(
        self, df: DataFrame, keys: DataFrame | None = None, notes: Mapping | None = None
    ) -> int:
        """Upsert ``df``, replacing all existing rows with matching keys, and return the new version.

        Pass ``keys`` if some of the keys to replace may have no rows in ``df``. Only the key columns are
        scanned to find matches, and only files that contain a replaced row are rewritten.
        """
        paths = self._pointer()["paths"]
        schema = df.schema.jsonValue()
        new_path = self._write(df)
        if paths:
            paths = self._without(
                paths, schema, self._scan([new_path], schema) if keys is None else keys
            )
        return self._publish([*paths, new_path], df.schema, notes)

    def _without(self, paths: list[str], schema: dict, keys: DataFrame) -> list[str]:
        """Remove rows matching ``keys`` using copy-on-write and return the resulting paths."""
        existing = self._scan(paths, schema)
        delete_keys = keys.select(F.struct(*self.key).alias("_replaced")).distinct()
        key_matches = F.struct(*self.key) == F.col("_replaced")
        matched = existing.select(*self.key, "_metadata.file_path").join(
            delete_keys, key_matches, "left_semi"
        )
        touched_files = {
            _to_relative_path(row.file_path)
            for row in matched.select("file_path").distinct().collect()
        }
        if not touched_files:
            return paths
        touched_dirs = set(map(_top_level_dir, touched_files))
        dir_files = [
            file
            for file in map(_to_relative_path, existing.inputFiles())
            if _top_level_dir(file) in touched_dirs
        ]
        rewrite_dir = self._write(
            self._scan(sorted(touched_files), schema).join(
                delete_keys, key_matches, "left_anti"
            )
        )
        new_paths = (
            [rewrite_dir] if not self._scan([rewrite_dir], schema).isEmpty() else []
        )
        return [
            *(p for p in paths if _top_level_dir(p) not in touched_dirs),
            *sorted({*dir_files} - touched_files),
            *new_paths,
        ]

    def _write(self, df: DataFrame) -> str:
        write_dir = _WRITE_DIR_PREFIX + uuid.uuid4().hex
        df.write.parquet(
            f"{self._data}/{write_dir}", partitionBy=self.partition_by or None
        )
        return write_dir

    def _scan(self, paths: list[str], schema_json: dict | None) -> DataFrame:
        if schema_json is None:
            raise FileNotFoundError(f"Nothing has been written to {self.root}")
        schema = StructType.fromJson(schema_json)
        full_paths = (f"{self._data}/{path}" for path in paths)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._data)
            .parquet(*full_paths)
            .select(schema.names)
        )

    def _pointer(self, version: int | None = None) -> dict:
        if version := version or self.version:
            return json.loads(self._versions.read(_version_file_name(version)))
        return {"schema": None, "paths": [], "notes": {}}

    def _publish(
        self, paths: list[str], schema: StructType, notes: Mapping | None = None
    ) -> int:
        version = self.version + 1
        manifest = {
            "schema": schema.jsonValue(),
            "paths": paths,
            "notes": {**self.notes, **(notes or {})},
        }
        self._versions.add(_version_file_name(version), json.dumps(manifest).encode())
        return version


def _to_relative_path(uri: str) -> str:
    return _WRITE_DIR_PREFIX + unquote(uri).rpartition(f"/{_WRITE_DIR_PREFIX}")[2]


def _top_level_dir(path: str) -> str:
    return path.partition("/")[0]


def _version_file_name(version: int) -> str:
    return f"{version:09d}.json"
