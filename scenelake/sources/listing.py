"""Distributed file listing, so that no single process holds the metadata of every file in a store."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scenelake.scaling import repartition_across_cores
from scenelake.sources.files import FileStore
from scenelake.sources.per_row import flat_map_rows

_ENTRY_SCHEMA = (
    "path string, is_folder boolean, size_bytes bigint, modified_at timestamp"
)


def list_files(
    spark: SparkSession, store: FileStore, fanout_depth: int = 2
) -> DataFrame:
    """Return the relative ``path``, ``size_bytes`` and ``modified_at`` of every non-hidden file.

    Directories in the first ``fanout_depth`` levels are distributed across tasks, which list the rest recursively.
    """
    entries_df = spark.range(0, 1, 1, 1).selectExpr("'' AS path", "true AS is_folder")
    for _ in range(fanout_depth):
        entries_df = repartition_across_cores(
            flat_map_rows(
                entries_df, partial(_expand_entry, store, False), _ENTRY_SCHEMA
            )
        )
    return (
        flat_map_rows(entries_df, partial(_expand_entry, store, True), _ENTRY_SCHEMA)
        .where("NOT is_folder")
        .drop("is_folder")
    )


def _expand_entry(store: FileStore, recursive: bool, entry: dict) -> Iterator[dict]:
    if not entry["is_folder"]:
        yield entry
        return
    for path, info in store.entries(entry["path"], recursive):
        yield {
            "path": path,
            "is_folder": not info.is_file,
            "size_bytes": info.size,
            "modified_at": info.mtime,
        }
