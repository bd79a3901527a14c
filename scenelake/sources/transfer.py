"""Copy archives and small files into a store in parallel.

Files are written as a side effect each time a returned DataFrame is evaluated. Results are reported
as rows and classified downstream by column expressions. Task retries are safe, since a file appears
under its final name only once it is complete and verified.
"""

import hashlib
import time
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame

from scenelake.functions import outcomes
from scenelake.schemas import CHECKSUMS_TYPE
from scenelake.settings import RetryPolicy
from scenelake.sources.files import FileStore
from scenelake.sources.http import RequestFailed
from scenelake.sources.per_row import with_io_result

CHUNK_BYTES = 8 * 2**20

_SIZE_AND_MD5_SCHEMA = "bytes_written bigint, actual_md5 string"
_FETCH_RESULT_SCHEMA = f"""
    record struct<product_id:string,content_length:bigint,checksum:{CHECKSUMS_TYPE},expected_md5:string>,
    fault {outcomes.ERROR_SCHEMA}, {_SIZE_AND_MD5_SCHEMA}, started_at timestamp, completed_at timestamp"""


class ProviderClient(Protocol):
    """Executor-side provider client. Both methods raise ``RequestFailed`` on an error response."""

    def lookup(self, product: dict, attempt: int) -> dict | None:
        """Look up the product's ``product_id``, ``content_length``, ``checksum`` and ``expected_md5``."""

    def download(self, product: dict, record: dict, attempt: int) -> Iterator[bytes]:
        """Stream the archive's bytes in chunks."""


def iter_chunks(content: bytes) -> Iterator[memoryview]:
    view = memoryview(content)
    return (
        view[offset : offset + CHUNK_BYTES]
        for offset in range(0, len(view), CHUNK_BYTES)
    )


def copy_archives(archives: DataFrame, store: FileStore) -> DataFrame:
    """Write each row's ``content`` to ``zip_path`` if it matches ``content_length`` and ``expected_md5``.

    The content column is replaced by ``bytes_written``, ``actual_md5``, ``stored`` and ``error_message``.
    """

    def copy_archive(archive: dict) -> dict:
        file_stats = _write_and_verify(
            store, archive["zip_path"], iter_chunks(archive["content"]), archive
        )
        return {**file_stats, "stored": store.exists(archive["zip_path"])}

    copied = with_io_result(
        archives,
        copy_archive,
        f"{_SIZE_AND_MD5_SCHEMA}, stored boolean",
        consumed=["content"],
    )
    message_sql = outcomes.mismatch_message("content_length", "expected_md5")
    return copied.selectExpr("*", f"{message_sql} AS error_message")


def fetch_archives(
    products: DataFrame,
    client: ProviderClient,
    store: FileStore,
    retry: RetryPolicy,
    keep: list[str],
) -> DataFrame:
    """Look up each product and download it to ``zip_path``, retrying on transient errors.

    Returns the ``keep`` columns, the ``record`` if any attempt found one, the last attempt's
    ``fault``, the archive's ``bytes_written`` and ``actual_md5``, and the start and end times.
    """
    drop_columns = [name for name in products.columns if name not in keep]
    return with_io_result(
        products,
        _ArchiveFetcher(client, store, retry),
        _FETCH_RESULT_SCHEMA,
        drop_columns,
    )


def write_files(
    df: DataFrame, store: FileStore, path_col: str, content_col: str
) -> DataFrame:
    """Write each non-null string or binary ``content_col`` to ``path_col``, replacing it with ``write_error``."""

    def write_file(row: dict) -> dict:
        content = row[content_col]
        try:
            if content is not None:
                store.write_bytes(
                    row[path_col],
                    content.encode() if isinstance(content, str) else content,
                )
        except (OSError, ValueError) as error:
            return {"write_error": str(error)}
        return {}

    return with_io_result(
        df,
        write_file,
        "write_error string",
        consumed=[content_col],
        reads=[path_col, content_col],
    )


def write_files_or_raise(
    df: DataFrame, store: FileStore, path_col: str, content_col: str
) -> None:
    """Write the files eagerly and raise ``OSError`` if any write fails."""
    results = write_files(
        df.select(path_col, content_col), store, path_col, content_col
    )
    failures = results.selectExpr(
        "count(write_error) AS n", "min(write_error) AS example"
    ).first()
    if failures.n:
        raise OSError(
            f"{failures.n} files were not written, for example: {failures.example}"
        )


@dataclass
class _ArchiveFetcher:
    client: ProviderClient
    store: FileStore
    retry: RetryPolicy

    def __call__(self, product: dict) -> dict:
        result = {"started_at": datetime.now(UTC)}
        for attempt in range(1, self.retry.max_attempts + 1):
            if attempt > 1:
                time.sleep(self.retry.wait_after(attempt - 1))
            result |= self._try(product, attempt)
            if not _is_transient(result["fault"]):
                break
        return {**result, "completed_at": datetime.now(UTC)}

    def _try(self, product: dict, attempt: int) -> dict:
        """Run one attempt, capturing errors in the result so that one product cannot fail the whole task."""
        result, stage = {"fault": None}, outcomes.LOOKUP
        try:
            if record := self.client.lookup(product, attempt):
                result["record"], stage = record, outcomes.DOWNLOAD
                if product["zip_path"]:
                    result |= self._obtain(product, record, attempt)
        except RequestFailed as error:
            result["fault"] = {
                "stage": stage,
                "http_status": error.http_status,
                "message": error.message,
            }
        except Exception as error:
            result["fault"] = {
                "stage": outcomes.UNEXPECTED,
                "http_status": None,
                "message": str(error),
            }
        return result

    def _obtain(self, product: dict, record: dict, attempt: int) -> dict:
        """Reuse an archive left by an interrupted run if it passes verification; otherwise download it."""
        path = product["zip_path"]
        if self.store.exists(path):
            with self.store.open(path) as existing_file:
                file_stats = _compute_size_and_md5(
                    iter(partial(existing_file.read, CHUNK_BYTES), b"")
                )
            if _matches_size_and_md5(file_stats, record):
                return file_stats
        return _write_and_verify(
            self.store, path, self.client.download(product, record, attempt), record
        )


class _VerificationError(Exception):
    pass


def _is_transient(fault: dict | None) -> bool:
    if fault is None or fault["stage"] == outcomes.UNEXPECTED:
        return False
    status = fault["http_status"]
    return fault["stage"] == outcomes.DOWNLOAD or status is None or status >= 500


def _write_and_verify(
    store: FileStore, path: str, chunks: Iterable[bytes], expected: dict
) -> dict:
    """Write a file and compute its size and MD5 in one pass, committing it only if they match ``expected``."""
    with suppress(_VerificationError), store.create(path) as sink:
        file_stats = _compute_size_and_md5(chunks, sink)
        if not _matches_size_and_md5(file_stats, expected):
            raise _VerificationError
    return file_stats


def _compute_size_and_md5(
    chunks: Iterable[bytes], sink: pa.NativeFile | None = None
) -> dict:
    size = 0
    digest = hashlib.md5(usedforsecurity=False)
    for chunk in chunks:
        size += len(chunk)
        digest.update(chunk)
        if sink is not None:
            sink.write(chunk)
    return {"bytes_written": size, "actual_md5": digest.hexdigest()}


def _matches_size_and_md5(actual: dict, expected: dict) -> bool:
    size_matches = expected["content_length"] in (None, actual["bytes_written"])
    return size_matches and expected["expected_md5"] in (None, actual["actual_md5"])
