"""File access on shared storage for Spark tasks. Writes are atomic, so readers never see partial files."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cached_property

import pyarrow as pa
from pyarrow import fs


class FileStore:
    """A directory on any file system that Arrow supports: a mount, HDFS, S3, GCS or ABFS.

    Paths are relative to the root and cannot escape it. A store is picklable and can be passed to tasks. A root
    without a scheme is a local path, so resolve user input with ``control_files.qualify_path`` first.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __reduce__(self):
        return FileStore, (self.root,)

    @property
    def backend(self) -> str:
        """The file system type, such as ``local`` or ``s3``."""
        return self._filesystem.type_name

    def uri(self, path: str) -> str:
        """Return the URI of ``path`` for use by Spark and other tools."""
        return f"{self.root}/{path}"

    def entries(
        self, directory: str, recursive: bool
    ) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield the path and status of each non-hidden entry. A missing directory is treated as empty."""
        selector = fs.FileSelector(
            self._resolve(directory).rstrip("/"),
            allow_not_found=True,
            recursive=recursive,
        )
        for info in self._filesystem.get_file_info(selector):
            if not info.base_name.startswith("."):
                yield posixpath.relpath(info.path, self._mount[1]), info

    def exists(self, path: str) -> bool:
        return self._filesystem.get_file_info(self._resolve(path)).is_file

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self._filesystem.open_input_file(self._resolve(path))

    def read_bytes(self, path: str) -> bytes:
        with self.open(path) as source:
            return source.read()

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Atomically create or overwrite a file, committing only if the ``with`` block exits normally.

        Each call writes to a unique hidden temporary file, so retried tasks do not collide.
        """
        target_path = self._resolve(path)
        parent_dir = posixpath.dirname(target_path)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
        self._filesystem.create_dir(parent_dir)
        try:
            with self._filesystem.open_output_stream(
                temp_path, compression=None
            ) as sink:
                yield sink
            self._filesystem.move(temp_path, target_path)
        except BaseException:
            with suppress(OSError):
                self._filesystem.delete_file(temp_path)
            raise

    def write_bytes(self, path: str, content: bytes) -> None:
        with self.create(path) as sink:
            sink.write(content)

    @cached_property
    def _mount(self) -> tuple[fs.FileSystem, str]:
        scheme, separator, rest = self.root.partition(":/")
        if not separator:
            return fs.LocalFileSystem(), posixpath.abspath(self.root)
        if scheme == "file":
            return fs.LocalFileSystem(), "/" + rest.lstrip("/")
        return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:/{rest}")

    @property
    def _filesystem(self) -> fs.FileSystem:
        return self._mount[0]

    def _resolve(self, path: str) -> str:
        if ".." in path.split("/"):
            raise ValueError(f"Path leaves the store: {path}")
        return f"{self._mount[1]}/{path}"
