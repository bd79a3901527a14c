"""Driver-side access to small control files through Spark's configured Hadoop file systems."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, which is unambiguous on every executor."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


class ControlFileStore:
    """A directory on any storage that ``spark.read`` can access. Needs no extra libraries or credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._filesystem = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self, name: str) -> str:
        return f"{self.root}/{name}"

    def names(self) -> list[str]:
        """Return the sorted names of committed files, excluding hidden temporary files."""
        root = self._path(self.root)
        entries = (
            self._filesystem.listStatus(root) if self._filesystem.exists(root) else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith("."))

    def read(self, name: str) -> bytes:
        with closing(self._filesystem.open(self._path(self.uri(name)))) as source:
            return bytes(source.readAllBytes())

    def add(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._path(self.uri(f".{uuid.uuid4().hex}.part"))
        target_path = self._path(self.uri(name))
        with closing(self._filesystem.create(temp_path, False)) as sink:
            sink.write(content)
        if self._filesystem.exists(target_path) or not self._filesystem.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"Another job has written {self.uri(name)}")
