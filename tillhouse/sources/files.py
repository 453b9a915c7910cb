"""Basic file operations for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path = path

    @property
    def uri(self) -> str:
        """The fully qualified URI, as required by non-Hadoop libraries."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries matching a glob, or an empty list if this directory doesn't exist."""
        matches = self._system.globStatus(self._path.suffix(f"/{pattern}")) or []
        return [status.getPath().getName() for status in matches]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names`` without fetching the others from the JVM."""
        matches = self._system.globStatus(self._path.suffix(f"/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.tmp")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self.path)


class TemporaryFolder(Location):
    """A temporary directory under ``parent``, deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tillhouse-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
