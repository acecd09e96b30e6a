"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def address(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding those that Spark treats as hidden."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def move_to(self, path: str) -> None:
        """Move this file or directory to ``path``, which must not already exist."""
        target = self._hadoop_path(path)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(self._path, target):
            raise OSError(f"cannot move {self.path} to {path}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_path = self._hadoop_path(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self.path)
