"""File system operations that DataFrame readers and writers do not provide."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_names: set[str] = set()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        return self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toString()

    @property
    def arrow_uri(self) -> str:
        """The URI that tasks use to open the folder with PyArrow."""
        uri = (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )
        return re.sub("^s3a:", "s3:", uri)

    def new_name(self, prefix: str) -> str:
        """Generate a unique name. Only names generated by this instance can be deleted."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._own_names.add(name)
        return name

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def size(self, name: str) -> int:
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def subfolders(self, name: str) -> list[str]:
        if not self.exists(name):
            return []
        entries = self._fs.listStatus(self._resolve(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        temp_name = self.new_name(f"{name}.draft-")
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(
            self._resolve(temp_name), self._resolve(name)
        ):
            self.discard(temp_name)
            raise FileExistsError(self.path_of(name))

    def discard(self, name: str) -> None:
        self._fs.delete(self._resolve_own(name), True)

    def make_temporary(self, name: str) -> None:
        """Create a folder that is deleted when the application exits."""
        self._fs.mkdirs(self._resolve_own(name))
        self._fs.deleteOnExit(self._resolve_own(name))

    def _resolve(self, name: str):
        return self._hadoop_path(self.path_of(name))

    def _resolve_own(self, name: str):
        if name not in self._own_names:
            raise ValueError(f"{self.path_of(name)} was not made by this run")
        return self._resolve(name)
