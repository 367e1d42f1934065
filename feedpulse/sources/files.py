"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A location in a Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._new_path(self.location).getFileSystem(hadoop_conf)

    def _path(self, name: str):
        return self._new_path(f"{self.location}/{name}")

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.location}/{name}")

    def is_file(self) -> bool:
        return self._files.isFile(self._path(""))

    def make(self, name: str) -> None:
        self._files.mkdirs(self._path(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last file, in path order, that matches a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def matches(self, pattern: str) -> list[str]:
        """Return relative paths matching a glob. Only its last component may contain wildcards."""
        parent = pattern.rpartition("/")[0]
        statuses = self._files.globStatus(self._path(pattern)) or []
        return [f"{parent}/{status.getPath().getName()}" for status in statuses]

    def size(self, name: str = "") -> int:
        return self._files.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file; raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._path(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.location}/{name} was written by someone else")

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._path(name), self._path(new_name)):
            raise OSError(f"{self.location}/{name} could not be renamed to {new_name}")

    def remove(self, name: str) -> None:
        self._files.delete(self._path(name), True)
