"""Basic single-file operations on any file system that Spark can access.

PySpark has no public API for Hadoop file systems, so ``Folder`` uses the JVM gateway. Tasks have no
gateway, so they use Arrow file systems, which support shared disks, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    path = re.sub(r"^s3[an]:", "s3:", path)
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


class Folder:
    """A directory that may not exist yet. All file names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root = self._system.makeQualified(self._path(path)).toString()

    def _file(self, name: str):
        return self._path(f"{self.root}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._file(name))

    def has_any(self, glob: str) -> bool:
        return bool(self._system.globStatus(self._file(glob)))

    def matching(self, glob: str) -> list[str]:
        statuses = self._system.globStatus(self._file(glob)) or []
        return [
            status.getPath().toString().removeprefix(f"{self.root}/")
            for status in statuses
        ]

    def read(self, name: str) -> str:
        stream = self._system.open(self._file(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> bool:
        """Write a file atomically. Return False if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._file(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.has(name) and self._system.rename(
            self._file(temp_name), self._file(name)
        ):
            return True
        self.remove(temp_name)
        return False

    def remove(self, name: str) -> None:
        self._system.delete(self._file(name), True)
