"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark reads."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wardlake.session import new_shared_folder

STAGING_DIR = "_staging"
PREVIOUS_DIR = "_previous"


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        """List the entry names that Spark does not treat as hidden; empty for a missing folder."""
        return sorted(path.getName() for path in self._entries())

    def paths(self) -> list[str]:
        """List the full paths of non-hidden entries. For a single file, return just its path."""
        return sorted(path.toString() for path in self._entries())

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists.

        This is safe against concurrent writers only on HDFS and similar file systems.
        """
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(f"{self.uri()}/{name} was written by someone else")

    def move(self, name: str, new_name: str) -> None:
        """Move an entry within this folder, failing if the target already exists."""
        source, target = (self._new_path(self._path, n) for n in (name, new_name))
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise OSError(f"Could not move {name} to {new_name} in {self.uri()}")

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path to write to, then move it to ``name`` on success.

        A failed write leaves ``name`` unchanged. A replaced entry is archived under ``_previous``.
        """
        attempt_name = f"{name}-{uuid.uuid4().hex}"
        yield f"{self.uri()}/{STAGING_DIR}/{attempt_name}"
        if self.has(name):
            self.move(name, f"{PREVIOUS_DIR}/{attempt_name}")
        self.move(f"{STAGING_DIR}/{attempt_name}", name)

    def _entries(self) -> list:
        paths = (
            (e.getPath() for e in self._fs.listStatus(self._path))
            if self.exists()
            else ()
        )
        return [path for path in paths if not path.getName().startswith(("_", "."))]


class ScratchFolder(Folder):
    """A temporary folder shared by all executors. This library deletes no other kind of folder."""

    def __init__(self, spark: SparkSession):
        self.location = new_shared_folder(spark, "scratch")
        super().__init__(spark, self.location)
        if self.exists():
            raise FileExistsError(self.location)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
