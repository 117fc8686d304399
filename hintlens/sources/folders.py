"""File operations for jobs, on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """File metadata. ``path`` is fully qualified and ``name`` is relative to the listed folder."""

    path: str
    name: str
    length: int
    changed_ms: int


class Folder:
    """A folder that may not exist yet, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._path_type(str(path))
        self._files = raw_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(raw_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.uri}/{name}")

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def is_file(self) -> bool:
        """Return whether the path points to a regular file."""
        return self._files.isFile(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this folder."""
        statuses = self._files.globStatus(self._path_type(self._path, pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses
        )

    def walk(self) -> Iterator[FileEntry]:
        """Recursively yield all files, including hidden and empty ones. The path may be a glob."""
        for root_status in self._files.globStatus(self._path) or []:
            root = root_status.getPath().toString()
            stack = [root_status]
            while stack:
                status = stack.pop()
                if status.isDirectory():
                    stack += self._files.listStatus(status.getPath())
                else:
                    path = status.getPath().toString()
                    name = (
                        path.removeprefix(root).lstrip("/") or path.rpartition("/")[2]
                    )
                    yield FileEntry(
                        path, name, status.getLen(), status.getModificationTime()
                    )

    def copy(self, file: FileEntry, target: "Folder") -> None:
        """Copy one of the folder's files to the new path ``target``."""
        source = self._path_type(file.path)
        self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
            self._files,
            source,
            target._files,
            target._path,
            False,
            self._files.getConf(),
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.create(self._path_type(self._path, name), True).close()


class StagingFolder(Folder):
    """A new, uniquely named staging folder. This library deletes no other kind of folder."""

    COMPLETE = "complete"

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.uri}/{uuid.uuid4().hex}")
        self.create()

    def publish(self, name: str, target: Folder) -> None:
        """Rename the staged file ``name`` over ``target``, so readers never see a partial file."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        self._files.mkdirs(target._path.getParent())
        context = hadoop.FileContext.getFileContext(
            self._path.toUri(), self._files.getConf()
        )
        context.rename((self / name)._path, target._path, options)

    def discard(self) -> None:
        """Delete the marker and then the folder, so a partly deleted one never looks complete."""
        self._files.delete(self._path_type(self._path, self.COMPLETE), False)
        self._files.delete(self._path, True)
