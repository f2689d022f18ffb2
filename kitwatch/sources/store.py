"""Hadoop file system helpers for marker files, manifests and directory listings."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme, as Spark's file sources format it."""
        return self._fs.makeQualified(self._root).toString()

    def require(self) -> Folder:
        """Return ``self``, raising ``FileNotFoundError`` if the directory does not exist."""
        if not self._fs.exists(self._root):
            raise FileNotFoundError(f"there is no folder {self.qualified}")
        return self

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of this directory's immediate children."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._root)
        )

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry in this directory, failing if the destination already exists."""
        if self.has(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(
                f"{self.qualified}/{new_name} was written by another run"
            )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def stamp_in_order(self) -> None:
        """Set increasing modification times in name order, then wait until the last has passed."""
        names = self.names()
        start_ms = time.time_ns() // 1_000_000
        for index, name in enumerate(names):
            self._fs.setTimes(self._child(name), start_ms + index, -1)
        time.sleep(len(names) / 1000)

    def draft(self, prefix: str) -> StagingFolder:
        """Create an empty, uniquely named staging directory inside this one."""
        staging_dir = StagingFolder(
            self._spark, f"{self.qualified}/{prefix}-{uuid.uuid4().hex}"
        )
        staging_dir.create()
        return staging_dir

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


class StagingFolder(Folder):
    """A directory created by this run with :meth:`Folder.draft`, and therefore safe to delete."""

    def discard(self) -> None:
        self._fs.delete(self._root, True)
