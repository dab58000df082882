"""File operations for any Hadoop-compatible file system, resolved from the path. None of them deletes data."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class HadoopFiles:
    """Directory listing, small text file I/O and renames, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if the path is not a folder."""
        fs, hadoop_path = self._locate(folder)
        if not fs.isDirectory(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def last_match(self, folder: str, pattern: str) -> str | None:
        """Return the path of the last glob match in name order, without fetching the other matches from the JVM."""
        fs, glob_path = self._locate(
            re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder) + f"/{pattern}"
        )
        matches = fs.globStatus(glob_path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @staticmethod
    def draft_beside(path: str) -> str:
        """Return a unique staging path, hidden from readers, in the same folder as ``path``."""
        return f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. The path must not already exist."""
        staging_path = self.draft_beside(path)
        fs, hadoop_path = self._locate(staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(staging_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a path within one file system, raising ``FileExistsError`` if the target exists."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def set_modified(self, path: str, epoch_ms: int) -> None:
        """Set a file's modification time, which streaming file sources use to order their input."""
        fs, hadoop_path = self._locate(path)
        fs.setTimes(hadoop_path, epoch_ms, -1)
