"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_MANAGED_FILE_PATTERN = re.compile(
    r"(_|part-|\.spark-staging-).*|\..*\.crc|data-[0-9]+"
)


class Files:
    """Manages marker files and small text files on the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def stamps(self, path: str) -> list[tuple[str, int, int]]:
        """Return the path, size and modification time of a file, or recursively of every file in a directory."""
        file_stats = []
        for status in self._system.listStatus(self._path(path)):
            entry_path = status.getPath().toString()
            file_stats += (
                self.stamps(entry_path)
                if status.isDirectory()
                else [(entry_path, status.getLen(), status.getModificationTime())]
            )
        return sorted(file_stats)

    def require_replaceable(self, directory: str) -> None:
        """Raise ``FileExistsError`` if overwriting a directory would delete anything but a previous table or extract."""
        if unmanaged_files := [
            name
            for name in self.names_in(directory)
            if not _MANAGED_FILE_PATTERN.fullmatch(name)
        ]:
            raise FileExistsError(
                f"{directory} holds other files, such as {unmanaged_files[0]}, and is not overwritten"
            )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def discard(self, scratch_dir: str) -> None:
        """Recursively delete a scratch directory. Use only on uniquely named directories that the caller created."""
        self._system.delete(self._path(scratch_dir), True)
