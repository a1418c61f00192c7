"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._io = spark._jvm.org.apache.commons.io.IOUtils
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)
        self._temporaries: list[str] = []

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at the relative path `name`."""
        return self._fs.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths matching a glob pattern."""
        return [
            match.getPath().getName()
            for match in self._fs.globStatus(self._at(pattern))
        ]

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under the relative path `name`."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_last(self, pattern: str) -> str | None:
        """Read the last file, in name order, matching a glob pattern. Return None if none match."""
        matches = self._fs.globStatus(self._at(pattern))
        if not matches:
            return None
        stream = self._fs.open(matches[len(matches) - 1].getPath())
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Atomically create a file containing `text`, or raise `FileExistsError` if it exists."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        final_path = self._at(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when Spark exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        self._temporaries.append(name)
        return f"{self.path}/{name}"

    def discard_temporaries(self) -> None:
        """Immediately delete the subfolders created by this instance's `temporary_subfolder`."""
        while self._temporaries:
            self._fs.delete(self._at(self._temporaries.pop()), True)
