"""Small-file I/O and directory listing on any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A wrapper around the Hadoop FileSystem API. File names are relative to the root ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(root).toString()
        self._own_subfolders: set[str] = set()

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` exists. Defaults to the root path."""
        return self._fs.exists(self._child(name))

    def is_file(self) -> bool:
        """Return whether the root path is a single file."""
        return self._fs.getFileStatus(self._child("")).isFile()

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match ``pattern``, in ascending order."""
        return [
            self._name(status)
            for status in self._fs.globStatus(self._child(pattern)) or []
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the last glob match in sort order, without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._child(pattern))
        return self._name(statuses[len(statuses) - 1]) if statuses else None

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._fs.open(self._child(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.exists(target_path) and self._fs.rename(temp_path, target_path):
            return True
        self._fs.delete(temp_path, False)
        if not self._fs.exists(target_path):
            raise OSError(f"could not create {self.path}/{name}")
        return False

    def new_subfolder(self, prefix: str) -> str:
        """Generate a unique subfolder name with ``prefix`` and mark it as owned by this instance."""
        name = f"{prefix}{uuid.uuid4().hex[:12]}"
        self._own_subfolders.add(name)
        return name

    def remove_if_own(self, name: str) -> None:
        """Delete ``name`` only if it is within a subfolder from this instance's ``new_subfolder``."""
        parts = name.split("/")
        if parts[0] in self._own_subfolders and ".." not in parts:
            self._fs.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _name(self, status) -> str:
        return status.getPath().toString()[len(self.path) + 1 :]
