"""Directory listing and small-file I/O on any file system that Spark can write to."""

import re
import uuid
from typing import Self

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Existing files are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_of(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def child(self, name: str) -> Self:
        """Return the subfolder ``name``."""
        return type(self)(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def make(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match the glob ``pattern``."""
        if not pattern:
            return []
        escaped_uri = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)
        matches = (
            self._files.globStatus(self._path_of(f"{escaped_uri}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        )

    def delete(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current process."""
        self._files.delete(self._path, True)

    def read_text(self, name: str) -> str:
        """Read the file ``name`` as text."""
        stream = self._files.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, content: bytes) -> None:
        """Create the file ``name`` atomically by writing a temporary file and renaming it."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path_of(self._path, temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename the entry ``name`` to ``new_name``, which must not already exist."""
        old_path = self._path_of(self._path, name)
        new_path = self._path_of(self._path, new_name)
        if self._files.exists(new_path) or not self._files.rename(old_path, new_path):
            raise FileExistsError(f"{self.uri}/{new_name} was added by another writer")
