"""Path utilities for any file system accessible to the Spark session."""

import re

from pyspark.sql import SparkSession


def literal_pattern(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory, accessed through Hadoop so that local, HDFS and object-store paths behave alike."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def address(self) -> str:
        """The fully qualified path, including its scheme, which resolves the same in every session and catalog."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete a directory created by this run."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark a directory created by this run for deletion when the application exits."""
        self._files.deleteOnExit(self._path)
