"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return sorted directory entries, excluding marker and checksum files that Spark ignores."""
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        self._system.mkdirs(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename the file or directory."""
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")
