"""Read and write small control files on any Hadoop-compatible file system (local, HDFS, object stores)."""

import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def address(self) -> str:
        """Return the fully qualified URI (scheme and absolute path), which is unambiguous across nodes."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """List the names of the directory entries that match a glob."""
        matches = self._system.globStatus(self._path.suffix(f"/{pattern}")) or []
        return [status.getPath().getName() for status in matches]

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def stamp(self) -> str:
        """Return a fingerprint that changes when the file is rewritten or directory entries are added or removed."""
        if not self.exists():
            return f"{self.address()} is missing"
        return f"{self.address()} {self.size()} {self._system.getFileStatus(self._path).getModificationTime()}"

    def last_number(self, name: Callable[[int], str]) -> int:
        """Find the highest entry number using exponential search, avoiding a directory listing.

        Entries must be numbered consecutively from 1.
        """
        upper_bound = 1
        while (self / name(upper_bound)).exists():
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda n: not (self / name(n)).exists(),
            )
            - 1
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Atomically create this file with the given text. It must not already exist."""
        temp_path = self._draft(text)
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"Another writer created {self.path} first.")

    def publish(self, text: str) -> None:
        """Atomically create or overwrite this file with the given text."""
        temp_path = self._draft(text)
        if not self._system.rename(temp_path, self._path):
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._system.getUri(), self._system.getConf()
            )
            context.rename(temp_path, self._path, options)

    def move_to(self, target: "Location") -> None:
        """Move a staged directory to its final path, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"{self.path} could not be moved to {target.path}.")

    def change_endings(self, pattern: str, old_ext: str, new_ext: str) -> None:
        """Change the extension of the files under this directory that match a glob."""
        for status in (
            self._system.globStatus(self._path.suffix(f"/{pattern}{old_ext}")) or []
        ):
            path = status.getPath()
            if not self._system.rename(
                path,
                path.getParent().suffix(
                    f"/{path.getName().removesuffix(old_ext)}{new_ext}"
                ),
            ):
                raise OSError(f"{path.toString()} could not be renamed.")

    def remove_on_exit(self) -> None:
        """Register a scratch directory created by this application for deletion on exit."""
        self._system.deleteOnExit(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def remove_now(self) -> None:
        """Delete a scratch directory immediately. No-op unless it was registered with ``remove_on_exit``."""
        if self._system.cancelDeleteOnExit(self._path):
            self._system.delete(self._path, True)

    def _draft(self, text: str):
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path
