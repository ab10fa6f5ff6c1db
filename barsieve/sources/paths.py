"""Access small files and directories through the Hadoop FileSystem that Spark uses for a path."""

import posixpath
from collections.abc import Iterator

from pyspark.sql import SparkSession


class HadoopPath:
    """A Hadoop path with the operations needed for commit markers and partition manifests."""

    def __init__(self, spark: SparkSession, path: str, files=None):
        self.spark = spark
        self.path = path
        self.name = posixpath.basename(path)
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        if files is None:
            files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._files = files

    def __truediv__(self, name: str) -> "HadoopPath":
        return HadoopPath(self.spark, posixpath.join(self.path, name), self._files)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._location)

    def glob(self, pattern: str, reverse: bool = False) -> Iterator["HadoopPath"]:
        """Yield the children matching ``pattern``, sorted by name."""
        statuses = self._files.globStatus((self / pattern)._location) or []
        for status in reversed(statuses) if reverse else statuses:
            yield self / status.getPath().getName()

    def walk(self) -> Iterator[tuple["HadoopPath", int | None]]:
        """Recursively yield ``(path, size)``, children first. Size is None for directories."""
        for status in self._files.listStatus(self._location) if self.exists() else ():
            child = self / status.getPath().getName()
            if is_dir := status.isDirectory():
                yield from child.walk()
            yield child, None if is_dir else status.getLen()

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return (
            self._files.getContentSummary(self._location).getLength()
            if self.exists()
            else 0
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which is identical for equivalent paths."""
        return self._files.makeQualified(self._location).toString()

    def read_text(self) -> str:
        """Read the entire file as text."""
        stream = self._files.open(self._location)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to the file, creating parent directories as needed."""
        stream = self._files.create(self._location)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "HadoopPath") -> None:
        """Rename to ``target``, so that all of a directory's files become visible at once."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete a file or an empty directory. Non-empty directories are left in place."""
        if self.exists():
            is_dir = self._files.getFileStatus(self._location).isDirectory()
            if not (is_dir and len(self._files.listStatus(self._location))):
                self._files.delete(self._location, False)

    def remove_tree(self) -> None:
        """Recursively delete a temporary directory created by this run."""
        self._files.delete(self._location, True)
