"""Small-file I/O and directory operations on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "\\*?[]{}"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Hadoop matches ``path`` literally."""
    return "".join(f"\\{char}" if char in _GLOB_CHARACTERS else char for char in path)


class Folder:
    """A directory on a Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def names_in(self, name: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        statuses = (
            self._files.listStatus(self._locate(name)) if self.exists(name) else ()
        )
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str, if_missing: str) -> str:
        try:
            stream = self._files.open(self._locate(name)) if self.exists(name) else None
        except Py4JJavaError:
            # A concurrent job may have moved the file after the existence check.
            if self.exists(name):
                raise
            stream = None
        if stream is None:
            return if_missing
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._files.create(self._locate(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def make(self, name: str) -> None:
        self._files.mkdirs(self._locate(name))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails if the target already exists."""
        target_path = self._locate(target)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._locate(source), target_path
        ):
            raise FileExistsError(
                f"{source} could not be moved to {target} in {self.path}"
            )

    def merge(self, source: str, target: str, depth: int, set_aside: str) -> None:
        """Merge ``source`` into ``target``, backing up conflicting entries ``depth`` levels down to ``set_aside``.

        Each subtree missing from the target is moved with a single rename. An interrupted merge is safe to retry.
        """
        if depth and self._files.isDirectory(self._locate(target)):
            for name in self.names_in(source):
                self.merge(
                    f"{source}/{name}",
                    f"{target}/{name}",
                    depth - 1,
                    f"{set_aside}/{name}",
                )
        elif self.exists(source):
            if self.exists(target):
                self.move(target, set_aside)
            self.move(source, target)

    def folder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named, empty subdirectory that is deleted when the Spark application exits."""
        temp_path = self._locate(f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(temp_path)
        self._files.deleteOnExit(temp_path)
        return temp_path.toString()

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named, empty subdirectory that is deleted when the context exits."""
        temp_path = self._locate(f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            self._files.delete(temp_path, True)

    def _locate(self, name: str):
        return self._new_path(f"{self.path}/{name}")
