"""Directory operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import copy
import uuid
from contextlib import closing, suppress

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def generate_staging_name() -> str:
    """Generate a unique name for uncommitted output. The leading underscore hides it from Spark's file readers."""
    return f"_staging-{uuid.uuid4().hex}"


class Folder:
    """A directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str) -> JavaObject:
        return self._path_class(self.child(name))

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def within(self, name: str) -> Folder:
        """Return a `Folder` for a subdirectory."""
        folder = copy.copy(self)
        folder.path = self.child(name)
        return folder

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._files.exists(self._locate(name))

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with `prefix`, or an empty list if the directory is missing."""
        if not self.has(""):
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._locate(""))
        )
        # Fetch all paths as one string, since a Py4J round trip costs more than listing an entry.
        listing = (
            getattr(self._jvm, "scala.runtime.ScalaRunTime")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if name.startswith(prefix))

    def numbers(self, key: str) -> list[int]:
        """Return the sorted numbers parsed from entries named `<key>=<number>`."""
        return sorted(int(name.partition("=")[2]) for name in self.names(f"{key}="))

    def make(self, name: str = "") -> None:
        """Create this directory, or a subdirectory, if it does not exist."""
        self._files.mkdirs(self._locate(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry atomically. Raise `FileExistsError` if the target exists or the rename fails."""
        renamed = not self.has(new_name) and self._files.rename(
            self._locate(name), self._locate(new_name)
        )
        # If a concurrent writer has just created the target directory, Hadoop moves the entry into it.
        if not renamed or self.has(f"{new_name}/{name.rpartition('/')[2]}"):
            raise FileExistsError(f"cannot rename {self.child(name)} to {new_name}")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers must only pass entries that they created."""
        self._files.delete(self._locate(name), True)

    def remove_at_exit(self, name: str) -> None:
        """Mark an entry created by the caller for deletion when the application exits."""
        self._files.deleteOnExit(self._locate(name))

    def write_once(self, name: str, text: str) -> None:
        """Write a small text file atomically, unless it already exists."""
        if self.has(name):
            return
        staging_file = generate_staging_name()
        with closing(self._files.create(self._locate(staging_file), False)) as stream:
            stream.write(text.encode())
        with suppress(FileExistsError):
            self.rename(staging_file, name)

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()
