"""Paths on any file system accessible to the Spark session."""

import copy
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._text = str(path).rstrip("/")
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child._text = f"{self._text}/{name}"
        return child

    def __str__(self) -> str:
        return self._text

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def _path(self):
        return self._path_class(self._text)

    def uri(self) -> str:
        """Return the fully qualified URI, which is the same for all equivalent forms of the path."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def require(self, description: str) -> "Location":
        """Return this location if it exists, or raise `FileNotFoundError` with `description`."""
        if not self.exists():
            raise FileNotFoundError(f"No {description} at {self}")
        return self

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, excluding those Spark treats as hidden."""
        try:
            statuses = self._system.listStatus(self._path) if self.exists() else None
        except Py4JJavaError:
            if self.exists():
                raise
            statuses = None
        if statuses is None:
            return []
        # Join the paths in the JVM so the number of Py4J calls does not grow with the listing.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def make(self) -> "Location":
        self._system.mkdirs(self._path)
        return self

    def new_temporary_folder(self) -> tuple["Location", Callable[[], None]]:
        """Create a temporary subdirectory that is deleted when the application exits.

        Return the directory and a cleanup function that deletes it early.
        """
        temp_dir = (self / f"spindlewatch-{uuid.uuid4().hex}").make()
        self._system.deleteOnExit(temp_dir._path)

        def cleanup() -> None:
            self._system.delete(temp_dir._path, True)
            self._system.cancelDeleteOnExit(temp_dir._path)

        return temp_dir, cleanup

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`. Succeeds if a concurrent job already made the same move."""
        try:
            if not self._system.rename(self._path, target._path):
                raise OSError(f"Could not move {self} to {target}")
        except (OSError, Py4JJavaError):
            if self.exists() or not target.exists():
                raise

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_file = copy.copy(self)
        temp_file._text += ".draft"
        stream = self._system.create(temp_file._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
