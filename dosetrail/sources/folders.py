"""Path utilities built on the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def children(self) -> list["Location"]:
        """List this directory's entries, or return an empty list if it does not exist."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        return [
            Location(self._spark, status.getPath().toString()) for status in statuses
        ]

    def count(self, pattern: str) -> int:
        """Count the directory entries that match a glob pattern. For a file, match the file itself."""
        glob_filter = self._spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return (
            len(self._system.listStatus(self._path, glob_filter))
            if self.exists()
            else 0
        )

    def require_replaceable(self, output_glob: str = "part-*") -> None:
        """Raise if an overwrite would delete anything but previous output (``output_glob``) and its metadata."""
        if self.count("*") != self.count(f"{{{output_glob},_*,.*.crc}}"):
            raise FileExistsError(
                f"Will not replace {self}: it holds files that this job did not write"
            )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self, content: str = "") -> None:
        """Create or overwrite a marker file with the given content."""
        stream = self._system.create(self._path, True)
        stream.write(content.encode())
        stream.close()

    def note(self) -> str | None:
        """Return a marker file's content, or None if it does not exist."""
        if not self.exists():
            return None
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    @contextmanager
    def new_subfolder(self) -> Iterator["Location"]:
        """Yield a unique subdirectory path that is deleted on success and left in place on failure."""
        subdir = self / uuid.uuid4().hex
        yield subdir
        self._system.delete(subdir._path, True)
