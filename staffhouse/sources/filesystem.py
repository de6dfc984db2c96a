"""File operations that the DataFrame API lacks, built on the Hadoop FileSystem API.

A run only deletes paths that it created. Pre-existing files are never removed.
"""

import uuid

from pyspark.sql import SparkSession

_created_in_this_run: set[str] = set()


class LeftoverFiles(RuntimeError):
    """Raised when paths that must be deleted were not created by this run."""

    def __init__(self, paths: list[str]):
        super().__init__(
            "These were not written by this run. Remove them, then run it again:\n"
            + "\n".join(paths)
        )
        self.paths = paths


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._spark = spark
        self._path = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_own(self) -> bool:
        """Return whether this run created the file or folder."""
        return self.qualified() in _created_in_this_run

    def remove(self) -> None:
        """Delete the path if this run created it. Otherwise, raise LeftoverFiles if it exists."""
        if self.is_own():
            self._system.delete(self._path, True)
            _created_in_this_run.discard(self.qualified())
        elif self.exists():
            raise LeftoverFiles([self.qualified()])

    def uri_path(self) -> str:
        """Return the URI-encoded absolute path."""
        return self._system.makeQualified(self._path).toUri().getRawPath()

    def files(self) -> dict[str, "Location"]:
        """List files recursively, including hidden ones, keyed by relative path. A single file is keyed by name."""
        listing = self._system.listFiles(self._path, True)
        root = self.qualified()
        files_by_name = {}
        while listing.hasNext():
            path = listing.next().getPath().toString()
            files_by_name[path[len(root) + 1 :] or self._path.getName()] = Location(
                self._spark, path
            )
        return files_by_name

    def copy_to(self, path: str) -> "Location":
        """Stream this file's bytes into a new file."""
        dst = Location(self._spark, path)
        io_utils = self._spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils
        io_utils.copyBytes(
            self._system.open(self._path),
            dst._system.create(dst._path, False),
            self._system.getConf(),
        )
        return dst

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return all matching paths."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or []
        ]

    def last_match(self) -> str | None:
        """Return the last glob match in sort order, without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._path)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def unsplittable_rows(self) -> int:
        """Return the row count if this is a Parquet file with a single row group, otherwise 0."""
        if not self._system.isFile(self._path):
            return 0
        reader = (
            self._spark.sparkContext._jvm.org.apache.parquet.hadoop.ParquetFileReader
        )
        row_groups = reader.readFooter(self._system.getConf(), self._path).getBlocks()
        return row_groups[0].getRowCount() if len(row_groups) == 1 else 0

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create the file atomically. Raises FileExistsError if it already exists."""
        temp_file = Location(
            self._spark, f"{self._path.toString()}.{uuid.uuid4().hex}.pending"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(self.qualified())
        _created_in_this_run.add(self.qualified())


class ManagedFolder(Location):
    """A uniquely named folder that this run owns and may delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}_{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        _created_in_this_run.add(self.qualified())

    def move_to(self, path: str) -> None:
        """Move the folder to `path`, which must not already exist."""
        target = Location(self._spark, path)
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(target.qualified())
        _created_in_this_run.add(target.qualified())

    def keep_until_exit(self) -> None:
        """Create the folder now and remove it when the application ends."""
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
