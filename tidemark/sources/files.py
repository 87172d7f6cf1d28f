"""Folder and marker file utilities for any file system that Spark can write to."""

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


class Folder:
    """A local, HDFS or object store folder, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark.sparkContext._jvm, _PATH_CLASS)
        self._location = self._path_class(self.path)
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._file_system = self._location.getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The folder's fully qualified path, including the scheme."""
        return self._file_system.makeQualified(self._location).toString()

    def child(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._file_system.exists(self._path_class(self.child(name)))

    def has_finished(self, name: str) -> bool:
        """Return whether the output ``name`` has a ``_SUCCESS`` marker."""
        return self.has(f"{name}/_SUCCESS")

    def mark_finished(self, name: str) -> None:
        """Create the ``_SUCCESS`` marker for an output that was completed in several writes."""
        self.mark(f"{name}/_SUCCESS")

    def stamp(self) -> tuple[int, int]:
        """Return the size and modification time of the file or folder at this path."""
        status = self._file_system.getFileStatus(self._location)
        return status.getLen(), status.getModificationTime()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._file_system.exists(self._location):
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._location)

    def remove_at_exit(self) -> None:
        """Delete the folder on exit. Use only for folders that this application just created."""
        self._file_system.deleteOnExit(self._location)

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so readers can never see a partial write."""
        self._file_system.create(self._path_class(self.child(name))).close()


class MarkerLog:
    """An append-only log. Each entry is the name of an empty file, so appends are atomic."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def entries(self) -> list[list[str]]:
        """Return the fields of each entry, oldest first."""
        return [name.split("-")[1:] for name in self._folder.names()]

    def append(self, *fields: object) -> None:
        """Append an entry. Fields must not contain hyphens."""
        self._folder.mark(
            "-".join([f"{len(self._folder.names()):08d}", *map(str, fields)])
        )


def input_fingerprint(*tables: DataFrame) -> str:
    """Return a hash of the URIs, sizes and modification times of the tables' input files."""
    file_metadata = [
        (uri, Folder(df.sparkSession, unquote(uri)).stamp())
        for df in tables
        for uri in sorted(df.inputFiles())
    ]
    return hashlib.sha256(repr(file_metadata).encode()).hexdigest()[:16]


def claim_output(spark: SparkSession, folder: str, name: str) -> str:
    """Claim ownership of ``folder/name`` and return its path, which the caller may overwrite.

    A hidden marker next to the output records that this package created it. If the path exists
    without that marker, raise ``FileExistsError`` to avoid overwriting someone else's data.
    """
    parent = Folder(spark, folder)
    marker = f".tidemark/{name}"
    if not parent.has(marker):
        if parent.has(name):
            raise FileExistsError(
                f"{parent.child(name)} exists and was not written by tidemark"
            )
        parent.mark(marker)
    return parent.child(name)
