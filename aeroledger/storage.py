"""Path utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import posixpath
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject, is_instance_of
from pyarrow import fs
from pyspark.sql import SparkSession

# Directories for output that is being written, is being replaced, or has been replaced.
STAGING, REPLACING, SUPERSEDED = DRAFT_FOLDERS = (
    "_staging",
    "_replacing",
    "_superseded",
)
# Directories for the commit log that identifies the current output, and for the versions of a versioned output.
COMMITS, VERSIONS = "_commits", "_versions"
WORK_FOLDERS = (*DRAFT_FOLDERS, COMMITS, VERSIONS)

_CHECKSUM_FILE_SYSTEM = "org.apache.hadoop.fs.ChecksumFileSystem"

# Cache of the file system connections opened by this worker, keyed by scheme and authority.
_FILE_SYSTEMS: dict[str, tuple[fs.FileSystem, str]] = {}


class Location:
    """A file or directory, accessed through the session's Hadoop file system and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.spark = spark
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.uri}/{child}")

    @property
    def name(self) -> str:
        """The final path component."""
        return posixpath.basename(self.uri)

    @property
    def parent(self) -> Location:
        """The parent directory."""
        return Location(self.spark, self._path.getParent().toString())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        return self._file_system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        listing = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in listing)

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        with closing(self._without_checksums().open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")

    def create(self, text: str) -> None:
        """Atomically write a small file, which must not already exist."""
        temp_file = self.parent / f".{uuid.uuid4().hex}.draft"
        with closing(self._without_checksums().create(temp_file._path)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._file_system.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not exist."""
        target.parent.make_folder()
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def _without_checksums(self) -> JavaObject:
        """Return the raw file system, since Hadoop's checksum sidecars make hand-edited local files unreadable."""
        is_checksummed = is_instance_of(
            self.spark.sparkContext._gateway, self._file_system, _CHECKSUM_FILE_SYSTEM
        )
        return (
            self._file_system.getRawFileSystem()
            if is_checksummed
            else self._file_system
        )


def get_task_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path, for Python code running on executors."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.lstrip("/").partition("/")
    base_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}"
    if base_uri not in _FILE_SYSTEMS:
        _FILE_SYSTEMS[base_uri] = fs.FileSystem.from_uri(base_uri)
    file_system, root = _FILE_SYSTEMS[base_uri]
    return file_system, f"{root.rstrip('/')}/{path}"
