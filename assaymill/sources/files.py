"""File and folder utilities for any Hadoop-compatible file system configured in Spark."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from assaymill.errors import MissingInputError


class FileEntry(NamedTuple):
    """A file's location, size in bytes and modification time in epoch milliseconds."""

    location: str
    size: int
    modified: int


def join_path(folder: str, *parts: str) -> str:
    """Join ``parts`` onto ``folder``, which may be a path or a URI."""
    return "/".join([folder.rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified, session-independent URI."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def require_exists(spark: SparkSession, location: str, description: str) -> None:
    """Raise ``MissingInputError`` with the input's description if ``location`` does not exist."""
    if not exists(spark, location):
        raise MissingInputError(f"{description} not found at {location}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a small folder, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under ``folder``."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def count_files(spark: SparkSession, folder: str) -> int:
    """Recursively count the files under ``folder``."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.getContentSummary(path).getFileCount()


def walk(spark: SparkSession, folder: str) -> Iterator[FileEntry]:
    """Recursively yield every file under ``folder``."""
    file_system, path = _get_fs_and_path(spark, folder)
    for status in file_system.listStatus(path):
        location = status.getPath().toString()
        if status.isDirectory():
            yield from walk(spark, location)
        else:
            yield FileEntry(location, status.getLen(), status.getModificationTime())


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new location, leaving the source in place."""
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def create_folder(spark: SparkSession, location: str) -> None:
    """Create a folder at ``location`` if it does not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.mkdirs(path)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create a marker file. It is empty, so its creation is atomic on any storage system."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.create(path, False).close()


class NewFolder:
    """A newly created folder. A process may delete only the folders it created."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._file_system, self._path = _get_fs_and_path(spark, location)
        if self._file_system.exists(self._path):
            raise FileExistsError(location)
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the Spark application exits."""
        self._file_system.deleteOnExit(self._path)
