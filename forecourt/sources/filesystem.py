"""File system helpers built on the Hadoop FileSystem API, so they work on any Spark storage.

Only paths created by this process are ever deleted.
"""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_own: set[str] = set()


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, path = _resolve_path(spark, location)
    return fs.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, location: str) -> str:
    """Create a folder and its parents if missing, and return its fully qualified URI."""
    fs, path = _resolve_path(spark, location)
    fs.mkdirs(path)
    return fs.makeQualified(path).toUri().toASCIIString()


def reserve_path(spark: SparkSession, location: str) -> str:
    """Mark a path that does not exist yet as owned by this process, and return it."""
    if exists(spark, location):
        raise FileExistsError(location)
    _own.add(location)
    return location


def remove_reserved_path(spark: SparkSession, location: str) -> bool:
    """Delete a reserved path or a direct child of one. Skip any other path and return False."""
    if location not in _own and location.rpartition("/")[0] not in _own:
        return False
    fs, path = _resolve_path(spark, location)
    fs.delete(path, True)
    _own.discard(location)
    return True


def make_run_folder(spark: SparkSession, location: str) -> str:
    """Create a new folder that is deleted on application exit, and return its qualified path."""
    fs, path = _resolve_path(spark, reserve_path(spark, location))
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _own.add(qualified_path := fs.makeQualified(path).toString())
    return qualified_path


@contextmanager
def temporary_folder(spark: SparkSession, location: str) -> Iterator[str]:
    """Create a folder, which must not exist yet, and delete it when the context exits."""
    make_folder(spark, reserve_path(spark, location))
    try:
        yield location
    finally:
        remove_reserved_path(spark, location)


def hide_path(spark: SparkSession, location: str) -> None:
    """Rename a file or folder with a dot prefix so that readers skip it. No data is deleted."""
    folder, _, name = location.rpartition("/")
    fs, path = _resolve_path(spark, location)
    if not fs.rename(path, _resolve_path(spark, f"{folder}/.{name}")[1]):
        raise OSError(f"Could not hide {location}")


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file, which must not exist yet."""
    fs, path = _resolve_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(bytearray(content))


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, path = _resolve_path(spark, location)
    fs.createNewFile(path)


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted names in `folder` that start with `prefix`, or [] if it does not exist."""
    escaped_prefix = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{folder}/{prefix}")
    fs, pattern = _resolve_path(spark, f"{escaped_prefix}*")
    return sorted(status.getPath().getName() for status in fs.globStatus(pattern) or ())
