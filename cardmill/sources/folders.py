"""File system helpers built on the Hadoop FileSystem API, so that paths resolve as they do in Spark."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Maps the Hadoop URI schemes that Python tasks can access to their pyarrow equivalents.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def find_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the full paths under ``folder`` that match a glob ``pattern``. A missing folder gives an empty list."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    file_system, path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it is missing, and return its full URI."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.mkdirs(path):
        raise OSError(f"cannot create {folder}")
    return get_qualified_uri(spark, folder)


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Qualify a path with its scheme and host, so that it resolves the same way on every node."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def move_into(
    spark: SparkSession, source: str, folder: str, name: str | None = None
) -> None:
    """Move a file or folder into another folder on the same file system, failing if the target exists."""
    file_system, path = _get_fs_and_path(spark, source)
    make_folder(spark, folder)
    _, target = _get_fs_and_path(spark, f"{folder}/{name or path.getName()}")
    if file_system.exists(target) or not file_system.rename(path, target):
        raise OSError(f"cannot move {source} into {folder}")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or folder exists."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.open(path)) as file:
        return file.readAllBytes().decode()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file atomically. With concurrent writers, one succeeds and the rest get ``FileExistsError``.

    Requires a file system with hard links, or one whose rename does not overwrite an existing file, such as HDFS.
    """
    file_system, path = _get_fs_and_path(spark, location)
    suffix = f".{uuid.uuid4().hex}.open"
    if file_system.getUri().getScheme() == "file":
        _link_new_file(
            Path(file_system.makeQualified(path).toUri().getPath()), suffix, text
        )
        return
    temp_path = path.suffix(suffix)
    with closing(file_system.create(temp_path)) as file:
        file.write(text.encode())
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        file_system.delete(temp_path, False)
        raise FileExistsError(f"{location} was written by someone else")


def _link_new_file(path: Path, suffix: str, text: str) -> None:
    """Create a file via a hard link, which fails if the target exists. A POSIX rename would silently overwrite it."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(path.name + suffix)
    with temp_path.open("xb", buffering=0) as file:
        file.write(text.encode())
        os.fsync(file)
    try:
        path.hardlink_to(temp_path)
    finally:
        temp_path.unlink()


def remove_temp_path(spark: SparkSession, location: str, at_exit: bool = False) -> None:
    """Delete a randomly named file or folder that the caller created, either immediately or on application exit."""
    file_system, path = _get_fs_and_path(spark, location)
    if at_exit:
        file_system.deleteOnExit(path)
    else:
        file_system.delete(path, True)


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to a pyarrow URI. Raise ``ValueError`` for an unsupported scheme."""
    scheme, _, rest = uri.partition(":")
    if scheme not in _ARROW_SCHEMES:
        raise ValueError(
            f"Python tasks cannot reach {uri}; use one of the schemes {', '.join(_ARROW_SCHEMES)}"
        )
    return f"{_ARROW_SCHEMES[scheme]}:{rest}"


def open_file(uri: str) -> pa.NativeFile:
    """Open a file inside a task to read its raw bytes."""
    file_system, path = fs.FileSystem.from_uri(to_arrow_uri(uri))
    return file_system.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a temporary file inside a task and rename it on success, so a failed task leaves no partial target."""
    file_system, path = fs.FileSystem.from_uri(to_arrow_uri(uri))
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.open"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        yield file
    file_system.move(temp_path, path)


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
