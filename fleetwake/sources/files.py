"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from pathlib import PurePosixPath
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob ``pattern``."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[PurePosixPath]:
    """Return the sorted file and folder paths matching the glob ``pattern``, without scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return sorted(
        PurePosixPath(status.getPath().toUri().getPath()) for status in statuses
    )


def list_files_recursive(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> list[PurePosixPath]:
    """List files matching the glob ``pattern``, recursing into matching folders. Paths are relative to ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    root = absolute_path(spark, folder)
    file_paths = []
    pending = list(fs.globStatus(hadoop_path) or [])
    while pending:
        status = pending.pop()
        if status.isDirectory():
            pending += fs.listStatus(status.getPath())
        else:
            file_paths.append(
                PurePosixPath(status.getPath().toUri().getPath()).relative_to(root)
            )
    return sorted(file_paths)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, without scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it is missing and return its fully qualified URI, suitable as a catalog location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Because it has no content, readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def put_in_place(spark: SparkSession, finished: str, path: str) -> None:
    """Rename a ``finished`` file to ``path`` on the same file system, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, finished)[1], hadoop_path):
        raise OSError(f"could not put {finished} in place as {path}")


def copy_file(spark: SparkSession, original: str, path: str) -> None:
    """Copy a file via a hidden temporary file, preserving its modification time."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}"
    (src_fs, src_path), (dst_fs, dst_path) = _get_fs_and_path(
        spark, original
    ), _get_fs_and_path(spark, temp_path)
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    copy(src_fs, src_path, dst_fs, dst_path, False, spark._jsc.hadoopConfiguration())
    dst_fs.setTimes(dst_path, src_fs.getFileStatus(src_path).getModificationTime(), -1)
    put_in_place(spark, temp_path, path)


class TemporaryFolder:
    """A randomly named folder, created on initialization and deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid4().hex}"
        self._file_system, self._created = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._created)
        self._file_system.deleteOnExit(self._created)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._created, True)
        self._file_system.cancelDeleteOnExit(self._created)
