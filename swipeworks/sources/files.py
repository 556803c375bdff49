"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under a folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise `FileExistsError` if the target already exists."""
    file_system, target_path = _get_fs_and_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    file_system, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)


def make_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder under `parent` that is deleted when the Spark application exits."""
    folder = f"{parent.rstrip('/')}/swipeworks-{uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


class ManagedFolder:
    """A new folder under `parent` that is deleted only through the instance that created it."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._file_system.delete(self._location, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under `parent` and delete it when the context exits."""
    folder = ManagedFolder(spark, parent, "temporary")
    try:
        yield folder.path
    finally:
        folder.remove()
