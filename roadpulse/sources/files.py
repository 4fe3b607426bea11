"""File operations using the Hadoop FileSystem API, so they work on any file system Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)


class OwnedFolder:
    """A folder created by the current run. Only folders created this way can be deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path, (self._file_system, self._location) = path, _resolve(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete it when the context exits."""
    folder = OwnedFolder(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
    try:
        yield folder.path
    finally:
        folder.remove()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file within one file system."""
    file_system, hadoop_path = _resolve(spark, source)
    if not file_system.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
