"""Helpers for file listings and small marker files on any file system Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and valid for a folder, table or database."""
    return f"tripmart_{uuid.uuid4().hex}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (absolute, with a scheme), as Spark's readers and writers resolve it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern, relative to the folder."""
    fs, glob_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in fs.globStatus(glob_path) or ())
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder. The destination must not exist."""
    fs, destination_path = _get_fs_and_path(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if fs.exists(destination_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], destination_path
    ):
        raise FileExistsError(
            f"{source} cannot become {destination}. Another job may have written that."
        )


def read_parquet_schema(spark: SparkSession, path: str) -> str:
    """Read the schema from a Parquet file's footer as a string, without starting a Spark job."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(
        _get_fs_and_path(spark, path)[1], spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getFileMetaData().getSchema().toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small file in place."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode()))


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file atomically, so that readers never see partial content."""
    temp_path = f"{path}.{generate_unique_name()}"
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)


@contextmanager
def work_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder that is deleted on success and kept for recovery on failure."""
    path = f"{parent}/{generate_unique_name()}"
    make_folder(spark, path)
    yield path
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def create_session_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder that is deleted when the application exits."""
    path = f"{parent}/{generate_unique_name()}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
