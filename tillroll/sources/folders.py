"""Helpers for paths and small metadata files, built on the Hadoop FileSystem API.

These run on the driver, with the session's Hadoop configuration and credentials. Python tasks have
no JVM access and use ``task_files`` instead.
"""

import uuid

from pyspark.sql import SparkSession

from tillroll.errors import MissingInputError, OutputInUseError


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file. The path must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def require_input(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``MissingInputError`` with the input's ``description`` if ``path`` doesn't exist."""
    if not exists(spark, path):
        raise MissingInputError(f"No {description} at {path}")


def reserve_output_path(spark: SparkSession, path: str) -> None:
    """Reserve ``path`` for output that later runs may overwrite; raise if it holds unrelated data.

    A hidden marker file next to the directory distinguishes our outputs from other Spark tables.
    A marker inside the directory wouldn't survive an interrupted overwrite.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    parent, _, name = qualify_path(spark, path).rpartition("/")
    marker_path = f"{parent}/.{name}.tillroll"
    is_reserved = exists(spark, marker_path)
    if fs.exists(hadoop_path) and (entry_count := len(fs.listStatus(hadoop_path))):
        _, spark_files_glob = _get_fs_and_path(spark, path + "/{part-,_,.}*")
        if not is_reserved or entry_count > len(fs.globStatus(spark_files_glob) or ()):
            raise OutputInUseError(
                f"{path} holds files of no earlier output and won't be replaced"
            )
    if not is_reserved:
        fs.create(_get_fs_and_path(spark, marker_path)[1]).close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small text file. Return False if ``path`` already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)
