"""Helpers for paths and small files on any Hadoop-compatible filesystem. Not used to read or write table data."""

import re

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, which Spark readers expand but writers treat literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_committed_dirs(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the sorted names of the subdirectories of ``parent_dir`` that contain a ``_SUCCESS`` marker."""
    fs, marker_glob = get_filesystem_and_path(
        spark, f"{escape_glob(parent_dir)}/*/_SUCCESS"
    )
    return sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(marker_glob) or []
    )


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise ``FileExistsError`` if ``target`` already exists."""
    fs, target_path = get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def _get_raw_filesystem_and_path(spark: SparkSession, path: str):
    """Like :func:`get_filesystem_and_path`, but bypass local checksums, which make hand-edited files unreadable."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return (
        fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    ), hadoop_path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, such as a layout's split points or a step history."""
    fs, hadoop_path = _get_raw_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text`."""
    fs, hadoop_path = _get_raw_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
