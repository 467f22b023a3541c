"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def child(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.isFile(hadoop_path)


def names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield a folder's entry names in descending order, or nothing if it does not exist."""
    file_system, pattern = resolve(spark, child(folder, "*"))
    entries = file_system.globStatus(pattern) or []
    for index in reversed(range(len(entries))):
        yield entries[index].getPath().getName()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file unless it exists."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.createNewFile(hadoop_path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder's files, preserving their names. Resumes an interrupted move."""
    file_system, hadoop_path = resolve(spark, target)
    if file_system.exists(hadoop_path):
        names = names_descending(spark, source)
        moves = [(child(source, name), child(target, name)) for name in names]
    else:
        file_system.mkdirs(hadoop_path.getParent())
        moves = [(source, target)]
    for src, dst in moves:
        if not exists(spark, dst):
            if not file_system.rename(resolve(spark, src)[1], resolve(spark, dst)[1]):
                raise OSError(f"cannot move {src} to {dst}")


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
