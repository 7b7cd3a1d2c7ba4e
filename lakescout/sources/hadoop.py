"""Helpers for the Hadoop FileSystem API, which Spark's readers and writers also use."""

from __future__ import annotations

import json
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def to_hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    """Convert a path string to a Hadoop ``Path``."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def file_system(spark: SparkSession, path: str) -> JavaObject:
    """Return the Hadoop ``FileSystem`` for the path."""
    return to_hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    return (
        file_system(spark, path).makeQualified(to_hadoop_path(spark, path)).toString()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    return file_system(spark, path).exists(to_hadoop_path(spark, path))


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file, such as one written by ``write_json_atomic``."""
    stream = file_system(spark, path).open(to_hadoop_path(spark, path))
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file atomically. Raise ``FileExistsError`` if it already exists."""
    filesystem = file_system(spark, path)
    target_path = to_hadoop_path(spark, path)
    temp_path = to_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if filesystem.exists(target_path) or not filesystem.rename(temp_path, target_path):
        raise FileExistsError(path)
