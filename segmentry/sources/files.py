"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def fail_if_exists(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories, or an empty list if ``path`` does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName()
        for entry in file_system.listStatus(hadoop_path)
        if entry.isDirectory()
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.create(hadoop_path, False).close()


def write_json(spark: SparkSession, path: str, content: Mapping) -> None:
    """Write a small JSON file, failing if it exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a file written by ``write_json``, or return an empty dict if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint the files that Spark reads at ``path`` using their paths, sizes and modification times."""
    files = spark.read.format("binaryFile").load(path)
    count, checksum = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{count} files with checksum {abs(checksum or 0):x}"


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
