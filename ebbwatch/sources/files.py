"""Helpers for small files, such as manifests and reports, on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_read_from(rows: DataFrame, folder: str) -> bool:
    """Return whether any input file of ``rows`` is under ``folder``."""
    fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, folder)
    if not fs.exists(hadoop_path):
        return False
    prefix = f"{fs.makeQualified(hadoop_path).toUri().getRawPath()}/"
    return any(urlsplit(file).path.startswith(prefix) for file in rows.inputFiles())


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any file or directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def move_parquet_files(spark: SparkSession, source: str, target: str) -> None:
    """Move any Parquet files in ``source`` into ``target``, keeping the files already there."""
    fs, pattern = resolve_hadoop_path(spark, f"{source}/*.parquet")
    _, target_dir = resolve_hadoop_path(spark, target)
    for status in fs.globStatus(pattern) or ():
        file = status.getPath()
        if not fs.rename(file, target_dir.suffix(f"/{file.getName()}")):
            raise OSError(f"cannot move {file} to {target}")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON document, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{json.dumps(content, indent=2)}\n".encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a JSON document. Return ``None`` if it is missing or malformed (a partial write)."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
