"""Read-only helpers for paths on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

_MAX_CONCURRENT_FOOTER_READS = 32


def literal_pattern(path: str) -> str:
    """Escape Hadoop glob metacharacters in ``path``."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a Hadoop glob."""
    file_system, path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, without glob expansion."""
    return bool(glob_paths(spark, literal_pattern(path)))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def one_file_per_schema(spark: SparkSession, uris: Sequence[str]) -> list[str]:
    """Return one Parquet file path per distinct schema in ``uris``, reading only the file footers."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    reader_class = parquet.ParquetFileReader
    input_file_class = parquet.util.HadoopInputFile
    path_class = _hadoop_path_class(spark)

    def read_schema(path: str) -> str:
        with closing(
            reader_class.open(input_file_class.fromPath(path_class(path), hadoop_conf))
        ) as reader:
            return reader.getFileMetaData().getSchema().toString()

    paths = list(map(unquote, uris))
    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        return list(
            dict(zip(pool.map(read_schema, paths), paths, strict=True)).values()
        )


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, so that it resolves identically on every node."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _hadoop_path_class(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs.Path


def _locate(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path_class(spark)(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
