"""Hadoop FileSystem helpers for marker files, listings and headers on local disk, HDFS or object storage."""

import re
from collections.abc import Sequence
from contextlib import closing
from functools import partial

from pyspark.sql import SparkSession

from tallyforge.runtime import run_concurrently


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(location))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def read_first_lines(spark: SparkSession, uris: Sequence[str]) -> dict[str, str]:
    """Map each file's URI to its first non-blank line, without reading the rest. Blank files are omitted."""
    java = spark._jvm.java
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    codec_factory = hadoop.io.compress.CompressionCodecFactory(hadoop_conf)

    def read_first_line(uri: str) -> str | None:
        path = hadoop.fs.Path(java.net.URI(uri))
        stream = path.getFileSystem(hadoop_conf).open(path)
        codec = codec_factory.getCodec(path)
        stream_reader = java.io.InputStreamReader(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        with closing(java.io.BufferedReader(stream_reader)) as reader:
            lines = (
                line.removeprefix("\N{BYTE ORDER MARK}")
                for line in iter(reader.readLine, None)
            )
            return next(filter(str.strip, lines), None)

    first_lines = run_concurrently(
        spark, [partial(read_first_line, uri) for uri in uris]
    )
    return {uri: line for uri, line in zip(uris, first_lines) if line}


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file; fail if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()
