"""Small file-system operations through Hadoop's FileSystem API.

They work on any store Spark can write to (local disk, HDFS, object stores),
because they go through the same Hadoop client the executors use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is absent)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hpath))
    return [name for name in names if not name.startswith(".")]


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file holding ``text``, or keep the one that is there.

    It is written under another name first, so that a marker is either complete or absent.
    """
    fs, hpath = _fs_and_path(spark, path)
    _, draft = _fs_and_path(spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    try:
        if text:
            stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(hpath) or not fs.rename(draft, hpath):
        fs.delete(draft, False)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Create a new file holding ``data`` (fails if it exists)."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
