"""Small text files beside the tables, on any file system that Spark reads."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; none when there is no such folder."""
    system, place = _at(spark, folder)
    return [entry.getPath().getName() for entry in system.listStatus(place)] if system.exists(place) else []


def read_text(spark: SparkSession, path: str) -> str:
    system, place = _at(spark, path)
    stream = system.open(place)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def put_new(spark: SparkSession, path: str, text: str) -> bool:
    """Creates a file with its whole text at once; False when there is one
    of that name already, which then stays."""
    system, place = _at(spark, path)
    _, draft = _at(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = system.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not system.exists(place) and system.rename(draft, place):
        return True
    system.delete(draft, False)
    return False
