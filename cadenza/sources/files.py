"""Looking at folders through Spark's own file systems, local or shared."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, folder: str) -> tuple:
    """The Hadoop path of a folder and the file system it is in."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, folder: str) -> bool:
    path, fs = _located(spark, folder)
    return fs.exists(path)


def remove(spark: SparkSession, folder: str) -> None:
    path, fs = _located(spark, folder)
    fs.delete(path, True)


def finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """Names of the folders right below ``parent`` whose write has ended, in ascending order."""
    path, fs = _located(spark, parent)
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return sorted(name for name in names if exists(spark, f"{parent}/{name}/_SUCCESS"))
