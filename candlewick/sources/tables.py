"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet``, as landed."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_archives(spark: SparkSession, source: str, from_files: bool = False) -> DataFrame:
    """Landed kline archives as ``(path, modification_time, length, content)``.

    ``from_files`` reads a landing folder directly with the binary-file
    source (recursively, ZIP and checksum files alike); otherwise ``source``
    is a Parquet table holding the same listing.
    """
    if from_files:
        return (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(source)
            .select("path", "modificationTime", "length", "content")
            .withColumnRenamed("modificationTime", "modification_time")
        )
    return spark.read.parquet(source)
