"""File-stream sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.sources.tables import PROVIDER_DAILY, WON_BLOCKS


def file_stream(spark: SparkSession, path: str, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream, in file order: every file of a table folder, or the one
    file that ``path`` names. ``max_files_per_trigger`` bounds each micro-batch."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if files.getFileStatus(place).isDirectory():
        return reader.parquet(path)
    # a stream reads folders only, so a single file is picked out of its folder by name
    return reader.option("pathGlobFilter", place.getName()).parquet(place.getParent().toString())


def block_feed(spark: SparkSession, path: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, WON_BLOCKS, max_files_per_trigger)


def report_feed(spark: SparkSession, path: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, PROVIDER_DAILY, max_files_per_trigger)
