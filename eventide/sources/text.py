"""Text sources: bounded text files and landing folders of text or parquet line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide import schemas


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """A bounded text input, one row per line: column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def text_stream(spark: SparkSession, folder: str, *, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files landing in ``folder``, read incrementally: column ``line``.

    Progress (which files were read) lives in the query's checkpoint, so a restarted
    query reads each file once.
    """
    reader = spark.readStream.format("text")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder).withColumnRenamed("value", "line")


def line_table_stream(spark: SparkSession, folder: str, *, glob: str = "*.parquet",
                      files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder of parquet files shaped like the chat feed
    ``(log_offset, received_at, line)``, read incrementally."""
    reader = spark.readStream.schema(schemas.TEXT_LINES).option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)
