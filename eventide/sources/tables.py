"""Readers for the raw log tables, batch and streaming, with schema enforcement."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from eventide import schemas
from eventide.session import table_path


class SchemaMismatch(ValueError):
    """The stored data does not have the declared schema."""


def _check(found, declared, where: str) -> None:
    if not schemas.same_shape(found, declared):
        raise SchemaMismatch(f"{where}: expected {declared.simpleString()}, found {found.simpleString()}")


def read_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read log table ``name`` from ``folder`` and check it against its declared schema.

    The schema comes from the files' footers (no data is read to check it). Only the
    declared columns are returned, so later projections prune the scan.
    """
    return read_log_path(spark, table_path(folder, name), name)


def read_log_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Like :func:`read_log` for an explicit file or folder path."""
    declared = schemas.LOGS[name]
    df = spark.read.parquet(path)
    missing = [c for c in declared.fieldNames() if c not in df.columns]
    if missing:
        raise SchemaMismatch(f"{path}: missing columns {missing}")
    df = df.select(*declared.fieldNames())
    _check(df.schema, declared, path)
    return df


def stream_log(spark: SparkSession, folder: str, name: str, *, files_per_trigger: int | None = None,
               glob: str | None = None) -> DataFrame:
    """Read log ``name`` as a stream of the parquet files of its table in ``folder``.

    The table may be a single file or a folder of part files; a missing table is an error.
    Pass ``glob`` (for example ``"*.parquet"``) to read a landing folder that holds only this
    log, which may still be empty. Files are picked up in arrival (modification time) order.
    Existing files are checked against the declared schema before the stream starts.
    """
    declared = schemas.LOGS[name]
    path = folder if glob is not None else table_path(folder, name)
    options = {} if glob is None else {"pathGlobFilter": glob}
    try:
        probe = spark.read.options(**options).parquet(path)
    except AnalysisException:
        if glob is None:
            raise
        probe = None  # nothing has landed yet; the stream checks files as they arrive
    if probe is not None:
        missing = [c for c in declared.fieldNames() if c not in probe.columns]
        if missing:
            raise SchemaMismatch(f"{path}: missing columns {missing}")
        _check(probe.select(*declared.fieldNames()).schema, declared, path)
    reader = spark.readStream.schema(declared).options(**options)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A stream takes a pattern for a file as well as for a folder, but a plain path for a folder only.
    return reader.parquet(path if glob is not None else f"{path[:-1]}[{path[-1]}]")
