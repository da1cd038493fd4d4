"""Batch and stream readers with declared schemas.

A table location is either a parquet file or a folder of parquet files.  Stream readers
need a folder; ``max_files_per_trigger`` bounds how much one micro-batch takes, so that a long
backlog is worked off in steps (``FILES_PER_TRIGGER`` files unless a job is given another number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hackney.sources.schemas import (
    LINE_FEED_SCHEMA,
    RIDE_EVENT_SCHEMA,
    RIDE_LINE_SCHEMA,
    ZONE_SCHEMA,
)

FILES_PER_TRIGGER = 1000


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_ride_events(spark: SparkSession, path: str) -> DataFrame:
    """Ride events (one row per received start or end event)."""
    return read_parquet(spark, path, RIDE_EVENT_SCHEMA)


def read_ride_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw ride CSV lines with their file name and 1-based line number."""
    return read_parquet(spark, path, RIDE_LINE_SCHEMA)


def read_line_feed(spark: SparkSession, path: str) -> DataFrame:
    """Free-text lines received on text channels."""
    return read_parquet(spark, path, LINE_FEED_SCHEMA)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Named zones (airport terminals) and the grid cell of each."""
    return read_parquet(spark, path, ZONE_SCHEMA)


def stream_parquet(spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of parquet files read as a stream, oldest files first."""
    limit = int(max_files_per_trigger or FILES_PER_TRIGGER)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", limit).parquet(folder)


def stream_ride_events(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_parquet(spark, folder, RIDE_EVENT_SCHEMA, max_files_per_trigger)


def stream_line_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_parquet(spark, folder, LINE_FEED_SCHEMA, max_files_per_trigger)
