"""Ingest and data-quality jobs for ride data.

* parsing delivered ride CSV files into typed events, with a quarantine of bad lines;
* validation of received events against the grid, with the first failed check;
* collapsing repeated deliveries, the daily quality report, the side output of late
  events and the hourly arrival-delay profile;
* the gzip CSV export by day, read back with the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hackney.functions.geo import DEFAULT_GRID, Grid
from hackney.operators import quality as q
from hackney.session import scratch_path
from hackney.sources.csv_export import read_ride_events_csv, write_ride_events_csv
from hackney.sources.readers import read_ride_events, read_ride_lines, table_path
from hackney.sources.ride_csv import classify_lines, rejected_lines, valid_rides
from hackney.sources.schemas import RIDE_EVENT_COLUMNS, RIDE_EVENT_IDENTITY


def _rides_of(spark: SparkSession, tables: str) -> DataFrame:
    return read_ride_events(spark, table_path(tables, "ride_events"))


def ride_file_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Typed ride events from the valid lines of delivered files, with their origin."""
    return valid_rides(classify_lines(read_ride_lines(spark, table_path(tables, "ride_lines"))))


def ride_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of delivered files that fail validation, with the reason."""
    return rejected_lines(classify_lines(read_ride_lines(spark, table_path(tables, "ride_lines"))))


def ride_event_validation(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Quarantine: events that cannot be placed on the grid, with the first failed check."""
    return q.quarantined(_rides_of(spark, tables), grid)


def ride_event_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One row per ride event: first arrival and the number of copies received."""
    return q.deduplicate(_rides_of(spark, tables)).select(*RIDE_EVENT_IDENTITY, "ingest_time", "copies")


def ride_event_quality(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID, delay_seconds: int = 60) -> DataFrame:
    """Daily data-quality report on received ride events."""
    return q.quality_report(_rides_of(spark, tables), grid, delay_seconds)


def late_ride_events(spark: SparkSession, tables: str, window: str = "1 hour", delay_seconds: int = 60) -> DataFrame:
    """Events that arrive after their event-time hour closed under the lateness bound."""
    return q.late_events(_rides_of(spark, tables), window, delay_seconds)


def arrival_delay_profile(spark: SparkSession, tables: str, window: str = "1 hour", bound_seconds: int = 60) -> DataFrame:
    """Hourly profile (by arrival time) of how late events arrive after they happen."""
    return q.arrival_delay_profile(_rides_of(spark, tables), window, bound_seconds)


def ride_events_csv_export(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Export ride events as gzip CSV by day and return the files read back.

    ``out`` defaults to a fresh folder under the session's shared checkpoint folder.
    """
    target = out or scratch_path(spark, "ride_events_csv")
    write_ride_events_csv(_rides_of(spark, tables), target)
    return read_ride_events_csv(spark, target).select(*RIDE_EVENT_COLUMNS)
