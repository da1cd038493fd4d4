"""Continuous ingest of delivered ride CSV files.

Files are read line by line as they arrive; every file arrives whole within one
micro-batch, where its lines are numbered split by split
(:func:`hackney.sources.ride_csv.number_lines`), validated by the rules of
:mod:`hackney.sources.ride_csv`, and each micro-batch is committed exactly once to two
tables: valid rides to the ride-event table, invalid records to the
quarantine.  Progress lives in the checkpoint folder, so a stopped job resumes with the
next unread file and no line is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from hackney.sources.ride_csv import (
    classify_lines,
    number_lines_of_batch,
    rejected_lines,
    stream_ride_files,
    valid_rides,
)
from hackney.streaming.routing import RouteBatches
from hackney.streaming.runner import batch_writer, run_streams


def ride_stream_ingest(spark: SparkSession, input_dir: str, checkpoint: str, rides_table: str, quarantine: str,
                       max_files_per_trigger: int | None = None, every: str | None = None) -> None:
    """Write the valid rides of arriving files to ``rides_table`` and the other records to ``quarantine``."""
    lines = stream_ride_files(spark, input_dir, max_files_per_trigger)
    writer = RouteBatches(lambda b: classify_lines(number_lines_of_batch(b)),
                          {rides_table: valid_rides, quarantine: rejected_lines})
    run_streams(lambda: batch_writer(lines, writer, f"{checkpoint.rstrip('/')}/ingest"), every=every)
