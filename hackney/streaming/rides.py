"""Streaming ride jobs: terminal hourly counts, busiest terminal, sliding cell counts and
popular places, plus the stateless tagging, validation and dedup streams.

The windowed jobs run in two chained queries that share a checkpoint folder:

1. the arrival stage (:mod:`hackney.streaming.arrival`) tags rows with their exact
   arrival watermark and commits them to ``<checkpoint>/stage``;
2. a native windowed aggregation reads the stage as a stream with
   ``withWatermark(event_time, 60 s)``, drops each (row, window) pair whose window had
   closed when the row arrived, counts in append mode and writes each closed window
   once to a parquet table (exactly-once file sink).

A row late for one sliding window still counts in its other windows.  Spark's own
watermark in step 2 never runs ahead of the arrival watermark, because it is fed by a
subset of the rows in arrival order, so it never drops a row the arrival stage kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hackney.functions.geo import DEFAULT_GRID, Grid, both_ends_in_box, own_cell
from hackney.functions.timefn import NEW_YORK, hour_of_day
from hackney.operators.joins import checked_broadcast
from hackney.operators.quality import with_grid_reason
from hackney.operators.zones import at_zones, with_cell
from hackney.sources.readers import read_zones, stream_ride_events
from hackney.sources.schemas import RIDE_EVENT_COLUMNS, RIDE_EVENT_SCHEMA
from hackney.streaming import fs
from hackney.streaming.arrival import (END_OF_INPUT, ArrivalTagger, arrivals_writer, close_stage, counted_window,
                                       read_stage_stream)
from hackney.streaming.runner import batch_writer, run_streams, table_writer

DELAY = "60 seconds"


def _stage(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/stage"


def stream_late_ride_events(spark: SparkSession, input_dir: str, checkpoint: str, late_table: str,
                            delay_seconds: int = 60, end_of_input: bool = True, max_files_per_trigger: int | None = None,
                            every: str | None = None) -> None:
    """The events whose event-time hour had already closed on arrival, written as they arrive."""
    rides = stream_ride_events(spark, input_dir, max_files_per_trigger)
    tagger = ArrivalTagger(None, checkpoint, delay_seconds, late_table)
    run_streams(lambda: arrivals_writer(rides, tagger, checkpoint), every=every)
    if end_of_input and every is None:
        tagger.finish(spark)


# --- windowed counts over the stage --------------------------------------------------


def terminal_window_counts(stage: DataFrame, zones: DataFrame, grid: Grid = DEFAULT_GRID, window: str = "1 hour",
                           delay: str = DELAY) -> DataFrame:
    """Streaming counts per (hourly window, terminal); keeps the ``window`` struct."""
    rows = stage.withWatermark("event_time", delay).withColumn("cell_id", own_cell(grid))
    lookup = checked_broadcast(zones.select(F.col("cell_id").alias("_zc"), F.col("terminal")))
    tagged = rows.join(lookup, F.col("cell_id") == F.col("_zc"), "left")
    usable = tagged.where((F.col("terminal").isNotNull() & F.col("event_time").isNotNull()) | F.col(END_OF_INPUT))
    windowed = usable.withColumn("window", F.window("event_time", window))
    windowed = windowed.where(counted_window(F.col("window.end")))
    return windowed.groupBy("window", "terminal").agg(F.count(F.lit(1)).alias("ride_count"))


def terminal_counts_output(counts: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    return counts.select(
        "terminal", F.col("window.end").alias("window_end"), hour_of_day(F.col("window.end"), tz).alias("hour_of_day"),
        "ride_count",
    )


def busiest_terminal_stream(counts: DataFrame, window: str = "1 hour", tz: str = NEW_YORK) -> DataFrame:
    """Top terminal per hour, chained after the counts (a second stateful aggregate)."""
    best = counts.groupBy(F.window("window", window).alias("hour")).agg(
        F.max(F.struct(F.col("ride_count").alias("v"), F.col("terminal").alias("l"))).alias("_best")
    )
    return best.select(
        F.col("hour.end").alias("window_end"), F.col("_best.l").alias("terminal"), F.col("_best.v").alias("ride_count"),
        hour_of_day(F.col("hour.end"), tz).alias("hour_of_day"),
    )


def cell_sliding_counts(stage: DataFrame, grid: Grid = DEFAULT_GRID, window: str = "15 minutes",
                        slide: str = "5 minutes", delay: str = DELAY) -> DataFrame:
    """Streaming counts per (sliding window, cell, direction) inside the service area."""
    rows = stage.withWatermark("event_time", delay)
    usable = rows.where(
        (both_ends_in_box(grid) & F.col("event_time").isNotNull() & F.col("is_start").isNotNull())
        | F.col(END_OF_INPUT)
    ).withColumn("cell_id", own_cell(grid))
    windowed = usable.withColumn("window", F.window("event_time", window, slide))
    windowed = windowed.where(counted_window(F.col("window.end")))
    # No filter on the grouping keys here: Catalyst would push it below the watermark and
    # drop the end-of-input marker.  The marker's own group lies in the far future and is
    # never emitted.
    return windowed.groupBy("window", "cell_id", "is_start").agg(F.count(F.lit(1)).alias("ride_count"))


def run_windowed_job(spark: SparkSession, name: str, input_dir: str, checkpoint: str, output: str,
                     build, delay_seconds: int = 60, end_of_input: bool = True,
                     max_files_per_trigger: int | None = None, every: str | None = None) -> None:
    """Tag arriving events, count them in windows with ``build``, and append closed windows to ``output``.

    With ``every``, the job looks for new files that often until it is stopped, and input never ends.
    """
    fs.mkdirs(spark, _stage(checkpoint))  # an empty stage is valid before any input arrives
    rides = stream_ride_events(spark, input_dir, max_files_per_trigger)
    tagger = ArrivalTagger(_stage(checkpoint), checkpoint, delay_seconds)

    def counts() -> DataStreamWriter:
        if end_of_input and every is None:
            tagger.finish(spark)
            close_stage(spark, _stage(checkpoint))
        stage = read_stage_stream(spark, _stage(checkpoint))
        return table_writer(build(stage, f"{delay_seconds} seconds"), output, f"{checkpoint.rstrip('/')}/{name}")

    run_streams(lambda: arrivals_writer(rides, tagger, checkpoint), counts, every=every)


def stream_terminal_hourly_counts(spark: SparkSession, input_dir: str, zones_path: str, checkpoint: str, output: str,
                                  grid: Grid = DEFAULT_GRID, tz: str = NEW_YORK, window: str = "1 hour", **kw) -> None:
    """Events per terminal and ``window``, each closed window appended once to ``output``."""
    zones = read_zones(spark, zones_path)
    run_windowed_job(spark, "terminal_counts", input_dir, checkpoint, output,
                     lambda st, delay: terminal_counts_output(terminal_window_counts(st, zones, grid, window, delay), tz), **kw)


def stream_busiest_terminal(spark: SparkSession, input_dir: str, zones_path: str, checkpoint: str, output: str,
                            grid: Grid = DEFAULT_GRID, tz: str = NEW_YORK, window: str = "1 hour", **kw) -> None:
    """Busiest terminal of each closed ``window``, appended once to ``output``."""
    zones = read_zones(spark, zones_path)
    run_windowed_job(spark, "busiest_terminal", input_dir, checkpoint, output,
                     lambda st, delay: busiest_terminal_stream(terminal_window_counts(st, zones, grid, window, delay), window, tz), **kw)


def stream_cell_window_counts(spark: SparkSession, input_dir: str, checkpoint: str, output: str,
                              grid: Grid = DEFAULT_GRID, window: str = "15 minutes", slide: str = "5 minutes", **kw) -> None:
    """Sliding-window counts per cell and direction, each closed window appended once."""
    def build(st, delay):
        c = cell_sliding_counts(st, grid, window, slide, delay)
        return c.select("cell_id", "is_start", F.col("window.end").alias("window_end"), "ride_count")

    run_windowed_job(spark, "cell_window_counts", input_dir, checkpoint, output, build, **kw)


def stream_popular_places(spark: SparkSession, input_dir: str, checkpoint: str, output: str,
                          grid: Grid = DEFAULT_GRID, threshold: int = 20, window: str = "15 minutes",
                          slide: str = "5 minutes", **kw) -> None:
    """Popular places: closed sliding windows whose count reaches the threshold."""
    def build(st, delay):
        c = cell_sliding_counts(st, grid, window, slide, delay).where(F.col("ride_count") >= threshold)
        return c.select(
            "cell_id", grid.center_lon("cell_id").alias("lon"), grid.center_lat("cell_id").alias("lat"),
            F.col("window.end").alias("window_end"), "is_start", "ride_count",
        )

    run_windowed_job(spark, "popular_places", input_dir, checkpoint, output, build, **kw)


# --- stateless streams ---------------------------------------------------------------


def stream_terminal_events(spark: SparkSession, input_dir: str, zones_path: str, checkpoint: str, output: str,
                           grid: Grid = DEFAULT_GRID, max_files_per_trigger: int | None = None, every: str | None = None) -> None:
    """Tag arriving events with their terminal and append the terminal events."""
    rides = stream_ride_events(spark, input_dir, max_files_per_trigger)
    zones = read_zones(spark, zones_path)
    cells = with_cell(rides, grid).select("ride_id", "is_start", "event_time", "cell_id")
    tagged = at_zones(cells.where(F.col("cell_id").isNotNull()), zones)
    run_streams(lambda: table_writer(tagged.select("ride_id", "is_start", "event_time", "cell_id", "terminal"),
                                     output, f"{checkpoint.rstrip('/')}/terminal_events"), every=every)


def stream_ride_event_validation(spark: SparkSession, input_dir: str, checkpoint: str, quarantine: str, clean: str,
                                 grid: Grid = DEFAULT_GRID, max_files_per_trigger: int | None = None, every: str | None = None) -> None:
    """Route arriving events: failing rows with a reason to ``quarantine``, the rest to ``clean``."""
    from hackney.streaming.routing import RouteBatches

    rides = stream_ride_events(spark, input_dir, max_files_per_trigger)
    writer = RouteBatches(
        lambda b: with_grid_reason(b, grid),
        {
            quarantine: lambda c: c.where(F.col("reason").isNotNull()),
            clean: lambda c: c.where(F.col("reason").isNull()).select(*RIDE_EVENT_COLUMNS),
        },
    )
    run_streams(lambda: batch_writer(rides, writer, f"{checkpoint.rstrip('/')}/validation"), every=every)


# --- de-duplication of repeated deliveries ----------------------------------------------


class FirstArrivals:
    """``foreachBatch`` writer of the update-mode aggregation over staged events.

    A key (event identity) whose first stage batch is newer than every stage batch
    covered before is new: its first arrival is appended, exactly once.  Later deliveries
    only touch its state.
    """

    def __init__(self, table: str, covered_table: str, identity: list[str]):
        from hackney.streaming.keyed import CoveredStageBatches

        self.table = table
        self.covered = CoveredStageBatches(covered_table)
        self.identity = identity

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        from hackney.streaming.commit import commit_batch

        spark = changed.sparkSession
        done = self.covered.before(spark, batch_id)
        changed = changed.persist()
        try:
            fresh = changed.where(F.col("first_batch") > done).select(*self.identity, "ingest_time")
            commit_batch(fresh, self.table, batch_id)
            newest = changed.agg(F.max("last_batch")).first()[0]
            self.covered.record(spark, batch_id, max(done, -1 if newest is None else int(newest)))
        finally:
            changed.unpersist()


def stream_ride_event_dedup(spark: SparkSession, input_dir: str, checkpoint: str, table: str,
                            max_files_per_trigger: int | None = None, every: str | None = None) -> None:
    """Keep the first arrival of every ride event in ``table``; later copies are dropped.

    Copies within a micro-batch collapse to their first arrival in the stage; across
    micro-batches the state store remembers every event identity (nulls compare equal).
    """
    from hackney.operators.quality import deduplicate
    from hackney.sources.schemas import RIDE_EVENT_IDENTITY
    from hackney.streaming.keyed import read_stage, stage_writer

    rides = stream_ride_events(spark, input_dir, max_files_per_trigger)
    writer = FirstArrivals(table, f"{checkpoint.rstrip('/')}/_covered", RIDE_EVENT_IDENTITY)

    def first_arrivals() -> DataStreamWriter:
        keyed = read_stage(spark, checkpoint, RIDE_EVENT_SCHEMA).groupBy(*RIDE_EVENT_IDENTITY).agg(
            F.min("ingest_time").alias("ingest_time"), F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"))
        return batch_writer(keyed, writer, f"{checkpoint.rstrip('/')}/first_arrivals", "update")

    run_streams(lambda: stage_writer(rides, checkpoint, lambda b: deduplicate(b, RIDE_EVENT_IDENTITY).drop("copies")),
                first_arrivals, every=every)
