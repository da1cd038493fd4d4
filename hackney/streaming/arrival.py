"""Arrival stage: tag each arriving ride event with the watermark it saw on arrival.

The stage can also write a side output of the rows that arrived after their event-time
hour had closed.

The watermark seen by a row is the largest event time among rows that arrived strictly
earlier, minus the allowed delay.  Spark's own streaming watermark advances only
between micro-batches, so on its own it would count rows that arrived after their
window had closed within the same batch.  This stage makes lateness exact whatever
the batch size:

* inside a micro-batch, the running maximum over arrival instants comes from
  :func:`hackney.operators.lateness.instant_watermarks` (distributed, clock-bounded);
* across micro-batches, each batch's largest event time is kept in a small state table
  (one row per batch) in the checkpoint folder;
* rows of the newest arrival instant wait for the next micro-batch, as more rows of that
  instant may still come and all of them arrive together.  They are one instant's rows at
  most, and go on when a later row arrives or input ends;
* the tagged batch is committed exactly once to a stage table that the counting
  queries read as a stream.

When input ends, :func:`close_stage` appends an end-of-input marker row whose event
time lies far in the future, so the counting queries close and emit every window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from hackney.operators.lateness import instant_watermarks
from hackney.sources.schemas import RIDE_EVENT_SCHEMA
from hackney.streaming import fs
from hackney.streaming.commit import batch_dir, commit_batch
from hackney.streaming.runner import batch_writer

END_OF_INPUT = "end_of_input"
FAR_FUTURE = "9000-01-01 00:00:00"

# What the counts read of an event, and what else the late rows report.
COUNTED_COLUMNS = ("is_start", "event_time", "start_lon", "start_lat", "end_lon", "end_lat")
LATE_COLUMNS = ("ride_id", "is_start", "event_time", "ingest_time")
STATE_SCHEMA = "max_event_us long, batch long"


def stage_schema(columns: tuple[str, ...] = COUNTED_COLUMNS) -> T.StructType:
    """Columns of the stage: those of the event, its watermark, and whether the row ends the input."""
    return T.StructType([RIDE_EVENT_SCHEMA[c] for c in columns] + [
        T.StructField("arrival_watermark", T.TimestampType()), T.StructField(END_OF_INPUT, T.BooleanType())])


STAGE_SCHEMA = stage_schema()


class ArrivalTagger:
    """``foreachBatch`` function that tags rows with their arrival watermark.

    Tagged rows go to ``stage_table``, rows that arrived after their ``late_window`` closed
    to ``late_table``; either may be None.  ``checkpoint`` keeps the largest event time of
    every batch, as epoch microseconds, and the rows that wait for the next batch.  Staged rows
    have the event's ``columns``, and no row without an event time unless ``undated``.
    """

    def __init__(self, stage_table: str | None, checkpoint: str, delay_seconds: int = 60, late_table: str | None = None,
                 late_window: str = "1 hour", columns: tuple[str, ...] = COUNTED_COLUMNS, undated: bool = False):
        self.stage_table = stage_table
        self.late_table = late_table
        self.late_window = late_window
        self.staged_columns = stage_schema(columns).fieldNames()
        self.undated = undated
        self.waiting_schema = T.StructType([RIDE_EVENT_SCHEMA[c] for c in dict.fromkeys([*LATE_COLUMNS, *columns])])
        self.state_table = f"{checkpoint.rstrip('/')}/_arrival_max"
        self.waiting_table = f"{checkpoint.rstrip('/')}/_waiting"
        self.delay_seconds = delay_seconds
        self._outputs = [t for t in (late_table, stage_table, self.state_table) if t]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A replayed batch (after a failure) completes whatever it had not committed yet.
        if all(fs.exists(spark, batch_dir(t, batch_id)) for t in [*self._outputs, self.waiting_table]):
            return
        arrived = batch.select(*self.waiting_schema.fieldNames())
        waited = self._waiting(spark, batch_id - 1)
        if waited is not None:
            arrived = arrived.unionByName(waited)
        arrived = arrived.persist()
        try:
            newest = arrived.agg(F.max(F.unix_micros("ingest_time"))).first()[0]
            waits = F.unix_micros("ingest_time").eqNullSafe(F.lit(newest)) if newest is not None else F.lit(False)
            commit_batch(arrived.where(waits), self.waiting_table, batch_id)
            self._release(arrived.where(~waits), batch_id)
        finally:
            arrived.unpersist()

    def finish(self, spark: SparkSession) -> None:
        """Input has ended: the waiting rows go on.  Calling this twice is harmless."""
        done = [n for n in fs.list_names(spark, self.waiting_table) if n.startswith("batch=")]
        if done:
            self._release_waiting(spark, int(max(done).split("=", 1)[1]))

    def _waiting(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Rows that batch ``batch_id`` left waiting, unless the end of an earlier input released them."""
        if not fs.exists(spark, batch_dir(self.waiting_table, batch_id)):
            return None
        if any(fs.exists(spark, batch_dir(t, -1 - batch_id)) for t in self._outputs):
            self._release_waiting(spark, batch_id)
            return None
        return spark.read.schema(self.waiting_schema).parquet(batch_dir(self.waiting_table, batch_id))

    def _release_waiting(self, spark: SparkSession, batch_id: int) -> None:
        # negative ids are never those of a micro-batch
        self._release(spark.read.schema(self.waiting_schema).parquet(batch_dir(self.waiting_table, batch_id)), -1 - batch_id)

    def _release(self, rows: DataFrame, batch_id: int) -> None:
        """Tag ``rows``, which complete their arrival instants, and commit them as one batch."""
        spark = rows.sparkSession
        carried = None
        if any(n.startswith("batch=") for n in fs.list_names(spark, self.state_table)):
            carried = spark.read.schema(STATE_SCHEMA).parquet(self.state_table).where(F.col("batch") != batch_id).agg(
                F.max("max_event_us")).first()[0]
        mark = F.timestamp_micros(F.lit(carried).cast("long") - self.delay_seconds * 1_000_000)
        marks = instant_watermarks(rows, delay_seconds=self.delay_seconds)
        tagged = rows.join(marks, "ingest_time", "left").withColumn("arrival_watermark", F.greatest("watermark", mark))
        if self.late_table:
            late = tagged.where(F.window("event_time", self.late_window).end <= F.col("arrival_watermark"))
            commit_batch(late.select(*LATE_COLUMNS, F.col("arrival_watermark").alias("watermark")),
                         self.late_table, batch_id)
        if self.stage_table:
            staged = tagged.where(F.lit(self.undated) | F.col("event_time").isNotNull()).withColumn(END_OF_INPUT, F.lit(False))
            commit_batch(staged.select(*self.staged_columns), self.stage_table, batch_id)
        commit_batch(rows.agg(F.max(F.unix_micros("event_time")).alias("max_event_us")), self.state_table, batch_id)


def arrivals_writer(rides: DataFrame, tagger: ArrivalTagger, checkpoint: str) -> DataStreamWriter:
    """The query that tags ride events as they arrive."""
    return batch_writer(rides, tagger, f"{checkpoint.rstrip('/')}/arrival")


def close_stage(spark: SparkSession, stage_table: str) -> None:
    """Append the end-of-input marker batch, which lets every open window close.

    The marker is the batch after the last committed one; calling this twice is harmless.
    """
    names = [n for n in fs.list_names(spark, stage_table) if n.startswith("batch=")]
    next_id = (max(int(n.split("=", 1)[1]) for n in names) + 1) if names else 0
    if names and spark.read.schema(STAGE_SCHEMA).parquet(stage_table).where(F.col(END_OF_INPUT)).limit(1).count():
        return
    marker = spark.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in STAGE_SCHEMA.fields if f.name in COUNTED_COLUMNS and f.name != "event_time"],
        F.to_timestamp(F.lit(FAR_FUTURE)).alias("event_time"),
        F.lit(None).cast("timestamp").alias("arrival_watermark"),
        F.lit(True).alias(END_OF_INPUT),
    ).select(*STAGE_SCHEMA.fieldNames())
    commit_batch(marker, stage_table, next_id)


def read_stage_stream(spark: SparkSession, stage_table: str, columns: tuple[str, ...] = COUNTED_COLUMNS) -> DataFrame:
    """The stage table as a stream (no rate limit: a committed batch is never split)."""
    # the folders' own column is declared too, as a stream may start before there is any folder
    return spark.readStream.schema(stage_schema(columns).add("batch", T.LongType())).parquet(stage_table)


def counted_window(window_end_col, marker_col: str = END_OF_INPUT, watermark_col: str = "arrival_watermark"):
    """Predicate for a (row, window) pair: the window was still open when the row arrived."""
    wm = F.col(watermark_col)
    return wm.isNull() | (window_end_col > wm) | F.col(marker_col)
