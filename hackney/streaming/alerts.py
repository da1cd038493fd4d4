"""Alerts on rides that do not end in time.

A ride is overdue when the watermark, the newest event time less the allowed delay, passes its start
by the time limit before an end event has arrived.  Two chained queries share a checkpoint folder:
the arrival stage (:mod:`hackney.streaming.arrival`) gives every event the watermark it saw, and a
native aggregation remembers the first start and the first end of every ride.  An event can't raise an
alert by itself, since time passes for rides that send nothing, so rides that are under way stand in a
small table which every micro-batch holds against the new watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hackney.sources.readers import stream_ride_events
from hackney.streaming import fs
from hackney.streaming.arrival import ArrivalTagger, arrivals_writer, read_stage_stream
from hackney.streaming.commit import commit_batch
from hackney.streaming.runner import batch_writer, run_streams
from hackney.streaming.upsert import UpsertTable

COLUMNS = ("ride_id", "is_start", "event_time", "taxi_id", "ingest_time")


def first_start_and_end(events: DataFrame) -> DataFrame:
    """Per ride its first start that has a time, its first end, and its newest event and arrival."""
    start = F.struct("ingest_time", "event_time", "taxi_id")
    return events.groupBy("ride_id").agg(
        F.min(F.when(F.col("is_start") & F.col("event_time").isNotNull(), start)).alias("start"),
        F.min(F.when(~F.col("is_start"), F.struct("ingest_time", "arrival_watermark"))).alias("end"),
        F.max("event_time").alias("newest"), F.max("ingest_time").alias("arrived"))


class OverdueRides:
    """``foreachBatch`` writer: appends newly overdue rides to ``alerts``, once each.

    ``under_way`` holds the rides that may still become overdue, and in a row without a ride the newest
    event time and arrival so far.
    """

    def __init__(self, alerts: str, under_way: str, limit_seconds: int, delay_seconds: int):
        self.alerts = alerts
        self.under_way = UpsertTable(under_way)
        self.limit = F.make_interval(secs=F.lit(limit_seconds))
        self.delay_us = delay_seconds * 1_000_000

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        if self.under_way.has(spark, batch_id):
            return
        # dealt anew, as Spark can't cache a stream's aggregate in the order that it comes in
        changed = changed.repartition("ride_id").persist()
        try:
            before = self.under_way.current(spark)
            mark = before.where("ride_id IS NULL").select(F.unix_micros("start_time"), F.unix_micros("arrived")).first() if before is not None else (None, None)
            now = changed.agg(F.max(F.unix_micros("newest")), F.max(F.unix_micros("arrived"))).first()
            newest, arrived = (max((t for t in pair if t is not None), default=None) for pair in zip(mark, now))
            time = lambda us: F.timestamp_micros(F.lit(us).cast("long"))
            passed = lambda us: F.coalesce(F.col("deadline") <= time(None if us is None else us - self.delay_us), F.lit(False))

            rides = changed.where("start IS NOT NULL").withColumn("deadline", F.col("start.event_time") + self.limit)
            ended = F.col("end").isNotNull() & ((F.col("end.ingest_time") <= F.col("start.ingest_time")) | F.col("end.arrival_watermark").isNull()
                                                | (F.col("end.arrival_watermark") < F.col("deadline")))
            # a ride that had started and was overdue before this batch has had its alert
            known = F.coalesce(F.col("start.ingest_time") <= time(mark[1]), F.lit(False)) & passed(mark[0])
            waiting = rides.where(~ended & ~known).select("ride_id", F.col("start.event_time").alias("start_time"), F.col("start.taxi_id").alias("taxi_id"),
                                                          F.col("start.ingest_time").alias("arrived"), "deadline")
            if before is not None:
                waiting = waiting.unionByName(before.where("ride_id IS NOT NULL").join(changed.select("ride_id"), "ride_id", "left_anti"))
            commit_batch(waiting.where(passed(newest)).select("ride_id", "start_time", "taxi_id"), self.alerts, batch_id)
            so_far = spark.range(1).select(F.lit(None).cast("long").alias("ride_id"), time(newest).alias("start_time"), F.lit(None).cast("long").alias("taxi_id"),
                                           time(arrived).alias("arrived"), F.lit(None).cast("timestamp").alias("deadline"))
            self.under_way.publish(waiting.where(~passed(newest)).unionByName(so_far), batch_id)
        finally:
            changed.unpersist()


def stream_long_ride_alerts(spark: SparkSession, input_dir: str, checkpoint: str, alerts: str, limit_seconds: int = 7200,
                            delay_seconds: int = 60, end_of_input: bool = True, max_files_per_trigger: int | None = None,
                            every: str | None = None) -> None:
    """Append ``ride_id, start_time, taxi_id`` to ``alerts`` for rides without an end ``limit_seconds`` after their start.

    An alert stays, also if the end arrives later.  The state has a row for every ride, as a start may be
    delivered again at any time.
    """
    stage = f"{checkpoint.rstrip('/')}/stage"
    fs.mkdirs(spark, stage)
    rides = stream_ride_events(spark, input_dir, max_files_per_trigger)
    tagger = ArrivalTagger(stage, checkpoint, delay_seconds, columns=COLUMNS, undated=True)
    overdue = OverdueRides(alerts, f"{checkpoint.rstrip('/')}/_under_way", limit_seconds, delay_seconds)

    def alerting() -> DataStreamWriter:
        if end_of_input and every is None:
            tagger.finish(spark)
        return batch_writer(first_start_and_end(read_stage_stream(spark, stage, COLUMNS)), overdue, f"{checkpoint.rstrip('/')}/alerts", "update")

    run_streams(lambda: arrivals_writer(rides, tagger, checkpoint), alerting, every=every)
