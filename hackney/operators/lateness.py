"""Arrival-order watermarks for data that arrives out of event-time order.

Rows arrive in ``ingest_time`` order; rows with equal ingest time arrive together.  The
watermark seen by a row is the largest event time among rows that arrived strictly
earlier, minus the allowed delay (null for the first arrivals).  A row is late for a
window whose end is at or before its watermark.

The running maximum is computed without moving rows to one task:

1. rows collapse to one row per distinct arrival instant (a partial aggregate);
2. a two-level exclusive prefix maximum runs over instants within a day and over days -
   each window partition is bounded by the clock (at most 86,400 whole-second instants
   a day, one row per day), never by the data volume;
3. the per-instant watermark joins back to the rows that need it on the arrival instant;
   adaptive execution broadcasts the instant table when it is measured small and
   otherwise splits skewed arrival instants.

Whether a row is late needs no watermark of its own: watermarks never fall, so every window
has one closing instant, and the rows that arrive from then on are late for it.  That table
has a row per window, so :func:`with_lateness` sends it to the rows instead of moving them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hackney.operators.joins import checked_broadcast

DAY_US = 86_400_000_000


def instant_watermarks(rows: DataFrame, event_col: str = "event_time", arrival_col: str = "ingest_time",
                       delay_seconds: int = 60) -> DataFrame:
    """One row per arrival instant: ``arrival_col`` and its ``watermark`` (may be null)."""
    per_instant = rows.groupBy(arrival_col).agg(F.max(event_col).alias("_m"))
    per_instant = per_instant.withColumn("_day", F.floor(F.unix_micros(F.col(arrival_col)) / DAY_US))

    # Level 1: earlier instants of the same day.
    w_in_day = Window.partitionBy("_day").orderBy(arrival_col).rowsBetween(Window.unboundedPreceding, -1)
    per_instant = per_instant.withColumn("_p_instant", F.max("_m").over(w_in_day))

    # Level 2: earlier days (one row per day of the arrival span).
    days = per_instant.groupBy("_day").agg(F.max("_m").alias("_dm"))
    w_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_p_day", F.max("_dm").over(w_days)).select("_day", "_p_day")

    out = per_instant.join(days, "_day", "left").select(
        arrival_col,
        (F.greatest("_p_instant", "_p_day") - F.make_interval(secs=F.lit(delay_seconds))).alias("watermark"),
    )
    return out


def with_arrival_watermark(rows: DataFrame, event_col: str = "event_time", arrival_col: str = "ingest_time",
                           delay_seconds: int = 60) -> DataFrame:
    """``rows`` plus the ``watermark`` each row saw when it arrived."""
    marks = instant_watermarks(rows, event_col, arrival_col, delay_seconds)
    return rows.join(marks, arrival_col, "left").select(*rows.columns, "watermark")


def with_lateness(rows: DataFrame, marks: DataFrame, window: str = "1 hour", event_col: str = "event_time",
                  arrival_col: str = "ingest_time") -> DataFrame:
    """``rows`` with an event time, plus ``window_end`` and whether the row was ``late`` for that window.

    ``marks`` are the :func:`instant_watermarks` of all rows that arrived.
    """
    # the watermark of an instant closes all windows up to the last boundary it has passed
    passed = marks.where("watermark IS NOT NULL").groupBy(F.window("watermark", window).start.alias("_end")).agg(
        F.min(arrival_col).alias("_closed"))
    rows = rows.where(F.col(event_col).isNotNull()).withColumn("window_end", F.window(event_col, window).end)
    ends = rows.select(F.col("window_end").alias("_end")).distinct().withColumn("_closed", F.lit(None).cast("timestamp"))
    # one row per window of the clock, so a single ordered pass is small at any volume
    later = Window.orderBy(F.col("_end").desc()).rowsBetween(Window.unboundedPreceding, 0)
    closing = passed.unionByName(ends).groupBy("_end").agg(F.min("_closed").alias("_closed")).withColumn("_closed", F.min("_closed").over(later))
    joined = rows.join(checked_broadcast(closing), F.col("window_end") == F.col("_end"), "left")
    return joined.withColumn("late", F.coalesce(F.col(arrival_col) >= F.col("_closed"), F.lit(False))).drop("_end", "_closed")
