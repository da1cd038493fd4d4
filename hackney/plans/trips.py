"""Rides as trips: start and end events matched, and ride times estimated at pickup.

A trip is one aggregate over the events of a ride, so repeated deliveries and the order of
rows do not matter, and rides without a start or an end are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.geo import DEFAULT_GRID, Grid
from hackney.operators.joins import checked_broadcast
from hackney.session import scratch_path
from hackney.sources.readers import read_ride_events, table_path

LONGEST_S = 4 * 3600
# Ride times are learned per pair of squares with these widths in degrees, finest first.
SQUARES = (0.02, 0.05, 0.1)


def match_trips(rides: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """One row per ride: times, duration in seconds, and the cells of pickup and drop-off."""
    def first(flag: Column, lon: str, lat: str) -> Column:
        cell = grid.cell(lon, lat)
        return F.min(F.when(flag, F.struct(F.col("event_time").alias("at"), cell.isNull().alias("none"), cell.alias("cell"))))

    trips = rides.where("event_time IS NOT NULL AND is_start IS NOT NULL").groupBy("ride_id").agg(
        first(F.col("is_start"), "start_lon", "start_lat").alias("s"), first(~F.col("is_start"), "end_lon", "end_lat").alias("e"))
    return trips.select(
        "ride_id", F.col("s.at").alias("start_time"), F.col("e.at").alias("end_time"),
        ((F.unix_micros("e.at") - F.unix_micros("s.at")) / F.lit(1e6)).alias("duration_s"),
        F.col("s.cell").alias("pickup_cell_id"), F.col("e.cell").alias("dropoff_cell_id"))


def ride_trips(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Every ride as one trip, incomplete rides included."""
    return match_trips(read_ride_events(spark, table_path(tables, "ride_events")), grid)


def _square(lon: str, lat: str, width: float) -> Column:
    """The square a point lies in; one name for all points that are missing or at (0, 0)."""
    known = (F.col(lon) != 0) & (F.col(lat) != 0)
    name = F.concat_ws(",", *[F.floor(F.col(c) / width).cast("string") for c in (lon, lat)])
    return F.when(known, name).otherwise("-")


def _pickups(rides: DataFrame) -> DataFrame:
    """``ride_id, start_time, parts`` per started ride, from its start events alone.

    ``parts`` has the ride's pair of squares at every width, finest first, and a last one that all rides share.
    """
    trip = [F.concat_ws(" ", _square("start_lon", "start_lat", w), _square("end_lon", "end_lat", w)) for w in SQUARES]
    starts = rides.where("event_time IS NOT NULL AND is_start").select("ride_id", "event_time", F.array(*trip, F.lit("")).alias("parts"))
    return starts.groupBy("ride_id").agg(F.min("event_time").alias("start_time"), F.min("parts").alias("parts"))


def learn_ride_times(rides: DataFrame, before: str, least: int = 20) -> DataFrame:
    """``(level, part, typical_s)``: the median ride time per pair of squares.

    Learns from rides that ended before the time ``before`` and took up to four hours.  A pair needs
    ``least`` rides, but the median of all rides is always there if any ride was learned from.
    """
    until = F.to_timestamp(F.lit(before))
    ends = rides.where("event_time IS NOT NULL AND NOT is_start").groupBy("ride_id").agg(F.min("event_time").alias("end_time"))
    took = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1e6)
    ended = _pickups(rides).join(ends.where(F.col("end_time") < until), "ride_id").withColumn("s", took).where(F.col("s").between(1, LONGEST_S))
    return ended.select("s", F.posexplode("parts").alias("level", "part")).groupBy("level", "part").agg(
        F.percentile_approx("s", 0.5, 10_000).alias("typical_s"), F.count(F.lit(1)).alias("n")).where(
        (F.col("n") >= least) | (F.col("level") == len(SQUARES))).drop("n")


def estimate_ride_times(rides: DataFrame, model: DataFrame, since: str, default_s: float = 900.0) -> DataFrame:
    """``ride_id, start_time, predicted_s`` per ride that started at or after ``since``.

    The finest pair of squares the model knows decides; without any, ``default_s`` does.
    """
    found = _pickups(rides).where(F.col("start_time") >= F.to_timestamp(F.lit(since)))
    best = []
    for level in range(len(SQUARES) + 1):
        known = model.where(F.col("level") == level).select(F.col("part").alias(f"p{level}"), F.col("typical_s").alias(f"s{level}"))
        found = found.join(checked_broadcast(known), F.get("parts", F.lit(level)) == F.col(f"p{level}"), "left")
        best.append(f"s{level}")
    return found.select("ride_id", "start_time", F.coalesce(*best, F.lit(default_s)).alias("predicted_s"))


def ride_time_estimates(spark: SparkSession, tables: str, cutoff: str = "2026-11-01 00:00:00+00:00",
                        model_table: str | None = None) -> DataFrame:
    """Estimated time of every ride that starts at or after ``cutoff``, learned from rides that ended before.

    The learned times are saved as ``model_table`` (by default a new one in the shared folder), for use at pickup.
    """
    rides = read_ride_events(spark, table_path(tables, "ride_events"))
    target = model_table or scratch_path(spark, "ride_times")
    learn_ride_times(rides, cutoff).write.parquet(target)
    return estimate_ride_times(rides, spark.read.parquet(target), cutoff)
