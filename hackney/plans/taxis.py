"""Taxi supply: shifts, taxis under way at the airport, ride times from there, and sites for stands."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.functions.geo import DEFAULT_GRID, Grid
from hackney.functions.timefn import HOUR_US, NEW_YORK, hour_of_day, local_date
from hackney.operators.joins import checked_broadcast
from hackney.plans.trips import LONGEST_S, match_trips
from hackney.session import scratch_path
from hackney.sources.readers import read_ride_events, read_zones, table_path

UNKNOWN_TAXI = 2013000000
# A degree of longitude is this much shorter than one of latitude in the city.
LON_SCALE = 0.7576


def taxi_shifts(spark: SparkSession, tables: str, break_seconds: int = 4 * 3600, unknown_taxi: int = UNKNOWN_TAXI) -> DataFrame:
    """``taxi_id, shift_start, shift_end, rides, drivers``: each taxi's events between breaks.

    A shift ends where the next event follows after ``break_seconds`` or more.  The events of a taxi are put in
    order in one task.  No taxi has many, once the placeholder that stands for all unknown ones is left out.
    """
    events = read_ride_events(spark, table_path(tables, "ride_events")).where(
        F.col("event_time").isNotNull() & (F.col("taxi_id") != unknown_taxi)).select("taxi_id", "event_time", "ride_id", "driver_id").distinct()
    by_time = Window.partitionBy("taxi_id").orderBy("event_time")
    gap = F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(by_time))
    first = F.when(F.coalesce(gap >= break_seconds * 1_000_000, F.lit(True)), F.col("event_time"))
    shifts = events.withColumn("first", first).withColumn("shift_start", F.max("first").over(by_time))
    return shifts.groupBy("taxi_id", "shift_start").agg(
        F.max("event_time").alias("shift_end"), F.countDistinct("ride_id").alias("rides"), F.countDistinct("driver_id").alias("drivers"))


def _timed_trips(spark: SparkSession, tables: str, grid: Grid, longest_s: int) -> DataFrame:
    trips = match_trips(read_ride_events(spark, table_path(tables, "ride_events")), grid)
    return trips.where((F.col("duration_s") > 0) & (F.col("duration_s") <= longest_s))


def terminal_taxis_underway(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID, tz: str = NEW_YORK,
                            longest_s: int = LONGEST_S) -> DataFrame:
    """``terminal, window_end, hour_of_day, peak_taxis, peak_time``: most taxis a terminal keeps busy at once, per hour.

    A trip belongs to the terminals at its two ends, from its start until just before its end.  It is cut at
    full hours, so every hour adds up its own starts and ends and needs nothing from the hour before.
    """
    trips = _timed_trips(spark, tables, grid, longest_s)
    ends = F.explode(F.array_distinct(F.array("pickup_cell_id", "dropoff_cell_id"))).alias("cell_id")
    zones = checked_broadcast(read_zones(spark, table_path(tables, "terminals")).select("cell_id", "terminal"))
    # a terminal of several cells has a trip between two of them once
    at = trips.select("ride_id", "start_time", "end_time", ends).join(zones, "cell_id").select("ride_id", "terminal", "start_time", "end_time").distinct()
    hour = F.expr("INTERVAL 1 HOUR")
    full_hour = lambda us: F.floor(us / HOUR_US) * HOUR_US
    hours = F.sequence(full_hour(F.unix_micros("start_time")), full_hour(F.unix_micros("end_time") - 1), F.lit(HOUR_US))
    parts = at.select("terminal", "start_time", "end_time", F.explode(F.transform(hours, F.timestamp_micros)).alias("hour"))
    change = F.explode(F.array(F.struct(F.greatest("start_time", "hour").alias("time"), F.lit(1).alias("by")),
                               F.struct(F.col("end_time").alias("time"), F.lit(-1).alias("by"))))
    changes = parts.select("terminal", (F.col("hour") + hour).alias("window_end"), change.alias("c")).where("c.time < window_end")
    changes = changes.groupBy("terminal", "window_end", "c.time").agg(F.sum("c.by").alias("by"))
    so_far = Window.partitionBy("terminal", "window_end").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = changes.withColumn("taxis", F.sum("by").over(so_far)).groupBy("terminal", "window_end").agg(
        F.max(F.struct("taxis", (-F.unix_micros("time")).alias("early"))).alias("peak"))
    return peak.select("terminal", "window_end", hour_of_day("window_end", tz).alias("hour_of_day"), F.col("peak.taxis").alias("peak_taxis"),
                       F.timestamp_micros(-F.col("peak.early")).alias("peak_time"))


# --- ride times from daily summaries ------------------------------------------------------


def summarize_ride_times(spark: SparkSession, tables: str, summaries: str, grid: Grid = DEFAULT_GRID, tz: str = NEW_YORK,
                         longest_s: int = LONGEST_S, k: int = 1000) -> None:
    """Write ``terminal, local_date, ride_count, sketch`` to the table ``summaries``: one row per terminal and day.

    A sketch of some kilobytes stands for the day's ride times.  With ``k`` = 1000 it is off by 0.3 % of ranks.
    """
    trips = _timed_trips(spark, tables, grid, longest_s)
    zones = checked_broadcast(read_zones(spark, table_path(tables, "terminals")).select(F.col("cell_id").alias("pickup_cell_id"), "terminal"))
    trips.join(zones, "pickup_cell_id").groupBy("terminal", local_date("start_time", tz).alias("local_date")).agg(
        F.count(F.lit(1)).alias("ride_count"), F.kll_sketch_agg_double("duration_s", F.lit(k)).alias("sketch")).write.parquet(summaries)


def ride_times_of_periods(summaries: DataFrame, days: int = 7) -> DataFrame:
    """``terminal, local_date, ride_count, p50_s, p90_s`` over the ``days`` days that end with each day of the summaries."""
    ends = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    serves = summaries.select("terminal", "local_date", "ride_count", "sketch", ends.alias("later")).withColumn("local_date", F.date_add("local_date", F.col("later")))
    asked = summaries.select("terminal", "local_date")
    merged = serves.join(asked, ["terminal", "local_date"], "left_semi").groupBy("terminal", "local_date").agg(
        F.sum("ride_count").alias("ride_count"), F.kll_merge_agg_double("sketch").alias("sketch"))
    of = lambda p: F.kll_sketch_get_quantile_double("sketch", F.lit(p))
    return merged.select("terminal", "local_date", "ride_count", of(0.5).alias("p50_s"), of(0.9).alias("p90_s"))


def terminal_ride_times(spark: SparkSession, tables: str, days: int = 7, summaries: str | None = None, grid: Grid = DEFAULT_GRID,
                        tz: str = NEW_YORK) -> DataFrame:
    """How long rides from each terminal took over runs of ``days`` days, from daily summaries alone.

    The summaries are written to ``summaries``, by default a new table in the shared folder; later questions
    read them with :func:`ride_times_of_periods`.
    """
    target = summaries or scratch_path(spark, "ride_time_summaries")
    summarize_ride_times(spark, tables, target, grid, tz)
    return ride_times_of_periods(spark.read.parquet(target), days)


# --- stand sites ----------------------------------------------------------------------


def _nearest(sites: list[tuple[float, float]]) -> Column:
    """The nearest of ``sites`` to ``lon, lat`` as ``<d2, i>``: squared distance and number."""
    # as text, which the optimizer turns into arrays once, the plan is the same small one for any number of sites
    lons, lats = (F.split(F.lit(",".join(repr(float(site[axis])) for site in sites)), ",").cast("array<double>") for axis in (0, 1))
    far = F.zip_with(lons, lats, lambda x, y: ((F.col("lon") - x) * LON_SCALE) * ((F.col("lon") - x) * LON_SCALE) + (F.col("lat") - y) * (F.col("lat") - y))
    return F.array_min(F.transform(far, lambda d2, i: F.struct(d2.alias("d2"), i.alias("i"))))


def taxi_stand_sites(spark: SparkSession, tables: str, stands: int = 50, grid: Grid = DEFAULT_GRID, rounds: int = 60, parts: int = 4,
                     seed: int = 1) -> DataFrame:
    """``lon, lat, pickups``: sites for taxi stands, and the pickups that are nearest to each.

    Sites make the sum of squared distances to the nearest stand small.  They are found from the means of small
    squares, ``parts`` by ``parts`` to a grid cell, so that a round costs the same for any number of pickups.
    """
    rides = read_ride_events(spark, table_path(tables, "ride_events"))
    pickups = rides.where(F.col("is_start") & grid.in_box("start_lon", "start_lat")).select(F.col("start_lon").alias("lon"), F.col("start_lat").alias("lat"))
    squares = pickups.groupBy(F.floor(F.col("lon") / (grid.cell_width / parts)), F.floor(F.col("lat") / (grid.cell_height / parts))).agg(
        (F.avg("lon") * LON_SCALE).alias("x"), F.avg("lat").alias("y"), F.count(F.lit(1)).cast("double").alias("n"))
    # one order whatever the tasks, so that a run can be repeated
    points = VectorAssembler(inputCols=["x", "y"], outputCol="at").transform(squares).select("at", "n", "x", "y").repartitionByRange("x", "y").sortWithinPartitions("x", "y").persist()
    try:
        sites = [tuple(r) for r in points.select("x", "y").limit(stands + 1).collect()]
        if len(sites) > stands:
            # random first sites, as the other choice may find fewer than asked for and then fails
            model = KMeans(k=stands, featuresCol="at", weightCol="n", initMode="random", maxIter=rounds, tol=1e-5, seed=seed).fit(points)
            sites = model.clusterCenters()
    finally:
        points.unpersist()
    if not len(sites):
        return pickups.select("lon", "lat", F.lit(0).cast("long").alias("pickups")).limit(0)
    sites = [(float(x) / LON_SCALE, float(y)) for x, y in sites]
    counts = pickups.groupBy(_nearest(sites)["i"].alias("i")).agg(F.count(F.lit(1)).alias("pickups"))
    place = lambda axis: F.element_at(F.array(*[F.lit(s[axis]) for s in sites]), F.col("i") + 1)
    return counts.select(place(0).alias("lon"), place(1).alias("lat"), "pickups")
