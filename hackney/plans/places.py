"""Grid-cell jobs: service-area cleansing, cell assignment, hourly heat maps, sliding
15-minute popularity ("popular places"), popularity episodes and connected hot areas.

Sliding windows are 15 minutes long every 5 minutes, epoch-aligned and half-open, so
each event lies in exactly three.  Pickups and drop-offs are counted apart.  Counts
are computed once per (cell, direction, window) with a partial aggregate before the
shuffle; the threshold and the cell centres are applied after the aggregate, on the
few rows that survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.geo import DEFAULT_GRID, Grid
from hackney.functions.timefn import NEW_YORK, hour_of_day
from hackney.operators.clusters import area_clusters
from hackney.operators.windows import flatten_window, runs_of_windows, top_per_window, window_counts
from hackney.operators.zones import in_service_area, with_cell
from hackney.sources.readers import read_ride_events, table_path
from hackney.sources.ride_files import read_rides_from_files

WINDOW = "15 minutes"
SLIDE = "5 minutes"
THRESHOLD = 20


def _rides_of(spark: SparkSession, tables: str) -> DataFrame:
    return read_ride_events(spark, table_path(tables, "ride_events"))


def sliding_cell_counts(rides: DataFrame, grid: Grid = DEFAULT_GRID, window: str = WINDOW,
                        slide: str = SLIDE) -> DataFrame:
    """Events per (own cell, direction, sliding window) after the service-area filter."""
    usable = in_service_area(rides, grid).where(F.col("event_time").isNotNull() & F.col("is_start").isNotNull())
    cells = with_cell(usable.select("is_start", "event_time", "start_lon", "start_lat", "end_lon", "end_lat"), grid)
    counts = window_counts(cells, F.window("event_time", window, slide), ["cell_id", "is_start"])
    return flatten_window(counts).select("cell_id", "is_start", "window_end", "ride_count")


def popular(counts: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Windows whose count reaches the threshold (inclusive)."""
    return counts.where(F.col("ride_count") >= threshold)


def with_centre(df: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    return df.withColumn("lon", grid.center_lon("cell_id")).withColumn("lat", grid.center_lat("cell_id"))


def finest_popular_areas(counts: DataFrame, threshold: int = THRESHOLD, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``window_end, is_start, level, area_row, area_col, ride_count``: areas popular at the finest size.

    An area of a level joins four of the level below.  Counts that reach the threshold stay where they
    are; the others move up, so each event counts in one area at most.  All levels of a window
    are worked out where its cells are, after a single shuffle.
    """
    row, col = F.floor(F.col("cell_id") / grid.cols).cast("int"), F.pmod("cell_id", F.lit(grid.cols)).cast("int")
    keys = ["window_end", "is_start", "level", "area_row", "area_col"]
    areas = counts.select("window_end", "is_start", F.lit(0).alias("level"), row.alias("area_row"), col.alias("area_col"), "ride_count")
    areas = areas.repartition("window_end", "is_start")
    stays = F.col("ride_count") >= threshold
    for level in range(1, (max(grid.cols, grid.rows) - 1).bit_length() + 1):
        up = lambda c: F.when(stays, F.col(c)).otherwise(F.shiftright(c, 1)).alias(c)
        moved = areas.select("window_end", "is_start", F.when(stays, F.col("level")).otherwise(level).alias("level"), up("area_row"), up("area_col"), "ride_count")
        areas = moved.groupBy(*keys).agg(F.sum("ride_count").alias("ride_count"))
    return areas.where(stays)


# --- jobs -----------------------------------------------------------------------------


def rides_in_area(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Ride events whose pickup and drop-off positions both lie inside the city box."""
    return in_service_area(_rides_of(spark, tables), grid)


def ride_cells(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Every ride event with the grid cell of its own position (null when none)."""
    return with_cell(_rides_of(spark, tables), grid).select("ride_id", "is_start", "event_time", "cell_id")


def cell_centers(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Centre of every grid cell holding at least one event's own position."""
    cells = with_cell(_rides_of(spark, tables), grid).select("cell_id").where(F.col("cell_id").isNotNull()).distinct()
    return with_centre(cells, grid).select("cell_id", "lon", "lat")


def hourly_windows(spark: SparkSession, tables: str, window: str = "1 hour", tz: str = NEW_YORK) -> DataFrame:
    """Each event in its tumbling event-time hour, labelled with the local hour of the end."""
    rides = _rides_of(spark, tables).where(F.col("event_time").isNotNull())
    w = F.window("event_time", window)
    return rides.select(
        "ride_id", "is_start", "event_time", w.start.alias("window_start"), w.end.alias("window_end")
    ).withColumn("hour_of_day", hour_of_day("window_end", tz))


def sliding_windows(spark: SparkSession, tables: str, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Each event in every sliding window that contains it (three for 15 min / 5 min)."""
    rides = _rides_of(spark, tables).where(F.col("event_time").isNotNull())
    w = F.window("event_time", window, slide)
    return rides.select("ride_id", "is_start", "event_time", w.start.alias("window_start"), w.end.alias("window_end"))


def cell_hourly_counts(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID, window: str = "1 hour") -> DataFrame:
    """Heat map: events per own cell, direction and event-time hour (no area filter)."""
    cells = with_cell(_rides_of(spark, tables), grid).where(F.col("event_time").isNotNull() & F.col("cell_id").isNotNull())
    counts = window_counts(cells, F.window("event_time", window), ["cell_id", "is_start"])
    return flatten_window(counts).select("cell_id", "is_start", "window_end", "ride_count")


def busiest_cell_per_hour(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID, window: str = "1 hour",
                          tz: str = NEW_YORK) -> DataFrame:
    """For each event-time hour, the cell with the most events (both directions)."""
    cells = with_cell(_rides_of(spark, tables), grid).where(F.col("event_time").isNotNull() & F.col("cell_id").isNotNull())
    counts = flatten_window(window_counts(cells, F.window("event_time", window), ["cell_id"]))
    best = top_per_window(counts, "window_end", "cell_id", "ride_count")
    return best.select("window_end", hour_of_day("window_end", tz).alias("hour_of_day"), "cell_id", "ride_count")


def cell_window_counts(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID, window: str = WINDOW,
                       slide: str = SLIDE) -> DataFrame:
    """Events per cell and direction in sliding windows, before any threshold."""
    return sliding_cell_counts(_rides_of(spark, tables), grid, window, slide)


def popular_cells(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID, threshold: int = THRESHOLD,
                  window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Sliding-window cell counts that reach the popularity threshold."""
    return popular(sliding_cell_counts(_rides_of(spark, tables), grid, window, slide), threshold)


def popular_places(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID, threshold: int = THRESHOLD,
                   window: str = WINDOW, slide: str = SLIDE, ride_files: str | None = None, layout: str = "delivered") -> DataFrame:
    """Popular cells located by their centre coordinates.

    ``ride_files`` is a folder of ride files to count instead of the ``ride_events`` table; their
    ``layout`` is ``delivered`` or ``exported``.
    """
    rides = read_rides_from_files(spark, ride_files, layout) if ride_files else _rides_of(spark, tables)
    return popular_places_of(rides, grid, threshold, window, slide)


def popular_places_of(rides: DataFrame, grid: Grid = DEFAULT_GRID, threshold: int = THRESHOLD, window: str = WINDOW,
                      slide: str = SLIDE) -> DataFrame:
    """Popular places among the given ride events, whatever they were read from."""
    hot = popular(sliding_cell_counts(rides, grid, window, slide), threshold)
    return with_centre(hot, grid).select("cell_id", "lon", "lat", "window_end", "is_start", "ride_count")


def popular_areas(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID, threshold: int = THRESHOLD, window: str = WINDOW,
                  slide: str = SLIDE) -> DataFrame:
    """Popular areas at the finest size that is busy enough, from one cell to the whole city."""
    found = finest_popular_areas(sliding_cell_counts(_rides_of(spark, tables), grid, window, slide), threshold, grid)
    size = F.pow(F.lit(2.0), "level")
    return found.withColumns({"lon": F.lit(grid.west) + (F.col("area_col") + 0.5) * size * F.lit(grid.cell_width),
                              "lat": F.lit(grid.north) - (F.col("area_row") + 0.5) * size * F.lit(grid.cell_height)})


def popular_place_episodes(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID, threshold: int = THRESHOLD,
                           window: str = WINDOW, slide: str = SLIDE, slide_seconds: int = 300) -> DataFrame:
    """Runs of consecutive popular windows of one cell and direction."""
    hot = popular(sliding_cell_counts(_rides_of(spark, tables), grid, window, slide), threshold)
    return runs_of_windows(hot, ["cell_id", "is_start"], "window_end", slide_seconds, "ride_count").select(
        "cell_id", "is_start", "first_window_end", "last_window_end", "windows", "peak_count"
    )


def popular_area_clusters(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID, threshold: int = THRESHOLD,
                          window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Connected areas of touching popular cells per sliding window and direction."""
    hot = popular(sliding_cell_counts(_rides_of(spark, tables), grid, window, slide), threshold)
    clusters = area_clusters(hot, ["window_end", "is_start"], grid)
    return clusters.select("window_end", "is_start", "cluster_id", "cells", "ride_count")
