"""Airport-terminal jobs: events per terminal per hour, the busiest terminal of each
hour, daily totals and summaries, distinct rides, destinations and a demand forecast.

An event counts at a terminal when its own position (pickup for a start, drop-off for
an end) lies in the terminal's grid cell.  There is no service-area filter here: a
pickup at a terminal counts even when its destination is off the grid.  Hours are
epoch-aligned (UTC) half-open windows labelled with the New York local hour of their
end, so 23:00-24:00 is labelled 0 and a day's hours are never merged with another's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.geo import DEFAULT_GRID, Grid
from hackney.functions.timefn import NEW_YORK, hour_of_day, local_date
from hackney.operators.forecast import hourly_forecast
from hackney.operators.lateness import instant_watermarks, with_lateness
from hackney.operators.sketches import approx_distinct
from hackney.operators.windows import flatten_window, leaders_per_window, top_per_window, window_counts
from hackney.operators.zones import at_zones, tag_zones, with_cell
from hackney.sources.readers import read_ride_events, read_zones, table_path
from hackney.sources.ride_files import read_rides_from_files
from hackney.streaming.upsert import UpsertTable

RIDE_COLUMNS_SHORT = ["ride_id", "is_start", "event_time"]


def _load(spark: SparkSession, tables: str, ride_files: str | None = None, layout: str = "delivered") -> tuple[DataFrame, DataFrame]:
    rides = read_rides_from_files(spark, ride_files, layout) if ride_files else read_ride_events(spark, table_path(tables, "ride_events"))
    return rides, read_zones(spark, table_path(tables, "terminals"))


def counted_zone_events(rides: DataFrame, zones: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Events at a terminal that can be counted in a window (non-null time)."""
    cells = with_cell(rides.select("ride_id", "is_start", "event_time", "start_lon", "start_lat", "end_lon",
                                   "end_lat"), grid)
    return at_zones(cells.where(F.col("event_time").isNotNull() & F.col("cell_id").isNotNull()), zones)


def hourly_zone_counts(rides: DataFrame, zones: DataFrame, grid: Grid = DEFAULT_GRID, window: str = "1 hour",
                       tz: str = NEW_YORK, by_direction: bool = False) -> DataFrame:
    events = counted_zone_events(rides, zones, grid)
    keys = ["terminal", "is_start"] if by_direction else ["terminal"]
    counts = flatten_window(window_counts(events, F.window("event_time", window), keys))
    return counts.withColumn("hour_of_day", hour_of_day("window_end", tz))


# --- jobs -----------------------------------------------------------------------------


def terminal_tags(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Every ride event with its own grid cell and terminal name, or NOT_A_TERMINAL."""
    rides, zones = _load(spark, tables)
    cells = with_cell(rides, grid).select(*RIDE_COLUMNS_SHORT, "cell_id")
    return tag_zones(cells, zones)


def terminal_events(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Only the ride events whose own position is at a terminal, tagged with it."""
    rides, zones = _load(spark, tables)
    cells = with_cell(rides, grid).select(*RIDE_COLUMNS_SHORT, "cell_id").where(F.col("cell_id").isNotNull())
    return at_zones(cells, zones).select(*RIDE_COLUMNS_SHORT, "cell_id", "terminal")


def terminal_hourly_counts(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID, window: str = "1 hour",
                           tz: str = NEW_YORK) -> DataFrame:
    """Ride events per terminal per event-time hour, pickups and drop-offs together."""
    rides, zones = _load(spark, tables)
    return hourly_zone_counts(rides, zones, grid, window, tz).select(
        "terminal", "window_end", "hour_of_day", "ride_count"
    )


def terminal_hourly_counts_by_direction(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID,
                                        window: str = "1 hour", tz: str = NEW_YORK) -> DataFrame:
    """Pickups and drop-offs per terminal per event-time hour, kept apart."""
    rides, zones = _load(spark, tables)
    return hourly_zone_counts(rides, zones, grid, window, tz, by_direction=True).select(
        "terminal", "window_end", "is_start", "hour_of_day", "ride_count"
    )


def busiest_terminal_per_hour(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID, window: str = "1 hour",
                              tz: str = NEW_YORK, ride_files: str | None = None, layout: str = "delivered") -> DataFrame:
    """For each event-time hour, the terminal with the most events (ties: greatest name).

    ``ride_files`` is a folder of ride files to count instead of the ``ride_events`` table; their
    ``layout`` is ``delivered`` or ``exported``.
    """
    rides, zones = _load(spark, tables, ride_files, layout)
    counts = hourly_zone_counts(rides, zones, grid, window, tz)
    best = top_per_window(counts.select("window_end", "terminal", "ride_count"), "window_end", "terminal", "ride_count")
    return best.select("window_end", "terminal", "ride_count", hour_of_day("window_end", tz).alias("hour_of_day"))


def terminal_daily_totals(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID, tz: str = NEW_YORK) -> DataFrame:
    """Events per terminal per local calendar day, with pickups and drop-offs."""
    rides, zones = _load(spark, tables)
    events = counted_zone_events(rides, zones, grid)
    return events.groupBy("terminal", local_date("event_time", tz).alias("local_date")).agg(
        F.count(F.lit(1)).alias("ride_count"),
        F.sum(F.col("is_start").cast("long")).alias("pickups"),
        F.sum((~F.col("is_start")).cast("long")).alias("dropoffs"),
    )


def busiest_terminal_daily_summary(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID,
                                   window: str = "1 hour", tz: str = NEW_YORK) -> DataFrame:
    """Per local day, the hours each terminal led (ties all lead) and its events in them."""
    rides, zones = _load(spark, tables)
    events = counted_zone_events(rides, zones, grid)
    counts = flatten_window(window_counts(events, F.window("event_time", window), ["terminal"]), with_start=True)
    leaders = leaders_per_window(counts, "window_end", "ride_count")
    return leaders.groupBy(local_date("window_start", tz).alias("local_date"), "terminal").agg(
        F.count(F.lit(1)).alias("hours_leading"), F.sum("ride_count").alias("rides_in_led_hours")
    )


def terminal_hourly_distinct_rides(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID,
                                   window: str = "1 hour", tz: str = NEW_YORK) -> DataFrame:
    """Distinct rides (not events) per terminal per event-time hour."""
    rides, zones = _load(spark, tables)
    events = counted_zone_events(rides, zones, grid)
    counts = events.groupBy(F.window("event_time", window).end.alias("window_end"), "terminal").agg(
        F.countDistinct("ride_id").alias("distinct_rides")
    )
    return counts.select("terminal", "window_end", hour_of_day("window_end", tz).alias("hour_of_day"),
                         "distinct_rides")


def approx_terminal_hourly_distinct_rides(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID,
                                          window: str = "1 hour", tz: str = NEW_YORK,
                                          lg_k: int = 14) -> DataFrame:
    """Estimated distinct rides per terminal per hour from an HLL sketch."""
    rides, zones = _load(spark, tables)
    events = counted_zone_events(rides, zones, grid)
    counts = events.groupBy(F.window("event_time", window).end.alias("window_end"), "terminal").agg(
        approx_distinct("ride_id", lg_k).alias("est_distinct_rides")
    )
    return counts.select("terminal", "window_end", hour_of_day("window_end", tz).alias("hour_of_day"),
                         "est_distinct_rides")


def airport_destination_cells(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Pickups at each terminal by destination grid cell (null: no or off-grid destination)."""
    rides, zones = _load(spark, tables)
    pickups = rides.where(F.col("is_start")).select(
        grid.cell("start_lon", "start_lat").alias("cell_id"), grid.cell("end_lon", "end_lat").alias("dest_cell_id")
    ).where(F.col("cell_id").isNotNull())
    tagged = at_zones(pickups, zones)
    return tagged.groupBy("terminal", "dest_cell_id").agg(F.count(F.lit(1)).alias("ride_count"))


def terminal_demand_forecast(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID, window: str = "1 hour",
                             tz: str = NEW_YORK) -> DataFrame:
    """Forecast of each terminal's events in every hour, including the hour after the data."""
    rides, zones = _load(spark, tables)
    counts = hourly_zone_counts(rides, zones, grid, window, tz).select("terminal", "window_end", "ride_count")
    return hourly_forecast(counts, tz=tz)


def terminal_forecast_accuracy(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID, window: str = "1 hour",
                               tz: str = NEW_YORK) -> DataFrame:
    """How good the hourly forecast is: per terminal and local day of the forecast hour,
    the number of forecast hours, the mean absolute error and the mean actual count."""
    fc = terminal_demand_forecast(spark, tables, grid, window, tz).where(F.col("actual_rides").isNotNull())
    day = local_date(F.col("window_end") - F.expr("INTERVAL 1 HOUR"), tz).alias("local_date")
    return fc.groupBy("terminal", day).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(F.abs(F.col("forecast_rides") - F.col("actual_rides"))).alias("mean_abs_error"),
        F.avg("actual_rides").alias("mean_actual_rides"),
    )


def terminal_count_corrections(spark: SparkSession, tables: str, grid: Grid = DEFAULT_GRID, window: str = "1 hour", tz: str = NEW_YORK,
                               delay_seconds: int = 60, published_table: str | None = None,
                               corrected_table: str | None = None) -> DataFrame:
    """Terminal hours whose published count missed late events, with the corrected count.

    A stream publishes an hour when the watermark passes its end.  ``published_count`` is what
    it had counted by then, ``late_count`` what arrived afterwards.  With ``published_table``, the stream's
    table, all its hours go to ``corrected_table`` with the corrections in place.  That is a table of its
    own, replaced as a whole by every run, since a stream appends to its table and never changes a row.
    """
    rides, zones = _load(spark, tables)
    marks = instant_watermarks(rides, delay_seconds=delay_seconds)
    cells = with_cell(rides.where("event_time IS NOT NULL"), grid).select("event_time", "ingest_time", "cell_id")
    events = with_lateness(at_zones(cells.where("cell_id IS NOT NULL"), zones), marks, window)
    counts = events.groupBy("terminal", "window_end").agg(
        F.count_if(~F.col("late")).alias("published_count"), F.count_if("late").alias("late_count"))
    found = counts.where("late_count > 0").withColumn("corrected_count", F.col("published_count") + F.col("late_count"))
    if published_table:
        UpsertTable(corrected_table).publish(correct_published_counts(spark.read.parquet(published_table), found, tz))
    return found


def correct_published_counts(published: DataFrame, corrections: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """The published hourly counts with corrected ones in place, and hours that had no count yet."""
    new = corrections.select("terminal", "window_end", F.col("corrected_count").alias("_new"))
    merged = published.join(new, ["terminal", "window_end"], "full")
    return merged.select("terminal", "window_end", hour_of_day("window_end", tz).alias("hour_of_day"),
                         F.coalesce("_new", "ride_count").alias("ride_count"))
