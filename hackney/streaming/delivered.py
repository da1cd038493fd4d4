"""Terminal counts kept current from delivered ride files.

Files may come in any order and hours after the rides they report, so no hour is ever closed: every
file adds to the counts of the hours it touches, and the busiest terminal of those hours is chosen anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.geo import DEFAULT_GRID, Grid
from hackney.functions.timefn import NEW_YORK, hour_of_day
from hackney.operators.windows import top_per_window
from hackney.operators.zones import at_zones, with_cell
from hackney.sources.readers import read_zones
from hackney.sources.ride_csv import classify_lines, number_lines_of_batch, rejected_lines, stream_ride_files, valid_rides
from hackney.streaming.commit import commit_batch
from hackney.streaming.runner import batch_writer, run_streams
from hackney.streaming.upsert import UpsertTable


class BusiestOfFiles:
    """``foreachBatch`` writer: quarantines invalid lines, adds to the counts, and updates the busiest terminals.

    Each of the three tables takes a batch once, so a batch that failed half-way is completed when it is repeated.
    """

    def __init__(self, zones: DataFrame, counts: str, busiest: str, quarantine: str, grid: Grid, window: str, tz: str):
        self.zones, self.grid, self.window, self.tz = zones, grid, window, tz
        self.counts = UpsertTable(counts, self._add)
        self.busiest = UpsertTable(busiest)
        self.quarantine = quarantine

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        if self.busiest.has(spark, batch_id):
            return
        records = classify_lines(number_lines_of_batch(lines)).persist()
        try:
            commit_batch(rejected_lines(records), self.quarantine, batch_id)
            self.counts(records, batch_id)
            best = top_per_window(self.counts.current(spark), "window_end", "terminal", "ride_count")
            self.busiest.publish(best.withColumn("hour_of_day", hour_of_day("window_end", self.tz)), batch_id)
        finally:
            records.unpersist()

    def _add(self, old: DataFrame | None, records: DataFrame) -> DataFrame:
        cells = with_cell(valid_rides(records), self.grid).where("cell_id IS NOT NULL")
        counts = at_zones(cells, self.zones).groupBy(F.window("event_time", self.window).end.alias("window_end"), "terminal").agg(
            F.count(F.lit(1)).alias("ride_count"))
        if old is not None:
            counts = counts.unionByName(old)
        return counts.groupBy("window_end", "terminal").agg(F.sum("ride_count").alias("ride_count"))


def stream_busiest_terminal_from_files(spark: SparkSession, input_dir: str, zones_path: str, checkpoint: str, output: str,
                                       quarantine: str, grid: Grid = DEFAULT_GRID, tz: str = NEW_YORK, window: str = "1 hour",
                                       max_files_per_trigger: int | None = None, every: str | None = None) -> None:
    """Keep ``output`` at one row per window: the terminal with most events in all files so far."""
    writer = BusiestOfFiles(read_zones(spark, zones_path), f"{checkpoint.rstrip('/')}/_terminal_counts", output, quarantine, grid, window, tz)
    lines = stream_ride_files(spark, input_dir, max_files_per_trigger)
    run_streams(lambda: batch_writer(lines, writer, f"{checkpoint.rstrip('/')}/files"), every=every)
