"""Ride events from files, in either of the two layouts that ride files come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.sources.csv_export import read_ride_events_csv
from hackney.sources.ride_csv import read_delivered_rides

LAYOUTS = {"delivered": read_delivered_rides, "exported": read_ride_events_csv}


def read_rides_from_files(spark: SparkSession, path: str, layout: str = "delivered") -> DataFrame:
    """The ride events of plain or gzip CSV files: ``delivered`` ones, or those of the event table's own export.

    Files that hold text but not one ride in this layout are an error, as they are of the other layout.
    """
    rides = LAYOUTS[layout](spark, path)
    known = rides if layout == "delivered" else rides.where("ingest_time IS NOT NULL")
    if known.isEmpty():
        text = spark.read.option("recursiveFileLookup", "true").text(path).where(F.trim("value") != "")
        if not text.isEmpty():
            raise ValueError(f"no line of {path} is a ride in the {layout} layout; the layouts are {', '.join(LAYOUTS)}")
    return rides
