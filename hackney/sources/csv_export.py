"""Ride events as gzip-compressed, headerless CSV, one folder per UTC day.

The layout is what the ride readers consume: the columns of the ride-event schema in
order, timestamps with microseconds and an explicit UTC offset (so reading back does
not depend on the session zone), nulls as empty fields, and doubles in Java's shortest
round-trip form.  Rows without an event time go to their own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hackney.functions.timefn import utc_date
from hackney.sources.schemas import RIDE_EVENT_COLUMNS, RIDE_EVENT_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DAY_COLUMN = "event_date"


def _csv_options() -> dict:
    return {
        "header": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
        "nullValue": "",
        "emptyValue": "",
        "escapeQuotes": "false",
    }


def write_ride_events_csv(rides: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Write ride events under ``path/event_date=YYYY-MM-DD/`` as gzip CSV part files.

    There is no shuffle: every input split writes the days it holds, so no task ever
    gathers a whole day, and ``max_records_per_file`` bounds the size of each gzip file
    (a gzip file is read by one task).  Received rows are roughly in time order, so a
    split touches few days and writes few files.
    """
    out = rides.select(*RIDE_EVENT_COLUMNS, utc_date("event_time").cast("string").alias(DAY_COLUMN))
    (out.write.mode("errorifexists").partitionBy(DAY_COLUMN).option("compression", "gzip")
     .option("maxRecordsPerFile", int(max_records_per_file)).options(**_csv_options()).csv(path))


def read_ride_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ride-event CSV (plain or gzip) with the declared ride-event schema."""
    df = (spark.read.schema(RIDE_EVENT_SCHEMA).options(**_csv_options()).option("mode", "PERMISSIVE")
          .option("recursiveFileLookup", "true").csv(path))
    return df.select(*RIDE_EVENT_COLUMNS)
