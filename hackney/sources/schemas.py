"""Declared schemas of every input; readers never infer a schema."""

from pyspark.sql import types as T

RIDE_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("ride_id", T.LongType()),
        T.StructField("is_start", T.BooleanType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("start_lon", T.DoubleType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("end_lon", T.DoubleType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("passenger_cnt", T.IntegerType()),
        T.StructField("taxi_id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]
)

RIDE_EVENT_COLUMNS = [f.name for f in RIDE_EVENT_SCHEMA.fields]

# Columns that identify one ride event; repeated deliveries differ only in ingest_time.
RIDE_EVENT_IDENTITY = [c for c in RIDE_EVENT_COLUMNS if c != "ingest_time"]

RIDE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Typed ride events parsed from delivered CSV files, with their origin.
PARSED_RIDE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("ride_id", T.LongType()),
        T.StructField("is_start", T.BooleanType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("start_lon", T.DoubleType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("end_lon", T.DoubleType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("passenger_cnt", T.IntegerType()),
        T.StructField("taxi_id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
    ]
)

LINE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("terminal", T.StringType()),
        T.StructField("cell_id", T.IntegerType()),
    ]
)
