"""Delivered ride CSV files: line validation, typed parsing and quarantine.

A delivered file holds one ride event per line in eleven comma-separated fields::

    rideId,isStart,startTime,endTime,startLon,startLat,endLon,endLat,passengerCnt,taxiId,driverId

Rules applied to every physical line:

* one trailing carriage return is removed;
* empty or white-space-only lines, and header lines (optionally after a byte-order
  mark), are skipped and appear nowhere;
* every other line is a record: exactly 11 fields, each trimmed of spaces and tabs;
  ``rideId``, ``taxiId`` and ``driverId`` are 64-bit integers, ``isStart`` is START or
  END in any case, the event's own time (``startTime`` for START, ``endTime`` for END)
  is a real ``yyyy-MM-dd HH:mm:ss`` time read as UTC, the four coordinates are finite
  decimals and ``passengerCnt`` is a non-negative 32-bit integer.

Valid records become typed ride events with their file name and line number; the others
go to a quarantine with the line as given and the first failed rule as the reason.
Everything is column expressions, so parsing runs in the JVM with code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.operators.joins import checked_broadcast
from hackney.session import ensure_checkpoint_dir
from hackney.sources.readers import FILES_PER_TRIGGER
from hackney.sources.schemas import PARSED_RIDE_SCHEMA

# The header line of a delivered file, in field order.
HEADER = "rideId,isStart,startTime,endTime,startLon,startLat,endLon,endLat,passengerCnt,taxiId,driverId"
FIELD_COUNT = 11
BYTE_ORDER_MARK = "﻿"

_INTEGER = r"^[+-]?[0-9]+\z"
_NON_NEGATIVE_INTEGER = r"^\+?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _field(i: int) -> Column:
    # get() yields null past the end of the array, so short lines are rejected, not errors.
    return F.get(F.col("_fields"), i)


def _as_long(c: Column) -> Column:
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def _as_utc_time(c: Column) -> Column:
    # Appending an explicit offset makes the parse independent of the session zone.
    parsed = F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(c.rlike(_TIME), parsed)


def _as_coordinate(c: Column) -> Column:
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Annotate raw lines with their parsed fields and a status.

    Input columns: ``file_name``, ``line_no``, ``line``.  Output adds ``kind``
    (``skip``, ``valid`` or ``reject``), ``reason`` (for rejects) and the typed fields.
    """
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    no_bom = F.regexp_replace(F.col("_text"), "^" + BYTE_ORDER_MARK, "")
    df = lines.withColumn("_text", text)
    df = df.withColumn(
        "_skip",
        F.col("_text").rlike(r"^\s*\z") | (no_bom == F.lit(HEADER)),
    )
    df = df.withColumn("_fields", F.transform(F.split(F.col("_text"), ",", -1), lambda s: F.trim(s, F.lit(" \t"))))
    flag = F.upper(_field(1))
    is_start = F.when(flag == "START", F.lit(True)).when(flag == "END", F.lit(False))
    own_time_text = F.when(is_start, _field(2)).otherwise(_field(3))
    df = df.select(
        "file_name",
        "line_no",
        "line",
        "_skip",
        F.size("_fields").alias("_n"),
        _as_long(_field(0)).alias("ride_id"),
        is_start.alias("is_start"),
        _as_utc_time(own_time_text).alias("event_time"),
        _as_coordinate(_field(4)).alias("start_lon"),
        _as_coordinate(_field(5)).alias("start_lat"),
        _as_coordinate(_field(6)).alias("end_lon"),
        _as_coordinate(_field(7)).alias("end_lat"),
        F.when(_field(8).rlike(_NON_NEGATIVE_INTEGER), _field(8).try_cast("int")).alias("passenger_cnt"),
        _as_long(_field(9)).alias("taxi_id"),
        _as_long(_field(10)).alias("driver_id"),
    )
    coords_ok = (
        F.col("start_lon").isNotNull()
        & F.col("start_lat").isNotNull()
        & F.col("end_lon").isNotNull()
        & F.col("end_lat").isNotNull()
    )
    finite = F.greatest(
        F.abs("start_lon"), F.abs("start_lat"), F.abs("end_lon"), F.abs("end_lat")
    ) < F.lit(float("inf"))
    reason = (
        F.when(F.col("_n") != FIELD_COUNT, F.concat(F.lit("expected 11 fields, found "), F.col("_n").cast("string")))
        .when(F.col("ride_id").isNull(), F.lit("bad rideId"))
        .when(F.col("is_start").isNull(), F.lit("bad isStart flag"))
        .when(F.col("event_time").isNull(), F.lit("bad event time"))
        .when(~(coords_ok & finite), F.lit("bad coordinate"))
        .when(F.col("passenger_cnt").isNull(), F.lit("bad passengerCnt"))
        .when(F.col("taxi_id").isNull(), F.lit("bad taxiId"))
        .when(F.col("driver_id").isNull(), F.lit("bad driverId"))
    )
    kind = F.when(F.col("_skip"), F.lit("skip")).when(reason.isNull(), F.lit("valid")).otherwise(F.lit("reject"))
    typed = [c for c in df.columns if c not in ("file_name", "line_no", "line", "_skip", "_n")]
    # The typed fields are wrapped in a one-row generator: filters on the status stay above
    # it, so the optimizer cannot copy the parsing expressions into those filters.
    record = F.struct(*[F.col(c) for c in typed], F.when(~F.col("_skip"), reason).alias("reason"), kind.alias("kind"))
    return df.select("file_name", "line_no", "line", F.inline(F.array(record)))


def valid_rides(classified: DataFrame) -> DataFrame:
    """Typed ride events from the valid records, with file name and line number."""
    return classified.where(F.col("kind") == "valid").select(*[f.name for f in PARSED_RIDE_SCHEMA.fields])


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Records that failed validation: file name, line number, the line as given, reason."""
    return classified.where(F.col("kind") == "reject").select("file_name", "line_no", "line", "reason")


def number_lines(raw: DataFrame) -> DataFrame:
    """Line numbers for lines read by the line-based text reader, without moving a line.

    Input columns: ``file_path``, ``file_name``, ``split_start`` (byte offset of the file split
    the row was read from), ``_seq`` (a row id that rises by one from line to line of a split)
    and ``line``.  The first id and the number of lines of every split, summed over the earlier
    splits of its file, turn ids into line numbers.  Only that table, one row per split, is
    shuffled; files with one name in different folders stay apart.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    splits = raw.groupBy("file_path", "split_start").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_path", "split_start", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    numbered = raw.join(checked_broadcast(splits.checkpoint(eager=True)), ["file_path", "split_start"])
    return numbered.select("file_name", (F.col("_seq") + F.col("_shift")).cast("bigint").alias("line_no"), "line")


def _raw_lines(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def read_ride_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivered ride CSV files (plain, or gzip by extension) as numbered physical lines.

    Lines end at ``\n`` only, so a carriage return before it stays on the line and is
    removed by the validation rules; a final newline does not start an extra line.  The
    reader drops a byte-order mark at the very start of a file (a header line is skipped
    with or without it).
    """
    return number_lines_of_batch(_raw_lines(spark.read.text(path, lineSep="\n")))


def read_delivered_rides(spark: SparkSession, path: str) -> DataFrame:
    """The valid ride events of delivered files, for jobs that need no line numbers."""
    lines = _raw_lines(spark.read.text(path, lineSep="\n")).select("file_name", F.lit(None).cast("long").alias("line_no"), "line")
    return valid_rides(classify_lines(lines)).drop("file_name", "line_no")


def stream_ride_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered ride CSV files as a stream of physical lines (not yet numbered).

    Each file arrives whole within one micro-batch; :func:`number_lines_of_batch`
    numbers a micro-batch's lines.
    """
    limit = int(max_files_per_trigger or FILES_PER_TRIGGER)
    return _raw_lines(spark.readStream.option("maxFilesPerTrigger", limit).text(folder, lineSep="\n"))


def number_lines_of_batch(batch: DataFrame) -> DataFrame:
    """Number the lines of one read, or of one micro-batch of :func:`stream_ride_files`."""
    return number_lines(batch.withColumn("_seq", F.monotonically_increasing_id()))
