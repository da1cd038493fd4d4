"""Builders for small hand-made ride and text tables used by the tests."""

from __future__ import annotations

import datetime as dt

from hackney.sources.schemas import LINE_FEED_SCHEMA, RIDE_EVENT_SCHEMA, ZONE_SCHEMA

UTC = dt.timezone.utc

# The six airport terminal cells of the default grid.
TERMINAL_CELLS = {
    "TERMINAL_1": 71436,
    "TERMINAL_2": 71688,
    "TERMINAL_3": 71191,
    "TERMINAL_4": 70945,
    "TERMINAL_5": 70190,
    "TERMINAL_6": 70686,
}


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def centre(cell: int) -> tuple[float, float]:
    return -74.05 + (cell % 250 + 0.5) * 0.0014, 41.0 - (cell // 250 + 0.5) * 0.00125


def ride(ride_id, is_start, event_time, start=(None, None), end=(None, None), ingest=None, passengers=1,
         taxi=2013000001, driver=1):
    et = ts(event_time) if isinstance(event_time, str) else event_time
    it = ts(ingest) if isinstance(ingest, str) else (ingest or et or ts("2026-11-01 00:00:00"))
    return (ride_id, is_start, et, start[0], start[1], end[0], end[1], passengers, taxi, driver, it)


def rides_df(spark, rows):
    return spark.createDataFrame(rows, RIDE_EVENT_SCHEMA)


def zones_df(spark):
    return spark.createDataFrame(list(TERMINAL_CELLS.items()), ZONE_SCHEMA)


def feed_df(spark, lines, start="2026-11-01 00:00:00", channel="feed-01"):
    t0 = ts(start)
    rows = [(i, t0 + dt.timedelta(seconds=i), channel, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_FEED_SCHEMA)


def write_tables(tmp_path, spark, rides=None, feed=None, lines=None, zones=True) -> str:
    """Write hand-made tables as <name>.parquet into a folder and return it."""
    folder = str(tmp_path)
    if rides is not None:
        rides_df(spark, rides).write.parquet(f"{folder}/ride_events.parquet")
    if zones:
        zones_df(spark).write.parquet(f"{folder}/terminals.parquet")
    if feed is not None:
        feed_df(spark, feed).write.parquet(f"{folder}/line_feed.parquet")
    if lines is not None:
        from hackney.sources.schemas import RIDE_LINE_SCHEMA

        spark.createDataFrame(lines, RIDE_LINE_SCHEMA).write.parquet(f"{folder}/ride_lines.parquet")
    return folder
