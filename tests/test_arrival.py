"""Lateness in the streams: by arrival instant, whatever the files and micro-batches."""

import time

import pytest

from hackney.streaming import fs
from hackney.streaming import rides as ride_streams
from hackney.streaming.runner import read_table
from tests.rows import TERMINAL_CELLS, centre, ride, rides_df, zones_df

AT = centre(TERMINAL_CELLS["TERMINAL_3"])


def deliver(spark, folder, number, rows):
    """One file with ``rows``, newer than the files before it."""
    rides_df(spark, rows).coalesce(1).write.parquet(f"{folder}-{number}")
    part = next(n for n in fs.list_names(spark, f"{folder}-{number}") if n.startswith("part-"))
    fs.mkdirs(spark, folder)
    fs.rename(spark, f"{folder}-{number}/{part}", f"{folder}/{number}.parquet")
    fs.set_mtime(spark, f"{folder}/{number}.parquet", 1_600_000_000_000 + number * 1000)


def start(ride_id, event_time, ingest):
    return ride(ride_id, True, event_time, AT, AT, ingest=ingest)


def late_ids(spark, table):
    return sorted(r.ride_id for r in read_table(spark, table).collect())


@pytest.mark.parametrize("stop_between", [False, True])
def test_files_of_one_arrival_instant_arrive_together(spark, tmp_path, stop_between):
    deliveries = [
        [start(1, "2026-10-30 10:30:00", "2026-10-30 10:30:10")],
        [start(2, "2026-10-30 09:10:00", "2026-10-30 10:30:10")],  # with the first, so not late
        [start(3, "2026-10-30 09:20:00", "2026-10-30 10:30:11")],  # a second later: late
    ]
    inp, zones = f"{tmp_path}/in", f"{tmp_path}/zones"
    zones_df(spark).write.parquet(zones)
    for n, rows in enumerate(deliveries):
        deliver(spark, inp, n, rows)
        if stop_between or n == 2:
            last = {"end_of_input": n == 2, "max_files_per_trigger": 1}
            ride_streams.stream_terminal_hourly_counts(spark, inp, zones, f"{tmp_path}/c1", f"{tmp_path}/counts", **last)
            ride_streams.stream_late_ride_events(spark, inp, f"{tmp_path}/c2", f"{tmp_path}/late", **last)
    counts = sorted((str(r.window_end), r.ride_count) for r in read_table(spark, f"{tmp_path}/counts").selectExpr(
        "string(window_end) window_end", "ride_count").collect())
    assert counts == [("2026-10-30 10:00:00", 1), ("2026-10-30 11:00:00", 1)]
    assert late_ids(spark, f"{tmp_path}/late") == [3]


def test_clocks_going_back_where_the_driver_runs(spark, tmp_path, monkeypatch):
    inp = f"{tmp_path}/in"
    deliver(spark, inp, 0, [start(1, "2026-11-01 06:30:00", "2026-11-01 06:30:05")])
    deliver(spark, inp, 1, [start(2, "2026-11-01 05:50:00", "2026-11-01 06:31:00")])
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        ride_streams.stream_late_ride_events(spark, inp, f"{tmp_path}/c", f"{tmp_path}/late", max_files_per_trigger=1)
        assert late_ids(spark, f"{tmp_path}/late") == [2]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_rows_after_an_ended_input_repeat_nothing(spark, tmp_path):
    inp, ck, out = f"{tmp_path}/in", f"{tmp_path}/c", f"{tmp_path}/late"
    deliver(spark, inp, 0, [start(1, "2026-10-30 10:30:00", "2026-10-30 10:30:10")])
    deliver(spark, inp, 1, [start(2, "2026-10-30 09:10:00", "2026-10-30 10:31:00")])
    ride_streams.stream_late_ride_events(spark, inp, ck, out)
    assert late_ids(spark, out) == [2]
    deliver(spark, inp, 2, [start(3, "2026-10-30 08:10:00", "2026-10-30 10:32:00")])
    ride_streams.stream_late_ride_events(spark, inp, ck, out)
    ride_streams.stream_late_ride_events(spark, inp, ck, out)
    assert late_ids(spark, out) == [2, 3]
