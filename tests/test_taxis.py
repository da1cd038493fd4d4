"""Shifts, taxis under way, ride times and stands, against plain counting on small tables."""

import datetime as dt
import random

from pyspark.sql import functions as F

from hackney.plans import taxis
from tests.rows import TERMINAL_CELLS, centre, ride, ts, write_tables

T1, T2 = (centre(TERMINAL_CELLS[f"TERMINAL_{n}"]) for n in (1, 2))
CITY = (-73.98, 40.75)


def _trips(rng, n, first="2026-10-30 00:00:00", longest=3 * 3600):
    """Start and end events of ``n`` made-up trips, and the trips as ``(pickup, drop-off, start, end)``."""
    events, trips = [], []
    for i in range(n):
        start = ts(first) + dt.timedelta(seconds=rng.randrange(0, 36_000, 300))
        end = start + dt.timedelta(seconds=rng.randrange(300, longest, 300))
        a, b = rng.choice([T1, T2, CITY]), rng.choice([T1, T2, CITY])
        events += [ride(i, True, start, a, b), ride(i, False, end, a, b), *([ride(i, False, end, a, b)] if i % 9 == 0 else [])]
        trips.append((a, b, start, end))
    return events, trips


def test_shifts_end_with_a_long_break(spark, tmp_path):
    def event(ride_id, at, taxi=1, driver=5):
        return ride(ride_id, True, at, taxi=taxi, driver=driver, ingest="2026-10-30 00:00:00")

    rows = [event(1, "2026-10-30 20:00:00"), event(1, "2026-10-30 23:59:59", driver=None), event(2, "2026-10-31 03:59:58", driver=6),
            event(2, "2026-10-31 07:59:58"), event(2, "2026-10-31 07:59:58"), event(3, None), event(4, "2026-10-30 20:00:00", taxi=2, driver=None),
            event(5, "2026-10-30 20:00:00", taxi=taxis.UNKNOWN_TAXI)]
    got = taxis.taxi_shifts(spark, write_tables(tmp_path, spark, rides=rows)).selectExpr(
        "taxi_id", "date_format(shift_start, 'dd HH:mm:ss')", "date_format(shift_end, 'dd HH:mm:ss')", "rides", "drivers").collect()
    assert sorted(map(tuple, got)) == [(1, "30 20:00:00", "31 03:59:58", 2, 2), (1, "31 07:59:58", "31 07:59:58", 1, 1),
                                       (2, "30 20:00:00", "30 20:00:00", 1, 0)]


def test_taxis_under_way_equal_a_count_per_instant(spark, tmp_path):
    events, trips = _trips(random.Random(2), 150)
    trips += [(T1, CITY, ts("2026-11-01 04:30:00"), ts("2026-11-01 08:30:00"))]  # four hours, across the change of clocks
    events += [ride(900, True, trips[-1][2], T1), ride(900, False, trips[-1][3], T1, CITY), ride(901, True, trips[-1][2], T1),
               ride(902, True, "2026-11-02 10:00:00", T1), ride(902, False, "2026-11-02 14:00:01", T1, CITY), ride(903, False, "2026-11-02 10:00:00", T1, T1)]
    expected = {}
    for name, at in (("TERMINAL_1", T1), ("TERMINAL_2", T2)):
        own = [(s, e) for a, b, s, e in trips if at in (a, b)]
        instant = min(s for s, _ in own)
        while instant < ts("2026-11-01 09:00:00"):
            n = sum(s <= instant < e for s, e in own)
            hour = instant.replace(minute=0) + dt.timedelta(hours=1)
            if n > expected.get((name, hour), (0,))[0]:
                expected[name, hour] = (n, instant)
            instant += dt.timedelta(seconds=300)
    got = taxis.terminal_taxis_underway(spark, write_tables(tmp_path, spark, rides=events)).withColumns(
        {c: F.unix_seconds(c) for c in ("window_end", "peak_time")}).collect()
    assert {(r["terminal"], r["window_end"]): (r["peak_taxis"], r["peak_time"]) for r in got} == {
        (name, hour.timestamp()): (n, at.timestamp()) for (name, hour), (n, at) in expected.items()}
    hours = [r["hour_of_day"] for r in sorted(got, key=lambda r: r["window_end"]) if r["window_end"] > ts("2026-11-01 00:00:00").timestamp()]
    assert hours == [1, 1, 2, 3, 4]


def test_ride_times_come_from_daily_summaries(spark, tmp_path):
    rng, events, took = random.Random(4), [], {}
    for day in (1, 2, 5, 20):
        for _ in range(400):
            start = ts(f"2026-10-{day:02} 12:00:00") + dt.timedelta(seconds=rng.randrange(20_000))
            seconds = rng.randrange(60, 14_401)
            events += [ride(len(events), True, start, T1), ride(len(events), False, start + dt.timedelta(seconds=seconds), T1, CITY)]
            took.setdefault(day, []).append(seconds)
    folder, kept = write_tables(tmp_path, spark, rides=events), f"{tmp_path}/kept"
    week = taxis.terminal_ride_times(spark, folder, summaries=kept).collect()
    days = taxis.ride_times_of_periods(spark.read.parquet(kept), days=1).collect()
    assert spark.read.parquet(kept).count() == 4
    for rows, length in ((week, 7), (days, 1)):
        assert sorted(r["local_date"].day for r in rows) == [1, 2, 5, 20]
        for r in rows:
            times = [s for day, some in took.items() if 0 <= r["local_date"].day - day < length for s in some]
            assert r["ride_count"] == len(times)
            for p, value in ((50, r["p50_s"]), (90, r["p90_s"])):
                assert 100 * sum(s <= value for s in times) >= (p - 1) * len(times)
                assert 100 * sum(s < value for s in times) <= (p + 1) * len(times)


def test_stands_stand_where_pickups_are(spark, tmp_path):
    rng = random.Random(6)
    places = [(-74.0, 40.7), (-73.9, 40.8), (-73.8, 40.65)]
    events = [ride(i, True, None, (x + rng.uniform(-2e-4, 2e-4), y + rng.uniform(-2e-4, 2e-4)))
              for n, (x, y) in zip((50, 20, 5), places) for i in range(n)] + [ride(0, True, None, (0.0, 0.0)), ride(0, False, None, places[0], places[0])]
    folder = write_tables(tmp_path, spark, rides=events)
    got = sorted((r["pickups"], round(r["lon"], 3), round(r["lat"], 3)) for r in taxis.taxi_stand_sites(spark, folder, stands=3).collect())
    assert got == [(5, -73.8, 40.65), (20, -73.9, 40.8), (50, -74.0, 40.7)]
    assert taxis.taxi_stand_sites(spark, write_tables(tmp_path / "none", spark, rides=events[-2:])).collect() == []
    few = taxis.taxi_stand_sites(spark, write_tables(tmp_path / "few", spark, rides=[ride(1, True, None, CITY)] * 3)).collect()
    assert [r["pickups"] for r in few] == [3]
