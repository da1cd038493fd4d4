"""Trips, ride-time estimates, late corrections and jobs that start from files, on hand-made rows."""

import gzip

from hackney.plans import airport, places, trips
from hackney.sources.ride_csv import read_ride_files
from tests.rows import TERMINAL_CELLS, centre, ride, rides_df, ts, write_tables

T1, T2 = centre(TERMINAL_CELLS["TERMINAL_1"]), centre(TERMINAL_CELLS["TERMINAL_2"])


def test_trips_take_the_first_events_and_keep_incomplete_rides(spark):
    rows = [ride(1, True, "2026-10-30 10:00:00", T1, T2), ride(1, True, "2026-10-30 10:00:00", T1, T2),
            ride(1, False, "2026-10-30 10:20:30", T1, T2), ride(1, False, "2026-10-30 10:40:00", T1, T1),
            ride(2, True, "2026-10-30 11:00:00", T1), ride(3, False, "2026-10-30 12:00:00"),
            ride(4, None, "2026-10-30 12:00:00", T1, T2), ride(5, True, None, T1, T2)]
    got = sorted(tuple(r) for r in trips.match_trips(rides_df(spark, rows)).selectExpr(
        "ride_id", "start_time is null", "duration_s", "pickup_cell_id", "dropoff_cell_id").collect())
    assert got == [(1, False, 1230.0, 71436, 71688), (2, False, None, 71436, None), (3, True, None, None, None)]


def test_ride_times_come_from_rides_that_ended_before(spark):
    near, far = (-73.99, 40.70), (-73.90, 40.80)
    rows = []
    for i in range(30):
        for k, (to, minutes) in enumerate(((near, 5), (far, 40))):
            start = (-73.98, 40.70)
            rows += [ride(10 * i + k, True, "2026-10-30 10:00:00", start, to), ride(10 * i + k, False, f"2026-10-30 10:{minutes:02}:00", start, to)]
    rows += [ride(900, True, "2026-11-02 10:00:00", (-73.98, 40.70), near), ride(901, True, "2026-11-02 10:00:00", (-73.98, 40.70), far),
             ride(902, True, "2026-11-02 10:00:00"), ride(900, False, "2026-11-02 13:00:00", (-73.98, 40.70), near)]
    rides = rides_df(spark, rows)
    since = "2026-11-01 00:00:00+00:00"
    got = {r.ride_id: r.predicted_s for r in trips.estimate_ride_times(rides, trips.learn_ride_times(rides, since), since).collect()}
    assert got[900] == 300 and got[901] == 2400 and got[902] in (300, 2400) and len(got) == 3
    nothing = trips.learn_ride_times(rides, "2020-01-01 00:00:00+00:00")
    assert {r.predicted_s for r in trips.estimate_ride_times(rides, nothing, since).collect()} == {900.0}


def test_late_events_correct_the_published_hour(spark, tmp_path):
    rows = [ride(1, True, "2026-10-30 10:10:00", T1, T1), ride(2, True, "2026-10-30 11:01:00", T2, T2),
            ride(3, True, "2026-10-30 10:59:00", T1, T1, ingest="2026-10-30 11:01:00"),  # arrives with the event that closes the hour
            ride(4, True, "2026-10-30 10:30:00", T1, T1, ingest="2026-10-30 11:01:01"),
            ride(5, True, "2026-10-30 10:30:00", T2, T2, ingest="2026-10-30 12:00:00")]
    folder = write_tables(tmp_path, spark, rides=rows)
    found = airport.terminal_count_corrections(spark, folder)
    assert sorted((r.terminal, r.window_end.minute, r.published_count, r.late_count, r.corrected_count) for r in found.collect()) == [
        ("TERMINAL_1", 0, 2, 1, 3), ("TERMINAL_2", 0, 0, 1, 1)]
    published = spark.createDataFrame([("TERMINAL_1", ts("2026-10-30 11:00:00"), 7, 2), ("TERMINAL_2", ts("2026-10-30 12:00:00"), 8, 1)],
                                      "terminal string, window_end timestamp, hour_of_day int, ride_count long")
    merged = airport.correct_published_counts(published, found).collect()
    assert sorted((r.terminal, r.hour_of_day, r.ride_count) for r in merged) == [("TERMINAL_1", 7, 3), ("TERMINAL_2", 7, 1), ("TERMINAL_2", 8, 1)]


def test_jobs_start_from_delivered_files(spark, tmp_path):
    # Made-up delivered lines: the same rides as files and as a table.
    rows, lines = [], []
    for i in range(21):
        rows.append(ride(i, True, f"2026-10-30 10:05:{i:02}", T1, T2))
        lines.append(f"{i},START,2026-10-30 10:05:{i:02},,{T1[0]!r},{T1[1]!r},{T2[0]!r},{T2[1]!r},1,2013000001,1\r")
    for day, part in (("d1", lines[:10]), ("d2", [*lines[10:], "bad line"])):
        (tmp_path / "files" / f"day={day}").mkdir(parents=True)
        with gzip.open(tmp_path / "files" / f"day={day}" / "r.csv.gz", "wt", newline="") as out:
            out.write("\n".join(part) + "\n")
    folder, files = write_tables(tmp_path, spark, rides=rows), str(tmp_path / "files")
    for job in (airport.busiest_terminal_per_hour, places.popular_places):
        expected = sorted(map(tuple, job(spark, folder).collect()))
        assert expected and sorted(map(tuple, job(spark, folder, ride_files=files).collect())) == expected
    # files of one name in two folders are numbered apart
    assert sorted(r.line_no for r in read_ride_files(spark, files).collect()) == sorted([*range(1, 11), *range(1, 13)])
