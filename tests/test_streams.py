"""Streams on hand-made rows: stopped half-way, restarted, and while they run."""

import pytest

from hackney.sources.ride_csv import HEADER
from hackney.streaming import fs
from hackney.streaming import rides as ride_streams
from hackney.streaming.alerts import stream_long_ride_alerts
from hackney.streaming.delivered import stream_busiest_terminal_from_files
from hackney.streaming.runner import read_table
from hackney.streaming.words import read_trending_words, stream_trending_words
from tests.rows import TERMINAL_CELLS, centre, ride, zones_df
from tests.streams import deliver, deliver_lines, in_two_runs, while_running

T3, T5 = (centre(TERMINAL_CELLS[f"TERMINAL_{n}"]) for n in (3, 5))
CITY = (-73.98, 40.75)


@pytest.fixture
def zones(spark, tmp_path):
    zones_df(spark).write.parquet(f"{tmp_path}/zones")
    return f"{tmp_path}/zones"


def pickups(at, *times, first_id=0, ingest=None):
    return [ride(first_id + i, True, f"2026-10-30 {t}", at, CITY, ingest=ingest and f"2026-10-30 {ingest}") for i, t in enumerate(times)]


def hours(spark, table, *columns):
    rows = read_table(spark, table).selectExpr("date_format(window_end, 'HH:mm') AS at", *columns).collect()
    return sorted(tuple(r) for r in rows)


def test_busiest_terminal_of_chained_windows(spark, tmp_path, zones):
    deliveries = [
        pickups(T3, "10:05:00", "10:10:00") + pickups(T5, "10:12:00", "10:20:00"),  # a tie: the greater name
        pickups(T3, "11:00:00", "11:30:00", "11:59:59"),
        pickups(T5, "11:40:00", ingest="12:00:10") + pickups(T3, "12:30:00"),
        pickups(T5, "11:41:00", "11:42:00", "11:43:00", ingest="12:59:00") + pickups(T5, "13:10:00"),  # after their hour closed
    ]
    run = lambda end: ride_streams.stream_busiest_terminal(
        spark, f"{tmp_path}/in", zones, f"{tmp_path}/ck", f"{tmp_path}/out", end_of_input=end, max_files_per_trigger=1)
    in_two_runs(spark, f"{tmp_path}/in", deliveries, run)
    assert hours(spark, f"{tmp_path}/out", "terminal", "ride_count", "hour_of_day") == [
        ("11:00", "TERMINAL_5", 2, 7), ("12:00", "TERMINAL_3", 3, 8), ("13:00", "TERMINAL_3", 1, 9), ("14:00", "TERMINAL_5", 1, 10)]


def test_popular_places_stopped_half_way(spark, tmp_path):
    deliveries = [pickups(CITY, "10:01:00", "10:04:00"), pickups(CITY, "10:06:00", first_id=5), pickups(CITY, "10:07:00", ingest="10:12:00", first_id=7),
                  pickups(CITY, "10:30:00", first_id=9)]
    run = lambda end: ride_streams.stream_popular_places(
        spark, f"{tmp_path}/in", f"{tmp_path}/ck", f"{tmp_path}/out", threshold=3, window="10 minutes", end_of_input=end, max_files_per_trigger=1)
    in_two_runs(spark, f"{tmp_path}/in", deliveries, run)
    # 10:00 to 10:10 has four pickups; 10:05 to 10:15 only two
    assert hours(spark, f"{tmp_path}/out", "is_start", "ride_count") == [("10:10", True, 4)]


def test_stateless_streams_stopped_half_way(spark, tmp_path, zones):
    bad = ride(50, True, None, T3, CITY, ingest="2026-10-30 10:00:00")
    deliveries = [pickups(T3, "10:00:00"), [bad, *pickups(CITY, "10:01:00", first_id=1)], pickups(T5, "10:02:00", first_id=2), [bad]]

    def run(_):
        ride_streams.stream_terminal_events(spark, f"{tmp_path}/in", zones, f"{tmp_path}/ck", f"{tmp_path}/tagged", max_files_per_trigger=1)
        ride_streams.stream_ride_event_validation(spark, f"{tmp_path}/in", f"{tmp_path}/ck", f"{tmp_path}/bad", f"{tmp_path}/good", max_files_per_trigger=1)

    in_two_runs(spark, f"{tmp_path}/in", deliveries, run)
    ids = lambda name, *more: sorted(tuple(r) for r in read_table(spark, f"{tmp_path}/{name}").select("ride_id", *more).collect())
    assert ids("tagged", "terminal") == [(0, "TERMINAL_3"), (2, "TERMINAL_5"), (50, "TERMINAL_3"), (50, "TERMINAL_3")]
    assert ids("bad", "reason") == [(50, "no_time")] * 2
    assert ids("good") == [(0,), (1,), (2,)]


def test_window_is_written_while_the_stream_runs(spark, tmp_path, zones):
    inp, out = f"{tmp_path}/in", f"{tmp_path}/out"
    deliver(spark, inp, 0, pickups(T3, "10:10:00"))
    late = iter([pickups(T5, "11:30:00"), pickups(T5, "11:31:00"), pickups(T5, "11:32:00")])
    number = iter(range(1, 4))

    def written():
        # more files arrive after the job has started
        for rows in late:
            deliver(spark, inp, next(number), rows)
        return fs.exists(spark, f"{out}/_spark_metadata/0") and read_table(spark, out).count() > 0

    job = lambda: ride_streams.stream_terminal_hourly_counts(spark, inp, zones, f"{tmp_path}/ck", out, window="30 minutes", every="1 second")
    assert while_running(spark, job, written) == []
    assert hours(spark, out, "terminal", "ride_count") == [("10:30", "TERMINAL_3", 1)]
    # the same job goes on from there and ends with its input
    ride_streams.stream_terminal_hourly_counts(spark, inp, zones, f"{tmp_path}/ck", out, window="30 minutes")
    assert hours(spark, out, "terminal", "ride_count") == [("10:30", "TERMINAL_3", 1), ("12:00", "TERMINAL_5", 3)]


def test_failure_of_a_running_stream_is_raised(spark, tmp_path, zones):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "0.parquet").write_text("no parquet file")
    with pytest.raises(Exception, match="parquet"):
        ride_streams.stream_terminal_hourly_counts(spark, f"{tmp_path}/in", zones, f"{tmp_path}/ck", f"{tmp_path}/out", every="1 second")


def test_long_ride_alerts(spark, tmp_path):
    def event(ride_id, is_start, at, ingest=None, taxi=7):
        return ride(ride_id, is_start, at and f"2026-10-30 {at}", ingest=f"2026-10-30 {ingest or at}", taxi=taxi)

    deliveries = [
        [event(1, True, "10:00:00"), event(2, True, "10:00:01"), event(3, False, "10:00:02")],
        [event(2, False, None, "10:30:00"), event(4, True, "11:00:00", taxi=9), event(4, True, "10:59:59", "11:00:00", taxi=8)],
        [event(3, True, "09:59:00", "11:30:00"), event(5, True, "11:50:00"), event(6, True, "11:50:00")],
        [event(7, True, "12:01:00"), event(1, False, "12:01:10")],  # the end of 1 sees 12:00:00: too late
        [event(1, True, "10:00:00", "12:20:00"), event(8, True, "09:00:00", "12:30:00"), event(5, False, "13:51:00", "13:51:00")],
        [event(6, False, "13:50:00", "13:51:01"), event(9, True, "14:00:00")],  # 6 sees 13:50:00, its deadline
    ]

    def run(end):
        stream_long_ride_alerts(spark, f"{tmp_path}/in", f"{tmp_path}/ck", f"{tmp_path}/alerts", end_of_input=end, max_files_per_trigger=1)

    in_two_runs(spark, f"{tmp_path}/in", deliveries, run)
    rows = read_table(spark, f"{tmp_path}/alerts").selectExpr("ride_id", "date_format(start_time, 'HH:mm:ss')", "taxi_id").collect()
    assert sorted(map(tuple, rows)) == [(1, "10:00:00", 7), (4, "10:59:59", 8), (6, "11:50:00", 7), (8, "09:00:00", 7)]


def _line(at, position, flag="START"):
    lon, lat = position
    times = f"2026-10-30 {at}," if flag == "START" else f",2026-10-30 {at}"
    return f"500000000001,{flag},{times},{lon},{lat},{lon},{lat},1,7013000154,8100000060"


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_busiest_terminal_from_files_in_any_order(spark, tmp_path, zones, order):
    # made-up delivered files
    files = [[HEADER, _line("10:00:00", T3), "broken line", ""], [_line("10:30:00", T5), _line("10:59:59", T5, "END"), _line("11:00:00", T3)],
             [_line("10:01:00", T3), _line("10:01:00", T3), _line("10:02:00", CITY)]]
    (tmp_path / "in").mkdir()
    seen = []
    for n in order:
        (tmp_path / "in" / f"{n}.csv").write_text("\n".join(files[n]))
        stream_busiest_terminal_from_files(spark, f"{tmp_path}/in", zones, f"{tmp_path}/ck", f"{tmp_path}/out", f"{tmp_path}/bad")
        seen.append(hours(spark, f"{tmp_path}/out", "terminal", "ride_count", "hour_of_day"))
    assert seen[-1] == [("11:00", "TERMINAL_3", 3, 7), ("12:00", "TERMINAL_3", 1, 8)]
    if order[0] == 0:  # the second file changes the first hour, the third one changes it back
        assert seen[:2] == [[("11:00", "TERMINAL_3", 1, 7)], [("11:00", "TERMINAL_5", 2, 7), ("12:00", "TERMINAL_3", 1, 8)]]
    assert [(r["file_name"], r["line_no"], r["line"]) for r in read_table(spark, f"{tmp_path}/bad").collect()] == [("0.csv", 3, "broken line")]


def test_trending_words_fade(spark, tmp_path):
    inp = f"{tmp_path}/in"
    run = lambda: stream_trending_words(spark, inp, f"{tmp_path}/ck", f"{tmp_path}/scores", max_files_per_trigger=1)
    deliver_lines(spark, inp, 0, ["Old both both"], "2026-11-01 02:00:00")
    deliver_lines(spark, inp, 1, ["first"], "2026-11-01 00:00:00")  # older than the file before it
    run()
    deliver_lines(spark, inp, 2, ["new, both"], "2026-11-01 03:00:00")
    deliver_lines(spark, inp, 3, [None], "2026-11-02 02:00:00")  # moves the time on without a word
    run()
    got = {r["word"]: (r["recent_score"], r["usual_score"], r["trend"]) for r in read_trending_words(spark, f"{tmp_path}/scores").collect()}
    expected = {w: tuple(sum(2 ** (-age / h) for age in ages) for h in (1, 24)) for w, ages in
                {"old": [24], "both": [24, 24, 23], "first": [26], "new": [23]}.items()}
    assert set(got) == set(expected)
    for w, (recent, usual) in expected.items():
        assert got[w] == pytest.approx((recent, usual, 24 * recent / usual), rel=1e-12)


def test_old_scores_end_at_zero(spark, tmp_path):
    deliver_lines(spark, f"{tmp_path}/in", 0, ["gone"], "2026-01-01 00:00:00")
    deliver_lines(spark, f"{tmp_path}/in", 1, ["here"], "2029-12-31 00:00:00")
    stream_trending_words(spark, f"{tmp_path}/in", f"{tmp_path}/ck", f"{tmp_path}/scores")
    got = {r["word"]: r["trend"] for r in read_trending_words(spark, f"{tmp_path}/scores").collect()}
    assert got == {"gone": None, "here": 24.0}
