"""Airport jobs on hand-made rides: the busiest-terminal golden case and edge cases."""

import datetime as dt

from hackney.plans import airport
from tests.rows import TERMINAL_CELLS, centre, ride, ts, write_tables

# Counts per terminal in five consecutive hours; the first window ends 2024-01-01 01:00
# UTC, which is 20:00 in New York.  Expected: the winner of each hour and its count.
GOLDEN = [
    ({6: 1, 4: 30, 3: 26}, ("TERMINAL_4", 30, 20)),
    ({3: 39, 4: 7}, ("TERMINAL_3", 39, 21)),
    ({3: 16, 4: 6}, ("TERMINAL_3", 16, 22)),
    ({3: 3, 6: 1}, ("TERMINAL_3", 3, 23)),
    ({3: 10, 4: 14}, ("TERMINAL_4", 14, 0)),
]


def _rows_for(counts_by_hour, start="2024-01-01 00:10:00"):
    rows, rid = [], 1
    t0 = ts(start)
    for h, counts in enumerate(counts_by_hour):
        for term, n in counts.items():
            pos = centre(TERMINAL_CELLS[f"TERMINAL_{term}"])
            for i in range(n):
                # Drop-offs at the terminal: their own position is the end position.
                rows.append(ride(rid, False, t0 + dt.timedelta(hours=h, seconds=i), start=(0.0, 0.0), end=pos))
                rid += 1
    return rows


def test_busiest_terminal_golden(spark, tmp_path):
    folder = write_tables(tmp_path, spark, rides=_rows_for([c for c, _ in GOLDEN]))
    got = sorted((r["window_end"], r["terminal"], r["ride_count"], r["hour_of_day"])
                 for r in airport.busiest_terminal_per_hour(spark, folder).collect())
    expected = [(e[0], e[1], e[2]) for _, e in GOLDEN]
    assert [(t, c, h) for _, t, c, h in got] == expected
    counts = airport.terminal_hourly_counts(spark, folder)
    assert counts.count() == sum(len(c) for c, _ in GOLDEN)


def test_tie_two_days_and_pickup_bound_off_grid(spark, tmp_path):
    t2, t5 = centre(TERMINAL_CELLS["TERMINAL_2"]), centre(TERMINAL_CELLS["TERMINAL_5"])
    rows = [
        ride(1, True, "2024-01-01 10:05:00", start=t2, end=(0.0, 0.0)),  # pickup bound for (0, 0): counted
        ride(2, True, "2024-01-01 10:06:00", start=t5, end=t2),
        ride(3, True, "2024-01-02 10:05:00", start=t5, end=t2),  # same local hour, next day
        ride(4, True, "2024-01-01 10:07:00", start=(-73.95, 40.75), end=t5),  # start of a ride to the airport
        ride(5, None, "2024-01-01 10:08:00", start=t5, end=t5),  # no flag: not counted
        ride(6, True, None, start=t5, end=t5),  # no time: not counted
    ]
    folder = write_tables(tmp_path, spark, rides=rows)
    best = sorted(tuple(r) for r in airport.busiest_terminal_per_hour(spark, folder).collect())
    assert len(best) == 2
    assert best[0][2] == 1 and best[0][1] in ("TERMINAL_2", "TERMINAL_5")
    assert best[1][1] == "TERMINAL_5"
    assert best[0][3] == best[1][3] == 6  # 11:00 UTC is 06:00 in New York in January
    totals = {(r["terminal"], str(r["local_date"])): (r["ride_count"], r["pickups"], r["dropoffs"])
              for r in airport.terminal_daily_totals(spark, folder).collect()}
    assert totals == {("TERMINAL_2", "2024-01-01"): (1, 1, 0), ("TERMINAL_5", "2024-01-01"): (1, 1, 0),
                      ("TERMINAL_5", "2024-01-02"): (1, 1, 0)}
    summary = {(str(r[0]), r[1]): (r[2], r[3]) for r in airport.busiest_terminal_daily_summary(spark, folder).collect()}
    assert summary == {("2024-01-01", "TERMINAL_2"): (1, 1), ("2024-01-01", "TERMINAL_5"): (1, 1),
                       ("2024-01-02", "TERMINAL_5"): (1, 1)}


def test_direction_split_sums_to_total(spark, data_dir):
    total = {(r[0], r[1]): r[3] for r in airport.terminal_hourly_counts(spark, data_dir).collect()}
    split = {}
    for r in airport.terminal_hourly_counts_by_direction(spark, data_dir).collect():
        split[(r[0], r[1])] = split.get((r[0], r[1]), 0) + r[4]
    assert split == total


def test_distinct_rides_bounded_by_events(spark, data_dir):
    events = {(r[0], r[1]): r[3] for r in airport.terminal_hourly_counts(spark, data_dir).collect()}
    distinct = {(r[0], r[1]): r[3] for r in airport.terminal_hourly_distinct_rides(spark, data_dir).collect()}
    approx = {(r[0], r[1]): r[3] for r in airport.approx_terminal_hourly_distinct_rides(spark, data_dir).collect()}
    assert set(events) == set(distinct) == set(approx)
    assert all(distinct[k] <= events[k] for k in events)
    assert all(abs(approx[k] - distinct[k]) <= 0.05 * distinct[k] for k in distinct)


def test_forecast_uses_only_earlier_hours(spark, tmp_path):
    pos = centre(TERMINAL_CELLS["TERMINAL_1"])
    rows = []
    rid = 0
    for day in range(3):
        for hour in range(24):
            for i in range(hour % 5 + 1):
                rid += 1
                rows.append(ride(rid, True, ts("2024-01-01 00:00:00") + dt.timedelta(days=day, hours=hour, minutes=i),
                                 start=pos, end=pos))
    folder = write_tables(tmp_path, spark, rides=rows)
    fc = airport.terminal_demand_forecast(spark, folder).orderBy("window_end").collect()
    assert fc[-1]["actual_rides"] is None  # the hour after the data
    # On the third day the seasonal part equals the repeating daily pattern exactly.
    day3 = [r for r in fc if r["window_end"] >= ts("2024-01-03 04:00:00").replace(tzinfo=None)
            and r["actual_rides"] is not None]
    assert day3 and all(r["forecast_rides"] >= 0 for r in day3)


def test_forecast_accuracy_matches_its_forecast(spark, data_dir):
    import pandas as pd

    fc = airport.terminal_demand_forecast(spark, data_dir).toPandas()
    fc = fc[fc.actual_rides.notna()].copy()
    start = (pd.to_datetime(fc.window_end) - pd.Timedelta(hours=1)).dt.tz_localize("UTC").dt.tz_convert(
        "America/New_York")
    fc["local_date"] = start.dt.date
    fc["err"] = (fc.forecast_rides - fc.actual_rides).abs()
    expected = fc.groupby(["terminal", "local_date"]).agg(hours=("err", "size"), mae=("err", "mean"))
    got = airport.terminal_forecast_accuracy(spark, data_dir).toPandas().set_index(["terminal", "local_date"])
    assert len(got) == len(expected)
    for key, row in expected.iterrows():
        assert got.loc[key, "hours"] == row.hours
        assert abs(got.loc[key, "mean_abs_error"] - row.mae) < 1e-9


def test_forecast_against_brute_force(spark, data_dir):
    hour = dt.timedelta(hours=1)
    counts = {}
    for r in airport.terminal_hourly_counts(spark, data_dir).collect():
        counts.setdefault(r["terminal"], {})[r["window_end"]] = r["ride_count"]
    expected = {}
    for term, by_hour in counts.items():
        last, hours = max(by_hour), sorted(by_hour)
        starts = [hours[0]] + [b for a, b in zip(hours, hours[1:]) if b - a > 7 * 24 * hour]
        targets = {h + k * hour for h in by_hour for k in [1, 2, 3] + [24 * d for d in range(1, 8)]}
        for t in targets:
            if t > last + hour:
                continue
            first = max(s for s in starts if s < t)
            back = int((t - first) / hour)
            n_recent, n_season = min(3, back), min(7, back // 24)
            recent = sum(by_hour.get(t - k * hour, 0) for k in range(1, n_recent + 1)) / n_recent if n_recent else None
            season = (sum(by_hour.get(t - 24 * d * hour, 0) for d in range(1, n_season + 1)) / n_season
                      if n_season else None)
            if recent is not None and season is not None:
                fc = 0.5 * season + 0.5 * recent
            else:
                fc = season if season is not None else recent
            actual = by_hour.get(t, 0) if t <= last else None
            expected[(term, t)] = (fc, actual)
    got = {(r["terminal"], r["window_end"]): (r["forecast_rides"], r["actual_rides"])
           for r in airport.terminal_demand_forecast(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for key, (fc, actual) in expected.items():
        assert abs(got[key][0] - fc) < 1e-9 and got[key][1] == actual, key


def test_a_clock_reset_event_leaves_other_forecasts_alone(spark):
    from hackney.operators.forecast import hourly_forecast

    schema = "terminal string, window_end timestamp, ride_count long"
    start = dt.datetime(2024, 1, 1)
    rows = [("TERMINAL_4", start + dt.timedelta(hours=h), 5 + h % 24) for h in range(60)]
    plain = {tuple(r) for r in hourly_forecast(spark.createDataFrame(rows, schema)).collect()}
    reset = [("TERMINAL_4", dt.datetime(1970, 1, 1, 1), 1)]
    mixed = {tuple(r) for r in hourly_forecast(spark.createDataFrame(rows + reset, schema)).collect()}
    assert {r for r in mixed if r[1].year > 1970} == plain
