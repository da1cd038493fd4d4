"""Jobs over a handful of hand-made events and lines, with every expected row written out."""

import pytest

from hackney.plans import airport, places, words
from tests.rows import TERMINAL_CELLS, centre, ride, write_tables

T1, T2, TOWN, NO_FIX = centre(TERMINAL_CELLS["TERMINAL_1"]), centre(TERMINAL_CELLS["TERMINAL_2"]), centre(100), (0.0, 0.0)
END = "date_format(window_end, 'HH:mm')"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rides = [
        ride(1, True, "2026-10-30 10:05:00", T1, T2),
        ride(2, False, "2026-10-30 10:50:00", T1, T2),
        ride(3, True, "2026-10-30 10:10:00", NO_FIX, T1),
        ride(4, True, "2026-10-30 11:00:00", TOWN, T1),
        ride(5, True, "2026-10-30 11:10:00", T1, NO_FIX),
    ]
    return write_tables(tmp_path_factory.mktemp("tables"), spark, rides=rides, feed=["To be to", "be or", None, "or"])


CASES = [
    (airport.terminal_tags, ["ride_id", "cell_id", "terminal"],
     [(1, 71436, "TERMINAL_1"), (2, 71688, "TERMINAL_2"), (3, None, "NOT_A_TERMINAL"), (4, 100, "NOT_A_TERMINAL"), (5, 71436, "TERMINAL_1")]),
    (airport.terminal_events, ["ride_id", "terminal"], [(1, "TERMINAL_1"), (2, "TERMINAL_2"), (5, "TERMINAL_1")]),
    (airport.airport_destination_cells, ["terminal", "dest_cell_id", "ride_count"], [("TERMINAL_1", 71688, 1), ("TERMINAL_1", None, 1)]),
    (places.rides_in_area, ["ride_id"], [(1,), (2,), (4,)]),
    (places.ride_cells, ["ride_id", "cell_id"], [(1, 71436), (2, 71688), (3, None), (4, 100), (5, 71436)]),
    (places.cell_centers, ["cell_id", "round(lon, 5)", "round(lat, 6)"],
     [(100, -73.9093, 40.999375), (71436, -73.7889, 40.643125), (71688, -73.7861, 40.641875)]),
    (places.hourly_windows, ["ride_id", END, "hour_of_day"], [(1, "11:00", 7), (2, "11:00", 7), (3, "11:00", 7), (4, "12:00", 8), (5, "12:00", 8)]),
    (places.sliding_windows, ["ride_id", END],
     [(1, "10:10"), (1, "10:15"), (1, "10:20"), (2, "10:55"), (2, "11:00"), (2, "11:05"), (3, "10:15"), (3, "10:20"), (3, "10:25"),
      (4, "11:05"), (4, "11:10"), (4, "11:15"), (5, "11:15"), (5, "11:20"), (5, "11:25")]),
    (places.cell_hourly_counts, ["cell_id", "is_start", END, "ride_count"],
     [(100, True, "12:00", 1), (71436, True, "11:00", 1), (71436, True, "12:00", 1), (71688, False, "11:00", 1)]),
    (places.busiest_cell_per_hour, [END, "hour_of_day", "cell_id", "ride_count"], [("11:00", 7, 71688, 1), ("12:00", 8, 71436, 1)]),
    (words.hourly_word_counts, [END, "word", "word_count"], [("01:00", "be", 2), ("01:00", "or", 2), ("01:00", "to", 2)]),
    (words.top_word_per_hour, [END, "word", "word_count"], [("01:00", "to", 2)]),
]


@pytest.mark.parametrize(("job", "columns", "expected"), CASES, ids=[c[0].__name__ for c in CASES])
def test_rows(spark, folder, job, columns, expected):
    got = [tuple(r) for r in job(spark, folder).selectExpr(*columns).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
