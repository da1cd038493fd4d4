"""Quality operators: validation, dedup, lateness and percentiles against brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from hackney.operators.lateness import with_arrival_watermark
from hackney.operators.quality import exact_percentiles
from hackney.plans import quality
from tests.rows import centre, ride, rides_df, ts, write_tables


def test_validation_reasons_in_order(spark, tmp_path):
    inside = centre(60000)
    rows = [
        ride(1, True, None, start=inside, end=inside),  # no_time first, even with no flag
        ride(2, None, "2024-01-01 00:00:00", start=inside, end=inside),
        ride(3, True, "2024-01-01 00:00:00", start=(None, 40.7), end=inside),
        ride(4, False, "2024-01-01 00:00:00", start=inside, end=(0.0, 0.0)),
        ride(5, True, "2024-01-01 00:00:00", start=inside, end=(None, None)),  # other end plays no part
        ride(6, False, "2024-01-01 00:00:00", start=(0.0, 0.0), end=(-73.70, 40.50)),  # edge is inside
    ]
    folder = write_tables(tmp_path, spark, rides=rows)
    got = {r["ride_id"]: r["reason"] for r in quality.ride_event_validation(spark, folder).collect()}
    assert got == {1: "no_time", 2: "no_flag", 3: "no_position", 4: "outside_box"}


def test_dedup_keeps_first_arrival_and_counts_copies(spark, tmp_path):
    a = ride(1, True, "2024-01-01 00:00:00", start=(None, 40.7), end=(-73.9, 40.7), ingest="2024-01-01 00:00:05")
    a_resent = a[:-1] + (ts("2024-01-01 00:09:00"),)
    b = ride(1, True, "2024-01-01 00:00:00", start=(-73.95, 40.7), end=(-73.9, 40.7), ingest="2024-01-01 00:00:07")
    folder = write_tables(tmp_path, spark, rides=[a, a, a_resent, b])
    got = sorted((r["start_lon"] is None, r["ingest_time"], r["copies"])
                 for r in quality.ride_event_dedup(spark, folder).collect())
    assert got == [(False, ts("2024-01-01 00:00:07").replace(tzinfo=None), 1),
                   (True, ts("2024-01-01 00:00:05").replace(tzinfo=None), 3)]


def _brute_watermarks(rows):
    out = []
    for r in rows:
        earlier = [q[2] for q in rows if q[10] < r[10] and q[2] is not None]
        out.append(max(earlier) - dt.timedelta(seconds=60) if earlier else None)
    return out


def test_arrival_watermark_against_brute_force(spark):
    rng = random.Random(3)
    t0 = ts("2026-10-31 20:00:00")
    rows = []
    for i in range(400):
        arrival = t0 + dt.timedelta(seconds=rng.randrange(0, 3 * 86400))
        delay = rng.choice([1, 5, 30, 50, 200, 3000, 9000])
        et = None if rng.random() < 0.05 else arrival - dt.timedelta(seconds=delay, microseconds=rng.randrange(10**6))
        rows.append(ride(i, True, et, ingest=arrival))
    rows += rows[:20]  # exact repeats arrive together
    df = with_arrival_watermark(rides_df(spark, rows))
    got = sorted((r["ride_id"], r["ingest_time"], r["watermark"]) for r in df.collect())
    expected = sorted((r[0], r[10].replace(tzinfo=None), None if w is None else w.replace(tzinfo=None))
                      for r, w in zip(rows, _brute_watermarks(rows)))
    assert got == expected


def test_percentiles_against_brute_force(spark):
    rng = random.Random(5)
    vals = [(g, rng.choice([rng.uniform(-5, 5), rng.uniform(0, 100), float(rng.randrange(3))])) for g in range(5)
            for _ in range(rng.randrange(1, 300))]
    df = spark.createDataFrame(vals, "g int, v double")
    got = {r["g"]: (r["p50"], r["p99"]) for r in exact_percentiles(df, "g", "v", {"p50": 0.5, "p99": 0.99}).collect()}
    for g in {x for x, _ in vals}:
        xs = sorted(v for x, v in vals if x == g)
        n = len(xs)
        rank = lambda p: max(1, -(-p * n // 100))  # ceil(p/100 * n)
        assert got[g] == (xs[rank(50) - 1], xs[rank(99) - 1])


def test_late_events_follow_the_watermark(spark, data_dir):
    late = quality.late_ride_events(spark, data_dir)
    assert late.where(F.window("event_time", "1 hour").end > F.col("watermark")).count() == 0
    assert late.count() > 0


def test_quality_report_totals(spark, data_dir):
    report = quality.ride_event_quality(spark, data_dir).agg(F.sum("row_count"), F.sum("out_of_bound")).first()
    rides = spark.read.parquet(f"{data_dir}/ride_events.parquet").count()
    assert report[0] == rides and report[1] > 0


def test_csv_export_round_trip_is_exact(spark, data_dir):
    from tests.compare import assert_same_rows, rows_of_spark

    original = spark.read.parquet(f"{data_dir}/ride_events.parquet")
    back = quality.ride_events_csv_export(spark, data_dir)
    assert back.schema == original.schema or [f.dataType for f in back.schema] == [f.dataType for f in original.schema]
    assert_same_rows(rows_of_spark(back), rows_of_spark(original), "csv round trip")
