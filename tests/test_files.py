"""Reading delivered ride files from disk, and the command-line entry point."""

import gzip

from hackney.sources.ride_csv import HEADER, classify_lines, read_ride_files, valid_rides

# Made-up delivered file content for the test.
LINES = [
    "﻿" + HEADER + "\r",
    "500000000001,START,2026-10-25 00:34:31,,-73.980730,40.733302,-73.875450,40.747178,1,7013000154,8100000060\r",
    "500000000001,end,2026-10-25 00:34:31,2026-10-25 00:50:00,-73.98,40.73,-73.87,40.74,1,7013000154,8100000060",
    "",
]


def test_plain_and_gzip_files_keep_line_numbers(spark, tmp_path):
    content = "\n".join(LINES) + "\n"
    (tmp_path / "rides-a.csv").write_text(content, encoding="utf-8", newline="")
    with gzip.open(tmp_path / "rides-b.csv.gz", "wt", encoding="utf-8", newline="") as fh:
        fh.write(content)
    lines = read_ride_files(spark, str(tmp_path))
    got = sorted((r["file_name"], r["line_no"], r["line"]) for r in lines.collect())
    # The line reader drops a byte-order mark at the very start of a file.
    read_back = [LINES[0].lstrip("﻿")] + LINES[1:]
    expected = sorted((name, i + 1, text) for name in ("rides-a.csv", "rides-b.csv.gz")
                      for i, text in enumerate(read_back))
    assert got == expected
    rides = valid_rides(classify_lines(lines)).collect()
    assert sorted((r["file_name"], r["line_no"], r["is_start"]) for r in rides) == [
        ("rides-a.csv", 2, True), ("rides-a.csv", 3, False), ("rides-b.csv.gz", 2, True), ("rides-b.csv.gz", 3, False)]


def test_cli_runs_a_batch_job(spark, data_dir, tmp_path):
    from hackney.cli import main

    out = str(tmp_path / "busiest")
    main(["batch", "busiest_terminal_per_hour", "--tables", data_dir, "--output", out])
    assert spark.read.parquet(out).count() > 0
    out2 = str(tmp_path / "popular")
    main(["batch", "popular_places", "--tables", data_dir, "--output", out2, "--param", "threshold=25"])
    assert spark.read.parquet(out2).agg({"ride_count": "min"}).first()[0] >= 25


def test_line_numbers_span_many_splits(spark, tmp_path):
    # A made-up file of numbered lines, read with small splits so it spans many tasks.
    n = 20_000
    body = "".join(f"{i},x{'y' * (i % 7)}\r\n" if i % 3 == 0 else f"{i},x\n" for i in range(1, n + 1))
    (tmp_path / "big.csv").write_text(body, encoding="utf-8", newline="")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = read_ride_files(spark, str(tmp_path))
        got = lines.selectExpr("line_no", "cast(split_part(line, ',', 1) as bigint) as first").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == n
    assert all(r["line_no"] == r["first"] for r in got)


def test_cli_runs_a_stream_job_and_resumes(spark, tmp_path):
    from hackney.cli import main
    from tests.rows import TERMINAL_CELLS, centre, ride, rides_df, ts, zones_df

    t1 = centre(TERMINAL_CELLS["TERMINAL_1"])
    first = [ride(i, True, ts("2024-01-01 10:00:00").replace(minute=i), start=t1, end=t1) for i in range(5)]
    later = [ride(10 + i, False, ts("2024-01-01 11:00:00").replace(minute=i), start=t1, end=t1) for i in range(3)]
    landing = tmp_path / "landing"
    landing.mkdir()

    def deliver(rows, name):
        rides_df(spark, rows).coalesce(1).write.parquet(str(tmp_path / name))
        for part in (tmp_path / name).glob("part-*.parquet"):
            part.rename(landing / f"{name}-{part.name}")

    deliver(first, "a")
    zones_df(spark).write.parquet(str(tmp_path / "terminals.parquet"))
    args = ["stream", "stream_terminal_hourly_counts", "--input", str(landing), "--zones",
            str(tmp_path / "terminals.parquet"), "--checkpoint", str(tmp_path / "chk"), "--output",
            str(tmp_path / "out")]
    main(args + ["--keep-open"])
    deliver(later, "b")
    main(args)
    got = sorted((r["ride_count"], r["hour_of_day"]) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == [(3, 7), (5, 6)]


def test_ride_jobs_start_from_exported_and_delivered_files(spark, tmp_path):
    import pytest

    from hackney.plans.places import popular_places
    from hackney.sources.csv_export import write_ride_events_csv
    from tests.rows import ride, rides_df, write_tables

    at = (-73.98, 40.75)
    rides = [ride(i, True, "2026-10-30 10:00:00", at, at) for i in range(25)]
    folder = write_tables(tmp_path, spark, rides=rides)
    write_ride_events_csv(rides_df(spark, rides), f"{tmp_path}/exported")
    (tmp_path / "delivered").mkdir()
    line = f"5,START,2026-10-30 10:00:00,,{at[0]},{at[1]},{at[0]},{at[1]},1,7,8"
    (tmp_path / "delivered" / "a.csv").write_text("\n".join([HEADER] + [line] * 25))
    rows = lambda **files: sorted(map(tuple, popular_places(spark, folder, **files).collect()))
    expected = rows()
    assert len(expected) == 3
    assert rows(ride_files=f"{tmp_path}/exported", layout="exported") == expected
    assert rows(ride_files=f"{tmp_path}/delivered") == expected
    for files, layout in (("exported", "delivered"), ("delivered", "exported")):
        with pytest.raises(ValueError, match="layout"):
            rows(ride_files=f"{tmp_path}/{files}", layout=layout)
