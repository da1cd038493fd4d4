"""The ride CSV parser on hand-made delivered lines (odd lines included)."""

from hackney.plans import quality
from hackney.sources.ride_csv import HEADER
from tests.rows import write_tables

GOOD = "500000000001,START,2026-10-25 00:34:31,,-73.980730,40.733302,-73.875450,40.747178,1,7013000154,8100000060"

LINES = [
    ("﻿" + HEADER, "skip"),
    (HEADER + "\r", "skip"),
    ("", "skip"),
    ("   \t ", "skip"),
    (GOOD, "valid"),
    (GOOD + "\r", "valid"),
    (" 500000000002 , start ,2026-10-25 00:34:31,, -73.9 ,40.7,-73.8,40.7,0,1,2", "valid"),
    ("500000000003,end,,2026-10-25 00:40:00,-73.9,40.7,-73.8,40.7,6,1,2", "valid"),
    ("500000000003,END,2026-10-25 00:40:00,,-73.9,40.7,-73.8,40.7,6,1,2", "reject"),  # END needs endTime
    (GOOD + ",extra", "reject"),
    (GOOD[: len(GOOD) // 2], "reject"),
    ("abc,START,2026-10-25 00:34:31,,-73.9,40.7,-73.8,40.7,1,1,2", "reject"),
    ("1,MAYBE,2026-10-25 00:34:31,,-73.9,40.7,-73.8,40.7,1,1,2", "reject"),
    ("1,START,2026-02-30 00:34:31,,-73.9,40.7,-73.8,40.7,1,1,2", "reject"),
    ("1,START,2026-10-25 00:34:31,,,40.7,-73.8,40.7,1,1,2", "reject"),
    ("1,START,2026-10-25 00:34:31,,-73.9,north,-73.8,40.7,1,1,2", "reject"),
    ("1,START,2026-10-25 00:34:31,,NaN,40.7,-73.8,40.7,1,1,2", "reject"),
    ("1,START,2026-10-25 00:34:31,,-73.9,40.7,-73.8,40.7,-1,1,2", "reject"),
    ("1,START,2026-10-25 00:34:31,,-73.9,40.7,-73.8,40.7,1,x,2", "reject"),
    ("99999999999999999999,START,2026-10-25 00:34:31,,-73.9,40.7,-73.8,40.7,1,1,2", "reject"),
    ("#" * 3000, "reject"),  # made-up junk line
]


def test_lines_are_skipped_parsed_or_rejected(spark, tmp_path):
    rows = [("rides-x.csv", i + 1, text) for i, (text, _) in enumerate(LINES)] + [("rides-x.csv", 99, GOOD)]
    folder = write_tables(tmp_path, spark, lines=rows, zones=False)
    valid = {r["line_no"]: r for r in quality.ride_file_ingest(spark, folder).collect()}
    rejects = {r["line_no"]: r for r in quality.ride_line_rejects(spark, folder).collect()}
    for i, (text, kind) in enumerate(LINES):
        n = i + 1
        assert (n in valid, n in rejects) == (kind == "valid", kind == "reject"), (n, text[:40])
    assert 99 in valid
    assert rejects[10]["line"] == GOOD + ",extra" and rejects[10]["reason"]
    r = valid[7]
    assert (r["ride_id"], r["is_start"], r["start_lon"], r["passenger_cnt"]) == (500000000002, True, -73.9, 0)
    assert valid[8]["is_start"] is False and str(valid[8]["event_time"]) == "2026-10-25 00:40:00"
    assert valid[6]["driver_id"] == 8100000060


def test_valid_and_rejected_cover_every_record(spark, data_dir):
    import pyarrow.parquet as pq

    texts = pq.read_table(f"{data_dir}/ride_lines.parquet", columns=["line"]).column("line").to_pylist()
    skipped = 0
    for text in texts:
        text = text[:-1] if text.endswith("\r") else text
        if text.strip() == "" or (text[1:] if text.startswith("\ufeff") else text) == HEADER:
            skipped += 1
    valid = quality.ride_file_ingest(spark, data_dir).count()
    rejects = quality.ride_line_rejects(spark, data_dir).count()
    assert valid + rejects + skipped == len(texts)


def _python_rules(text):
    """The validation rules written directly in Python, line by line."""
    import datetime as dt
    import math
    import re

    if text.endswith("\r"):
        text = text[:-1]
    if re.fullmatch(r"[ \t\n\x0b\f\r]*", text) or (text[1:] if text.startswith("﻿") else text) == HEADER:
        return "skip", None
    fields = [f.strip(" \t") for f in text.split(",")]
    if len(fields) != 11:
        return "reject", None

    def integer(s, lo, hi):
        if not re.fullmatch(r"[+-]?[0-9]+", s):
            return None
        v = int(s)
        return v if lo <= v <= hi else None

    def decimal(s):
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
            return None
        v = float(s)
        return v if math.isfinite(v) else None

    ride_id = integer(fields[0], -2**63, 2**63 - 1)
    flag = fields[1].upper()
    is_start = True if flag == "START" else False if flag == "END" else None
    when = None
    if is_start is not None:
        own = fields[2] if is_start else fields[3]
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", own):
            try:
                when = dt.datetime.strptime(own, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                when = None
    coords = [decimal(f) for f in fields[4:8]]
    passengers = integer(fields[8], 0, 2**31 - 1) if not fields[8].startswith("-") else None
    taxi = integer(fields[9], -2**63, 2**63 - 1)
    driver = integer(fields[10], -2**63, 2**63 - 1)
    values = [ride_id, is_start, when, *coords, passengers, taxi, driver]
    if any(v is None for v in values):
        return "reject", None
    return "valid", tuple(values)


def test_parser_matches_python_rules(spark, data_dir):
    import os

    import pyarrow.parquet as pq

    from tests.conftest import data_root

    for folder in (data_dir, os.path.join(data_root(), "odd")):
        if not os.path.isdir(folder):
            continue
        table = pq.read_table(f"{folder}/ride_lines.parquet").to_pylist()
        expected_valid, expected_reject = {}, set()
        for row in table:
            kind, values = _python_rules(row["line"])
            key = (row["file_name"], row["line_no"])
            if kind == "valid":
                expected_valid.setdefault(key, []).append(values)
            elif kind == "reject":
                expected_reject.add(key)
        got_valid = {}
        for r in quality.ride_file_ingest(spark, folder).collect():
            values = (r["ride_id"], r["is_start"], r["event_time"], r["start_lon"], r["start_lat"], r["end_lon"],
                      r["end_lat"], r["passenger_cnt"], r["taxi_id"], r["driver_id"])
            got_valid.setdefault((r["file_name"], r["line_no"]), []).append(values)
        got_reject = {(r["file_name"], r["line_no"]) for r in quality.ride_line_rejects(spark, folder).collect()}
        assert got_reject == expected_reject
        assert {k: sorted(v) for k, v in got_valid.items()} == {k: sorted(v) for k, v in expected_valid.items()}


def test_only_one_carriage_return_is_removed(spark):
    from hackney.sources.ride_csv import classify_lines

    # made-up lines: a second carriage return belongs to the last field, which is then no number
    line = "7,START,2026-10-25 10:00:00,,-73.9,40.7,-73.8,40.8,1,2013000001,2013000002"
    lines = spark.createDataFrame([("a.csv", 1, line + "\r"), ("a.csv", 2, line + "\r\r")], "file_name string, line_no long, line string")
    assert {r.line_no: r.kind for r in classify_lines(lines).collect()} == {1: "valid", 2: "reject"}
