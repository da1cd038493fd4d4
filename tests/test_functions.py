"""Grid, time-label and tokenizer expressions on hand-made edge cases."""

from pyspark.sql import functions as F

from hackney.functions.geo import DEFAULT_GRID as G
from hackney.functions.text import tokens_array
from hackney.functions.timefn import hour_of_day
from tests.rows import ts


def test_box_corners_and_outside(spark):
    pts = [(-74.05, 41.0), (-73.70, 41.0), (-74.05, 40.5), (-73.70, 40.5), (0.0, 0.0), (-73.6999, 40.7),
           (None, 40.7), (-73.9, None)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    cells = [r[0] for r in df.select(G.cell("lon", "lat")).collect()]
    assert cells == [0, 249, 99750, 99999, None, None, None, None]


def test_centre_maps_back_to_its_cell(spark):
    df = spark.range(0, G.cell_count).select(F.col("id").cast("int").alias("cell_id"))
    back = df.select("cell_id", G.cell(G.center_lon("cell_id"), G.center_lat("cell_id")).alias("back"))
    assert back.where(F.col("back").isNull() | (F.col("back") != F.col("cell_id"))).count() == 0


def test_hour_labels_around_clock_changes(spark):
    ends = ["2024-01-01 01:00:00", "2024-03-10 06:00:00", "2024-03-10 07:00:00", "2024-11-03 05:00:00",
            "2024-11-03 06:00:00", "2026-11-01 00:00:00", "2026-11-01 05:00:00", "2026-11-01 06:00:00"]
    df = spark.createDataFrame([(ts(e),) for e in ends], "e timestamp")
    assert [r[0] for r in df.select(hour_of_day("e")).collect()] == [20, 1, 3, 1, 1, 20, 1, 1]


def test_labels_do_not_depend_on_session_zone(spark):
    from hackney.functions.timefn import local_date, utc_date

    # 09:00 UTC on 2026-11-01 is 01:00 in Los Angeles, an hour its clocks repeat.
    instants = ["2026-11-01 05:00:00", "2026-11-01 08:30:00", "2026-11-01 09:00:00", "2026-11-01 09:30:00",
                "2026-03-08 10:00:00", "2026-11-02 04:30:00"]
    df = spark.createDataFrame([(ts(i),) for i in instants], "e timestamp")
    expected = [(1, "2026-11-01", "2026-11-01"), (3, "2026-11-01", "2026-11-01"), (4, "2026-11-01", "2026-11-01"),
                (4, "2026-11-01", "2026-11-01"), (6, "2026-03-08", "2026-03-08"), (23, "2026-11-01", "2026-11-02")]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Asia/Kolkata", "America/Los_Angeles", "Europe/London", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [(r[0], str(r[1]), str(r[2])) for r in
                   df.select(hour_of_day("e"), local_date("e"), utc_date("e")).collect()]
            assert got == expected, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_sliding_window_boundary(spark):
    df = spark.createDataFrame([(ts("2024-01-01 01:00:00"),)], "t timestamp")
    ends = sorted(r[0] for r in df.select(F.window("t", "15 minutes", "5 minutes").end).collect())
    assert ends == [ts("2024-01-01 01:05:00").replace(tzinfo=None), ts("2024-01-01 01:10:00").replace(tzinfo=None),
                    ts("2024-01-01 01:15:00").replace(tzinfo=None)]


def _tokens(spark, text):
    df = spark.createDataFrame([(text,)], "line string")
    return df.select(tokens_array("line")).first()[0]


def test_tokenizer_cases(spark):
    assert _tokens(spark, "Café über_1 don't") == ["caf", "ber_1", "don", "t"]
    assert _tokens(spark, "--a--") == ["a"]
    assert _tokens(spark, "") == []
    assert _tokens(spark, None) is None
    # Unicode full case mapping: dotted capital I lower-cases to i plus a combining dot,
    # and the Kelvin sign lower-cases to an ASCII k.
    assert _tokens(spark, "İstanbul KELVIN") == ["i", "stanbul", "kelvin"]
    assert _tokens(spark, "TAB\tand  double__under 42") == ["tab", "and", "double__under", "42"]
