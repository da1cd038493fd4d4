"""Plan shape: JVM-only expressions, pruned and filtered scans, broadcast zone lookups."""

import pytest

from hackney.plans import airport, places, quality, words

BATCH = [
    (airport, "terminal_hourly_counts"), (airport, "busiest_terminal_per_hour"), (airport, "terminal_tags"),
    (places, "popular_places"), (places, "cell_window_counts"), (places, "busiest_cell_per_hour"),
    (quality, "ride_file_ingest"), (quality, "late_ride_events"), (quality, "ride_event_quality"),
    (words, "word_count"), (words, "top_word_per_hour"), (words, "approx_distinct_words"),
]


def plan_text(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("module,name", BATCH)
def test_no_python_evaluation(spark, data_dir, module, name):
    text = plan_text(getattr(module, name)(spark, data_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text, f"{name} evaluates Python ({node})"


def test_terminal_counts_scan_is_pruned_and_zones_broadcast(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(airport.terminal_hourly_counts(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in text
    assert "passenger_cnt" not in text and "driver_id" not in text and "ingest_time" not in text
    assert "IsNotNull(event_time)" in text


def test_popular_places_pushes_the_box_to_the_scan(spark, data_dir):
    text = plan_text(places.popular_places(spark, data_dir))
    assert "GreaterThanOrEqual(start_lon,-74.05)" in text and "LessThanOrEqual(end_lat,41.0)" in text
    assert text.count("Exchange (") == 1


def test_word_count_reads_one_column(spark, data_dir):
    text = plan_text(words.word_count(spark, data_dir))
    assert "ReadSchema: struct<line:string>" in text
