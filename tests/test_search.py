"""Searches from a kept index; the expected rows of the job's default searches come from a full scan in SQL."""

import time

from hackney.plans.search import build_index, line_search, search_index
from tests.rows import feed_df, write_tables

LINES = ["the cab is here", "The CAB, the cab!", "no taxi", None, "", "cab", "cab", "ride the ride " * 500]


def test_later_searches_need_the_index_alone(spark, tmp_path):
    index = f"{tmp_path}/index"
    build_index(feed_df(spark, LINES), index)
    ask = lambda *searches, top=10: [tuple(r)[:3] for r in search_index(spark, index, searches, top).orderBy("search", "rank").collect()]
    assert ask("cab") == [("cab", 1, 1), ("cab", 2, 5), ("cab", 3, 6), ("cab", 4, 0)]
    assert [r[2] for r in ask("THE the Cab")] == [r[2] for r in ask("cab the")] == [1, 0, 7, 5, 6]
    assert ask("taxi", "cab", "nowhere", "?!", top=1) == [("cab", 1, 1), ("taxi", 1, 2)]
    assert ask() == []


def test_an_empty_feed_has_no_hits(spark, tmp_path):
    assert line_search(spark, write_tables(tmp_path, spark, feed=[None, "?"]), searches=("a",)).collect() == []


def test_a_very_long_line_is_indexed_in_one_pass(spark, tmp_path):
    words = [f"w{i}" for i in range(40_000)]
    began = time.monotonic()
    build_index(feed_df(spark, [" ".join([*words, "w7", *words]), "w7"]), f"{tmp_path}/index")
    assert time.monotonic() - began < 30
    held = spark.read.parquet(f"{tmp_path}/index/words").where("seq = 0")
    assert sorted(map(tuple, held.groupBy("times", "line_words").count().collect())) == [(2, 80_001, 39_999), (3, 80_001, 1)]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/index/lines").collect()] == [(2, 40_001.0)]
