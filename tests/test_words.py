"""Word jobs on hand-made lines: the Hamlet golden case, positions and per-channel laws."""

from collections import Counter

from hackney.plans import words
from tests.rows import write_tables

HAMLET = [
    "To be, or not to be,--that is the question:--",
    "Whether 'tis nobler in the mind to suffer",
    "The slings and arrows of outrageous fortune",
    "Or to take arms against a sea of troubles,",
]


def test_hamlet_word_count(spark, tmp_path):
    folder = write_tables(tmp_path, spark, feed=HAMLET, zones=False)
    counts = {r["word"]: r["word_count"] for r in words.word_count(spark, folder).collect()}
    assert sum(counts.values()) == 34 and len(counts) == 26
    assert counts["to"] == 4 and counts["the"] == 3
    assert all(counts[w] == 2 for w in ("be", "of", "or"))


def test_tokens_positions_and_empty_lines(spark, tmp_path):
    folder = write_tables(tmp_path, spark, feed=["to be or", None, "   ", "", "--a--"], zones=False)
    rows = sorted(tuple(r) for r in words.tokens(spark, folder).collect())
    assert rows == [(0, 1, "to"), (0, 2, "be"), (0, 3, "or"), (4, 1, "a")]


def test_channels_sum_to_total(spark, data_dir):
    by_channel = Counter()
    for r in words.word_count_by_channel(spark, data_dir).collect():
        by_channel[r["word"]] += r["word_count"]
    total = {r["word"]: r["word_count"] for r in words.word_count(spark, data_dir).collect()}
    assert dict(by_channel) == total


def test_heavy_hitters_bounds(spark, data_dir):
    exact = {r["word"]: r["word_count"] for r in words.word_count(spark, data_dir).collect()}
    n = sum(exact.values())
    phi, eps = 0.001, 0.0001
    got = {r["word"]: r["est_count"] for r in words.approx_heavy_hitter_words(spark, data_dir).collect()}
    for w, c in exact.items():
        if c >= phi * n:
            assert w in got
        if c < (phi - eps) * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= eps * n


def test_approx_distinct_within_two_percent(spark, data_dir):
    exact = words.word_count(spark, data_dir).count()
    est = words.approx_distinct_words(spark, data_dir).first()[0]
    assert abs(est - exact) <= 0.02 * exact
