"""Word-count jobs over the text feed: tokens, histograms (overall, per channel, per
arrival hour), the top word of each hour, and approximate vocabulary size and heavy
hitters.  Every resent or repeated line counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.text import explode_tokens
from hackney.operators.sketches import approx_distinct, heavy_hitters
from hackney.operators.windows import top_per_window
from hackney.sources.readers import read_line_feed, table_path


def _feed_of(spark: SparkSession, tables: str) -> DataFrame:
    return read_line_feed(spark, table_path(tables, "line_feed"))


def word_counts(lines: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per (keys, word)."""
    return explode_tokens(lines, keep=keys).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("word_count"))


def hourly_counts(lines: DataFrame, window: str = "1 hour") -> DataFrame:
    """Occurrences per (arrival-time window, word)."""
    windowed = lines.select(F.window("received_at", window).end.alias("window_end"), "line")
    return word_counts(windowed, ("window_end",))


# --- jobs -----------------------------------------------------------------------------


def tokens(spark: SparkSession, tables: str) -> DataFrame:
    """One row per token occurrence: line sequence number, 1-based position, word."""
    return explode_tokens(_feed_of(spark, tables), keep=("seq",), with_position=True)


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Word histogram over every line of the feed."""
    return word_counts(_feed_of(spark, tables))


def word_count_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Word histogram per channel of the feed."""
    return word_counts(_feed_of(spark, tables), ("channel",))


def hourly_word_counts(spark: SparkSession, tables: str, window: str = "1 hour") -> DataFrame:
    """Word counts per tumbling hour of arrival time."""
    return hourly_counts(_feed_of(spark, tables), window).select("window_end", "word", "word_count")


def top_word_per_hour(spark: SparkSession, tables: str, window: str = "1 hour") -> DataFrame:
    """The most frequent word of each arrival hour (ties: greatest word)."""
    counts = hourly_counts(_feed_of(spark, tables), window)
    return top_per_window(counts, "window_end", "word", "word_count")


def approx_distinct_words(spark: SparkSession, tables: str, lg_k: int = 16) -> DataFrame:
    """Estimated vocabulary size from an HLL sketch."""
    return explode_tokens(_feed_of(spark, tables)).agg(approx_distinct("word", lg_k).alias("distinct_words"))


def approx_heavy_hitter_words(spark: SparkSession, tables: str, phi: float = 0.001,
                              epsilon: float = 0.0001) -> DataFrame:
    """Words making up at least ``phi`` of all tokens, with sketch estimates."""
    items = explode_tokens(_feed_of(spark, tables))
    return heavy_hitters(items, "word", phi, epsilon).select("word", "est_count")
