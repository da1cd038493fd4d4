"""Event-time window counts, top-1 per window and window runs.

All counts are plain ``groupBy(...).agg(count)``: Spark plans a partial count on the
map side and a final count after one hash exchange, so a hot key (the placeholder
medallion, a busy square) is absorbed before the shuffle.  Top-1 per window is an
aggregate of ``max(struct(count, label))`` rather than a ranking window, so it also runs
on streams and needs no per-window sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def window_counts(events: DataFrame, window: Column, keys: list[str], count_name: str = "ride_count") -> DataFrame:
    """Rows per (window, keys); rows whose window is null (null time) are not counted."""
    return events.groupBy(window.alias("window"), *keys).agg(F.count(F.lit(1)).alias(count_name))


def flatten_window(df: DataFrame, with_start: bool = False) -> DataFrame:
    """Replace the ``window`` struct by ``window_end`` (and ``window_start``)."""
    cols = [c for c in df.columns if c != "window"]
    extra = [F.col("window.start").alias("window_start")] if with_start else []
    return df.select(*cols, *extra, F.col("window.end").alias("window_end"))


def top_per_window(counts: DataFrame, window_key: str, label: str, value: str) -> DataFrame:
    """One row per ``window_key``: the ``label`` with the largest ``value``.

    On a tie the greatest label wins, which makes the result deterministic.
    """
    best = F.max(F.struct(F.col(value).alias("v"), F.col(label).alias("l"))).alias("_best")
    return counts.groupBy(window_key).agg(best).select(
        window_key, F.col("_best.l").alias(label), F.col("_best.v").alias(value)
    )


def leaders_per_window(counts: DataFrame, window_key: str, value: str) -> DataFrame:
    """Rows whose ``value`` equals the largest of their window; every tied row leads."""
    w = Window.partitionBy(window_key)
    return counts.withColumn("_top", F.max(value).over(w)).where(F.col(value) == F.col("_top")).drop("_top")


def runs_of_windows(df: DataFrame, keys: list[str], end_col: str, step_seconds: int, value: str) -> DataFrame:
    """Merge windows of one key whose ends are ``step_seconds`` apart into runs.

    Gaps-and-islands with one window function per key: a run starts where the previous
    end of the same key is not exactly one step earlier.  Output: keys, first and last
    end, number of windows and the largest ``value`` in the run.
    """
    w = Window.partitionBy(*keys).orderBy(end_col)
    secs = F.unix_micros(F.col(end_col))
    prev = F.lag(secs).over(w)
    starts = df.withColumn("_new", F.when(prev.isNull() | (secs - prev != step_seconds * 1_000_000), 1).otherwise(0))
    numbered = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run").agg(
        F.min(end_col).alias("first_window_end"),
        F.max(end_col).alias("last_window_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max(value).alias("peak_count"),
    ).drop("_run")
