"""Approximate aggregates with bounded error and small state.

* Distinct counts use Spark's DataSketches HLL sketch (``hll_sketch_agg``): a
  mergeable sketch of at most ``2^lg_k`` small registers per group.  While a group is
  small the sketch keeps a list of 26-bit coupons, so small counts are exact but for
  very rare coupon collisions; beyond that the relative standard error is about
  ``1.04 / sqrt(2^lg_k)`` (0.8 % at ``lg_k = 14``, 0.4 % at ``lg_k = 16``).
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k_*``).  Every group of
  input partitions builds one, and the few sketches are merged, so what is shuffled does not
  depend on the number of distinct items.  An estimate is never below the true count and
  exceeds it by at most ``3.5 / m`` of all items, for a sketch with room for ``m`` items.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col, lg_k: int = 14) -> Column:
    """HLL-sketch distinct count as a double (aggregate expression)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def heavy_hitters(items: DataFrame, item: str, phi: float = 0.001, epsilon: float = 0.0001, groups: int = 64) -> DataFrame:
    """Items with count ``>= phi*N`` (and possibly some ``>= (phi-epsilon)*N``), with estimates.

    ``est_count`` is within ``epsilon*N`` of the exact count.  ``groups`` bounds the number of
    sketches that are merged in the end.
    """
    room = math.ceil(3.5 / epsilon)
    most = math.ceil(1 / (phi - epsilon))  # no more items can be that frequent
    part = items.select(item, F.pmod(F.spark_partition_id(), F.lit(groups)).alias("part"))
    sketches = part.groupBy("part").agg(F.expr(f"approx_top_k_accumulate({item}, {room})").alias("sketch"), F.count(F.lit(1)).alias("n"))
    top = sketches.agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {room}), {most})").alias("top"), F.sum("n").alias("n"))
    found = top.select("n", F.explode("top").alias("hit")).where(F.col("hit.count") >= F.lit(phi) * F.col("n"))
    return found.select(F.col("hit.item").alias(item), F.col("hit.count").cast("double").alias("est_count"))
