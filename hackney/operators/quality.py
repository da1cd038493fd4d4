"""Data-quality operators for received ride events.

Validation, de-duplication of repeated deliveries, the daily quality report, the
side output of late events and the arrival-delay profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hackney.functions.geo import DEFAULT_GRID, Grid, own_lat, own_lon
from hackney.functions.timefn import utc_date
from hackney.operators.lateness import instant_watermarks, with_arrival_watermark, with_lateness
from hackney.sources.schemas import RIDE_EVENT_COLUMNS, RIDE_EVENT_IDENTITY


def grid_reason(grid: Grid = DEFAULT_GRID) -> Column:
    """First failed placement check of a ride event, or null when it can be binned."""
    lon, lat = own_lon(), own_lat()
    return (
        F.when(F.col("event_time").isNull(), F.lit("no_time"))
        .when(F.col("is_start").isNull(), F.lit("no_flag"))
        .when(lon.isNull() | lat.isNull(), F.lit("no_position"))
        .when(~grid.in_box(lon, lat), F.lit("outside_box"))
    )


def with_grid_reason(rides: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    return rides.withColumn("reason", grid_reason(grid))


def quarantined(rides: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Rows that cannot be placed on the grid, with all columns and ``reason``."""
    return with_grid_reason(rides, grid).where(F.col("reason").isNotNull())


def deduplicate(rides: DataFrame, identity: list[str] | None = None, arrival_col: str = "ingest_time") -> DataFrame:
    """One row per event (rows equal in every identity column, nulls equal to nulls).

    Keeps the first arrival and counts the copies.  Grouping compares nulls as equal, and
    the partial aggregate collapses repeats before the shuffle.
    """
    identity = identity or RIDE_EVENT_IDENTITY
    return rides.groupBy(*identity).agg(
        F.min(arrival_col).alias(arrival_col), F.count(F.lit(1)).alias("copies")
    )


def late_events(rides: DataFrame, window: str = "1 hour", delay_seconds: int = 60) -> DataFrame:
    """Rows that arrive after their event-time window closed under the lateness bound."""
    marks = instant_watermarks(rides, delay_seconds=delay_seconds)
    arrived = rides.select("ride_id", "is_start", "event_time", "ingest_time")
    late = with_lateness(arrived, marks, window).where("late")
    return late.join(marks, "ingest_time").select("ride_id", "is_start", "event_time", "ingest_time", "watermark")


def quality_report(rides: DataFrame, grid: Grid = DEFAULT_GRID, delay_seconds: int = 60) -> DataFrame:
    """Daily (UTC date of arrival) counts of volume, repeats, gaps and lateness.

    Repeated rows are counted per group of identical rows (nulls equal); identical rows
    share their ingest time and hence their day.
    """
    lon, lat = own_lon(), own_lat()
    marked = with_arrival_watermark(rides, delay_seconds=delay_seconds)
    per_row = marked.select(
        utc_date("ingest_time").alias("ingest_date"),
        *RIDE_EVENT_COLUMNS,
        F.col("event_time").isNull().cast("int").alias("_null_time"),
        F.col("is_start").isNull().cast("int").alias("_null_flag"),
        (F.col("is_start").isNotNull() & (lon.isNull() | lat.isNull())).cast("int").alias("_no_position"),
        F.coalesce((lon.isNotNull() & lat.isNotNull() & ~grid.in_box(lon, lat)).cast("int"), F.lit(0)).alias(
            "_outside"
        ),
        F.coalesce((F.col("event_time") <= F.col("watermark")).cast("int"), F.lit(0)).alias("_oob"),
    )
    # Collapse identical rows first: the group size gives the repeats, and the flags are
    # equal within a group, so they are weighted by the group size.
    groups = per_row.groupBy("ingest_date", *RIDE_EVENT_COLUMNS, "_null_time", "_null_flag", "_no_position",
                             "_outside", "_oob").agg(F.count(F.lit(1)).alias("_n"))
    return groups.groupBy("ingest_date").agg(
        F.sum("_n").alias("row_count"),
        F.sum(F.col("_n") - 1).alias("repeated_rows"),
        F.sum(F.col("_null_time") * F.col("_n")).alias("null_time"),
        F.sum(F.col("_null_flag") * F.col("_n")).alias("null_flag"),
        F.sum(F.col("_no_position") * F.col("_n")).alias("no_position"),
        F.sum(F.col("_outside") * F.col("_n")).alias("outside_box"),
        F.sum(F.col("_oob") * F.col("_n")).alias("out_of_bound"),
    )


def exact_percentiles(values: DataFrame, group: str, value: str, percents: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles per group without holding a group in one task.

    The p-th percentile is the smallest value ``d`` such that at least ``p`` of the
    group is ``<= d``.  Two histogram levels find it exactly:

    1. counts per (group, whole-unit bucket) - a partial aggregate - and a running sum
       over the buckets of a group locate the bucket holding each wanted rank;
    2. only the rows of those buckets are counted per distinct value, and a running sum
       over the values of one bucket picks the value at the rank.

    A window partition holds the buckets of one group (bounded by the value spread) or
    the distinct values of one bucket (bounded by the value resolution), never the rows.
    """
    bucketed = values.select(group, value, F.floor(F.col(value)).alias("_b"))
    hist = bucketed.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_c").over(running)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(group))
    )
    wanted = None
    for name, p in percents.items():
        # Nearest rank ceil(p * n), in integers to avoid floating error.
        per = int(round(p * 1_000_000))
        rank = F.floor((F.col("_n") * F.lit(per) + F.lit(999_999)) / F.lit(1_000_000)).cast("bigint")
        rank = F.greatest(rank, F.lit(1).cast("bigint"))
        hit = hist.where((F.col("_cum") >= rank) & (F.col("_cum") - F.col("_c") < rank)).select(
            group, "_b", (rank - (F.col("_cum") - F.col("_c"))).alias("_k"), F.lit(name).alias("_name")
        )
        wanted = hit if wanted is None else wanted.unionByName(hit)
    # Level 2: distinct values of the target buckets only.
    in_targets = bucketed.join(wanted.select(group, "_b").distinct(), [group, "_b"], "left_semi")
    fine = in_targets.groupBy(group, "_b", value).agg(F.count(F.lit(1)).alias("_vc"))
    inner = Window.partitionBy(group, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    fine = fine.withColumn("_vcum", F.sum("_vc").over(inner))
    picked = fine.join(wanted, [group, "_b"]).where(
        (F.col("_vcum") >= F.col("_k")) & (F.col("_vcum") - F.col("_vc") < F.col("_k"))
    )
    return picked.groupBy(group).pivot("_name", list(percents)).agg(F.first(value))


def arrival_delay_profile(rides: DataFrame, window: str = "1 hour", bound_seconds: int = 60) -> DataFrame:
    """Per arrival-time hour: rows, rows over the bound, max and p50/p99 delay in seconds."""
    delays = rides.where(F.col("event_time").isNotNull()).select(
        F.window("ingest_time", window).end.alias("window_end"),
        ((F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(1e6)).alias("delay_s"),
    )
    summary = delays.groupBy("window_end").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum((F.col("delay_s") > bound_seconds).cast("long")).alias("over_60s"),
        F.max("delay_s").alias("max_delay_s"),
    )
    pct = exact_percentiles(delays, "window_end", "delay_s", {"p50_delay_s": 0.50, "p99_delay_s": 0.99})
    return summary.join(pct, "window_end").select(
        "window_end", "row_count", "over_60s", "max_delay_s", "p50_delay_s", "p99_delay_s"
    )
