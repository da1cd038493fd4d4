"""Next-hour demand forecast per zone from past hourly counts.

Each hour is forecast only from earlier hours:

    forecast = w_season * mean(same hour on the ``season_days`` previous days)
             + (1 - w_season) * mean(previous ``recent_hours`` hours)

An hour without events counts as zero, and a mean only spans hours at or after the
zone's first observed hour (so the start of the history is not diluted; after a silence
longer than the look-back, history starts anew); when one part
has no usable hour the other part is used alone.

Rather than building a dense hour-by-hour grid - whose size would follow the time span,
and a single clock-reset event in 1970 would stretch it over decades - every observed
hour sends its count to the hours it helps forecast (``recent_hours`` + ``season_days``
targets) and the targets are summed with one aggregate.  Work and shuffle grow with the
number of observed (zone, hour) rows only.  Output rows are the hours that have some
history in their look-back, up to one hour past the last observed hour, which is the
forecast a dispatcher acts on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hackney.functions.timefn import NEW_YORK, hour_of_day

HOUR_US = 3_600_000_000


def hourly_forecast(counts: DataFrame, zone: str = "terminal", end_col: str = "window_end", value: str = "ride_count",
                    season_days: int = 7, recent_hours: int = 3, w_season: float = 0.5,
                    tz: str = NEW_YORK) -> DataFrame:
    offsets = [(k, "recent") for k in range(1, recent_hours + 1)] + [
        (24 * d, "season") for d in range(1, season_days + 1)
    ]
    offer = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(kind).alias("kind")) for k, kind in offsets])
    sent = counts.select(zone, end_col, value, F.explode(offer).alias("o")).select(
        zone,
        F.timestamp_micros(F.unix_micros(end_col) + F.col("o.k") * F.lit(HOUR_US)).alias("target"),
        F.col("o.kind").alias("kind"),
        F.col(value).alias("v"),
    )
    received = sent.groupBy(zone, "target").agg(
        F.sum(F.when(F.col("kind") == "recent", F.col("v"))).alias("_recent_sum"),
        F.sum(F.when(F.col("kind") == "season", F.col("v"))).alias("_season_sum"),
    )
    # a silence longer than the look-back (a clock reset long ago) starts the history anew
    by_time = Window.partitionBy(zone).orderBy(end_col)
    gap = F.unix_micros(end_col) - F.unix_micros(F.lag(end_col).over(by_time))
    starts = counts.select(zone, end_col, (gap <= F.lit(max(24 * season_days, recent_hours) * HOUR_US)).alias("_goes_on"))
    starts = starts.where("_goes_on IS NULL OR NOT _goes_on").select(
        zone, F.col(end_col).alias("_first"), F.lead(end_col).over(by_time).alias("_next"))
    last = counts.groupBy(zone).agg(F.max(end_col).alias("_last"))
    span = starts.join(last, zone)
    actual = counts.select(zone, F.col(end_col).alias("target"), F.col(value).alias("_actual"))
    rows = received.join(span, zone).where(
        (F.unix_micros("target") <= F.unix_micros("_last") + F.lit(HOUR_US))
        & (F.col("target") > F.col("_first")) & (F.col("_next").isNull() | (F.col("target") <= F.col("_next")))
    ).join(actual, [zone, "target"], "left")
    hours_back = F.floor((F.unix_micros("target") - F.unix_micros("_first")) / F.lit(HOUR_US))
    n_recent = F.least(F.lit(recent_hours), hours_back)
    n_season = F.least(F.lit(season_days), F.floor(hours_back / 24))
    recent = F.when(n_recent > 0, F.coalesce("_recent_sum", F.lit(0)) / n_recent)
    season = F.when(n_season > 0, F.coalesce("_season_sum", F.lit(0)) / n_season)
    forecast = (
        F.when(season.isNotNull() & recent.isNotNull(), F.lit(w_season) * season + F.lit(1 - w_season) * recent)
        .when(season.isNotNull(), season)
        .otherwise(recent)
    )
    observed = F.when(F.col("target") <= F.col("_last"), F.coalesce(F.col("_actual"), F.lit(0)).cast("bigint"))
    out = rows.select(
        zone, F.col("target").alias(end_col), forecast.cast("double").alias("forecast_rides"),
        observed.alias("actual_rides"),
    ).where(F.col("forecast_rides").isNotNull())
    return out.select(zone, end_col, hour_of_day(end_col, tz).alias("hour_of_day"), "forecast_rides", "actual_rides")
