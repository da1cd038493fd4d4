"""Grid binning and named-zone (airport terminal) tagging of ride events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.functions.geo import DEFAULT_GRID, Grid, both_ends_in_box, own_cell
from hackney.operators.joins import checked_broadcast

NOT_A_ZONE = "NOT_A_TERMINAL"


def in_service_area(rides: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Keep events whose pickup and drop-off positions are both inside the grid box."""
    return rides.where(both_ends_in_box(grid))


def with_cell(rides: DataFrame, grid: Grid = DEFAULT_GRID, name: str = "cell_id") -> DataFrame:
    """Add the grid cell of each event's own position (pickup for starts, drop-off for ends)."""
    return rides.withColumn(name, own_cell(grid))


def _zone_lookup(zones: DataFrame) -> DataFrame:
    return zones.select(F.col("cell_id").alias("_zone_cell"), F.col("terminal").alias("_zone"))


def tag_zones(cells: DataFrame, zones: DataFrame, default: str = NOT_A_ZONE) -> DataFrame:
    """Add ``terminal``: the zone whose cell equals ``cell_id``, else ``default``.

    Keeps every input row; the zone table is broadcast when its measured size allows.
    """
    lookup = checked_broadcast(_zone_lookup(zones))
    joined = cells.join(lookup, F.col("cell_id") == F.col("_zone_cell"), "left")
    return joined.withColumn("terminal", F.coalesce(F.col("_zone"), F.lit(default))).drop("_zone_cell", "_zone")


def at_zones(cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep only events whose ``cell_id`` is a zone's cell, tagged with ``terminal``."""
    lookup = checked_broadcast(_zone_lookup(zones))
    joined = cells.join(lookup, F.col("cell_id") == F.col("_zone_cell"), "inner")
    return joined.withColumn("terminal", F.col("_zone")).drop("_zone_cell", "_zone")
