"""The spatial grid over the city and the column expressions that use it.

The grid divides a longitude/latitude box into ``cols`` x ``rows`` equal cells, numbered
row-major from the north-west corner: ``cell = row * cols + column``.  Edges are part of
the box; a point on the east or south edge falls in the last column or row.  A point
outside the box, or with a missing coordinate, has no cell (null), so it can never alias
a real cell.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Grid:
    """A rectangular grid of cells over a longitude/latitude box (degrees)."""

    west: float = -74.05
    east: float = -73.70
    south: float = 40.50
    north: float = 41.00
    cols: int = 250
    rows: int = 400
    cell_width: float = 0.0014  # degrees of longitude per column
    cell_height: float = 0.00125  # degrees of latitude per row

    @property
    def cell_count(self) -> int:
        return self.cols * self.rows

    def in_box(self, lon, lat) -> Column:
        """True when both coordinates are present and inside the box (edges included)."""
        lon, lat = _col(lon), _col(lat)
        return lon.between(self.west, self.east) & lat.between(self.south, self.north)

    def cell(self, lon, lat) -> Column:
        """Integer cell id of a point, or null when it is missing or outside the box."""
        lon, lat = _col(lon), _col(lat)
        column = F.least(F.floor((lon - F.lit(self.west)) / F.lit(self.cell_width)), F.lit(self.cols - 1))
        row = F.least(F.floor((F.lit(self.north) - lat) / F.lit(self.cell_height)), F.lit(self.rows - 1))
        return F.when(self.in_box(lon, lat), (row * self.cols + column).cast("int"))

    def center_lon(self, cell) -> Column:
        """Longitude of a cell's centre."""
        return F.lit(self.west) + (F.pmod(_col(cell), F.lit(self.cols)) + F.lit(0.5)) * F.lit(self.cell_width)

    def center_lat(self, cell) -> Column:
        """Latitude of a cell's centre."""
        row = F.floor(_col(cell) / F.lit(self.cols))
        return F.lit(self.north) - (row + F.lit(0.5)) * F.lit(self.cell_height)


DEFAULT_GRID = Grid()


def own_lon(is_start="is_start", start_lon="start_lon", end_lon="end_lon") -> Column:
    """Longitude of an event's own position: the pickup for a start, the drop-off for an end."""
    flag = _col(is_start)
    return F.when(flag, _col(start_lon)).when(~flag, _col(end_lon))


def own_lat(is_start="is_start", start_lat="start_lat", end_lat="end_lat") -> Column:
    """Latitude of an event's own position: the pickup for a start, the drop-off for an end."""
    flag = _col(is_start)
    return F.when(flag, _col(start_lat)).when(~flag, _col(end_lat))


def own_cell(grid: Grid = DEFAULT_GRID) -> Column:
    """Grid cell of an event's own position; null for a null flag, coordinate or off-grid point."""
    return grid.cell(own_lon(), own_lat())


def both_ends_in_box(grid: Grid = DEFAULT_GRID) -> Column:
    """Service-area predicate: pickup and drop-off positions both inside the box."""
    return grid.in_box("start_lon", "start_lat") & grid.in_box("end_lon", "end_lat")
