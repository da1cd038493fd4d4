"""Connected areas of grid cells (8-neighbourhood), per group.

Cells of one group (for example one sliding window and direction) touch when their
rows and columns each differ by at most one.  Touching cells become edges by an equi-join
on neighbour ids, and the components of that graph are the areas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.functions.geo import DEFAULT_GRID, Grid
from hackney.operators.components import connected_components
from hackney.session import ensure_checkpoint_dir

_OFFSETS = [(dr, dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1) if (dr, dc) != (0, 0)]


def neighbour_edges(cells: DataFrame, keys: list[str], grid: Grid = DEFAULT_GRID, cell: str = "cell_id") -> DataFrame:
    """Directed edges ``(keys, cell, nbr)`` between touching cells of the same group."""
    row = F.floor(F.col(cell) / grid.cols)
    col = F.pmod(F.col(cell), F.lit(grid.cols))
    offsets = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc")) for dr, dc in _OFFSETS])
    cand = cells.select(*keys, cell, row.alias("_r"), col.alias("_c"), F.explode(offsets).alias("_o"))
    nr = F.col("_r") + F.col("_o.dr")
    nc = F.col("_c") + F.col("_o.dc")
    cand = cand.where(nr.between(0, grid.rows - 1) & nc.between(0, grid.cols - 1)).select(
        *keys, cell, (nr * grid.cols + nc).cast("int").alias("nbr")
    )
    present = cells.select(*keys, F.col(cell).alias("nbr"))
    return cand.join(present, [*keys, "nbr"], "inner")


def cell_components(cells: DataFrame, keys: list[str], grid: Grid = DEFAULT_GRID, cell: str = "cell_id") -> DataFrame:
    """``(keys, cell, component)`` where ``component`` is the smallest cell id of the area."""
    nodes = cells.select(*keys, cell).distinct()
    edges = neighbour_edges(nodes, keys, grid, cell).select(
        F.struct(*keys, cell).alias("a"), F.struct(*keys, F.col("nbr").alias(cell)).alias("b"))
    linked = connected_components(edges).select(
        *[F.col(f"node.{k}").alias(k) for k in (*keys, cell)], F.col(f"component.{cell}").alias("component"))
    return nodes.join(linked, [*keys, cell], "left").withColumn("component", F.coalesce("component", cell))


def area_clusters(popular: DataFrame, keys: list[str], grid: Grid = DEFAULT_GRID, cell: str = "cell_id",
                  value: str = "ride_count") -> DataFrame:
    """One row per connected area: keys, ``cluster_id`` (smallest cell), ``cells``, summed ``value``."""
    ensure_checkpoint_dir(popular.sparkSession)
    popular = popular.checkpoint(eager=True)
    comps = cell_components(popular, keys, grid, cell)
    joined = popular.join(comps, [*keys, cell])
    return joined.groupBy(*keys, F.col("component").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("cells"), F.sum(value).alias(value)
    )
