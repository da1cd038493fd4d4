"""Connected areas and components on hand-made graphs."""

from pyspark.sql import functions as F

from hackney.operators.clusters import area_clusters
from hackney.operators.components import connected_components


def test_chains_cycles_loops_and_nulls(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(103, 101), (101, 102), (102, 103), (102, 103), (7, 7), (None, 4), (5, None)]
    got = {(r.node, r.component) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 10) for i in range(10, 61)} | {(i, 101) for i in (101, 102, 103)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_long_winding_area_is_one_cluster(spark):
    # a snake over the grid: full rows joined at alternating ends
    cells = []
    for row in range(0, 20, 2):
        cells += [row * 250 + col for col in range(60)]
        cells.append((row + 1) * 250 + (59 if row % 4 == 0 else 0))
    table = spark.createDataFrame([("w1", c, 1) for c in cells] + [("w2", 5, 3), ("w2", 9, 4)],
                                  "win string, cell_id int, ride_count long")
    got = {tuple(r) for r in area_clusters(table, ["win"]).collect()}
    assert got == {("w1", 0, len(cells), len(cells)), ("w2", 5, 1, 3), ("w2", 9, 1, 4)}
