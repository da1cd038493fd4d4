"""Connected components of a graph given as an edge table.

Alternating star contractions: every node hands its larger neighbours, then its smaller
ones, to the smallest node it knows.  Both steps keep connectivity, and together they turn
any component into a star around its smallest node in a number of rounds that grows with
the logarithm of its diameter, so a long chain needs few rounds.  A round is an aggregate
(with a partial minimum before the shuffle, so a node with very many edges is no hot spot)
and a join that adaptive execution splits where one node dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.session import ensure_checkpoint_dir


def _stars(edges: DataFrame) -> DataFrame:
    """One contraction: ``(a, b)`` edges, ``a > b``, in and out."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    larger = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
    handed = larger.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return handed.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with an edge to another node.

    ``component`` is the smallest node reachable.  Nodes may be of any orderable type.
    Repeated edges, either direction and self-loops are fine; edges with a null end are
    ignored.  Nodes without a link to another node are not in the result.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    mark = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") > F.col("b"))).distinct().checkpoint(eager=True)
    before = tuple(edges.agg(*mark).first())
    while before[0]:
        edges = _stars(edges).checkpoint(eager=True)
        after = tuple(edges.agg(*mark).first())
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
