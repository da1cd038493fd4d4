"""Approximate nearest neighbours by cosine, along shifted space-filling curves.

Vectors are turned to unit length, rotated, projected to a few dimensions and given their
place on a Hilbert curve, so that near vectors tend to be near on the curve.  Several curves
with their own rotation and shift make up for the borders that each one has.  Spark sorts
every curve by range partitions; a query looks at the windows of all curves around its own
places, and the best of what they hold, scored on the original vectors, are its neighbours.

A window is a share of the table (``reach`` to either side).  Vectors with structure need a
small one; directions spread evenly over many dimensions need a large one.  Windows are cut
into pieces of bounded size, and blocks of queries meet pieces, so no task holds a window.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.common import materialize, table

CURVES = 8
REACH = 0.12
PIECE = 2048
_QUERY_PIECES = 8
_DIMS, _BITS = 4, 10


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each grid cell (a row of whole numbers below ``2**bits``) on the Hilbert curve.

    Works on all rows at once: coordinates are turned to transposed form by undoing the
    rotations of every level, then Gray-decoded, and their bits interleaved.
    """
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            high = (x[i] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            if i:
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros_like(turn)
    for b in range(bits - 1, -1, -1):
        for row in x ^ turn:
            key = (key << 1) | ((row >> b) & 1)
    return key


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


def curve_places(units: np.ndarray, curves: int, seed: int = 5) -> np.ndarray:
    """Keys of unit vectors on every curve, a column each."""
    random, dim = np.random.default_rng(seed), units.shape[1]
    grid = np.linspace(-4, 4, 513)
    share = np.array([NormalDist().cdf(g) for g in grid])
    keys = []
    for _ in range(curves):
        axes = np.linalg.qr(random.normal(size=(dim, dim)))[0][:, : min(dim, _DIMS)]
        # coordinates of even directions are about normal: their shares of the whole spread evenly
        even = np.interp(units @ axes * np.sqrt(dim), grid, share)
        cells = (even * 0.75 + random.random(axes.shape[1]) * 0.25) * (1 << _BITS)
        keys.append(hilbert_keys(np.clip(cells, 0, (1 << _BITS) - 1).astype(np.int64), _BITS))
    return np.array(keys).T


def _positions(rows: DataFrame, dim: int, curves: int) -> DataFrame:
    """``(curve, position, id, is_query, is_candidate, vector)``: every row's rank on every curve."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            if part.num_rows:
                units = _matrix(part.column("vector"), dim)
                units /= np.abs(units).max(axis=1, keepdims=True)  # no overflow in the squares
                keys = curve_places(units / np.linalg.norm(units, axis=1, keepdims=True), curves)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(list(keys), pa.list_(pa.int64()))], names=["id", "keys"])

    keyed = rows.select("id", "vector").mapInArrow(run, f"id {dict(rows.dtypes)['id']}, keys array<long>")
    placed = keyed.select("id", F.posexplode("keys").alias("curve", "key")).repartitionByRange("curve", "key", "id")
    placed = materialize(placed.withColumn("part", F.spark_partition_id()), "curves")
    before = Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("curve", "part").count().withColumn("offset", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    nth = F.row_number().over(Window.partitionBy("curve", "part").orderBy("key", "id")) - 1
    ranked = placed.withColumn("nth", nth).join(offsets, ["curve", "part"])
    return ranked.select("id", "curve", (F.col("offset") + F.col("nth")).alias("position")).join(rows, "id")


def search(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
           curves: int = CURVES, reach: float = REACH) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest found for every row that ``is_query`` holds for.

    ``score`` is the cosine in double precision; ties go to the smaller id, and a row is never
    its own neighbour.  Vectors that are null, zero, of another length than most, or that
    hold null or non-finite numbers take no part, nor do rows without an id.  Of rows that
    repeat an id one is taken.
    """
    v = F.col("vector")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("is_query"))
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = rows.where(F.col("id").isNotNull() & v.isNotNull()).where(sound)
    common = rows.groupBy(F.size("vector").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    spark = vectors.sparkSession
    if common is None:
        return spark.createDataFrame([], f"query_id {dict(rows.dtypes)['id']}, rank int, id {dict(rows.dtypes)['id']}, score double")
    dim = common["dim"]
    rows = rows.where(F.size("vector") == dim).groupBy("id").agg(F.min(F.struct("vector", "is_query")).alias("r")).select("id", "r.*")
    # of equal vectors, only the k + 1 smallest ids can be among anyone's nearest
    same = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = rows.withColumn("same", same).where(F.col("same") <= k + 1).select("id", F.lit(True).alias("is_candidate"))
    rows = materialize(rows.join(few, "id", "left").fillna(False, ["is_candidate", "is_query"]).where("is_query OR is_candidate"), "vectors")
    total = rows.count()
    placed = materialize(_positions(rows, dim, curves), "places")
    held = F.collect_list(F.struct("id", "vector"))
    pieces = placed.where("is_candidate").groupBy("curve", F.floor(F.col("position") / PIECE).alias("piece")).agg(held.alias("c"))
    block = PIECE * _QUERY_PIECES
    span = int(np.ceil(reach * total))
    asking = placed.where("is_query").groupBy("curve", F.floor(F.col("position") / block).alias("block")).agg(
        held.alias("q"), F.min("position").alias("low"), F.max("position").alias("high"))
    first, last = F.floor(F.greatest(F.lit(0), F.col("low") - span) / PIECE), F.floor(F.least(F.lit(total - 1), F.col("high") + span) / PIECE)
    asking = asking.select("curve", "q", F.explode(F.sequence(first, last)).alias("piece"))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for i in range(part.num_rows):
                q, c = (part.column(n).slice(i, 1).flatten() for n in ("q", "c"))
                (q_id, a), (c_id, b) = ((x.field("id"), _matrix(x.field("vector"), dim)) for x in (q, c))
                q_key, c_key = q_id.to_numpy(zero_copy_only=False), c_id.to_numpy(zero_copy_only=False)
                a_scale, b_scale = (np.abs(x).max(axis=1, keepdims=True) for x in (a, b))
                a, b = a / a_scale, b / b_scale
                a_norm, b_norm = (np.sqrt((x * x).sum(axis=1)) for x in (a, b))
                score = (a @ b.T) / a_norm[:, None] / b_norm
                score[q_key[:, None] == c_key] = -np.inf
                least = np.partition(score, -k, axis=1)[:, -k] if score.shape[1] > k else np.full(len(a), -2.0)
                row, col = np.nonzero(score >= np.maximum(least - 1e-12, -2)[:, None])
                # each pair summed in the same order, wherever it stands, so that ties are ties
                exact = (a[row] * b[col]).sum(axis=1) / (a_norm[row] * b_norm[col])
                yield pa.RecordBatch.from_arrays([q_id.take(pa.array(row)), c_id.take(pa.array(col)), pa.array(exact)],
                                                 names=["query_id", "id", "score"])

    kind = dict(rows.dtypes)["id"]
    found = asking.join(pieces, ["curve", "piece"]).select("q", "c").mapInArrow(nearest, f"query_id {kind}, id {kind}, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.distinct().withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    found = search(table(tables, "embeddings", spark), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
