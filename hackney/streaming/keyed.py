"""Keyed streams whose output depends on what each key has seen before.

Two chained queries share a checkpoint folder:

1. a stage query (``foreachBatch``) pre-aggregates every input micro-batch and commits it
   exactly once as ``<checkpoint>/stage/batch=<id>``;
2. a native update-mode aggregation over the stage keeps one state row per key in the
   state store (RocksDB under :data:`hackney.session.RECOMMENDED_CONF`), with the first
   and last stage batch that touched the key.  Its ``foreachBatch`` writer knows which
   stage batches it has covered so far (a one-row record per micro-batch), so it can
   tell a key first seen in this micro-batch from a key seen before, and it can read
   just the newly covered stage batches when it needs this micro-batch's own
   contribution.

Work per micro-batch is proportional to the micro-batch, never to the history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from hackney.streaming import fs
from hackney.streaming.commit import commit_batch, is_committed
from hackney.streaming.routing import RouteBatches
from hackney.streaming.runner import batch_writer


def stage_dir(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/stage"


def stage_writer(source: DataFrame, checkpoint: str, prepare: Callable[[DataFrame], DataFrame]) -> DataStreamWriter:
    """The query that commits every input micro-batch, pre-aggregated by ``prepare``, to the stage."""
    fs.mkdirs(source.sparkSession, stage_dir(checkpoint))
    return batch_writer(source, RouteBatches(prepare, {stage_dir(checkpoint): lambda d: d}), f"{checkpoint.rstrip('/')}/stage_q")


def read_stage(spark: SparkSession, checkpoint: str, schema: T.StructType) -> DataFrame:
    """The stage as a stream, with the ``batch`` id of every row (never split: no rate limit)."""
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    return spark.readStream.schema(with_batch).parquet(stage_dir(checkpoint))


def read_stage_batches(spark: SparkSession, checkpoint: str, schema: T.StructType, after: int, upto: int) -> DataFrame:
    """Batch view of stage batches ``after < batch <= upto``."""
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    return spark.read.schema(with_batch).parquet(stage_dir(checkpoint)).where(
        (F.col("batch") > after) & (F.col("batch") <= upto)
    )


class CoveredStageBatches:
    """Which stage batches a keyed writer has covered, one committed row per micro-batch."""

    def __init__(self, table: str):
        self.table = table
        self._last: tuple[int, int] | None = None

    def before(self, spark: SparkSession, batch_id: int) -> int:
        if self._last is not None and self._last[0] == batch_id - 1:
            return self._last[1]
        if not any(n.startswith("batch=") for n in fs.list_names(spark, self.table)):
            return -1
        row = spark.read.parquet(self.table).where(F.col("batch") < batch_id).agg(F.max("covered")).first()
        return -1 if row is None or row[0] is None else int(row[0])

    def record(self, spark: SparkSession, batch_id: int, covered: int) -> None:
        if not is_committed(spark.range(0), self.table, batch_id):
            commit_batch(spark.createDataFrame([(int(covered),)], "covered long"), self.table, batch_id)
        self._last = (batch_id, int(covered))
