"""Exactly-once batch commits for ``foreachBatch`` writers.

A micro-batch's output is written to a hidden temporary folder and then renamed to
``<table>/batch=<id>``.  A replayed batch (after a failure or restart) finds its folder
already committed and writes nothing, so every batch lands exactly once.  Readers of
the table see only committed folders; names starting with ``_`` are hidden from Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from hackney.streaming import fs

BATCH_PREFIX = "batch="


def batch_dir(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH_PREFIX}{int(batch_id):012d}"


def is_committed(df: DataFrame, table: str, batch_id: int) -> bool:
    return fs.exists(df.sparkSession, batch_dir(table, batch_id))


def commit_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as batch ``batch_id`` of ``table`` unless that batch is already there.

    ``partition_by`` adds partition folders inside the batch folder, so readers that
    filter on those columns skip the other folders of every batch.
    """
    spark = df.sparkSession
    target = batch_dir(table, batch_id)
    if fs.exists(spark, target):
        return False
    tmp = f"{table.rstrip('/')}/_pending-{int(batch_id):012d}-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(tmp)
    if not fs.rename(spark, tmp, target):
        fs.delete(spark, tmp)
        if not fs.exists(spark, target):
            raise RuntimeError(f"could not commit {target}")
        return False
    return True
