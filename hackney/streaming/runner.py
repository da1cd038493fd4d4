"""Start, run and read back streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def table_writer(df: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append a stream to a parquet table with an exactly-once file sink."""
    return df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")


def batch_writer(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append") -> DataStreamWriter:
    """Hand every micro-batch of a stream to ``write``."""
    return df.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)


def _raise_failure(query: StreamingQuery) -> None:
    err = query.exception()
    if err is not None:
        raise err


def run_streams(*steps: Callable[[], DataStreamWriter], every: str | None = None) -> None:
    """Run stream queries, each of which may read what the one before writes.

    Without ``every``, a query takes what has arrived and ends before the next one starts.
    With it (such as ``"10 seconds"``), all of them look for new input that often until one
    is stopped or fails; the others then stop too, and a failure is raised.
    """
    if every is None:
        for make in steps:
            query = make().trigger(availableNow=True).start()
            query.awaitTermination()
            _raise_failure(query)
        return
    queries: list[StreamingQuery] = []
    try:
        for make in steps:
            queries.append(make().trigger(processingTime=every).start())
        while all(q.isActive for q in queries):
            queries[0].awaitTermination(1)
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        _raise_failure(q)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Batch view of a table written by a file sink (only committed files are read)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
