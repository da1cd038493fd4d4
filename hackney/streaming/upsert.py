"""A result table with one row a key that every micro-batch brings up to date.

The table is one visible folder, ``batch=<id>``.  A batch writes the new rows to a hidden folder,
hides the folder before and shows its own, so readers never see a key twice.  A batch that is
repeated after a failure starts again from the last whole table and changes nothing twice.  Each
batch costs work in proportion to the table, which must not grow with the length of the stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hackney.streaming import fs
from hackney.streaming.commit import batch_dir


class UpsertTable:
    """``foreachBatch`` writer: ``merge(old, batch)`` gives the new table; ``old`` is None at first."""

    def __init__(self, table: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame] | None = None):
        self.table = table.rstrip("/")
        self.merge = merge
        self.own: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not self.has(batch.sparkSession, batch_id):
            self.publish(self.merge(self.current(batch.sparkSession), batch), batch_id)

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        return fs.exists(spark, batch_dir(self.table, batch_id))

    def current(self, spark: SparkSession) -> DataFrame | None:
        """The last whole table."""
        names = fs.list_names(spark, self.table)
        shown = [n for n in names if n.startswith("batch=")]
        # after a failure between hiding and showing, the newest hidden table is the last whole one
        last = max(shown or [n for n in names if n.startswith("_before-")], default=None, key=lambda n: n[-12:])
        return spark.read.parquet(f"{self.table}/{last}") if last else None

    def publish(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Put ``rows`` in place of the table, as its next batch unless given another number."""
        spark = rows.sparkSession
        if batch_id is None:
            batch_id = 1 + max((int(n[-12:]) for n in fs.list_names(spark, self.table) if n.startswith(("batch=", "_before-"))), default=-1)
        pending = f"{self.table}/_pending-{uuid.uuid4().hex}"
        rows.write.parquet(pending)
        for name in fs.list_names(spark, self.table):
            if name.startswith("batch="):
                fs.rename(spark, f"{self.table}/{name}", f"{self.table}/_before-{name[-12:]}")
        if not fs.rename(spark, pending, batch_dir(self.table, batch_id)):
            raise RuntimeError(f"could not publish {batch_dir(self.table, batch_id)}")
        # tables that this run wrote and has replaced are of no more use
        for old in self.own:
            fs.delete(spark, old)
        self.own = [f"{self.table}/_before-{batch_id:012d}"]
