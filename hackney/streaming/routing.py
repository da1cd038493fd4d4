"""One stream, several tables: route each micro-batch to its tables exactly once.

The batch is classified once (and cached), then every route is committed as that
batch's folder of its table with :func:`hackney.streaming.commit.commit_batch`, which
skips routes already committed when a batch is replayed after a failure.  Reading the
input once per batch halves the work of running one query per output table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from hackney.streaming.commit import commit_batch, is_committed


class RouteBatches:
    """``foreachBatch`` writer: ``routes`` maps a table location to a selection of the batch."""

    def __init__(self, prepare: Callable[[DataFrame], DataFrame], routes: dict[str, Callable[[DataFrame], DataFrame]]):
        self.prepare = prepare
        self.routes = routes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        pending = {t: f for t, f in self.routes.items() if not is_committed(batch, t, batch_id)}
        if not pending:
            return
        prepared = self.prepare(batch).persist()
        try:
            for table, select in pending.items():
                commit_batch(select(prepared), table, batch_id)
        finally:
            prepared.unpersist()
