"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task.
MAX_BROADCAST_ROWS = 100_000


def checked_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint when it has at most ``max_rows`` rows.

    The size is measured (a count of the small side), never assumed.  Beyond the bound
    the frame is returned unhinted and Spark shuffles both sides (or converts to a
    broadcast at run time if adaptive execution measures it small).  A streaming
    dimension is never counted or hinted.
    """
    if dim.isStreaming:
        return dim
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim
