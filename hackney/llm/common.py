"""Pieces that the text operators share: word rules, tables in the shared folder, Arrow chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.session import scratch_path

# Space, tab, line feed, vertical tab, form feed and carriage return end a word; nothing else does.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = "[ \\t-\\r]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(tables: str, name: str, spark) -> DataFrame:
    """The table ``name`` of a folder of parquet tables."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table under the shared folder and read back.

    Later steps read the files instead of repeating the work, from any executor, also
    after the one that wrote them is gone.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def words(text: Column) -> Column:
    """The words of a text, in order; no words for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also inside nested lambdas."""
    return F.transform(F.array(value), body)[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``max_bytes`` of text (a longer text stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        at = np.concatenate([[0], np.cumsum(size)])
        start = 0
        while start < len(size):
            end = max(start + 1, int(np.searchsorted(at, at[start] + max_bytes, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def split_words(text: pa.Array, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
    """``(n_words per text, all words in order)``; null counts as empty."""
    text = text.fill_null("")
    text = pc.ascii_split_whitespace(pc.ascii_lower(text) if lower else text)
    flat, counts = text.flatten(), np.diff(text.offsets.to_numpy()).astype(np.int64)
    filled = pc.greater(pc.binary_length(flat), 0)
    keep = filled.to_numpy(zero_copy_only=False)
    if not keep.all():
        row = np.repeat(np.arange(len(counts)), counts)
        counts, flat = np.bincount(row[keep], minlength=len(counts)), flat.filter(filled)
    return counts, flat
