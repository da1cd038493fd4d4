"""The word tokenizer shared by every text job.

A line is lower-cased with Unicode full case mapping (Spark's ``lower``), then each
maximal run of ASCII letters, digits and underscore is a token.  Accented letters,
apostrophes and every other character split words: ``Café über_1 don't`` gives
``caf``, ``ber_1``, ``don``, ``t``.  A null line gives no tokens.  Everything runs
inside the JVM, so tokenizing stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = "[a-z0-9_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens_array(line) -> Column:
    """Array of the tokens of a line, left to right; null for a null line."""
    return F.regexp_extract_all(F.lower(_col(line)), F.lit(WORD_PATTERN), 0)


def explode_tokens(df: DataFrame, line: str = "line", keep: tuple[str, ...] = (), with_position: bool = False) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, optional 1-based ``position``, ``word``."""
    keep_cols = [F.col(c) for c in keep]
    if with_position:
        return df.select(*keep_cols, F.posexplode(tokens_array(line)).alias("pos0", "word")).select(
            *keep, (F.col("pos0") + 1).cast("int").alias("position"), "word"
        )
    return df.select(*keep_cols, F.explode(tokens_array(line)).alias("word"))
