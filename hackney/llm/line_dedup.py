"""Drop lines that many documents share, keeping each in one document.

Menus, licence headers and cookie notices repeat across documents.  Every text is split
into lines, each line's normalised key is hashed, and the documents behind each hash are
counted.  A key found in ``min_docs`` documents or more stays only in the document with
the largest id; the other documents lose every line with that key, and what is left is
joined again in its old order.

The counting moves hashes, never text.  One line shared by a third of all documents adds a
row per document to the first count, which is spread over documents, and one partial count
per task to the second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import SPACES, ascii_lower, let, materialize, table

MIN_CHARS = 20
MIN_DOCS = 3


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with shared lines gone from ``text_col``, plus ``n_lines`` and ``n_dropped``.

    A line's key is the line without white space at its ends, A-Z in lower case; keys under
    ``min_chars`` characters never count as shared.  ``n_lines`` counts lines before
    dropping.  A null or empty text has one empty line and comes back empty.  Rows that
    repeat an id count as one document, and so do all rows with a null id, which sort
    before every other id.  Input columns called ``n_lines`` or ``n_dropped`` are replaced.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"),
                      F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # rows that repeat an id may differ in text, so positions belong to an id and a text
    row = row.withColumn("text_hash", F.xxhash64("text"))
    found = row.select("id", "text_hash", F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
    found = found.select("id", "text_hash", "pos", _key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    # two independent 64-bit hashes: one alone would meet chance collisions among very many lines
    found = materialize(found.select("id", "text_hash", "pos", F.xxhash64("key").alias("h1"),
                                     F.xxhash64(F.lit("line"), F.col("key")).alias("h2")), "lines")
    shared = (found.groupBy("h1", "h2", "id").agg(F.lit(1).alias("one"))
              .groupBy("h1", "h2").agg(F.count("one").alias("n_docs"), F.max(F.struct("id")).alias("keeper"))
              .where(F.col("n_docs") >= min_docs).select("h1", "h2", F.col("keeper.id").alias("keeper")))
    dropped = (found.join(shared, ["h1", "h2"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("id").alias("drop_id"), F.col("text_hash").alias("drop_hash"))
               .agg(F.collect_set("pos").alias("dropped")))
    out = row.join(dropped, F.col("id").eqNullSafe(F.col("drop_id")) & (F.col("text_hash") == F.col("drop_hash")), "left")
    kept = let(_lines(F.col("text")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped")), lambda i: F.get(lines, i)), "\n"))
    made = {text_col: F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept),
            "n_lines": F.size(_lines(F.col("text"))).cast("long"),
            "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long")}
    return out.select(*[made.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns],
                      *[v.alias(c) for c, v in made.items() if c not in docs.columns])


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the SHA-256 of what is kept."""
    kept = drop_shared_lines(table(tables, "documents", spark).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def line_dedup_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents without shared lines; ``n_chars`` follows the new text."""
    kept = drop_shared_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept
