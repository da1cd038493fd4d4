"""Mix sources to target weights without repeating any source too often.

Each source should hold a share of the mix in proportion to its weight, but a source may be
repeated ``max_epochs`` times at most.  Sources whose share is beyond that are clamped there
and what they leave is shared out again by weight.  The end of that process has a closed
form: all unclamped sources get the same multiple of their weight, and sources are clamped
in order of size per weight, so sorted running sums over one row per source find it.

A source's target is then some whole number of passes over all its documents plus part of
one more.  The part is a seeded sample: documents are ordered by a hash of their id and
taken up to a threshold.  The threshold comes from two histograms, the second over the one
bucket that holds it, so a source that holds most rows is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.common import materialize, table
from hackney.operators.joins import checked_broadcast

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
_BUCKETS = 4096


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on.

    One row per source passes through this window, never a document.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), nth % len(weights)).cast("double"))


def capped_targets(sizes: DataFrame, max_epochs: float = MAX_EPOCHS, budget: float | None = None) -> DataFrame:
    """``sizes`` (source, source_size, weight) plus ``target``.

    The targets sum to ``budget`` (default: all sizes together), or to every source's cap
    where the budget is beyond them all.  An empty source has a target of 0.
    """
    order = [F.col("ratio"), F.col("source").asc_nulls_first()]
    upto = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*[F.col("ratio").desc(), F.col("source").desc_nulls_last()]).rowsBetween(
        Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) if budget is None else F.lit(float(budget))
    steps = (sizes.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
             .withColumn("ratio", F.col("cap") / F.col("weight"))
             .withColumn("level", (total - F.coalesce(F.sum("cap").over(upto), F.lit(0.0))) / F.sum("weight").over(onward)))
    # the first source in this order whose cap isn't reached sets the level for all after it;
    # reckoned from later sources, as if more were clamped, the level only falls
    steps = steps.withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
    target = F.when(F.col("level").isNull(), F.col("cap")).otherwise(F.least(F.col("cap"), F.col("level") * F.col("weight")))
    return steps.select("source", "source_size", "weight", target.alias("target"))


def _edge(rows: DataFrame, bucket: str) -> DataFrame:
    """Per source the bucket in which the running size passes ``wanted``, what is still
    wanted there (``rest``) and the bucket's own size."""
    sums = rows.groupBy("source", bucket, "wanted").agg(F.sum("size").alias("held"))
    before = F.sum("held").over(Window.partitionBy("source").orderBy(bucket)) - F.col("held")
    return (sums.withColumn("before", before).where("wanted > 0 AND before <= wanted AND wanted < before + held")
            .select("source", F.col(bucket).alias("edge"), (F.col("wanted") - F.col("before")).alias("rest"), "held"))


def _hash(seed: int, id_col: Column) -> Column:
    return F.xxhash64(F.lit(seed), id_col)


def _with_source(rows: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of their source; the small side is broadcast after a size check."""
    small = checked_broadcast(per_source.withColumnRenamed("source", "of_source"))
    return rows.join(small, F.col("source").eqNullSafe(F.col("of_source")), how).drop("of_source")


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             max_epochs: int = MAX_EPOCHS, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """One row per source: ``source, source_size, target`` and how to reach it.

    ``whole`` passes take every document; one more pass takes the documents whose hash lies
    below ``edge`` (and in the last bucket, of about one document, where that comes nearer).
    """
    h = _hash(seed, F.col(id_col))
    rows = materialize(docs.select(F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size"),
                                   F.pmod(h, F.lit(_BUCKETS)).alias("b1"),
                                   F.pmod(F.shiftright(h, 12), F.lit(_BUCKETS)).alias("b2")), "sizes")
    targets = capped_targets(cyclic_weights(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights), max_epochs)
    passes = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = materialize(targets.withColumn("whole", F.floor(passes + 1e-12)).withColumn(
        "wanted", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))), "targets")
    first = materialize(_edge(_with_source(rows, targets.select("source", "wanted")), "b1"), "edges")
    inside = _with_source(rows, first.select("source", "edge", F.col("rest").alias("wanted"))).where("b1 = edge").drop("edge")
    second = _edge(inside, "b2").select("source", F.col("edge").alias("edge2"), (2 * F.col("rest") >= F.col("held")).alias("last_too"))
    plan = _with_source(_with_source(targets, first.select("source", "edge"), "left"), second, "left")
    return materialize(plan.drop("wanted", "weight"), "mix")


def copies_of(seed: int, id_col: Column) -> Column:
    """How often the mix takes a row, given the columns of its source's plan."""
    h = _hash(seed, id_col)
    b1, b2 = F.pmod(h, F.lit(_BUCKETS)), F.pmod(F.shiftright(h, 12), F.lit(_BUCKETS))
    extra = (b1 < F.col("edge")) | ((b1 == F.col("edge")) & ((b2 < F.col("edge2")) | ((b2 == F.col("edge2")) & F.col("last_too"))))
    return F.col("whole") + F.coalesce(extra, F.lit(False)).cast("long")


def take_from_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                      max_epochs: int = MAX_EPOCHS, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """Every row of ``docs`` with the plan of its source and ``copies``.

    Returns ``row`` (the input row as a struct), ``source``, ``source_size``, ``target`` and
    ``copies``: how often the mix takes the row whole, between 0 and ``max_epochs``.  Sizes
    count words.  The same table and seed give the same mix, however it is partitioned.
    Null and empty texts have size 0 and are taken by their hash like any other; rows
    without a source form one source; rows that repeat an id share their fate.
    """
    plan = plan_mix(docs, id_col, text_col, source_col, max_epochs, weights, seed)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(source_col).alias("source"))
    return _with_source(rows, plan).select("row", "source", "source_size", "target",
                                           copies_of(seed, F.col(f"row.`{id_col}`")).alias("copies"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    mix = take_from_sources(table(tables, "documents", spark).select("doc_id", "text", "source"))
    mix = mix.withColumn("size", n_words(F.col("row.text")))
    return mix.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def source_mix_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it."""
    mix = take_from_sources(docs).where("copies > 0")
    return mix.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("row.*")
