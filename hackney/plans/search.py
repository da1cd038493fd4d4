"""Text search over the feed from an index that is built once.

The index is a folder with three tables: ``words`` has, for every word of every line, how often it stands there
and the line's length; each of its files is sorted by word, so a search reads the few parts of files that
hold its words.  ``word_lines`` has the number of lines of every word, ``lines`` the number of all lines and their mean length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.functions.text import tokens_array
from hackney.session import scratch_path
from hackney.sources.readers import read_line_feed, table_path

SEARCHES = ("don't go to", "CAB_77", "wa http")
# How fast repeated words stop adding to a score, and how much long lines lose.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def build_index(lines: DataFrame, index: str) -> None:
    """Write the index of ``lines`` (``seq``, ``line``) to the new folder ``index``."""
    spark = lines.sparkSession
    # a feed may lie in a few large files, so its lines are dealt out first; from there on no line's words are moved
    split = lines.select("seq", "line").repartition("seq").select("seq", F.sort_array(tokens_array("line")).alias("tokens"))
    # in sorted order a word's repeats stand together, so where each word starts also tells how often it stands there
    new = lambda i: (i == 0) | (F.get("tokens", i) != F.get("tokens", i - 1))
    starts = F.when(F.size("tokens") > 0, F.filter(F.sequence(F.lit(0), F.size("tokens") - 1), new))
    once = split.select("seq", "tokens", F.size("tokens").alias("line_words"), starts.alias("starts")).select(
        "seq", "tokens", "line_words", "starts", F.posexplode_outer("starts").alias("nth", "start")).where("start IS NOT NULL")
    stands = once.select(F.get("tokens", "start").alias("word"), "seq", (F.coalesce(F.get("starts", F.col("nth") + 1), "line_words") - F.col("start")).alias("times"),
                         "line_words", (F.col("nth") == 0).alias("first"))
    stands.sortWithinPartitions("word", "seq").write.parquet(f"{index}/words")
    held = spark.read.parquet(f"{index}/words").groupBy("word").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("times").alias("times"), F.count_if("first").alias("first_in"))
    held.write.parquet(f"{index}/word_lines")
    # every line has one first word
    spark.read.parquet(f"{index}/word_lines").agg(F.coalesce(F.sum("first_in"), F.lit(0)).alias("lines"), (F.sum("times") / F.sum("first_in")).alias(
        "mean_words")).write.parquet(f"{index}/lines")


def search_index(spark: SparkSession, index: str, searches: tuple[str, ...] = SEARCHES, top: int = 10) -> DataFrame:
    """``search, rank, seq, score``: the ``top`` lines for each text, best first, from the index alone.

    Rare words count more than common ones, repeated words of a line add less each time, and long lines score lower.
    Equal scores rank by ``seq``.
    """
    asked = spark.range(1).select(F.explode(F.array_distinct(F.array(*[F.lit(s) for s in searches]).cast("array<string>"))).alias("search"))
    asked = asked.select("search", F.explode(F.array_distinct(tokens_array("search"))).alias("word"))
    wanted = sorted({r["word"] for r in asked.select("word").collect()})
    # the words as a list, so that the reader skips the parts of files that hold none of them
    read = lambda name: spark.read.parquet(f"{index}/{name}").where(F.col("word").isin(wanted))
    n_lines, mean_words = spark.read.parquet(f"{index}/lines").select("lines", "mean_words").first()
    weight = F.log(1 + (F.lit(n_lines) - F.col("lines") + 0.5) / (F.col("lines") + 0.5))
    asked = asked.join(read("word_lines"), "word").select("search", "word", weight.alias("weight"))
    size = F.lit(1 - LENGTH_SHARE) + F.lit(LENGTH_SHARE) * F.col("line_words") / F.lit(mean_words)
    score = F.col("weight") * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * size)
    found = read("words").join(F.broadcast(asked), "word").groupBy("search", "seq").agg(F.round(F.sum(score), 6).alias("score"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "seq")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("search", "rank", "seq", "score")


def line_search(spark: SparkSession, tables: str, searches: tuple[str, ...] = SEARCHES, top: int = 10, index: str | None = None) -> DataFrame:
    """Index the whole feed in ``index``, by default a new folder in the shared one, and answer ``searches``."""
    target = index or scratch_path(spark, "line_index")
    build_index(read_line_feed(spark, table_path(tables, "line_feed")), target)
    return search_index(spark, target, searches, top)
