"""Streaming word counts over a feed of text lines.

* ``stream_word_totals``: a native update-mode aggregation keeps one counter per word in
  the state store; after every micro-batch the changed totals are merged into the totals
  table, which holds one row per word.
* ``stream_trending_words``: two scores a word that fade with age at different speeds; their
  ratio shows which words are said more than usual.
* ``running_word_count``: every token occurrence emits the word and its new total, as a
  per-record running sum does.  Each micro-batch's word counts are staged, a native
  update-mode aggregation keeps the running totals in the state store, and for every
  changed word the rows ``total-count+1 .. total`` are generated in chunks so a very
  frequent word is spread over many tasks (:mod:`hackney.streaming.keyed`).
* ``stream_hourly_word_counts``: native windowed counts per arrival hour with a
  60-second watermark, appended once per closed hour; an end-of-input marker closes
  the last hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from hackney.functions.text import explode_tokens, tokens_array
from hackney.sources.readers import stream_line_feed, stream_parquet
from hackney.sources.schemas import LINE_FEED_SCHEMA
from hackney.streaming import fs
from hackney.streaming.commit import commit_batch, is_committed
from hackney.streaming.runner import batch_writer, run_streams, table_writer
from hackney.streaming.upsert import UpsertTable

CHUNK = 100_000
FAR_FUTURE = "9000-01-01 00:00:00"


def _ck(checkpoint: str, name: str) -> str:
    return f"{checkpoint.rstrip('/')}/{name}"


# --- totals -------------------------------------------------------------------------------


class TotalsUpsert(UpsertTable):
    """Merge the changed totals of a batch into ``table``.

    Totals only grow and the larger one wins.  A batch costs work in proportion to the
    vocabulary, not to the text so far.
    """

    def __init__(self, table: str):
        super().__init__(table, self._larger)

    @staticmethod
    def _larger(old: DataFrame | None, changed: DataFrame) -> DataFrame:
        totals = changed.select("word", "word_count")
        if old is not None:
            totals = totals.unionByName(old.select("word", "word_count"))
        return totals.groupBy("word").agg(F.max("word_count").alias("word_count"))


def read_word_totals(spark: SparkSession, table: str) -> DataFrame:
    """``(word, word_count)``: the current total of every word."""
    return spark.read.parquet(table).select("word", "word_count")


def stream_word_totals(spark: SparkSession, input_dir: str, checkpoint: str, totals_table: str,
                       max_files_per_trigger: int | None = None, every: str | None = None) -> None:
    """Keep running word totals from a stream of line files in ``totals_table``."""
    lines = stream_line_feed(spark, input_dir, max_files_per_trigger)
    counts = explode_tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))
    run_streams(lambda: batch_writer(counts, TotalsUpsert(totals_table), _ck(checkpoint, "word_totals"), "update"), every=every)


# --- words said more than usual ---------------------------------------------------------


class FadingScores(UpsertTable):
    """Keep two scores a word, each halving with its own half-life in hours.

    All scores are as of the newest arrival so far.  That time is kept in a row without a word, as
    lines without words move it too.  A batch lets the old scores fade up to its own newest arrival and
    adds its words with their ages, so batches may come in any order.
    """

    def __init__(self, table: str, recent_hours: float, usual_hours: float):
        super().__init__(table, self._fade)
        self.hours = {"recent_score": recent_hours, "usual_score": usual_hours}

    def _fade(self, old: DataFrame | None, lines: DataFrame) -> DataFrame:
        rows = lines.select(F.explode_outer(tokens_array("line")).alias("word"), F.col("received_at").alias("as_of"),
                            *[F.lit(1.0).alias(c) for c in self.hours])
        if old is not None:
            rows = rows.unionByName(old)
        newest = lines.select(F.col("received_at").alias("as_of"))
        if old is not None:
            newest = newest.union(old.select("as_of"))
        now = F.timestamp_micros(F.lit(newest.agg(F.max(F.unix_micros("as_of"))).first()[0]).cast("long"))
        age = (F.unix_micros(now) - F.unix_micros("as_of")) / 3.6e9
        faded = [F.sum(F.when(F.col("word").isNotNull(), F.col(c) * F.pow(F.lit(2.0), -age / h)).otherwise(0.0)).alias(c) for c, h in self.hours.items()]
        return rows.groupBy("word").agg(F.max(now).alias("as_of"), *faded)


def stream_trending_words(spark: SparkSession, input_dir: str, checkpoint: str, table: str, recent_hours: float = 1.0,
                          usual_hours: float = 24.0, max_files_per_trigger: int | None = None, every: str | None = None) -> None:
    """Keep the fading scores of all words in ``table`` while lines arrive; see :func:`read_trending_words`."""
    lines = stream_line_feed(spark, input_dir, max_files_per_trigger)
    run_streams(lambda: batch_writer(lines, FadingScores(table, recent_hours, usual_hours), _ck(checkpoint, "trending_words")), every=every)


def read_trending_words(spark: SparkSession, table: str, recent_hours: float = 1.0, usual_hours: float = 24.0) -> DataFrame:
    """``word, recent_score, usual_score, trend``: above 1 for words said more than usual."""
    trend = F.when(F.col("usual_score") > 0, usual_hours / recent_hours * F.col("recent_score") / F.col("usual_score"))
    return spark.read.parquet(table).where("word IS NOT NULL").select("word", "recent_score", "usual_score", trend.alias("trend"))


# --- per-record running counts -----------------------------------------------------------


class RunningCounts:
    """``foreachBatch`` writer of the update-mode word totals over the staged batch counts.

    For every word changed in this micro-batch the state gives its new total; the
    micro-batch's own occurrences come from the newly covered stage batches, so the
    rows ``total - count + 1 .. total`` are emitted, in chunks of at most ``chunk``
    rows, so a very frequent word is spread over many tasks.
    """

    def __init__(self, output: str, checkpoint: str, chunk: int = CHUNK):
        from hackney.streaming.keyed import CoveredStageBatches

        self.output = output
        self.checkpoint = checkpoint
        self.covered = CoveredStageBatches(_ck(checkpoint, "_covered"))
        self.chunk = chunk

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        from hackney.streaming.keyed import read_stage_batches

        spark = changed.sparkSession
        done = self.covered.before(spark, batch_id)
        changed = changed.persist()
        try:
            newest = changed.agg(F.max("last_batch")).first()[0]
            upto = max(done, -1 if newest is None else int(newest))
            if upto > done and not is_committed(changed, self.output, batch_id):
                own = read_stage_batches(spark, self.checkpoint, STAGED_COUNTS, done, upto).groupBy("word").agg(
                    F.sum("n").alias("n"))
                counts = changed.select("word", "total").join(own, "word")
                chunks = counts.select(
                    "word", (F.col("total") - F.col("n")).alias("prev"), "n",
                    F.explode(F.sequence(F.lit(0).cast("bigint"),
                                         F.floor((F.col("n") - 1) / self.chunk).cast("bigint"))).alias("c"),
                ).repartition("word", "c")
                lo = F.col("prev") + F.col("c") * self.chunk + 1
                hi = F.col("prev") + F.least(F.col("n"), (F.col("c") + 1) * self.chunk)
                commit_batch(chunks.select("word", F.explode(F.sequence(lo, hi)).alias("word_count")), self.output,
                             batch_id)
            self.covered.record(spark, batch_id, upto)
        finally:
            changed.unpersist()


STAGED_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def running_word_count(spark: SparkSession, input_dir: str, checkpoint: str, output: str,
                       max_files_per_trigger: int | None = None, every: str | None = None) -> None:
    """Append (word, running total) for every token occurrence of a line stream.

    Each micro-batch's words are counted in the stage; the running totals live in the
    state store of a native update-mode aggregation.
    """
    from hackney.streaming.keyed import read_stage, stage_writer

    lines = stream_line_feed(spark, input_dir, max_files_per_trigger)

    def running_counts() -> DataStreamWriter:
        totals = read_stage(spark, checkpoint, STAGED_COUNTS).groupBy("word").agg(F.sum("n").alias("total"), F.max("batch").alias("last_batch"))
        return batch_writer(totals, RunningCounts(output, checkpoint), _ck(checkpoint, "running_counts"), "update")

    run_streams(lambda: stage_writer(lines, checkpoint, lambda b: explode_tokens(b).groupBy("word").agg(F.count(F.lit(1)).alias("n"))),
                running_counts, every=every)


def read_running_counts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("word", "word_count")


# --- hourly counts with a watermark ---------------------------------------------------------


def close_line_input(spark: SparkSession, control_dir: str) -> None:
    """Append the end-of-input marker line.

    Its arrival time lies far in the future, so its watermark closes every real hour; it
    carries one token so that it passes every filter a real line passes (the optimizer may
    move such filters below the watermark), and its own far-future hour never closes.
    """
    if is_committed(spark.range(0), control_dir, 0):
        return
    marker = spark.range(1).select(
        F.lit(None).cast("bigint").alias("seq"), F.to_timestamp(F.lit(FAR_FUTURE)).alias("received_at"),
        F.lit(None).cast("string").alias("channel"), F.lit("end_of_input").alias("line"),
    )
    # Committed atomically, so an interrupted write never blocks a later attempt.
    commit_batch(marker, control_dir, 0)


def hourly_word_counts_stream(lines: DataFrame, window: str = "1 hour", delay: str = "60 seconds") -> DataFrame:
    rows = lines.withWatermark("received_at", delay).withColumn("window", F.window("received_at", window))
    # explode_outer keeps a line without tokens (and the marker) up to the filter, so no
    # inferred filter can drop the marker below the watermark.
    words = rows.select("window", F.explode_outer(tokens_array("line")).alias("word"))
    counts = words.groupBy("window", "word").agg(F.count(F.lit(1)).alias("word_count"))
    return counts.where(F.col("word").isNotNull()).select(F.col("window.end").alias("window_end"), "word", "word_count")


def stream_hourly_word_counts(spark: SparkSession, input_dir: str, checkpoint: str, output: str,
                              end_of_input: bool = True, max_files_per_trigger: int | None = None, every: str | None = None,
                              window: str = "1 hour") -> None:
    """Word counts per ``window`` of arrival, each closed window appended once to ``output``."""
    control = _ck(checkpoint, "control")
    fs.mkdirs(spark, control)

    def run_once() -> None:
        lines = stream_line_feed(spark, input_dir, max_files_per_trigger).unionByName(
            stream_parquet(spark, control, LINE_FEED_SCHEMA).select(*LINE_FEED_SCHEMA.fieldNames())
        )
        run_streams(lambda: table_writer(hourly_word_counts_stream(lines, window), output, _ck(checkpoint, "hourly_word_counts")), every=every)

    # Consume everything that has arrived; only then, if input has ended, add the marker
    # and run once more so its watermark closes the remaining hours.
    run_once()
    if end_of_input and every is None:
        close_line_input(spark, control)
        run_once()
