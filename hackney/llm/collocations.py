"""Mine collocations: phrases whose words stand together more often than apart.

All counts come from one sorted stream.  Every word of a text starts a window of up to ``LONGEST``
words that ends with its clause.  The windows are counted and sorted, so all windows that start with
one phrase follow each other, and a single pass that adds up neighbours has the counts of all
phrases of every length.  Nothing looks up a phrase in a table of counts: a task holds one batch of
windows, and a phrase that a third of all windows start with merely spans many batches.  What a
batch can't finish, the phrases at its two ends, is added up afterwards with that of other batches.

Scores need the counts of the parts of a phrase.  The stream of frequent phrases is merged with
itself twice in step, in the order of first words and in the order of last words, and one pass over
phrases without their first or last word tells which of them are mere parts of longer ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.common import chunks, materialize, split_words, table

LONGEST = 4
# Each byte in lower case; bytes that end a clause become line feeds.
_CLAUSES = np.arange(256, dtype=np.uint8)
_CLAUSES[65:91] += 32
_CLAUSES[list(b".,;:!?\v\f\r")] = 10


def _clauses(text: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """``(row of each clause, all clauses in lower case)``."""
    text = text.fill_null("")
    ends = np.frombuffer(text.buffers()[1], np.int32, len(text) + 1, text.offset * 4)
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    marked = pa.Array.from_buffers(pa.string(), len(text), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(_CLAUSES[data])])
    parts = pc.split_pattern(marked, "\n")
    return np.repeat(np.arange(len(text)), np.diff(parts.offsets.to_numpy())), parts.flatten()


def _count_windows(part: pa.RecordBatch) -> pa.RecordBatch:
    """``(key, n)``: a key is the group, a line feed, and up to ``LONGEST`` words with a space after each.

    One key a group has no words; it counts all words of the group.
    """
    row, clauses = _clauses(part.column("text"))
    counts, flat = split_words(clauses)
    group = part.column("lang").dictionary_encode()
    words = flat.dictionary_encode()
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(flat))
    at = np.concatenate([words.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1, np.zeros(LONGEST, np.int64)])
    size = len(words.dictionary) + 1
    cols = [np.where(left > k, at[k : k + len(flat)], 0) for k in range(LONGEST)]
    of = group.indices.to_numpy(zero_copy_only=False).astype(np.int64)[np.repeat(row, counts)]
    # two numbers stand for a group and its words, so that windows are counted without strings
    halves = pa.table({"a": (of * size + cols[0]) * size + cols[1], "b": cols[2] * size + cols[3]})
    found = halves.group_by(["a", "b"]).aggregate([([], "count_all")])
    a, b = (found.column(c).to_numpy() for c in "ab")
    ids = [a // size % size, a % size, b // size, b % size]
    named = words.dictionary
    text = [named.take(pa.array(i - 1, mask=i == 0)) for i in ids]
    lang = group.dictionary.take(pa.array(a // size // size))
    totals = np.bincount(of, minlength=len(group.dictionary))
    none = pa.array([""] * len(totals), pa.string())
    first = pa.concat_arrays([pc.binary_join_element_wise(lang, text[0], "\n"), pc.binary_join_element_wise(group.dictionary, none, "\n")])
    later = [pa.concat_arrays([t, pa.nulls(len(totals), pa.string())]) for t in text[1:]]
    key = pc.binary_join_element_wise(first, *later, "", " ", null_handling="skip")
    n = np.concatenate([found.column("count_all").to_numpy(), totals])
    return pa.RecordBatch.from_arrays([key, pa.array(n)], names=["key", "n"])


def _count_starts(batch: pa.RecordBatch, least: int) -> pa.RecordBatch:
    """``(key, n)`` of all phrases that the sorted windows of a batch start with.

    Phrases under ``least`` are left out if they start and end within the batch.
    """
    parts = pc.split_pattern(batch.column("key"), " ")
    offsets = parts.offsets.to_numpy()
    size = np.diff(offsets) - 1  # the last part is the empty one after the last space
    flat = parts.flatten().dictionary_encode()
    at, base = flat.indices.to_numpy(), offsets[:-1] - offsets[0]
    ids = np.stack([np.where(size > k, at[np.minimum(base + k, len(at) - 1)], -1) for k in range(LONGEST)])
    n, keys, sums = batch.column("n").to_numpy(), [], []
    new = np.zeros(len(n), bool)
    new[0] = True
    for k in range(LONGEST):
        new[1:] |= ids[k, 1:] != ids[k, :-1]
        start = np.flatnonzero(new)
        total = np.add.reduceat(n, start)
        open_end = np.zeros(len(start), bool)
        open_end[[0, -1]] = True
        keep = (ids[k, start] >= 0) & ((total >= least) | open_end)
        words = [flat.dictionary.take(pa.array(ids[i, start[keep]])) for i in range(k + 1)]
        keys.append(pc.binary_join_element_wise(*words, " "))
        sums.append(total[keep])
    return pa.RecordBatch.from_arrays([pa.concat_arrays(keys), pa.array(np.concatenate(sums))], names=["key", "n"])


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30) -> DataFrame:
    """``(lang, phrase, f)``: all phrases of one to four words found ``least`` times or more in a language.

    The empty phrase has the number of all words.  Texts without a language count as ``und``.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            yield _count_windows(part)

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _count_starts(batch, least)

    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    # texts are read twice, to find the ranges and to fill them, as a table of all windows would be larger than the texts
    stream = rows.mapInArrow(windows, "key string, n long").repartitionByRange("key").sortWithinPartitions("key")
    found = stream.mapInArrow(starts, "key string, n long").groupBy("key").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    phrase = F.substring_index("key", "\n", -1)
    return found.select(F.substring("key", F.lit(1), F.length("key") - F.length(phrase) - 1).alias("lang"), phrase.alias("phrase"), "f")


def collocations(counts: DataFrame, part_percent: int = 80, top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of every language.

    A phrase with count ``a`` is cut in two where its parts hold together least: ``l`` and ``r`` count
    the parts, and the score is ``2,000,000 a / (l + r)``, rounded down.  A phrase goes if a longer one
    has ``part_percent`` % of its count or more.  A longer one by several words is found by the one
    between them, which is at least as frequent.
    """
    words = F.size(F.split("phrase", " "))
    some_words = lambda n: F.call_function("substring_index", F.col("phrase"), F.lit(" "), n)
    phrases = counts.where(F.instr("phrase", " ") > 0).withColumn("words", words)
    cuts = phrases.select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("head", some_words(F.col("cut"))).withColumn("tail", some_words(F.col("cut") - F.col("words")))
    of = lambda part, name: counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)).hint("merge")
    cuts = cuts.join(of("head", "l"), ["lang", "head"]).join(of("tail", "r"), ["lang", "tail"])
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (CAST(l AS DECIMAL(20, 0)) + CAST(r AS DECIMAL(20, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))

    longer = phrases.where("words > 2")
    part = F.explode(F.array(some_words(F.col("words") - 1), some_words(1 - F.col("words"))))
    within = longer.select("lang", part.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    covered = F.expr(f"100 * CAST(longer AS DECIMAL(20, 0)) >= {part_percent} * CAST(a AS DECIMAL(20, 0))")
    kept = scored.join(within, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    order = [F.desc("at.score"), F.desc("a"), F.asc("phrase")]
    # the best of many parts first, so that no task sorts a whole language
    some = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "at.l", "at.r", "n", "at.score")


def top_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The collocations of every language in the documents."""
    return collocations(materialize(phrase_counts(table(tables, "documents", spark)), "phrase_counts"))
