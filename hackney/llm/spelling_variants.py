"""Group spelling variants: words that differ by one character, led by the one that is used most.

Typing slips and scanning errors leave many rare words beside a frequent one.  Near words are
found with a trie that is a distributed table.  Its edges are rows ``(node, label)``: a node is
the start of some word, and a label the next ``STEP`` characters of that word, with ``END`` after
the last one.  The search keeps a frontier of states ``(word, pos, node, edits)``: the first
``pos`` characters of the word, with its edits, lead to the node.

*First level.*  A state without an edit may skip a character, or take an edge that differs from
the word in its first character only.  Words are also read backwards, in a second trie, and every
word is edited in its second half of either reading.  So an edit happens at nodes that few words
share, and a state has few edges to take.

*Later levels.*  A state with its edit spent needs the edge that spells the next characters of its
word.  Each level joins the frontier with the edges and is written as a table, so a lost executor
costs at most a level.  States whose edge ends a word are that word's neighbours.

Words over ``LONG`` characters would need a level for every ``STEP`` characters; the few there are
meet by what is left of them without one character instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import ascii_lower, materialize, table

STEP = 3
END = "$"
LONG = 60
LETTERS = "A-Za-z\\u00C0-\\u00FF"


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 7, min_count: int = 2,
                slip_every: int = 31) -> DataFrame:
    """``(word, n)``: the words of all texts with ``min_chars`` letters or more, found ``min_count`` times or more.

    Words are runs of Latin letters, A-Z in lower case.  One in ``slip_every`` words of a document, chosen
    by a checksum of id and word, loses one letter, as in a text with slips of the pen; None keeps all as they are.
    """
    found = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{min_chars},}}"), F.lit(0))
    runs = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.explode(found).alias("run"))
    runs = runs.select("id", ascii_lower(F.col("run")).alias("word"))
    if slip_every:
        runs = runs.withColumn("h", F.crc32(F.concat("id", F.lit(":"), "word")))
        at = F.pmod("h", F.length("word")).cast("int")
        slipped = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        runs = runs.select(F.when(F.col("h") % slip_every == 0, slipped).otherwise(F.col("word")).alias("word"))
    return runs.where(F.length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _read(word: Column, backwards: Column) -> Column:
    """The word as one of the two tries spells it, with room for a last label."""
    return F.concat(F.when(backwards, F.reverse(word)).otherwise(word), F.lit(END * STEP))


def _part(text: Column, start: Column, length: int) -> Column:
    return F.substring(text, start + 1, F.lit(length))


def _both_ways(words: DataFrame) -> DataFrame:
    """Every word in both readings: ``(word, back, text, size)``."""
    ways = words.select("word", F.explode(F.array(F.lit(False), F.lit(True))).alias("back"), F.length("word").alias("size"))
    return ways.withColumn("text", _read(F.col("word"), F.col("back")))


def _node(back: Column, start: Column) -> Column:
    return F.concat(F.when(back, "<").otherwise(">"), start)


def _neighbours(words: DataFrame, longest: int, shortest: int) -> DataFrame:
    """``(word, other)`` at one edit, each pair in one direction; a pair may come twice."""
    ways = _both_ways(words)
    half = F.floor((F.col("size") - 1) / 2)
    first = max(0, (shortest - 1) // 2)
    at = ways.select("word", "back", "text", "size", F.explode(F.sequence(F.lit(first).cast("long"), F.col("size").cast("long"))).alias("p"))
    at = at.withColumn("p", F.col("p").cast("int")).withColumn("node", _node(F.col("back"), F.substring("text", F.lit(1), F.col("p"))))
    edges = materialize(at.select("node", _part(F.col("text"), F.col("p"), STEP).alias("label")).distinct(), "trie_edges")

    edited = F.col("p").between(F.when(F.col("back"), F.col("size") - half).otherwise(half), F.col("size") - 1)
    exact = at.where(edited).select("word", "p", "node", _part(F.col("text"), F.col("p"), 1).alias("c"), _part(F.col("text"), F.col("p") + 1, STEP - 1).alias("after"))
    # another character instead of c; of two words that differ so, only the smaller one asks
    other = edges.select("node", F.substring("label", 1, 1).alias("d"), _part(F.col("label"), F.lit(1), STEP - 1).alias("after"))
    replaced = exact.join(other, ["node", "after"]).where("d > c").select(
        "word", (F.col("p") + STEP).alias("pos"), F.concat("node", "d", "after").alias("node"))
    # without c; of equal characters in a row the last one goes
    skipped = exact.where(F.col("c") != F.substring("after", 1, 1)).select("word", (F.col("p") + 1).alias("pos"), "node")
    frontier, found = skipped, [replaced]
    for level in range(1 + math.ceil((longest // 2 + 2) / STEP)):
        back = F.substring("node", 1, 1) == "<"
        ahead = frontier.withColumn("label", _part(_read(F.col("word"), back), F.col("pos"), STEP))
        taken = ahead.join(edges, ["node", "label"], "left_semi").select("word", (F.col("pos") + STEP).alias("pos"), F.concat("node", "label").alias("node"))
        states = materialize(taken.union(replaced) if level == 0 else taken, f"trie_level_{level}")
        ended = F.col("node").endswith(END)
        found = [*(found if level else []), states.where(ended)]
        frontier = states.where(~ended)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    name = F.rtrim(F.substring("node", 2, longest + STEP + 2), F.lit(END))
    return pairs.select("word", F.when(F.substring("node", 1, 1) == "<", F.reverse(name)).otherwise(name).alias("other"))


def _long_neighbours(words: DataFrame) -> DataFrame:
    """The same for long words, which share what is left without one character.

    A word stands here as a hash, since it has a row for each of its characters.
    """
    def without(mark: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.length("word") - 1), lambda i: F.xxhash64(
            F.concat(F.substring("word", F.lit(1), i), F.lit(mark), F.substring(F.col("word"), i + 2, F.length("word")))))

    names = words.select("word", F.xxhash64("word").alias("id"))
    shorter = names.select("id", F.explode(F.array_distinct(without(""))).alias("key")).join(names.select(F.col("id").alias("key")), "key").select("id", F.col("key").alias("to"))
    holes = names.select("id", F.explode(without(END)).alias("key"))
    pairs = shorter.union(holes.join(holes.select(F.col("id").alias("to"), "key"), "key").where("id < to").select("id", "to")).distinct()
    found = pairs.join(names, "id").join(names.select(F.col("id").alias("to"), F.col("word").alias("other")), "to")
    return found.select("word", "other").where(F.levenshtein("word", "other", 1) == 1)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)`` for all words that differ by one inserted, deleted or replaced character.

    ``words`` has distinct ``word`` and its count ``n``.  Every pair comes in both directions.
    """
    size = words.agg(F.min(F.length("word")), F.max(F.length("word"))).first()
    if size[0] is None:
        return words.select("word", "n", F.col("word").alias("other"), F.col("n").alias("other_n")).where("false")
    pairs = _neighbours(words.where(F.length("word") <= LONG), min(LONG, size[1]), size[0])
    if size[1] > LONG:
        pairs = pairs.union(_long_neighbours(words.where(F.length("word") >= LONG)))
    pairs = pairs.distinct().join(words, "word").join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    pairs = materialize(pairs.select("word", "n", "other", "other_n"), "near_words")
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` per row of ``words``.

    ``form`` is the near word with the largest count (ties: the smallest word), if it is found ``times``
    times as often or more; ``root`` is where forms lead in the end, the word itself without one.
    """
    best = near_words(words).groupBy(F.col("word").alias("w")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    named = words.join(best, F.col("word") == F.col("w"), "left").withColumn("form_n", -F.col("best.less"))
    led = F.col("form_n") >= times * F.col("n")
    named = materialize(named.select("word", F.when(led, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                                     F.when(led, F.col("form_n")).alias("form_n")), "word_forms")
    # counts rise ``times``-fold with every step, so chains are short; each round doubles the steps taken
    roots = named.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most = named.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, max(times, 2))))):
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word_roots")
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    words = materialize(word_counts(table(tables, "documents", spark)), "words")
    return group_variants(words)
