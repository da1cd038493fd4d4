"""Filter documents by rules that are learned from labelled ones and can be read.

Every text gets a row of plain statistics (words, repeated phrases, symbols, repeated
lines, ...).  Sequential covering then learns an ordered list of rules for low quality: a
rule grows one threshold at a time, taking the condition that best separates the labelled
rows it still covers, is cut back to the conditions that also hold up on rows set aside,
and takes the rows it covers out of the game before the next rule is grown.  The finished
list is one Spark conditional expression.

Learning reads counts, not rows: each step is one aggregate of labelled rows over a fixed
grid of thresholds, so it works on any number of labels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import SPACES, let, materialize, table, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FEATURES = ("word_length", "symbol_share", "dup_line_share", "repeat_share", "shout_share", "distinct_share")


def _windows(w: Column) -> Column:
    """``(hash, position)`` of every run of three words."""
    at = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))


def repeated_words(w: Column) -> Column:
    """Words inside a run of three words that occurs more than once in the text."""
    def positions(s: Column) -> Column:
        again = F.filter(s, lambda x, k: (x.h == F.get(s, k - 1).h) | (x.h == F.get(s, k + 1).h))
        return F.sort_array(F.transform(again, lambda x: x.i))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, k: F.coalesce(F.least(F.lit(3), F.get(p, k + 1) - x), F.lit(3)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    return let(let(F.sort_array(_windows(w)), positions), covered)


def with_text_stats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and the
    shares that rules may test.  A null or blank text has no words and zeros everywhere.
    Input columns with the names of statistics are replaced."""
    docs = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    counted = docs.select(
        "row", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).alias("n_shouts"),
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        F.size(F.split(text, "\n", -1)).alias("n_all_lines"),
        let(words(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.array_distinct(w)).alias("n_distinct"),
            repeated_words(w).alias("n_repeat_words"))).alias("w"))
    per_word = F.greatest(F.lit(1), F.col("w.n_words"))
    stats = {"n_words": F.col("w.n_words"), "word_chars": F.col("w.word_chars"), "n_symbols": F.col("n_symbols"),
             "n_dup_lines": F.col("n_dup_lines"), "n_repeat_words": F.col("w.n_repeat_words"),
             "word_length": F.col("w.word_chars") / per_word, "symbol_share": F.col("n_symbols") / per_word,
             "dup_line_share": F.col("n_dup_lines") / F.col("n_all_lines"), "repeat_share": F.col("w.n_repeat_words") / per_word,
             "shout_share": F.col("n_shouts") / per_word, "distinct_share": F.col("w.n_distinct") / per_word}
    own = [c for c in docs.schema["row"].dataType.names if c not in stats]
    return counted.select(*[F.col(f"row.`{c}`").alias(c) for c in own], *[v.alias(c) for c, v in stats.items()])


def base_failed() -> Column:
    """Too short to judge, or more than half of the words in repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _gain(bad: float, good: float, bad0: float, good0: float) -> float:
    """Low-quality rows kept by a condition, weighed by how much purer they stand."""
    if not bad:
        return 0.0
    return bad * (math.log2((bad + 0.5) / (bad + good + 1)) - math.log2((bad0 + 0.5) / (bad0 + good0 + 1)))


def _step(value: Column, thresholds: list[float]) -> Column:
    """How many of the thresholds lie below ``value``."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t < value))


def _best_condition(rows: DataFrame, grid: dict[str, list[float]]) -> tuple[float, Condition | None]:
    """The threshold with the most gain on ``rows``: one aggregate, a few hundred counts."""
    steps = F.array(*[F.struct(F.lit(f).alias("feature"), _step(F.col(f), ts).alias("step")) for f, ts in grid.items()])
    counts = rows.select("bad", F.explode(steps).alias("s")).groupBy("s.feature", "s.step").agg(
        F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("n")).collect()
    best: tuple[float, Condition | None] = (1e-9, None)
    for feature, thresholds in sorted(grid.items()):
        own = {r.step: (r.bad, r.n - r.bad) for r in counts if r.feature == feature}
        bad0, good0 = (sum(v[i] for v in own.values()) for i in (0, 1))
        bad = good = 0
        for k, threshold in enumerate(thresholds):
            bad, good = bad + own.get(k, (0, 0))[0], good + own.get(k, (0, 0))[1]
            for above, b, g in ((True, bad0 - bad, good0 - good), (False, bad, good)):
                if (gain := _gain(b, g, bad0, good0)) > best[0]:
                    best = (gain, Condition(feature, above, threshold))
    return best


def learn_rules(labelled: DataFrame, features: tuple[str, ...] = FEATURES, max_rules: int = 8, max_conditions: int = 3,
                min_precision: float = 0.9, min_covered: int = 3) -> list[Rule]:
    """An ordered list of rules for low quality.

    ``labelled`` has ``bad`` (1 for low quality, else 0), ``held_back`` (rows that only
    judge rules) and the features.  A rule stays if, of the held-back rows it covers, at
    least ``min_precision`` are low quality and there are ``min_covered`` of them; the
    search ends with the first rule that fails.  Without labels the list is empty.
    """
    levels = [i / 64 for i in range(1, 64)]
    cuts = labelled.agg(*[F.percentile_approx(f, levels, 10_000).alias(f) for f in features]).first()
    grid = {f: sorted(set(cuts[f] or ())) for f in features}
    grid = {f: ts for f, ts in grid.items() if ts}
    rules: list[Rule] = []
    left = labelled
    while grid and len(rules) < max_rules:
        rule: Rule = ()
        growing = left.where(~F.col("held_back"))
        while len(rule) < max_conditions:
            _, condition = _best_condition(growing, grid)
            if condition is None:
                break
            rule, growing = (*rule, condition), growing.where(condition.column())
        cuts_back = [rule[:k] for k in range(1, len(rule) + 1)]
        if not cuts_back:
            break
        judged = left.where("held_back").agg(*[F.sum(F.when(_holds(r), v)).alias(f"{n}{k}") for k, r in enumerate(cuts_back)
                                               for n, v in (("bad", F.col("bad")), ("all", F.lit(1)))]).first()
        value = [(judged[f"bad{k}"] or 0, judged[f"all{k}"] or 0) for k in range(len(cuts_back))]
        # the shortest form whose surplus of low-quality rows is the largest
        k = max(range(len(value)), key=lambda k: (10 * value[k][0] - 9 * value[k][1], -k))
        if value[k][1] < min_covered or value[k][0] < min_precision * value[k][1]:
            break
        rules.append(cuts_back[k])
        left = left.where(~_holds(cuts_back[k]))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True where no rule for low quality holds; the rules apply in order."""
    out = None
    for rule in rules:
        out = F.when(_holds(rule), False) if out is None else out.when(_holds(rule), False)
    return F.lit(True) if out is None else out.otherwise(True)


def learned_verdict(stats: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> Column:
    """The verdict that ``labels`` (id and ``quality``, 1 good, 0 bad) teach on rows of ``stats``.

    Null qualities teach nothing, and without any label everything is kept.
    """
    known = labels.select(id_col, (F.col("quality") == 0).cast("int").alias("bad")).where("bad IS NOT NULL")
    return verdict(learn_rules(materialize(stats.join(known, id_col).select(
        "bad", (F.pmod(F.xxhash64(id_col), F.lit(3)) == 0).alias("held_back"), *FEATURES), "labelled_stats")))


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its text statistics, whether it fails the base limits, and the verdict.

    Null, empty and short texts fail the base limits.  The rules learn from the rest.
    """
    stats = with_text_stats(table(tables, "documents", spark).select("doc_id", "text")).drop("text")
    stats = materialize(stats.withColumn("base_failed", base_failed()), "text_stats")
    kept = learned_verdict(stats.where("NOT base_failed"), table(tables, "labels", spark))
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        (~F.col("base_failed") & kept).alias("kept"))


def quality_rules_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the learned rules let pass.

    The base limits of the report don't apply here: a short clean text stays.
    """
    labels = table(tables, "labels", spark)
    stats = materialize(with_text_stats(docs.select("doc_id", "text")).drop("text"), "text_stats")
    kept = learned_verdict(stats, labels)
    return with_text_stats(docs.select(F.struct(*docs.columns).alias("row"), "text")).where(kept).select("row.*")
